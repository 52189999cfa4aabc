"""The Merkle manifest against a plain recursive tree, and what its proofs notice."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketloom.llm.manifest import fold, leaf_digest, merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0]


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def rows_of(sizes):
    """Groups of the given sizes, with null and repeated ids, and rows that repeat throughout."""
    out = [(g, None if i % 7 == 0 else i // 2, None if i % 5 == 0 else f"é{i % 3}") for g, n in sizes.items() for i in range(n)]
    return sorted(out, key=lambda r: hash(str(r)))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 2}, {"a": 16, "b": 17}, {None: 257, "A": 256, "é": 1, "z": 4100}, {f"g{i}": 1 + i % 3 for i in range(40)}],
                         ids=lambda s: f"{len(s)} groups")
def test_same_tree(spark, sizes):
    rows = rows_of(sizes)
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "g string, id int, text string, tree int, Digest int").repartition(5)
    found = merkle_manifest(table.withColumn("leaf", leaf_digest(F.col("id"), F.col("text"))), "leaf", "id", "g")
    found = found.withColumns({"folded": fold(F.col("leaf"), F.col("steps")), "changed": fold(leaf_digest(F.col("id"), F.lit("changed")), F.col("steps"))}).collect()
    groups = defaultdict(list)
    for g, i, text in rows:
        groups[g].append((i is not None, i or 0, leaf(i, text)))
    tops = {g: top([x[2] for x in sorted(groups[g])]) for g in groups}
    root = top([tops[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])
    assert sorted(str((r["g"], r["id"], r["text"])) for r in found) == sorted(map(str, rows))
    assert all((r["subroot"], r["root"], r["folded"]) == (tops[r["g"]], root, root) and r["changed"] != root for r in found)
    assert all(r["tree"] == 1 and r["Digest"] == 2 for r in found)


def test_no_rows_give_no_rows(spark):
    table = spark.createDataFrame([], "g string, id int, leaf string")
    assert merkle_manifest(table, "leaf", "id", "g").collect() == []
