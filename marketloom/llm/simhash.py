"""Near duplicates by SimHash, with pigeonring filtering of the candidates.

A fingerprint is read as a ring of ``SEGMENTS`` equal segments. If two
fingerprints differ in at most ``MAX_BITS`` bits, then from some segment on,
every chain of consecutive segments stays within its share of that budget:
``l`` segments differ in at most ``l * MAX_BITS / SEGMENTS`` bits, rounded
down. So a chain begins with segments that are equal. Each fingerprint is
filed under that many segments from every start; only those filed together
are compared, first chain by chain, then in full.

Where very many fingerprints are filed under one key, pairs would grow with
the square of their number. There each fingerprint names its neighbours one
bit away instead. Two fingerprints differ in at most two bits exactly if they
are, or name, a common value, and at most 65 can meet at one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import keep, match_rows, new_folder, text_key

MAX_BITS = 2
SEGMENTS = 16
WIDTH = 64 // SEGMENTS
#: Bits of the longest chain that must be equal, and of the longest that may differ in one bit.
CHAINS = {budget: WIDTH * max(n for n in range(1, SEGMENTS + 1) if n * MAX_BITS // SEGMENTS == budget) for budget in range(MAX_BITS + 1)}
EQUAL_BITS = CHAINS[0]
#: Fingerprints under one key that are compared pair by pair.
PAIRED = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: XXH64 (seed 42) of its word shingles, repeats
    included; a bit is set if more than half of the hashes have it."""
    from xxhash import xxh64_digest

    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.frombuffer(b"".join([xxh64_digest(s, 42) for s in map(b" ".join, runs)]), "u1")
    counts = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id``, ``text_key`` (a hash of the text) and ``fp``, the fingerprint as a signed long."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t or b"", shingle) for t in b.column(2).to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(fps.view("i8"))], ["id", "text_key", "fp"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("text_key"), text.alias("text"))
    return rows.mapInArrow(make, "id long, text_key long, fp long")


def within_chains(diff: np.ndarray) -> np.ndarray:
    """Which differences of turned fingerprints keep to the budget of every chain."""
    ok = np.ones(len(diff), bool)
    for budget, bits in CHAINS.items():
        ok[ok] = np.bitwise_count(diff[ok] >> np.uint64(64 - bits)) <= budget
    return ok


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``(turn, key, turned)`` rows in the order of these columns: links
    ``(a, b, False)``, and ``(a, neighbour, True)`` under crowded keys."""
    flips = np.concatenate([[0], np.uint64(1) << np.arange(64 - EQUAL_BITS, dtype="u8")]).astype("u8")

    def back(values, turns):
        shift = (turns * WIDTH).astype("u8")
        return (values >> shift) | np.where(shift > 0, values << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))

    def batch(a, b, hub):
        return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8")), pa.array(np.full(len(a), hub))],
                                          ["a", "b", "hub"])

    held = None  # the last key's rows, which may go on in the next batch
    crowded = None  # a key whose rows so far have gone out with their neighbours

    def emit(turns, keys, values):
        nonlocal crowded
        starts = np.concatenate([[0], np.flatnonzero((np.diff(keys) != 0) | (np.diff(turns) != 0)) + 1, [len(keys)]])
        sizes = np.diff(starts)
        many = sizes > PAIRED
        if crowded is not None and (int(turns[0]), int(keys[0])) == crowded:
            many[0] = True
        big = np.repeat(many, sizes)
        if many[-1]:
            crowded = (int(turns[-1]), int(keys[-1]))
        left = np.repeat(starts[1:], sizes) - np.arange(len(keys)) - 1  # rows of the key that follow
        for d in range(1, int(sizes[~many].max(initial=0))):
            i = np.flatnonzero((left >= d) & ~big)
            i = i[within_chains(values[i] ^ values[i + d])]
            if len(i):
                yield batch(back(values[i], turns[i]), back(values[i + d], turns[i]), False)
        at = np.flatnonzero(big)
        for part in np.array_split(at, len(at) // 20_000 + 1) if len(at) else []:
            near = (values[part][:, None] ^ flips[None, :]).reshape(-1)
            turn = np.repeat(turns[part], len(flips))
            yield batch(back(np.repeat(values[part], len(flips)), turn), back(near, turn), True)

    for b in batches:
        rows = [b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy().view("u8")]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows)]
        if not len(rows[0]):
            continue
        same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        cut = len(same) - int(same.sum())
        if cut == 0 and len(same) > PAIRED:
            cut = len(same)  # all under one crowded key: pass them on
        held = [x[cut:] for x in rows]
        if cut:
            yield from emit(*(x[:cut] for x in rows))
    if held is not None and len(held[0]):
        yield from emit(*held)


def links(fps: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect all distinct fingerprints ``fp`` within
    ``MAX_BITS`` bits of each other, directly or over others that are."""
    turned = [F.col("fp") if t == 0 else
              F.shiftleft("fp", t * WIDTH).bitwiseOR(F.shiftrightunsigned("fp", 64 - t * WIDTH)) for t in range(SEGMENTS)]
    filed = (fps.select(F.posexplode(F.array(*turned)).alias("turn", "turned"))
             .select("turn", F.shiftrightunsigned("turned", 64 - EQUAL_BITS).alias("key"), "turned"))
    sorted_ = filed.repartition("turn", "key").sortWithinPartitions("turn", "key", "turned")
    return sorted_.mapInArrow(_compare, "a long, b long, hub boolean")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_key``, ``fp`` and ``component_id``,
    the smallest id among the texts that are linked to it, itself included.

    A null text counts as empty. Texts without words have fingerprint zero and
    link like any other. Null ids are passed over when the smallest is sought;
    a component without ids has a null one.
    """
    folder = new_folder(docs.sparkSession, "simhash")
    rows = keep(fingerprints(docs, id_col, text_col, shingle), folder, "fingerprints")
    distinct = keep(rows.groupBy("fp").agg(F.min("id").alias("least_id")), folder, "distinct")
    found = keep(links(distinct), folder, "links")
    hubs = found.where("hub")
    # fingerprints that meet at one value are joined through the smallest of them
    meet = hubs.groupBy("b").agg(F.min("a").alias("m"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = found.where("not hub").select("a", "b").union(hubs.join(meet, "b").select("a", "m"))
    labels = keep(connected_components(edges, folder), folder, "labels")
    members = labels.join(distinct, labels.node == distinct.fp).select("fp", "label", "least_id")
    least = members.groupBy("label").agg(F.min("least_id").alias("component_id"))
    linked = members.join(least, "label").select("fp", "component_id")
    groups = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "least_id").alias("component_id"))
    return rows.join(groups, "fp").select("id", "text_key", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row of ``docs`` from each component: that with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, shingle)
    # a null id comes last, so it stands for its component only where there is no other
    stay = found.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key", "fp")).alias("first"))
    # texts without any id in their component have no component to share: each fingerprint stands for itself
    alone = found.where("component_id is null").groupBy("fp").agg(F.min("text_key").alias("text_key"))
    stay = stay.where("component_id is not null").select("first.id", "first.text_key").union(
        alone.select(F.lit(None).cast("long"), "text_key"))
    kept = match_rows(docs, stay, "left_semi", id_col, text_col)
    repeated = found.groupBy("id", "text_key").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates([id_col, text_col]) if repeated else kept
