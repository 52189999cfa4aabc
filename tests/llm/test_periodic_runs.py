"""Periodic runs against trying every period at every place."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import periodic_runs
from marketloom.llm.periodic_runs import find_periodic_runs, search, strongest_run


def by_trying(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


ROOT = st.lists(st.integers(0, 3), min_size=1, max_size=20)
REPEATED = st.tuples(ROOT, st.integers(1, 12), st.integers(0, 20)).map(lambda r: r[0] * r[1] + r[0][:r[2]])
TEXT = st.lists(REPEATED | st.lists(st.integers(0, 60), max_size=40), max_size=5).map(lambda parts: [b"%d" % w for p in parts for w in p])


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4))
def test_same_runs(texts):
    assert [[tuple(r) for r in runs.tolist()] for runs, _ in search(texts)] == [by_trying(t) for t in texts]


def test_each_run_keeps_its_first_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 100)
    rng = np.random.default_rng(3)
    plain = " ".join(f"w{n}" for n in rng.integers(0, 10 ** 9, 150))
    texts = [None, "", " \n", "a b", "x " * 23, "x\t" * 24, plain, "so  it goes " * 10 + "on", plain + " a b c" * 40, "y" + " z" * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, found int")
    rows = find_periodic_runs(docs).withColumn("top", strongest_run("runs")).orderBy("id").collect()
    assert [r["collapsed"] for r in rows] == ["", "", "", "a b", " ".join("x" * 23), "x", plain, "so it goes on", plain + " a b c", "y z"]
    assert [r["top"] and tuple(r["top"]) for r in rows] == [None] * 5 + [(0, 24, 1), None, (0, 30, 3), (150, 120, 3), (1, 30_000, 1)]
    assert all(r["found"] == 1 for r in rows)


def test_strongest_run_breaks_ties_by_start(spark):
    runs = [(40, 60, 20), (0, 30, 10), (200, 24, 9)]  # start, length, period
    rows = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start: bigint, length: bigint, period: bigint>>")
    assert [r[0] and tuple(r[0]) for r in rows.select(strongest_run("runs")).collect()] == [(0, 30, 10), None]
