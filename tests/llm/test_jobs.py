"""Each corpus job against a plain Python version over the same rows."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketloom.llm import lm_scoring, quality, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
JOBS = [queries.exact_duplicates_job, queries.quality_rules_job, queries.token_files_job, queries.shuffled_shards_job, queries.page_archive_job,
        queries.source_mix_job, queries.token_counts_job, queries.bpe_round_trip_job, queries.pseudo_likelihood_job, queries.simhash_groups_job,
        queries.personal_data_job]


def rows(df):
    return [r.asDict() for r in df.collect()]


def order(x):
    return (x is not None, x or 0)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_rows_give_no_rows(spark, empty_root, job):
    assert job(spark, empty_root).collect() == []


def test_exact_duplicates(spark, root, documents):
    groups = defaultdict(list)
    for doc, text, _ in documents:
        groups[text or ""].append(doc)
    found = rows(queries.exact_duplicates_job(spark, root))
    want = Counter((d, max(ids, key=order), len(ids), sha256(t)) for t, ids in groups.items() for d in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    assert sorted(r["text_sha256"] for r in kept) == sorted(map(sha256, groups))


def counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(len(re.findall(r"[#*$%&|<>]", w)) for w in words), len(lines) - len(set(lines)), len(again))


def test_quality_rules(spark, root, documents):
    found = rows(queries.quality_rules_job(spark, root))
    want = Counter()
    for doc, text, _ in documents:
        c = counts(text)
        want[doc, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]] += 1
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(tuple(r[n] for n in names) for r in found) == want
    assert not any(r["kept"] for r in found if r["base_failed"])
    passed = [r for r in found if not r["base_failed"]]
    assert sum(r["kept"] for r in passed) > 0.8 * len(passed)


def test_a_small_group_is_judged_by_its_language(spark):
    # made-up texts: one large source of plain words, and small ones, one of them full of symbols
    rng = np.random.default_rng(5)

    def text(mark=""):
        return " ".join(f"w{n}{mark}" for n in rng.integers(0, 100_000, rng.integers(80, 300)))

    docs = [(text(), "en", "large") for _ in range(300)] + [(text("$$$"), "en", "junk") for _ in range(30)]
    docs += [(text(), "en", "small") for _ in range(20)] + [(text("$$$"), "de", "junk") for _ in range(5)]
    table = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "doc_id long, text string, lang string, source string")
    found = rows(quality.judge(table))
    assert len(found) == len(docs) and all(r["distance"] is not None for r in found)
    assert all(r["kept"] == ("$" not in docs[r["id"]][0]) for r in found)


def test_repetition_is_an_outlier_where_the_group_has_none(spark):
    # made-up texts: lines of plain words; in the last but one 60% of the lines are repeated, in the last a single line
    rng = np.random.default_rng(6)

    def lines(n, words=12):
        return [" ".join(f"w{x}" for x in rng.integers(0, 100_000, words)) for _ in range(n)]

    texts = [lines(n) for n in rng.integers(6, 40, 400)]
    texts += [lines(12, 20) + lines(1, 8) * 19, (one := lines(9)) + one[:1]]
    table = spark.createDataFrame([(i, "\n".join(t), "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = {r["id"]: r for r in rows(quality.judge(table))}
    assert not found[400]["base_failed"] and found[400]["n_repeat_words"] < 0.4 * found[400]["n_words"]
    assert [i for i, r in found.items() if not r["kept"]] == [400]


def test_token_files(spark, root, documents, tokenizer):
    encoder = tokenizer("byte_bpe_50k.json")
    found = sorted(rows(queries.token_files_job(spark, root)), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((d[0] for d in documents), key=order)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found[:-1])]).tolist()
    want = Counter()
    for doc, text, _ in documents:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == want


def test_shuffled_shards(spark, root, documents):
    found = rows(queries.shuffled_shards_job(spark, root))
    sizes = [(d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in documents]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(sizes)
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r["slot"])
    assert sorted(shards) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    ids = [r["doc_id"] or 0 for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.25
    again = rows(queries.shuffled_shards_job(spark, root))
    assert Counter(map(str, again)) == Counter(map(str, found))


def test_page_archive(spark, root):
    pages = [(p, (h or "").encode()) for p, h in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()]
    last = {}
    for page, body in sorted(pages, key=lambda p: p[0]):
        last[body] = page
    want = Counter((p, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if last[b] == p else "revisit",
                    None if last[b] == p else last[b]) for p, b in pages)
    assert Counter(map(tuple, queries.page_archive_job(spark, root).collect())) == want


def test_source_mix(spark, root, documents):
    found = rows(queries.source_mix_job(spark, root))
    sizes = [(d, len(WORD.findall(t or "")), s) for d, t, s in documents]
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in found) == Counter(sizes)
    total = Counter()
    for _, size, source in sizes:
        total[source] += size
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weights = {s: [5, 2, 1][i % 3] for i, s in enumerate(names)}
    free, left, target = set(names), 1.5 * sum(total.values()), {}
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * total[s]}
        target |= {s: 2 * total[s] if s in full else share[s] for s in (full or free)}
        left -= sum(2 * total[s] for s in full)
        free = free - full if full else set()
    largest = {s: max(size for _, size, x in sizes if x == s) for s in names}
    for s in names:
        mine = [r for r in found if r["source"] == s]
        assert {r["source_size"] for r in mine} == {total[s]}
        assert all(abs(r["target"] - target[s]) < 1e-6 * target[s] + 1e-6 for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 0.02 * target[s] + largest[s]
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    assert Counter(map(str, rows(queries.source_mix_job(spark, root)))) == Counter(map(str, found))


def test_token_counts(spark, root, documents, tokenizer):
    encoder = tokenizer("byte_bpe_50k.json")
    lengths = defaultdict(list)
    for _, text, source in documents:
        lengths[source].append(len(encoder.encode(text or "", add_special_tokens=False).ids))
    found = {(r["source"], r["context_limit"]): r for r in rows(queries.token_counts_job(spark, root))}
    assert set(found) == {(s, n) for s, all_ in lengths.items() for n in all_}
    for (source, limit), r in found.items():
        mine = np.array(lengths[source])
        assert (r["n_docs"], r["docs_over"], r["tokens_over"], r["tokens_kept"], r["total_tokens"]) == (
            (mine == limit).sum(), (mine > limit).sum(), mine[mine > limit].sum(), np.minimum(mine, limit).sum(), mine.sum())
        assert r["quantile"] == pytest.approx((mine <= limit).mean())


def test_bpe_round_trip(spark, root, documents, tokenizer):
    encoder = tokenizer("word_bpe_49k.json")
    want = Counter()
    for doc, text, _ in documents:
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        want[doc, len(ids), sha256(" ".join(map(str, ids))), sha256(encoder.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, queries.bpe_round_trip_job(spark, root).collect())) == want


def test_pseudo_likelihood(spark, root, documents):
    found = rows(queries.pseudo_likelihood_job(spark, root))
    assert Counter((r["doc_id"], r["n_words"]) for r in found) == Counter((d, len(WORD.findall(t or ""))) for d, t, _ in documents)
    assert all(r["log_probability"] < 0 for r in found if r["n_words"])
    assert all(r["per_word"] is None and r["log_probability"] == 0 for r in found if not r["n_words"])


def likelihoods(texts, network, prior=10):
    """Each text's score from plain counts of all words and of all pairs one and two places apart."""
    hidden, experts = network[:9 * 16].reshape(9, 16), network[9 * 16:].reshape(17, 5)
    texts = [[w.encode() for w in WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))] for t in texts]
    words, pairs, edges = Counter(w for t in texts for w in t), Counter(), [sum(min(len(t), d) for t in texts) for d in (1, 2)]
    for t in texts:
        padded = [None, None, *t, None, None]
        pairs.update((d, a, b) for d in (1, 2) for a, b in zip(padded, padded[d:]))
    n, letters = words.total(), Counter({b: 1 for b in range(257)})
    for w, times in words.items():
        for b in [*w, 256]:
            letters[b] += times
    new = (sum(c == 1 for c in words.values()) + 1) / (n + 1)
    for t in texts:
        padded, total = [None, None, *t, None, None], 0
        for i, w in enumerate(t, 2):
            spelled = np.log(new) + sum(np.log(letters[b] / letters.total()) for b in [*w, 256])
            known = (1 - new) * (words[w] - 1) / max(1, n - 1)
            alone = np.logaddexp(np.log(known), spelled) if known else spelled
            views, inputs = [], []
            for d in (1, 2):
                for near, pair in ((padded[i - d], (d, padded[i - d], w)), (padded[i + d], (d, w, padded[i + d]))):
                    others = (edges[d - 1] if near is None else words[near]) - 1
                    views.append(((pairs[pair] - 1) / (others + prior), prior / (others + prior)))
                    inputs += [np.log(1 + others) / 10, near is None]
            trust = np.exp(np.append(np.tanh(np.array([*inputs, 1]) @ hidden), 1) @ experts)
            seen, none = trust / trust.sum() @ np.array([*views, (0, 1)])
            total += np.logaddexp(np.log(seen), np.log(none) + alone) if seen > 1e-15 else np.log(none) + alone
        yield total


def test_pseudo_likelihood_counts_every_word(spark, root, documents, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 20_000)
    monkeypatch.setattr(lm_scoring, "RANGE_KEYS", 50_000)
    network = np.random.default_rng(3).normal(size=9 * 16 + 17 * 5)
    found = rows(lm_scoring.pseudo_likelihood(spark.read.parquet(f"{root}/documents.parquet"), network=network))
    want = [(order(d), s) for (d, _, _), s in zip(documents, likelihoods([t for _, t, _ in documents], network))]
    found = sorted((order(r["doc_id"]), r["log_probability"]) for r in found)
    assert [d for d, _ in found] == [d for d, _ in sorted(want)]
    assert np.allclose([s for _, s in found], [s for _, s in sorted(want)], rtol=1e-9)


def test_training_learns_which_neighbour_to_trust(spark, monkeypatch):
    # made-up texts: a word follows from the one two places before it, the one between is noise
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 30_000)
    rng = np.random.default_rng(2)
    texts = [" ".join(f"cause{n} noise{m} effect{n} noise{k} noise{j}" for n, m, k, j in rng.integers(0, 50, (40, 4))) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trained, again, fixed = (sum(r["log_probability"] for r in rows(lm_scoring.pseudo_likelihood(docs, network=n)))
                             for n in (None, None, lm_scoring.start_network()))
    assert trained == pytest.approx(again, rel=1e-9)
    assert trained / 200_000 > fixed / 200_000 + 0.1


def test_rare_words_are_predicted_from_both_sides(spark):
    # made-up words: 6,000 pairs, each found three times, so that no pair is among the most frequent
    texts = [f"left{i} right{i}" for i in range(6000)] * 3 + [f"left{i} right{i + 1}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["per_word"] for r in rows(lm_scoring.pseudo_likelihood(docs))}
    assert min(found[i] for i in range(200, 6000)) > max(found[i] for i in range(18000, 18100)) + 1


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, root, documents):
    known = {t: simhash(t) for t in {d[1] for d in documents}}
    fps = sorted({*known.values()})
    parent = {f: f for f in fps}

    def top(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for i, a in enumerate(fps):
        for b in fps[:i]:
            if (a ^ b).bit_count() <= 2:
                parent[top(a)] = top(b)
    least = defaultdict(list)
    for doc, text, _ in documents:
        if doc is not None:
            least[top(known[text])].append(doc)
    want = Counter((d, f"{known[t]:016x}", min(least[top(known[t])])) for d, t, _ in documents)
    assert Counter(map(tuple, queries.simhash_groups_job(spark, root).collect())) == want
