"""Documents scored by masked pseudo-likelihood.

A document's score is the sum of the log-probabilities of all its words, each
with the word itself masked and the ``REACH`` words on either side in view.

A window network predicts the masked word. Its experts are the words in view: each
knows from the whole corpus which words stand at that distance from it. The network
sees how often each of these neighbours occurs, and whether the text ends there, and
decides how far to trust each one, and how far the plain frequencies of words. It is
trained with numpy on every word position of the corpus, once: a network per block of
documents, all from the same start, and then their average.

There is no fixed vocabulary: what the experts know grows with the corpus. A word is
predicted by the counts without its own occurrence, so it never predicts itself. Words
found nowhere else are spelled by byte frequencies.

The counts are never in one place. Documents are packed into blocks, and each
block sends what it counted to the tasks that add up one range of hashed keys
each. The totals of just its own keys come back to the block. Keys have bits enough
for a thousand times as many as the corpus can have. Rows sent never outnumber the keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep, new_folder

REACH = 2
#: Factors that tell the first of two words from the second, by their distance.
APART = (0x9E3779B97F4A7C17, 0xC2B2AE3D27D4EB4F)
EDGE = 0  # stands beyond a text's ends; no word is empty, so it has the empty word's hash
BLOCK_WORDS = 1 << 19
RANGE_KEYS = 1 << 21
#: The network's inputs (two for each neighbour, and 1), hidden units, and experts (the neighbours, and frequency).
INPUTS, HIDDEN, EXPERTS = 4 * REACH + 1, 16, 2 * REACH + 1
#: Words that a training step looks at.
STEP_WORDS = 2048


def pack(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: small numbers compress well."""
    return zstandard.compress(numbers.view("u1").reshape(len(numbers), numbers.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(size, -1).T).reshape(-1).view(kind)


def pack_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Blocks of whole documents: their ids and word counts, the distinct words,
    the texts as positions in these with edges around each text, and byte counts."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, sizes, texts, held = [], [], [], 0
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        edges = np.full(REACH, EDGE, "<u4")

        def packed():
            words = list(known)
            sequence = np.concatenate([edges, *texts])
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            times = np.repeat(np.bincount(sequence, minlength=len(words)), lengths)
            letters = np.bincount(np.frombuffer(b"".join(words), "u1"), times, 256).astype("i8")
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(b" ".join(words), 1)], pa.binary()), pa.array([pack(sequence)], pa.binary()), pa.array([letters], pa.list_(pa.int64()))],
                ["block", "ids", "sizes", "words", "sequence", "letters"])

        known[b""]
        for b in batches:
            for i, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = (text or b"").lower().split()
                ids.append(i)
                sizes.append(len(words))
                texts += [np.fromiter(map(known.__getitem__, words), "<u4", len(words)), edges]
                held += len(words) + REACH
                if held >= BLOCK_WORDS:
                    yield packed()
                    block, ids, sizes, texts, held = block + 1, [], [], [], 0
                    known.clear()
                    known[b""]
        if ids:
            yield packed()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(make, "block long, ids array<long>, sizes array<long>, words binary, sequence binary, letters array<long>")


def key_bits(n_words: int) -> int:
    return max(40, 10 + ((1 + REACH) * n_words).bit_length())


def block_keys(words: bytes, sequence: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The key of the word at each place of ``sequence``, then for each distance the key
    of the pair that starts there. Each of these kinds has larger keys than the one before."""
    from xxhash import xxh64_digest

    h = np.frombuffer(b"".join(map(xxh64_digest, words.split(b" "))), ">u8").astype("<u8")[sequence]
    short = np.uint64(64 - bits)
    yield h >> short
    for d, factor in enumerate(APART, 1):
        yield ((h[:-d] * np.uint64(factor) + h[d:]) >> short) + np.uint64(d << bits)


def firsts(ordered: np.ndarray) -> np.ndarray:
    """Whether each of the sorted keys differs from the one before."""
    return np.concatenate([[True], ordered[1:] != ordered[:-1]])


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows in a row whose first column is equal."""
    held: list[dict] = []
    for b in batches:
        name = b.schema.names[0]
        for i in range(b.num_rows):
            row = {n: c[i].as_py() for n, c in zip(b.schema.names, b.columns)}
            if held and held[0][name] != row[name]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def order_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The places of the keys, which have so many bits, in their order."""
    places = len(keys).bit_length()
    if bits + places > 64:
        return np.argsort(keys)
    # sorting numbers is several times faster than sorting their places
    both = np.sort(keys << np.uint64(places) | np.arange(len(keys), dtype="<u8"))
    return (both & np.uint64((1 << places) - 1)).astype("i8")


def count_keys(blocks: DataFrame, ranges: int, bits: int) -> DataFrame:
    """``block``, ``part``, ``totals``: how often the corpus has each of a block's
    keys in one range, in their order; ``single``: words found once, told once per range."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                for found in block_keys(zstandard.decompress(b.column(1)[i].as_py()), unpack(b.column(2)[i].as_py(), "<u4"), bits):
                    found.sort()
                    at = np.flatnonzero(firsts(found))
                    keys, times = found[at], np.diff(at, append=len(found)).astype("<u4")
                    part = (keys / ((1 + REACH) << bits) * ranges).astype("i8")
                    starts = np.flatnonzero(firsts(part))
                    steps = np.diff(keys, prepend=np.uint64(0))
                    steps[starts] = keys[starts]
                    ends = [*starts[1:].tolist(), len(keys)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[starts]), pa.array([b.column(0)[i].as_py()] * len(starts), pa.int64()), pa.array(keys[starts].astype("i8")),
                         pa.array([pack(steps[a:z]) for a, z in zip(starts.tolist(), ends)], pa.binary()),
                         pa.array([pack(times[a:z]) for a, z in zip(starts.tolist(), ends)], pa.binary())], ["part", "block", "first", "steps", "times"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            keys = [np.cumsum(unpack(r["steps"], "<u8"), dtype="<u8") for r in rows]
            found, where = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(where, np.concatenate([unpack(r["times"], "<u4") for r in rows])).astype("<i8")
            single = int(((totals == 1) & (found < 1 << bits)).sum())
            cuts = np.cumsum([0, *map(len, keys)]).tolist()
            for k, (r, a, z) in enumerate(zip(rows, cuts, cuts[1:])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["block"]], pa.int64()), pa.array([r["first"]], pa.int64()), pa.array([pack(totals[where[a:z]])], pa.binary()),
                     pa.array([0 if k else single], pa.int64())], ["block", "first", "totals", "single"])

    sent = blocks.select("block", "words", "sequence").mapInArrow(send, "part long, block long, first long, steps binary, times binary")
    return sent.repartition(ranges, "part").sortWithinPartitions("part").mapInArrow(add, "block long, first long, totals binary, single long")


def start_network() -> np.ndarray:
    """All weights in a row: hidden units of small random weights, and experts that
    get fixed shares until training makes the hidden units count."""
    hidden = np.random.default_rng(7).normal(0, 0.5, (INPUTS, HIDDEN))
    experts = np.zeros((HIDDEN + 1, EXPERTS))
    experts[-1] = np.log([0.3, 0.3, 0.15, 0.15, 0.1])
    return np.concatenate([hidden.ravel(), experts.ravel()])


def layers(network: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return network[:INPUTS * HIDDEN].reshape(INPUTS, HIDDEN), network[INPUTS * HIDDEN:].reshape(HIDDEN + 1, EXPERTS)


def shares(network: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden units for each column of ``inputs``, and how far each expert is trusted; a column's shares make 1."""
    first, second = layers(network)
    hidden = np.tanh(first.T @ inputs)
    out = np.exp(second[:-1].T @ hidden + second[-1][:, None])
    return hidden, out / out.sum(0)


class Block:
    """What the corpus knows about each word position of one block."""

    def __init__(self, words: bytes, sequence: np.ndarray, totals: np.ndarray, facts: dict, prior: float):
        """``totals`` are those of the block's keys, in order."""
        self.sequence, self.prior = sequence, prior
        self.at = np.flatnonzero(sequence != EDGE)
        found, used = [], 0
        for keys in block_keys(words, sequence, facts["bits"]):
            order = order_of(keys, facts["bits"] + REACH)
            nth = np.cumsum(firsts(keys[order])) - 1
            n = np.empty(len(keys))
            n[order] = totals[used:][nth]
            used += nth[-1] + 1
            found.append(n)
        times, *self.pairs = found
        letters = np.frombuffer(words + b" ", "u1")
        ends = np.flatnonzero(letters == ord(" "))
        self.alone = np.empty(len(ends))  # of each distinct word: the logarithm of its frequency
        self.alone[sequence] = times
        self.near = []  # of the word at each place, as a neighbour: the network's two inputs, and one occurrence's weight
        for edge in facts["edges"]:
            others = self.alone - 1
            others[EDGE] = edge - 1
            self.near.append([(np.log1p(others) / 10)[sequence], (sequence == EDGE).astype(float), (1 / (others + prior))[sequence]])
        spelled = np.add.reduceat(np.where(letters == ord(" "), facts["spelling"][256], facts["spelling"][letters]), np.append(0, ends[:-1] + 1))
        new = (facts["single"] + 1) / (facts["n_words"] + 1)  # the chance of a word found nowhere else
        with np.errstate(divide="ignore"):
            known = np.log(np.maximum(0, (1 - new) * (self.alone - 1) / max(1, facts["n_words"] - 1)))
        self.alone = np.logaddexp(known, np.log(new) + spelled)  # a long word's spelling can be too rare for a float

    def look(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The network's inputs for the words at these places, and what each expert says:
        the chance of the word is the first array plus the second times the word's frequency."""
        inputs, seen, none = np.ones((INPUTS, len(at))), np.zeros((EXPERTS, len(at))), np.ones((EXPERTS, len(at)))
        expert = 0
        for d, ((times, edge, weight), pairs) in enumerate(zip(self.near, self.pairs), 1):
            for near, pair in ((at - d, at - d), (at + d, at)):
                inputs[2 * expert], inputs[2 * expert + 1] = times[near], edge[near]
                weights = weight[near]
                seen[expert], none[expert] = (pairs[pair] - 1) * weights, self.prior * weights
                expert += 1
        return inputs, seen, none

    def train(self, rate: float = 0.01) -> np.ndarray:
        """A network that saw each word once, by Adam's rule."""
        network = start_network()
        mean, square = np.zeros_like(network), np.zeros_like(network)
        for step, i in enumerate(range(0, len(self.at), STEP_WORDS), 1):
            at = self.at[i:i + STEP_WORDS]
            inputs, seen, none = self.look(at)
            hidden, trust = shares(network, inputs)
            chance = trust * (seen + none * np.exp(np.maximum(self.alone[self.sequence[at]], -400)))
            wrong = (trust - chance / chance.sum(0)) / len(at)
            back = layers(network)[1][:-1] @ wrong * (1 - hidden ** 2)
            slope = np.concatenate([(inputs @ back.T).ravel(), (hidden @ wrong.T).ravel(), wrong.sum(1)])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            network -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return network

    def log_probabilities(self, network: np.ndarray) -> np.ndarray:
        """Of the word at each place; 0 at the edges."""
        out = np.zeros(len(self.sequence))
        for i in range(0, len(self.at), STEP_WORDS):
            at = self.at[i:i + STEP_WORDS]
            inputs, seen, none = self.look(at)
            _, trust = shares(network, inputs)
            with np.errstate(divide="ignore"):
                out[at] = np.logaddexp(np.log((trust * seen).sum(0)), np.log((trust * none).sum(0)) + self.alone[self.sequence[at]])
        return out


def read_block(rows: list[dict], facts: dict, prior: float) -> Block:
    """From the row of the block itself and those of its totals."""
    return Block(zstandard.decompress(rows[0]["words"]), unpack(rows[0]["sequence"], "<u4"), np.concatenate([unpack(r["totals"], "<i8") for r in rows[1:]]), facts, prior)


def train_network(counted: DataFrame, facts: dict, prior: float) -> DataFrame:
    """One row, ``network``: the mean of the blocks' networks, weighed by their words."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            block = read_block(rows, facts, prior)
            yield pa.RecordBatch.from_arrays([pa.array([len(block.at)], pa.int64()), pa.array([block.train()], pa.list_(pa.float64()))], ["n", "network"])

    trained = counted.mapInArrow(train, "n long, network array<double>").select("n", F.posexplode("network"))
    # rounded, as the order of rows changes the last digits of a sum; blocks without words weigh a little, in case all are
    mean = F.round(F.sum(F.col("col") * (F.col("n") + 1e-6)) / F.sum(F.col("n") + 1e-6), 6)
    return trained.groupBy("pos").agg(mean.alias("weight")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "weight"))), lambda w: w["weight"]).alias("network"))


def score(counted: DataFrame, facts: dict, prior: float) -> DataFrame:
    """``id``, ``n_words`` and ``sum``, the log-probability, per document; ``counted`` has the ``network`` in each row."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            found = read_block(rows, facts, prior).log_probabilities(np.array(rows[0]["network"]))
            sizes = np.array(rows[0]["sizes"])
            starts = np.cumsum([REACH, *(sizes[:-1] + REACH)])
            sums = np.add.reduceat(found, starts)  # an empty text starts at an edge
            yield pa.RecordBatch.from_arrays([pa.array(rows[0]["ids"], pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums)], ["id", "n_words", "sum"])

    return counted.mapInArrow(rate, "id long, n_words long, sum double")


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prior: float = 10.0,
                      network: np.ndarray | None = None) -> DataFrame:
    """One row per document: its id, ``n_words``, ``log_probability`` (the sum over
    all words) and ``per_word``, their mean, null for a text without words.

    To each neighbour, the words' frequencies count as much as ``prior`` occurrences.
    A ``network`` that is given is used as it is, without training.
    Null and empty texts have no words and score 0.
    """
    folder = new_folder(docs.sparkSession, "lm")
    blocks = keep(pack_blocks(docs, id_col, text_col), folder, "blocks")
    # all words, then those with an edge one place away on one side, two places away, and so on
    reached = [F.expr(f"sum(aggregate(sizes, 0L, (a, n) -> a + {n}))") for n in ("n", *(f"least(n, {d}L)" for d in range(1, REACH + 1)))]
    n_blocks, n_words, *edges = blocks.agg(F.count(F.lit(1)), *reached).first()
    letters = np.ones(257)
    for byte, n in blocks.select(F.posexplode("letters")).groupBy("pos").agg(F.sum("col")).collect():  # 256 at most
        letters[byte] += n
    letters[256] += n_words or 0  # a word's end
    bits = key_bits(n_words or 0)
    totals = keep(count_keys(blocks, 1 + (1 + REACH) * (n_words or 0) // RANGE_KEYS, bits), folder, "totals")
    facts = {"bits": bits, "n_words": n_words or 0, "edges": edges, "spelling": np.log(letters / letters.sum()),
             "single": totals.agg(F.sum("single")).first()[0] or 0}
    packed = blocks.select("block", F.lit(-1).cast("long").alias("first"), "ids", "sizes", "words", "sequence")
    # training and scoring read the same shuffle
    counted = (packed.unionByName(totals.select("block", "first", "totals"), allowMissingColumns=True)
               .repartition(max(1, n_blocks), "block").sortWithinPartitions("block", "first"))
    weights = train_network(counted, facts, prior).scalar() if network is None else F.array(*map(F.lit, network.tolist()))
    return score(counted.withColumn("network", weights), facts, prior).select(
        F.col("id").alias(id_col), "n_words", F.col("sum").alias("log_probability"),
        F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("per_word"))
