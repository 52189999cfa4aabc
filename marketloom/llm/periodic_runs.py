"""Periodic runs of words by internal pattern matching.

A run is a stretch of words that repeats itself with some period and that no
neighbouring word extends. Inside every long enough run lies a block whose
length is a power of two, at a multiple of that length, that occurs again one
period later. So each such block is looked up in the windows after it:

* prefix doubling sorts the suffixes of the text. It also numbers all blocks of
  1, 2, 4, ... words, so that equal blocks have equal numbers and lie side by
  side in the suffix array;
* a wavelet tree over the suffix array finds the first occurrence of a block
  from a given place on;
* the occurrences in a window as long as the block form an arithmetic
  progression. One or two of them are candidate periods themselves. More mean
  that the block is periodic, and then the period can only be the first, or the
  distance between the ends, or the starts, of the periodic stretches around
  the block and around its occurrences.

Candidates are extended to both sides by comparing block numbers. Texts are
searched many at a time, with a word of its own between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import append_column, free_name

#: Words that are searched at a time; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 18
#: A run has at least so many words, and repeats its period so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Log2 of the shortest blocks: in a run of 24 words, 8 at a multiple of 8 occur again within the run for any period up to 8.
SHORTEST = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def starts_of(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted ``keys`` where the stretch of its equals begins."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))


def block_numbers(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ... how many suffixes begin with less than the 2^k words at
    each place. The last numbers are all different: the places of the suffixes
    in the suffix array."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    number = np.empty(n, np.int32)
    number[order] = starts_of(words[order])
    levels, size, again = [number], 1, order
    while True:
        held = number[again]
        same = np.zeros(len(again) + 1, bool)
        same[1:-1] = held[1:] == held[:-1]
        again = again[same[1:] | same[:-1]]  # what is unique already stays where it is
        if not len(again):
            return levels
        ahead = again + size
        key = number[again].astype(np.int64) * (n + 1) + np.where(ahead < n, number[np.minimum(ahead, n - 1)] + 1, 0)
        within = np.argsort(key)
        again, key = again[within], key[within]
        held, number = number[again], number.copy()
        number[again] = held + starts_of(key) - starts_of(held)
        levels.append(number)
        size *= 2


class WaveletTree:
    """Counts and ranks of the values in any stretch of an array, for many queries at a time."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []  # per bit from the highest: zeros before each place
        for bit in range(self.bits - 1, -1, -1):
            one = values >> bit & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values from ``left`` to ``right`` are less than ``limit``."""
        count = np.where(limit >= 1 << self.bits, right - left, 0)
        left, right = left.copy(), np.where(limit >= 1 << self.bits, left, right)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            l0, r0 = zeros[left], zeros[right]
            one = limit >> bit & 1 == 1
            count += np.where(one, r0 - l0, 0)
            left, right = np.where(one, zeros[-1] + left - l0, l0), np.where(one, zeros[-1] + right - r0, r0)
        return count

    def nth(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of the given rank, from 0, among those from ``left`` to ``right``."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            l0, r0 = zeros[left], zeros[right]
            one = rank >= r0 - l0
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - r0 + l0, rank)
            left, right = np.where(one, zeros[-1] + left - l0, l0), np.where(one, zeros[-1] + right - r0, r0)
        return value


def equal_after(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from ``i`` on equal those from ``j`` on."""
    same = np.zeros(len(i), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same += np.where(levels[k][i + same] == levels[k][j + same], 1 << k, 0)
    return same


def equal_before(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words before ``i`` equal those before ``j``, which comes later."""
    same = np.zeros(len(i), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        at = i - same - (1 << k)
        same += np.where((at >= 0) & (levels[k][np.maximum(at, 0)] == levels[k][np.where(at >= 0, j - same - (1 << k), 0) ]), 1 << k, 0)
    return same


def candidate_periods(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and the periods that a run around each may have."""
    n = len(levels[0])
    again = np.bincount(levels[SHORTEST], minlength=n)[levels[SHORTEST]] > 1
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    listed = again[suffixes]  # suffixes whose first words occur nowhere else cannot answer a query
    tree, before = WaveletTree(suffixes[listed]), np.concatenate([[0], np.cumsum(listed)])
    places, periods = [], []
    for k in range(SHORTEST, len(levels)):
        size, number = 1 << k, levels[k]
        times = np.bincount(number, minlength=n)
        block = np.arange(0, n, size)
        block = block[times[number[block]] > 1]
        left, right = before[number[block]], before[number[block] + times[number[block]]]
        for least in (1, size) if k == SHORTEST else (size,):
            first = tree.below(left, right, block + least)
            count = tree.below(left, right, block + least + size) - first
            found = count > 0
            at, l, r, first, count = block[found], left[found], right[found], first[found], count[found]
            near, far = tree.nth(l, r, first), tree.nth(l, r, first + count - 1)
            places += [at, at]
            periods += [near - at, far - at]
            many = count > 2
            at, far, step = at[many], far[many], (far[many] - near[many]) // (count[many] - 1)
            places += [at, at]
            periods += [far + equal_after(levels, far, far + step) - at - equal_after(levels, at, at + step),
                        far - equal_before(levels, far, far + step) - at + equal_before(levels, at, at + step)]
    at, period = np.concatenate(places), np.concatenate(periods)
    likely = (period > 0) & (at + period < n)
    return at[likely], period[likely]


def runs_of(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run of ``words`` (numbers that are equal
    for equal words, the last one unlike all others), by start, then period."""
    levels = block_numbers(words)
    if len(levels) <= SHORTEST:
        return np.empty((0, 3), np.int64)
    at, period = candidate_periods(levels)
    start = at - equal_before(levels, at, at + period)
    length = at + period + equal_after(levels, at, at + period) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort([period, length, start])  # a stretch also repeats with multiples of its smallest period
    found = np.stack([start, length, period], axis=1)[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def search(texts: list[list[bytes]]) -> list[tuple[np.ndarray, bytes]]:
    """For the words of each text its runs, and the text without their repeats."""
    known: dict[bytes, int] = {}
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    words = np.empty(ends[-1], np.int64)
    for text, end, size in zip(texts, ends.tolist(), sizes.tolist()):
        words[end - size:end - 1] = np.fromiter(map(known.setdefault, text, range(end - size, end)), np.int64, size - 1)
        words[end - 1] = end - 1  # a word of its own
    found = runs_of(words)
    which = np.searchsorted(ends, found[:, 0], side="right")
    found[:, 0] -= (ends - sizes)[which]
    bounds = np.searchsorted(which, np.arange(len(texts) + 1)).tolist()
    out = []
    for text, a, z in zip(texts, bounds, bounds[1:]):
        runs = found[a:z]
        if len(runs):
            repeats = np.zeros(len(text) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.subtract.at(repeats, runs[:, 0] + runs[:, 1], 1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
        out.append((runs, b" ".join(text)))
    return out


def find_periodic_runs(df: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """``df`` with the runs of each text, as a list of ``start`` (word number from
    0), ``length`` and ``period`` (in words), and the text without what repeats.

    Words are separated by ASCII white space. A run has 24 words and three
    periods at least. In the collapsed text each run keeps its first period, and
    words are joined by single spaces. A null or empty text has no runs and
    collapses to an empty one; columns that bear the new names are replaced."""

    def make(texts: pa.Array) -> pa.Array:
        found, waiting, held = [], [], 0
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()
            if waiting and held + len(words) > WORDS_AT_ONCE:
                found += search(waiting)
                waiting, held = [], 0
            waiting.append(words)
            held += len(words)
        found += search(waiting) if waiting else []
        rows = np.concatenate([r for r, _ in found]) if found else np.empty((0, 3), np.int64)
        ends = np.cumsum([0, *(len(r) for r, _ in found)]).astype("i4")
        runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(RUN)))
        return pa.StructArray.from_arrays([runs, pa.array([t for _, t in found], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    both = free_name(df.columns, "found")
    searched = append_column(df, text_col, both, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>", make, at_once=1000)
    return searched.withColumns({runs_col: searched[both]["runs"], collapsed_col: searched[both]["collapsed"]}).drop(both)


def strongest_run(runs: str) -> Column:
    """The run with the most periods; of equals the first, then the one with the shortest period. Null without runs."""

    def order(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(more != less, F.when(more > less, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.signum(a["period"] - b["period"]).cast("int")))

    return F.get(F.array_sort(runs, order), F.lit(0))
