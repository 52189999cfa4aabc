"""BPE encoding by backtracking, and decoding through an offset table.

``BacktrackingBpe`` finds the tokens that merging would give without merging.
An Aho-Corasick automaton lists every vocabulary entry in a piece. From the
left, the longest entry is taken that may follow the one before; when none
may, the last one is given up for a shorter one. Whether two tokens may stand
side by side is looked up in a table of pairs: they may, unless some merge
would have joined material across their border before both were complete.
Positions that led nowhere are marked, so the work is linear in the piece.

Texts are cut at white space first, and each worker remembers the tokens of
the chunks it has met lately, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import append_column

#: Chunks whose tokens a worker remembers, and pairs of tokens, twice at most; a third as many pieces of other chunks.
REMEMBERED = 150_000
END = "\0"  # stands for the end-of-word mark inside the automaton
#: Separators that Python's str.split() takes for white space and Unicode's White_Space does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
#: Code points that have no characters yet, or only since lately, so that libraries differ on whether they are letters.
UNASSIGNED = re.compile("[\U000323b0-\U000dffff]")


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Remembered(dict):
    """Values by key, made when first asked for. When there are ``most``, they
    become the older half, from which those that are asked for again return."""

    def __init__(self, make: Callable, most: int):
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if len(key) >= 100:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class BacktrackingBpe:
    """Tokens of one pre-split piece, exactly as replaying the merges gives them."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        import ahocorasick

        self.suffix = suffix
        plain = (lambda t: t[:-len(suffix)] + END if t.endswith(suffix) else t) if suffix else (lambda t: t)
        pairs = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in reversed(pairs)}
        self.fits: dict[int, bool] = {}  # by both tokens in one number
        entries: dict[str, tuple[int, int]] = {}
        for token, i in vocab.items():
            word = plain(token)
            if i in self.parts:
                left, right = self.parts[i]
                if not self._border(left, right, self.rank[left, right]):
                    continue  # merging never arrives at this entry
            elif len(word) != 1 + word.endswith(END):
                continue
            entries[word] = (i, len(word))
        #: For each token the longest entry that is a proper prefix of it.
        self.shorter = {i: next((entries[word[:k]] for k in range(n - 1, 0, -1) if word[:k] in entries), None)
                        for word, (i, n) in entries.items()}
        self.automaton = ahocorasick.Automaton()
        for word, entry in entries.items():
            self.automaton.add_word(word, entry)
        self.automaton.make_automaton()

    def _spine(self, token: int, side: int, until: int) -> list[tuple[int, int]]:
        """What touches the border on one side, each with the rank that consumes it."""
        spine = [(token, until)]
        while token in self.parts:
            pair = self.parts[token]
            token = pair[side]
            spine.append((token, self.rank[pair]))
        return spine

    def _border(self, a: int, b: int, until: int) -> bool:
        """Whether no merge crosses the border of ``a`` and ``b`` before rank ``until``."""
        right = self._spine(b, 0, until)
        for x, gone_x in self._spine(a, 1, until):
            for y, gone_y in right:
                r = self.rank.get((x, y))
                # of merges of one rank the leftmost comes first: x's own is left of the border, y's right of it
                if r is not None and r < until and r < gone_x and r <= gone_y:
                    return False
        return True

    def _may_follow(self, a: int, b: int) -> bool:
        if len(self.fits) > 2 * REMEMBERED:
            self.fits.clear()
        known = self.fits[a << 32 | b] = self._border(a, b, len(self.rank) + 1)
        return known

    def encode(self, piece: str) -> list[int]:
        """Token ids of ``piece``, given in the vocabulary's letters. Letters that
        the vocabulary lacks must not occur."""
        word = piece + END if self.suffix else piece
        n = len(word)
        longest = [None] * n
        for end, entry in self.automaton.iter(word):
            longest[end - entry[1] + 1] = entry  # later ends are longer
        out, pos, last, fits = [], 0, -1, self.fits
        entry, dead = longest[0], set()
        while True:
            while entry:
                token, size = entry[0], entry[1]
                if pos + size not in dead:
                    known = True if last < 0 else fits.get(last << 32 | token)
                    if self._may_follow(last, token) if known is None else known:
                        break
                entry = self.shorter[token]
            if entry:
                out.append(entry)
                pos, last = pos + size, token
                if pos == n:
                    return [e[0] for e in out]
                entry = longest[pos]
            elif out:
                dead.add(pos)
                given_up = out.pop()
                pos, last = pos - given_up[1], out[-1][0] if out else -1
                entry = self.shorter[given_up[0]]
            else:
                raise ValueError(f"no tokens of the vocabulary make up {piece[:50]!r}")


class BpeTokenizer:
    """A tokenizer file's BPE model with its normalisation and splitting.

    Reads files of the ``tokenizers`` library whose splitting is byte-level,
    either with the library's own pattern (``ByteLevel`` alone) or lower-cased
    words cut by a ``Split`` pattern that drops white space.
    """

    BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]
        self.bpe = BacktrackingBpe(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.words = split["type"] == "Sequence"
        if self.words:
            pattern = next(p for p in split["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
            kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
            if kinds != ["NFC", "Replace", "Lowercase"]:
                raise ValueError(f"this normalisation is not known: {kinds}")
        elif split["type"] == "ByteLevel" and split.get("use_regex", True) and spec["normalizer"] is None:
            pattern = self.BYTE_LEVEL
        else:
            raise ValueError(f"this splitting is not known: {split}")
        self.pattern = regex.compile(pattern, regex.V0)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = added
        # the library looks for added tokens in the raw text, before anything else
        self.special = re.compile("|".join(f"({re.escape(t)})" for t in sorted(added, key=len, reverse=True))) if added else None
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.memory = Remembered(self._chunk, REMEMBERED)
        self.known = Remembered(self._piece, REMEMBERED // 3)

    def _pieces(self, chunk: str) -> list[str]:
        if chunk.isascii() or not UNASSIGNED.search(chunk):
            return self.pattern.findall(chunk)
        return [chunk[slice(*m.span())] for m in self.pattern.finditer(UNASSIGNED.sub("\ue000", chunk))]

    def _chunk(self, chunk: str) -> bytes:
        pieces = self._pieces(chunk)
        return self._piece(chunk) if pieces == [chunk] else b"".join(map(self.known.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(self.letters)
        return array("i", self.bpe.encode(letters)).tobytes()

    def _remember(self, chunks: list[str]) -> bytes:
        return b"".join(map(self.memory.__getitem__, chunks))

    def _plain(self, text: str) -> bytes:
        if not self.words:
            # a single space before a visible character always opens a piece
            cut = re.split(r" (?=\S)", text) if not NOT_SPACE.search(text) else [text]
            return self._remember(cut[:1] + [" " + c for c in cut[1:]]) if text else b""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # letter by letter: no final form
        text = text.lower()
        if NOT_SPACE.search(text):
            return self._chunk(text)
        return self._remember(text.split())

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        out, at = [], 0
        for m in self.special.finditer(text):
            out += [self._plain(text[at:m.start()]), np.array([self.added[m[0]]], "<i4").tobytes()]
            at = m.end()
        return b"".join(out) + self._plain(text[at:])


class OffsetTable:
    """Decodes ids by where each one's string starts in all strings of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.words = spec["pre_tokenizer"]["type"] == "Sequence"
        strings = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.blob = np.frombuffer(b"".join(s + b" " for s in strings), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])
        self.bytes = {c: b for b, c in enumerate(byte_letters())}

    def token_strings(self, ids: np.ndarray) -> bytes:
        """The vocabulary's strings of ``ids``, each followed by a space."""
        start = self.offsets[ids]
        size = self.offsets[ids + 1] - start
        ends = np.cumsum(size)
        if not len(ids):
            return b""
        return self.blob[np.repeat(start - ends + size, size) + np.arange(ends[-1])].tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 of the text of ``ids``: for byte-level files the bytes that the
        letters stand for; for word files, which have no decoder, the token
        strings joined by spaces."""
        strings = self.token_strings(ids)[:-1]
        if self.words or not strings:
            return strings
        return bytes(self.bytes[c] for c in strings.decode() if c != " ").decode(errors="replace").encode()


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> BpeTokenizer:
    """One tokenizer for each file and worker process."""
    return BpeTokenizer(path)


@lru_cache(maxsize=4)
def load_offsets(path: str) -> OffsetTable:
    """One offset table for each file and worker process."""
    return OffsetTable(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(df: DataFrame, path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each text, as the ``tokenizers`` library gives
    them without special tokens around the text. A null text counts as empty
    and has no ids; every other column passes through."""

    def make(texts: pa.Array) -> pa.Array:
        encode = load_tokenizer(path).encode
        found = [encode(t) if t else b"" for t in texts.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype("i4")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return append_column(df, text_col, ids_col, "array<int>", make)


def decode_ids(df: DataFrame, path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of each list of token ids. A null list counts as empty."""

    def make(lists: pa.Array) -> pa.Array:
        table = load_offsets(path)
        flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        out = [table.decode(flat[a:z]) for a, z in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return pa.array(out, pa.binary()).cast(pa.string())

    full = df.withColumn(ids_col, F.coalesce(ids_col, F.array().cast("array<int>")))
    return append_column(full, ids_col, text_col, "string", make)
