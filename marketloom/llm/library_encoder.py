"""Texts encoded with the ``tokenizers`` library, each distinct chunk once.

Byte-level splitting always starts a new piece at a single space before a
visible character, so a text's ids are those of its chunks in a row. A worker
hands the library only chunks that it has not met, all those of a text as one
string. Their ids are told apart by the tokens that begin with a space.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

from .bpe import NOT_SPACE

#: Chunks whose ids a worker remembers; it starts anew when they are reached.
REMEMBERED = 1_000_000


class LibraryEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"] or {}
        self.by_chunk = (spec["normalizer"] is None and spec["post_processor"] is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space"))
        added = [t["content"] for t in spec["added_tokens"]]
        self.by_chunk &= not any(" " in t for t in added)  # these can lie across chunks
        # a space before more white space opens no piece, and texts with added tokens are cut at those first
        self.whole = re.compile("|".join([r" (?=\s)", " $", NOT_SPACE.pattern, *map(re.escape, added)])).search
        self.memory: dict[str, bytes] = {}  # ids of a space and the chunk after it
        vocab = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocab.values(), default=0) + 1, "?")  # by id: does the token begin with a space?
        self.opens[[i for token, i in vocab.items() if token.startswith("\u0120")]] = True

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids_of_chunks(self, joined: str, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk with a space before it; ``joined`` is all of that in a row."""
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        starts = (4 * np.flatnonzero(self.opens[ids])).tolist()
        if len(starts) != len(chunks):  # the vocabulary lacks a space
            return [self._ids(" " + c) for c in chunks]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, without special tokens around the text."""
        first, *chunks = text.split(" ")
        if not self.by_chunk or self.whole(first):
            return self._ids(text)
        memory = self.memory
        if len(memory) > REMEMBERED:
            memory.clear()
        found = list(map(memory.get, chunks))
        if None in found:
            new = list({c for c, ids in zip(chunks, found) if ids is None})
            joined = " " + " ".join(new)
            if self.whole(joined):  # chunks in the memory have passed this before
                return self._ids(text)
            memory.update(zip(new, self._ids_of_chunks(joined, new)))
            found = list(map(memory.__getitem__, chunks))
            for c in new:
                if len(c) > 100:
                    del memory[c]
        return b"".join([self._ids(first), *found])


@lru_cache(maxsize=4)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder for each file and worker process."""
    return LibraryEncoder(path)
