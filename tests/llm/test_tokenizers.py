"""Both encoders against the tokenizers library on generated texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import bpe
from marketloom.llm.bpe import BpeTokenizer, OffsetTable
from marketloom.llm.library_encoder import LibraryEncoder

from .conftest import ODD_TEXTS

# characters that Unicode has assigned: libraries differ on what the others are, but for whole planes of them
PARTS = st.sampled_from([" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "'s", "'", "don't", "the", "The", "er", "ing", "x" * 150, "é", "é", "ß", "Σ", "ΑΣ", "漢字",
                         "12", "½", "…", "--", "😀", "<|endoftext|>", "<|start", "​", "\x00", "\U000323b0", "\U0003d000"])
TEXTS = st.lists(PARTS | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=6), max_size=12).map("".join)


@pytest.mark.parametrize("name, make", [("byte_bpe_50k.json", LibraryEncoder), ("byte_bpe_50k.json", BpeTokenizer), ("word_bpe_49k.json", BpeTokenizer)])
def test_same_ids_and_text(tokenizer, name, make):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own, table = tokenizer(name), make(path), OffsetTable(path)

    def same(text):
        ids = library.encode(text, add_special_tokens=False).ids
        found = np.frombuffer(own.encode(text), "<u4")
        assert found.tolist() == ids
        if make is BpeTokenizer:
            assert table.decode(found.astype("i4")).decode() == library.decode(ids, skip_special_tokens=False)

    for text in ODD_TEXTS:
        same(text or "")
    settings(max_examples=400, deadline=None)(given(TEXTS)(same))()


def test_forgetting_changes_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    own, library = BpeTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), tokenizer("word_bpe_49k.json")
    text = " ".join(f"word{i % 5}, unlikely{i}" for i in range(500))
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(len(own.memory), len(own.memory.older), len(own.known)) <= 3


def test_new_chunks_go_to_the_library_together(tokenizer):
    own, library = LibraryEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), tokenizer("byte_bpe_50k.json")
    calls, batch = [], own.tokenizer.encode_batch_fast

    class Counted:
        encode = own.tokenizer.encode

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return batch(texts, **options)

    own.tokenizer = Counted()
    for text in (" ".join(f"word{i % 50},\nit's{i % 7}" for i in range(500)), "one  two", "one word1,\nit's1 two "):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert calls == [1]
