"""Tables for the corpus jobs: sample documents and made-up odd rows, or no rows at all."""

import os

import pytest

from ..conftest import data_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
PAGE = "page_id long, url string, html string"
#: Made-up texts: empty, blank, short, equal, nearly equal, very long, and with letters that are easy to get wrong.
LONG = " ".join(f"word{i % 997} stands{i % 13}" for i in range(60_000))
SAID = " ".join(f"the {w} house by the river was sold in {i}" for i, w in enumerate("red blue green white old new tall small".split()))
ODD_TEXTS = [None, None, "", "", "   \n\t ", "one", "one", "One", "two words", "three words here", SAID, SAID, SAID + " again", SAID.upper(),
             LONG, LONG + " end", "\x1c\x1d a\x1eb \x85 c\xa0d e​f", "Σίσυφος ΟΔΥΣΣΕΥΣ İstanbul ﬁn été ǅ", "<|endoftext|> and <|startoftext|>x <|endoftext|>",
             "😀 👩‍👩‍👧 ﻿ � \x00 nul", "a\r\nb\r\nb\r\n\r\nb", "it's we'll I'M they'D 1234567 ½ ٣٤ 漢字かな", "'''!!!???...   ,,, \n\n\n", "x" * 3000]


def write(spark, root, documents, pages, more=()):
    """Saves the tables with extra columns whose names operators might use themselves."""
    for name, table in (("documents", documents), ("pages", pages)):
        for column in more:
            table = table.selectExpr("*", f"'extra' as {column}")
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="session")
def root(spark, tmp_path_factory):
    known = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    pages = spark.read.parquet(data_dir("sf0.001") + "/pages.parquet")
    odd = [(1_000_000 + i, t, None if i % 3 else "en", None if i % 2 else "odd", None) for i, t in enumerate(ODD_TEXTS)]
    odd += [odd[9], odd[9], odd[4], (None, "one", None, None, 3), (None, None, None, None, None), (None, None, None, None, None)]
    odd_pages = [(1_000_000 + i, None if i % 2 else "http://a b/\n", t) for i, t in enumerate(ODD_TEXTS)]
    return write(spark, tmp_path_factory.mktemp("odd"), known.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(odd, DOCUMENT)),
                 pages.select("page_id", "url", "html").union(spark.createDataFrame(odd_pages, PAGE)),
                 ["id", "text_key", "size", "digest", "fp", "copies", "shard", "bucket_", "token_ids", "kept"])


@pytest.fixture(scope="session")
def empty_root(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"), spark.createDataFrame([], DOCUMENT), spark.createDataFrame([], PAGE))


@pytest.fixture(scope="session")
def documents(spark, root):
    """All documents as ``(doc_id, text, source)``."""
    return [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()]


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    def load(name):
        found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        found.no_truncation()
        found.no_padding()
        return found
    return load
