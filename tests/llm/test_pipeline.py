"""The corpus pipeline over sample documents and odd rows, stage by stage."""

from collections import Counter

import corpus_pipeline
from marketloom.llm.storage import keep, new_folder


def test_each_stage_does_its_part(spark, root, tokenizer):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, folder, texts = docs.columns, new_folder(spark, "pipeline-test"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, root), folder, name.replace(" ", "-"))
        texts[name] = Counter(r[0] for r in docs.select("text").collect())
        assert name == "encoding" or docs.columns == columns
    assert all(len(t.split()) >= 50 for t in texts["quality rules"])
    assert texts["exact duplicates"] == Counter(set(texts["quality rules"]))
    assert texts["near duplicates"] <= texts["exact duplicates"]
    assert texts["near duplicates"].total() > 0.5 * texts["exact duplicates"].total()
    assert set(texts["source mix"]) <= set(texts["near duplicates"]) and max(texts["source mix"].values()) <= 2
    assert texts["encoding"] == texts["source mix"]
    encoder = tokenizer("word_bpe_49k.json")
    for text, ids, decoded in docs.select("text", "token_ids", "decoded").distinct().collect():
        assert ids == encoder.encode(text, add_special_tokens=False).ids
        assert decoded == encoder.decode(ids, skip_special_tokens=False)


def test_no_documents_give_no_rows(spark, empty_root):
    assert corpus_pipeline.run(spark, empty_root).count() == 0
