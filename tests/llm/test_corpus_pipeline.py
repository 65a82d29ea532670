"""Stages of the corpus pipeline, also on tables that lack ids or labels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sellerlens.llm import bpe


@pytest.mark.parametrize("labels", [[], [(1, None), (3, None)]])
def test_all_documents_stay_without_labels(spark, odd_docs, odd_rows, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, odd_docs, str(tmp_path))
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(odd_rows)


def test_only_texts_with_a_benchmark_item_go(spark, tmp_path):
    item = "which of these seven rivers crosses the old border twice before it reaches the sea"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, "clean"), (None, None), (5, "also clean"), (6, "clean")]
    docs = spark.createDataFrame([*clean, (None, f"copy: {item}"), (5, item)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)


def test_near_duplicates_with_maps_and_repeated_rows(spark, scratch):
    text = "one two three four five six seven"
    rows = [(1, text, {"a": 1}), (2, text, {"a": 1}), (3, "something else entirely stands here today", {"b": 2}), (3, "something else entirely stands here today", {"b": 2})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tags map<string,int>")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch).collect()
    assert sorted((row.doc_id, tuple(row.tags)) for row in kept) == [(1, ("a",)), (3, ("b",))]


def test_shorter_texts_have_their_new_length(spark, odd_docs, odd_rows, scratch):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("long"))
    shorter = corpus_pipeline.drop_repeated_lines(spark, docs, scratch)
    assert shorter.schema.simpleString() == docs.schema.simpleString()
    rows = shorter.collect()
    assert len(rows) == len(odd_rows)
    assert all(row.n_chars == (None if row.text is None else len(row.text)) for row in rows)
    assert sum(row.n_chars or 0 for row in rows) < sum(len(text or "") for _, text in odd_rows)


def test_every_stage_takes_effect_in_a_whole_run(spark, tmp_path):
    """Made-up documents: a near copy, a pasted passage and a benchmark item among clean texts."""

    def own(n):
        return " ".join(f"word{n}x{i}" for i in range(60))

    passage = "\n".join(f"line {i} of a notice that many documents carry at their end" for i in range(6))
    item = "which of these seven rivers crosses the old border twice before it reaches the sea"
    texts = {1: own(1), 2: own(2) + "\n" + passage, 3: own(3) + "\n" + passage, 4: own(1), 5: f"{own(5)} {item}", 6: ""}
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in texts.items()], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {row.doc_id: (row.ids, row.n_tokens, row.decoded_sha256) for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    tokenizer = Tokenizer.from_str(bpe.word_tokenizer())
    expected = {}
    for doc_id, text in {1: texts[1], 2: texts[2], 3: own(3), 6: ""}.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (ids, len(ids), hashlib.sha256(decoded.encode()).hexdigest())
    assert found == expected
