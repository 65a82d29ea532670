"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the stage
before it kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm import bpe, decontamination, line_dedup, quality, simhash
from sellerlens.llm.common import documents, stored

MIN_QUALITY = 0.7


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; all stay if there is no label to learn from."""
    model = quality.learn_from_corpus(spark, docs, data_dir)
    if not model.value.size:
        return docs
    return quality.with_quality(docs, model, "_quality").where(F.col("_quality") >= MIN_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop multi-line passages that an earlier document has too; a document stays even if its text is then empty."""
    # The documents' own column of this name must not give way to the number of removed chunks.
    aside = docs.withColumnRenamed("removed_chunks", "_own_removed_chunks")
    shorter = line_dedup.drop_repeated_chunks(aside).drop("removed_chunks")
    shorter = shorter.withColumnRenamed("_own_removed_chunks", "removed_chunks").select(*docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that are equal in all columns one stays. Rows without an id cannot be
    told apart by later joins and stay.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    dropped = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")).where("NOT stays")
    # Maps cannot be compared; their text can.
    maps = [field.name for field in docs.schema if "map<" in field.dataType.simpleString()]
    as_text = {f"_{name}_as_text": F.to_json(F.struct(name)) for name in maps}
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns, *(text.alias(name) for name, text in as_text.items()))
    return kept.dropDuplicates([name for name in kept.columns if name not in maps]).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose own text contains a benchmark item, whatever other documents have the same id or none."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    by_text = docs.select(F.sha2("text", 256).alias("doc_id"), "text")
    found = decontamination.find_copies(by_text, benchmark).select(F.col("doc_id").alias("_found_sha256")).distinct()
    return docs.join(found, F.sha2("text", 256) == F.col("_found_sha256"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token ids, their number, and a digest of the text that the ids decode to."""
    tokenizer = bpe.word_tokenizer()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage is written before the next one reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
