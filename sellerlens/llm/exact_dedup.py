"""Exact duplicates by full content, safe for texts that make up a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellerlens.llm.common import ascii_lower, documents, stored

# The groups of the documents' texts, in DuckDB SQL (texts without upper-case letters beyond A-Z).
EXACT_DUPLICATES_SQL = """
WITH folded AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS body FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY body)
"""


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Groups form in three steps, each of which compares whole
    texts: within a task (the map side of the first aggregation), within a salt,
    and over all salts. A text that fills a third of the corpus reaches a salt as
    one row per task, and the last step as one row per salt.

    Columns: doc_id, keep_id (the largest id of the group), group_size, kept,
    text_sha256. Null ids rank below all others; of rows that repeat both id and
    text, one is kept. Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("body")).withColumn(
        "digest", F.sha2("body", 256)
    )
    by_salt = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    by_text = by_salt.groupBy("digest", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    # One text per digest is what lets the documents find their group without their
    # texts. Two texts with one SHA-256 would end the job, never merge.
    groups = by_text.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.when(F.count("*") == 1, F.max("n")).otherwise(
            F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long")
        ).alias("group_size"),
    )
    # As a table of its own it lets Spark split the join where one text makes up much of the rows.
    groups = stored(groups, "groups")
    repeat = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("digest"))
    members = texts.select("doc_id", "digest").withColumn("repeat", repeat)
    return members.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate group of every document."""
    return exact_duplicates(documents(spark, data_dir))
