"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import new_run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: later stages read files that survive a lost executor.
    """
    path = f"{new_run_folder(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model may learn from; an absent id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def thinned(df: DataFrame, rows: int, *order: Column) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, spread evenly by a hash of ``order`` (all of a smaller table)."""
    total = df.count()
    share = min(1.0, rows / max(total, 1))
    return df.where(F.pmod(F.xxhash64(*order), F.lit(1_000_003)) < int(share * 1_000_003) + 1)
