"""Reading landed feed tables, as batches or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.sources.schemas import FEED_SCHEMAS


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def landing_path(data_dir: str, feed: str) -> str:
    """Where a stream finds a feed: one file, or a folder that receives part files.

    Written as a pattern, because a stream takes a plain path to be a folder.
    """
    return f"{data_dir.rstrip('/')}/{feed}.{{parquet}}"


def read_feed_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """One landed feed table, read with its fixed schema."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(data_dir, feed))


def stream_feed_table(
    spark: SparkSession,
    path: str,
    feed: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A landed feed read as a stream of files.

    ``path`` is a folder that receives new Parquet files of one feed as they
    land; ``glob`` optionally restricts the file names taken from it. Files
    are taken in modification order, oldest first, so micro-batches follow
    arrival order.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
