"""The state of every ordered item, kept up to date from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators.items import FACTS, item_facts, item_status
from sellerlens.sources.feeds import stream_feed_table

FACTS_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FACTS.items())


def live_item_status(
    spark: SparkSession, sources: dict[str, str], folder: str, overdue_days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in the orders and sales that have landed since the last call, and say what each item's state is now.

    ``sources`` maps order_feed and sale_feed to their landing folders. Each stream reduces
    a batch to what it says of each item and lets Spark write that below ``folder``, in a
    place named by the batch: one that is repeated after a failure replaces itself, and a
    restart goes on after the last batch that was finished. Facts are merged by arrival on
    reading, so neither their order nor late rows matter, and there is no time limit after
    which a correction would be lost.
    """
    spark.createDataFrame([], FACTS_SCHEMA).write.mode("ignore").parquet(f"{folder}/facts/feed=none/batch=0")

    def start(feed: str, path: str):
        def keep(batch: DataFrame, number: int) -> None:
            item_facts(batch).write.mode("overwrite").parquet(f"{folder}/facts/feed={feed}/batch={number}")

        stream = stream_feed_table(spark, path, feed, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/checkpoints/{feed}")
        return writer.trigger(availableNow=True).start()

    for query in [start(feed, path) for feed, path in sources.items()]:
        query.awaitTermination()
    return item_status(spark.read.schema(FACTS_SCHEMA).parquet(f"{folder}/facts"), overdue_days)
