"""Stored tables as folders that Spark itself writes and reads.

A table that grows keeps each batch in a folder of its own, and readers merge them:

    <root>/<table>/batch=<time>-<token>/part-*.parquet

A table that is replaced as a whole has a folder for each version. One small table of
pointers says which version counts; it gets its next row only after the new version was
written and checked, so readers see the previous version or the new one:

    <root>/<table>/v<time>-<token>/part-*.parquet
    <root>/<table>_versions/part-*.parquet

Writers at the same time do not meet, as each has its own folders. Whoever needs
transactions over several tables, or old batches rewritten as one, keeps the tables in a
table format such as Delta Lake or Iceberg instead. Nothing is ever deleted here.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def new_name() -> str:
    """Later names sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def n_batches(stored: DataFrame) -> int:
    """How many batches the rows of a stored table come from."""
    return len({path.rsplit("/", 2)[1] for path in stored.inputFiles()})


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # -- tables that grow ------------------------------------------------------
    def add(self, table: str, batch: DataFrame) -> DataFrame:
        """Write a batch beside those that ``table`` has; returns its rows, read back from storage."""
        path = f"{self.root}/{table}/batch={new_name()}"
        batch.write.parquet(path)
        return self._read(path, batch.schema)

    def read(self, table: str) -> DataFrame | None:
        """The rows of all batches as they were written, or None if there is no batch."""
        stored = self._read(f"{self.root}/{table}")
        return stored if stored is None else stored.drop("batch")

    # -- tables that are replaced ------------------------------------------------
    def publish(
        self, table: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write a new version, run ``check`` on it, then switch readers to it; returns it, read back from storage.

        ``check`` raises to refuse the version; the previous one then stays current.
        """
        version = f"v{new_name()}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{table}/{version}")
        # A partitioned table without rows has no file to take a schema from.
        schema = df.select(*(c for c in df.columns if c not in partition_by), *partition_by).schema
        written = self._read(f"{self.root}/{table}/{version}", schema)
        if check is not None:
            check(written)
        pointer = self.spark.createDataFrame([(version, schema.json())], "version string, schema string")
        pointer.coalesce(1).write.mode("append").parquet(f"{self.root}/{table}_versions")
        return written

    def current_version(self, table: str) -> str | None:
        pointers = self._read(f"{self.root}/{table}_versions")
        return None if pointers is None else pointers.agg({"version": "max"}).first()[0]

    def published(self, table: str, version: str | None = None) -> DataFrame | None:
        """``table`` as of ``version`` (default: the current one), or None if it was never published."""
        version = version or self.current_version(table)
        if version is None:
            return None
        pointer = self._read(f"{self.root}/{table}_versions").where(f"version = '{version}'").first()
        return self._read(f"{self.root}/{table}/{version}", StructType.fromJson(json.loads(pointer.schema)))
