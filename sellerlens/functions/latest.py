"""Keep the latest row per key: the core of every merge.

The latest row is the first by a ``row_number`` window filtered to rank 1.
Spark plans this as a window group limit: each task keeps only its own top
row per key before the shuffle, so a hot key (one product or one repeated
record making up a third of a batch) arrives at the reducer as one row per
task, not as every copy. Unlike an aggregate over a struct of all columns,
the window lets the optimizer prune every column a caller does not use,
down to the Parquet scan.

Grouping keys compare NULL equal to NULL, which is the merge rule of every
stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    keep_latest_non_null: Sequence[str] = (),
    lowest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``columns`` are the output columns (default: all of ``df``). A column in
    ``keep_latest_non_null`` takes its value from the latest row in which it
    is not NULL, instead of from the winning row. With ``lowest`` the row
    with the smallest ``order`` tuple wins instead.
    """
    columns = list(columns or df.columns)
    if keep_latest_non_null:
        df = _contributing(df, keys, order, keep_latest_non_null)
    ordering = [F.col(o) if isinstance(o, str) else o for o in order]
    if lowest:
        sort = [o.asc_nulls_first() for o in ordering]
    else:
        sort = [o.desc_nulls_last() for o in ordering]
    w = Window.partitionBy(*keys).orderBy(*sort)
    ranked = df.withColumn(_RANK, F.row_number().over(w))
    if keep_latest_non_null:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranked = ranked.withColumns(
            {f"__nn_{c}": F.first(F.col(c), ignorenulls=True).over(whole) for c in keep_latest_non_null}
        )
    return ranked.where(F.col(_RANK) == 1).select(
        *[(F.col(f"__nn_{c}") if c in keep_latest_non_null else F.col(c)).alias(c) for c in columns]
    )


def _contributing(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], keep_latest_non_null: Sequence[str]) -> DataFrame:
    """The latest row per key with and without each value: all that the latest row with kept values is made of."""
    given = {f"__given_{c}": F.col(c).isNotNull() for c in keep_latest_non_null}
    return keep_latest(df.withColumns(given), [*keys, *given], order).drop(*given)


def reduce_batch(
    batch: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], keep_latest_non_null: Sequence[str] = ()
) -> DataFrame:
    """The rows of a batch that decide any later merge: the latest per key, and the latest that holds a kept value.

    The latter stays a row of its own, with its own arrival, because a batch that comes
    later can hold a value that arrived in between. Rows of one arrival become one.
    """
    if not keep_latest_non_null:
        return keep_latest(batch, keys, order, columns)
    arrival = [o for o in order if o in columns]
    return keep_latest(_contributing(batch, keys, order, keep_latest_non_null), [*keys, *arrival], order, columns, keep_latest_non_null)


def merge_latest(
    stored: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    keep_latest_non_null: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` onto ``stored``: per key, the row with the greatest order wins.

    Stored rows carry the order columns they have (the arrival id); order
    columns missing from the stored table (positions inside one arrival)
    are NULL there. Rows of one arrival always land together, so that only
    decides between identical copies. Nothing is deleted, a replayed batch
    changes nothing, and the result does not depend on how batches were cut,
    provided that values to keep were stored by :func:`reduce_batch`.
    """
    batch_rows = batch.select(*columns, *[o for o in order if o not in columns])
    if stored is None:
        union = batch_rows
    else:
        stored_rows = stored.select(
            *columns,
            *[F.lit(None).cast(batch_rows.schema[o].dataType).alias(o) for o in order if o not in columns],
        )
        union = stored_rows.unionByName(batch_rows)
    return keep_latest(union, keys, order, columns, keep_latest_non_null)
