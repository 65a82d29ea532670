"""Column expressions shared by loaders, views and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO 8601 date-time as the feeds send it: date, 'T' or a space, time, an
# optional fraction and an optional zone ('Z' or +hh:mm / -hh:mm).
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# An integer literal: optional sign, digits only.
INTEGER_LITERAL = r"^[+-]?\d+$"
# A calendar date written YYYY-MM-DD.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c: str | Column) -> Column:
    """ISO 8601 text to a zoneless UTC timestamp, NULL when it does not parse.

    A zoned value is shifted to UTC; a zoneless one is taken as UTC already.
    The shift is explicit arithmetic on the offset, so the result does not
    depend on the session time zone.
    """
    text = col_(c)
    ok = F.coalesce(text.rlike(ISO_DATETIME), F.lit(False))
    local = F.concat_ws(
        " ", F.regexp_extract(text, ISO_DATETIME, 1), F.regexp_extract(text, ISO_DATETIME, 2)
    )
    zone = F.regexp_extract(text, ISO_DATETIME, 3)
    offset_minutes = (
        F.when((zone == "") | (zone == "Z"), F.lit(0))
        .otherwise(
            F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (
                F.substring(zone, 2, 2).cast("int") * 60
                + F.substring(zone, 5, 2).cast("int")
            )
        )
    )
    return F.when(ok, F.timestamp_add("MINUTE", -offset_minutes, _try_ntz(local)))


def _try_ntz(text: Column) -> Column:
    """Text to TIMESTAMP_NTZ, NULL instead of an error for impossible dates."""
    return text.try_cast("timestamp_ntz")


def decimal_comma_to_double(c: str | Column, default: float = 0.0) -> Column:
    """Decimal-comma text ('46,5') to a double; NULL, empty or non-numeric text gives ``default``."""
    text = F.trim(F.regexp_replace(col_(c), ",", "."))
    return F.coalesce(
        F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")),
        F.lit(default).cast("double"),
    )


def nz(c: str | Column) -> Column:
    """The value, or 1 when it is 0: a denominator that never divides by zero."""
    x = col_(c)
    return F.when(x == 0, F.lit(1)).otherwise(x)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double the way pandas does: scale, round half to even, unscale."""
    x = col_(c)
    if places == 0:
        return F.rint(x)
    scale = float(10**places)
    return F.rint(x * scale) / scale


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as double."""
    return F.round(col_(c).cast("decimal(38,10)"), places).cast("double")


def money_sum(c: str | Column) -> Column:
    """Sum of money amounts that does not depend on row order.

    Double sums change in the last bits with the order in which partitions
    meet; summing as decimals keeps results identical on every run and
    every cluster size.
    """
    return F.sum(col_(c).cast("decimal(38,10)")).cast("double")


def newest_first_key(ts: str | Column) -> Column:
    """Ordering key in which a NULL time counts as newer than any time."""
    x = col_(ts)
    return F.struct(x.isNull().alias("undated"), x.alias("ts"))


def keep_where(df: DataFrame, condition: str | Column, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Written as a generator instead of a filter when ``condition`` reads
    columns that are expensive to compute (parsed JSON, typed cells): the
    optimizer pushes a filter below the projection that computes them and
    repeats the whole computation inside the condition, while a generator
    keeps each value computed once per row.
    """
    cond = col_(condition)
    kept = F.when(cond, F.array(F.struct(*columns))).otherwise(F.array())
    return df.select(F.explode(kept).alias("__kept")).select("__kept.*")


def spread_for_cpu(df: DataFrame, *by: str) -> DataFrame:
    """Spread rows evenly over at least as many tasks as the cluster has cores before CPU-heavy decoding.

    Landed JSON bodies and report archives are few, large rows. One row group of a file can
    hold all of them, however many partitions the scan has, and would leave their parsing
    to one core; parsing costs far more than this shuffle. Rows that are equal in the
    columns ``by`` stay together.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()), *by)
