"""Generic data tests that return their violations; empty means pass.

Each scans the whole table as an aggregation, so it runs distributed and
never collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repeated_values(df: DataFrame, key: Column | str, name: str = "value") -> DataFrame:
    """Non-NULL values of ``key`` occurring on more than one row, with counts."""
    return (
        df.select(_col(key).alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, key: Column | str) -> DataFrame:
    """Rows where ``key`` is NULL."""
    return df.where(_col(key).isNull())


def values_outside(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``accepted`` (exact match), with
    the number of rows carrying each."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
