"""Choosing the current version of a keyed record from repeated deliveries.

A gift's payloads arrive repeatedly and out of order.  The current version
is the payload with the latest modified time, then the latest delivery time,
where a missing time ranks above any value ("NULLs first" in a descending
order).  Remaining ties are broken on the delivery key and then on the
carried values themselves (largest first, a NULL below any value), so every
run picks the same row and the choice is easy to restate in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_rank_fields(modified: str = "utc_modified_at", requested: str = "utc_requested_at") -> list[Column]:
    """Struct fields whose maximum is the newest version (NULL time ranks highest)."""
    return [
        F.col(modified).isNull().alias("_modified_missing"),
        F.col(modified).alias("_modified"),
        F.col(requested).isNull().alias("_requested_missing"),
        F.col(requested).alias("_requested"),
    ]


def version_order(modified: str = "utc_modified_at", requested: str = "utc_requested_at") -> list[Column]:
    """Sort order putting the newest version first (for window numbering)."""
    return [F.col(modified).desc_nulls_first(), F.col(requested).desc_nulls_first()]


def latest_by_key(
    df: DataFrame,
    key: str,
    carry: Sequence[str],
    tiebreak: Sequence[str] = ("key",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``key`` holding the ``carry`` columns of its newest version.

    Written as one ``groupBy(key).agg(max(struct))``: the struct's leading
    fields are the version rank, so its maximum is the winning row.  Being an
    aggregate, Spark pre-aggregates on the map side, so redelivered copies
    collapse before the shuffle and a key with many copies never lands whole
    in one task.  ``extra_aggs`` ride along in the same pass.
    """
    tie = [F.col(c).alias(f"_tie_{i}") for i, c in enumerate(tiebreak)]
    winner = F.max(F.struct(*version_rank_fields(), *tie, *[F.col(c).alias(c) for c in carry])).alias("_winner")
    out = df.groupBy(key).agg(winner, *extra_aggs)
    extra_names = [c for c in out.columns if c not in (key, "_winner")]
    return out.select(key, *[F.col(f"_winner.{c}").alias(c) for c in carry], *extra_names)


def number_versions(df: DataFrame, key: str, tiebreak: Sequence[Column] = ()) -> Column:
    """``row_number`` of each row within its key, newest version first."""
    window = Window.partitionBy(key).orderBy(*version_order(), *tiebreak)
    return F.row_number().over(window)
