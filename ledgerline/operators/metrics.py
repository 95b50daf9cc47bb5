"""Exact report arithmetic shared by the reports and dashboard queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY, MONEY_SUM


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Sum of money as decimal(30,2); NULLs skipped, NULL when all NULL."""
    return F.sum(col(c)).cast(MONEY_SUM)


def money_sum_or_zero(c: Column | str) -> Column:
    """Sum of money as decimal(30,2), 0 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_SUM)


def ratio_money(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded half away from zero to cents.

    NULL when the denominator is 0 or NULL.  Whole cents are divided as
    integers, half a cent up, so no digit is ever rounded twice.
    """
    cents = (col(numerator) * 100).cast("decimal(32,0)")
    den = F.nullif(col(denominator).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    rounded = F.call_function("div", F.abs(cents) * 2 + den, den * 2)
    return (F.signum(cents).cast("int") * rounded.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY)


def ratio_tenths(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer mean rounded half away from zero to one place, decimal(11,1)."""
    num = col(numerator).cast("decimal(20,0)")
    den = col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.nullif(den, F.lit(0))), 1).cast("decimal(11,1)")


def share(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """Floating ratio, NULL when the denominator is 0."""
    den = col(denominator).cast("double")
    return F.when(den != 0, F.lit(scale) * col(numerator).cast("double") / den)
