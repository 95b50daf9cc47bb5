"""Dashboard queries over the daily-by-category report.

The report is small (one row per client, day, channel, committee and
recurring type), so each chart is one aggregation over it.  Queries that
compare a selected range with other days (scorecards, period over period)
take the unfiltered report and use conditional sums in a single scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.metrics import money_sum_or_zero, ratio_money, share
from ledgerline.plans.reports import daily_by_category_compute

# The dashboard's default selection.
DEFAULT_START = dt.date(2024, 9, 1)
DEFAULT_END = dt.date(2024, 10, 31)
DEFAULT_CHANNELS = ("Email", "Ads", "Website")
RECURRING = ("New", "Existing")


def _in_range(start: dt.date, end: dt.date) -> Column:
    return F.col("et_created_date").between(F.lit(start), F.lit(end))


def _dollars() -> Column:
    return F.coalesce(F.col("dollars_raised"), F.lit(0))


def filter_report(
    daily: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    channels: Sequence[str] | None = DEFAULT_CHANNELS,
) -> DataFrame:
    """Report rows in the inclusive date range and, optionally, channel list."""
    cond = _in_range(start, end)
    if channels is not None:
        cond = cond & F.col("likely_source_type").isin(list(channels))
    return daily.where(cond)


def dollars_over_time(daily: DataFrame) -> DataFrame:
    """Dollars and donations per client and day."""
    return daily.groupBy("wdl_client_code", "et_created_date").agg(
        F.sum("dollars_raised").cast(S.MONEY_SUM).alias("dollars_raised"),
        F.sum("number_of_donations").alias("donations"),
    )


def summary_scorecards(daily: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Campaign-to-date totals and, for the range, totals and average gifts."""
    in_range = F.coalesce(_in_range(start, end), F.lit(False))
    counted = in_range & (F.col("number_of_donations") > 0)
    recurring = counted & F.col("recurring").isin(*RECURRING)
    agg = daily.groupBy("wdl_client_code").agg(
        money_sum_or_zero(_dollars()).alias("campaign_dollars"),
        F.coalesce(F.sum("number_of_donations"), F.lit(0)).alias("campaign_donations"),
        money_sum_or_zero(F.when(in_range, _dollars())).alias("range_dollars"),
        F.coalesce(F.sum(F.when(in_range, F.col("number_of_donations"))), F.lit(0)).alias("range_donations"),
        F.sum(F.when(counted, _dollars())).alias("_avg_num"),
        F.sum(F.when(recurring, _dollars())).alias("_rec_num"),
        F.sum(F.when(recurring, F.col("number_of_donations"))).alias("_rec_den"),
    )
    return agg.select(
        "wdl_client_code",
        "campaign_dollars",
        "campaign_donations",
        "range_dollars",
        "range_donations",
        ratio_money(F.coalesce("_avg_num", F.lit(0)), "range_donations").alias("range_avg_gift"),
        ratio_money(F.coalesce("_rec_num", F.lit(0)), "_rec_den").alias("range_recurring_avg_gift"),
    )


def average_gift_rollup(daily: DataFrame) -> DataFrame:
    """Overall and recurring average gift per client and channel as a ratio
    of sums (not a mean of daily averages); zero-donation rows leave both
    the numerator and the denominator."""
    counted = F.col("number_of_donations") > 0
    recurring = counted & F.col("recurring").isin(*RECURRING)
    agg = daily.groupBy("wdl_client_code", "likely_source_type").agg(
        F.sum(F.when(counted, _dollars())).alias("_num"),
        F.sum(F.when(counted, F.col("number_of_donations"))).alias("_den"),
        F.sum(F.when(recurring, _dollars())).alias("_rec_num"),
        F.sum(F.when(recurring, F.col("number_of_donations"))).alias("_rec_den"),
    )
    return agg.select(
        "wdl_client_code",
        "likely_source_type",
        ratio_money(F.coalesce("_num", F.lit(0)), "_den").alias("avg_gift"),
        ratio_money(F.coalesce("_rec_num", F.lit(0)), "_rec_den").alias("recurring_avg_gift"),
    )


def source_share(daily: DataFrame) -> DataFrame:
    """Each channel's percentage of its client's donation count."""
    per = daily.groupBy("wdl_client_code", "likely_source_type").agg(
        F.sum("number_of_donations").alias("donations")
    )
    client_total = F.sum("donations").over(Window.partitionBy("wdl_client_code"))
    return per.select(
        "wdl_client_code", "likely_source_type", "donations", share("donations", client_total, 100.0).alias("share_pct")
    )


def recurring_split_by_source(daily: DataFrame) -> DataFrame:
    """Dollars per client and channel split into recurring and one-time."""
    recurring = F.coalesce(F.col("recurring").isin(*RECURRING), F.lit(False))
    return daily.groupBy("wdl_client_code", "likely_source_type").agg(
        money_sum_or_zero(F.when(recurring, _dollars())).alias("recurring_dollars"),
        money_sum_or_zero(F.when(~recurring, _dollars())).alias("one_time_dollars"),
    )


def period_over_period(daily: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Dollars per client and channel in the range against the preceding
    period of the same number of days, with the change and percent change."""
    days = (end - start).days + 1
    prev_end = start - dt.timedelta(days=1)
    prev_start = prev_end - dt.timedelta(days=days - 1)
    current = F.coalesce(_in_range(start, end), F.lit(False))
    previous = F.coalesce(_in_range(prev_start, prev_end), F.lit(False))
    agg = (
        daily.where(current | previous)
        .groupBy("wdl_client_code", "likely_source_type")
        .agg(
            money_sum_or_zero(F.when(current, _dollars())).alias("current_dollars"),
            money_sum_or_zero(F.when(previous, _dollars())).alias("previous_dollars"),
        )
    )
    change = (F.col("current_dollars") - F.col("previous_dollars")).cast(S.MONEY_SUM)
    return agg.select(
        "wdl_client_code",
        "likely_source_type",
        "current_dollars",
        "previous_dollars",
        change.alias("change"),
        share(change, "previous_dollars", 100.0).alias("pct_change"),
    )


def daily_running_totals(daily: DataFrame) -> DataFrame:
    """Per client and day with gifts: the day's totals and campaign to date."""
    per_day = (
        daily.where(F.col("et_created_date").isNotNull())
        .groupBy("wdl_client_code", "et_created_date")
        .agg(
            money_sum_or_zero(_dollars()).alias("day_dollars"),
            F.coalesce(F.sum("number_of_donations"), F.lit(0)).alias("day_donations"),
        )
    )
    to_date = Window.partitionBy("wdl_client_code").orderBy("et_created_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        "wdl_client_code",
        "et_created_date",
        "day_dollars",
        "day_donations",
        F.sum("day_dollars").over(to_date).cast(S.MONEY_SUM).alias("cumulative_dollars"),
        F.sum("day_donations").over(to_date).alias("cumulative_donations"),
    )


def rolling_7day_dollars(daily: DataFrame) -> DataFrame:
    """Trailing seven calendar days of dollars and donations per client and
    channel, for every day that has report rows."""
    keys = ["wdl_client_code", "likely_source_type"]
    per_day = (
        daily.where(F.col("et_created_date").isNotNull())
        .groupBy(*keys, "et_created_date")
        .agg(
            money_sum_or_zero(_dollars()).alias("_d"),
            F.coalesce(F.sum("number_of_donations"), F.lit(0)).alias("_n"),
        )
        .withColumn("_day", F.unix_date("et_created_date"))
    )
    last7 = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-6, 0)
    return per_day.select(
        *keys,
        "et_created_date",
        F.sum("_d").over(last7).cast(S.MONEY_SUM).alias("dollars_7d"),
        F.sum("_n").over(last7).alias("donations_7d"),
    )


# ---------------------------------------------------------------- jobs

def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_by_category_compute(spark, folder)


def filter_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_report(_daily(spark, folder))


def dollars_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return dollars_over_time(_daily(spark, folder))


def summary_scorecards_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary_scorecards(_daily(spark, folder))


def average_gift_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_gift_rollup(_daily(spark, folder))


def source_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_share(_daily(spark, folder))


def recurring_split_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return recurring_split_by_source(_daily(spark, folder))


def period_over_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return period_over_period(_daily(spark, folder))


def daily_running_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_running_totals(_daily(spark, folder))


def rolling_7day_dollars_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_dollars(_daily(spark, folder))
