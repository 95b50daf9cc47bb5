"""How long recurring plans last before donors cancel them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.plans.attribution import attribute, attributed_columns
from ledgerline.plans.gifts import CANCELLATIONS, current_gifts, staged_from
from ledgerline.sources.tables import Inputs


def plan_durations(staged: DataFrame, client_codes: DataFrame, finance_exclusions: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per recurring plan: (order_number, channel, day, is_cancelled).

    ``day`` counts whole days from the plan's start to its cancellation, or to
    its last gift while nobody cancelled it.  The channel is that of the plan's
    first gift.  Plans without a start or an end are left out.
    """
    cancelled = F.when(F.col("payload_type") == CANCELLATIONS, F.col("utc_cancelled_at"))
    spans = staged.where("order_number is not null").groupBy("order_number").agg(
        F.min("utc_initial_contribution_created_at").alias("start"), F.max(cancelled).alias("cancelled_at")
    )
    first = F.struct(F.col("utc_created_at").isNull(), "utc_created_at", "lineitem_id", F.struct(*S.CURRENT_GIFT_NAMES).alias("gift"))
    plans = current_gifts(staged).where("is_recurring = 1 and order_number is not null").groupBy("order_number").agg(
        F.min(first).alias("first"), F.max("utc_created_at").alias("last_at")
    )
    firsts = plans.select("first.gift.*", "last_at")
    won = attributed_columns(attribute(firsts, client_codes, finance_exclusions, categories), "last_at")
    channels = won.groupBy("order_number").agg(
        F.coalesce(F.min("likely_source_type"), F.lit("None")).alias("channel"), F.max("last_at").alias("last_at")
    )
    lasted = F.coalesce("cancelled_at", "last_at") - F.col("start")
    return channels.join(spans, "order_number").select(
        "order_number",
        "channel",
        F.greatest(F.extract(F.lit("DAY"), lasted), F.lit(0)).cast("int").alias("day"),
        F.col("cancelled_at").isNotNull().alias("is_cancelled"),
    ).where(lasted.isNotNull())


def time_to_cancellation(plans: DataFrame) -> DataFrame:
    """Share of each channel's plans still active after each day on which one was cancelled.

    Plans that nobody cancelled count as long as they were seen (the
    Kaplan-Meier estimate).  ``plans`` has channel, day and is_cancelled.
    """
    days = plans.groupBy("channel", "day").agg(F.count("*").alias("ended"), F.count_if("is_cancelled").alias("cancelled"))
    later = Window.partitionBy("channel").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    rows = days.withColumn("at_risk", F.sum("ended").over(later)).where("cancelled > 0")
    earlier = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(earlier)
    return rows.select("channel", "day", "at_risk", "cancelled", kept.alias("still_active"))


# ---------------------------------------------------------------- jobs

def time_to_cancellation_job(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return time_to_cancellation(plan_durations(staged_from(spark, folder), i.client_codes, i.finance_exclusions, i.source_categories))
