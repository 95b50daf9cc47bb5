"""Gifts as they were known at a past moment.

A payload is known from its delivery on.  The state of a gift at a moment is the
result of the payloads known by then, so a refund changes it when it arrives,
not when it happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import eastern_date
from ledgerline.operators.metrics import money_sum_or_zero
from ledgerline.plans.attribution import attribute, attributed_columns
from ledgerline.plans.gifts import CANCELLATIONS, REFUNDS, staged_from
from ledgerline.sources.storage import publish_table
from ledgerline.sources.tables import Inputs
from ledgerline.streaming.merge import state_to_current, winner_struct

#: Midnight of 1 July 2024, US Eastern, as a UTC wall time.
CUT_OFF = "2024-07-01 04:00:00"


def _state_fields(known: Column) -> list[Column]:
    """Aggregates of the payloads for which ``known`` holds: winner, refund flag and latest refund time."""
    refund = known & (F.col("payload_type") == REFUNDS) & F.col("lineitem_id").isNotNull()
    return [
        F.max(F.when(known, winner_struct())).alias("_winner"),
        F.max(F.when(refund, 1).otherwise(0)).alias("_any_refund"),
        F.max(F.when(refund, F.col("utc_refunded_at"))).alias("_latest_refund_at"),
    ]


def gifts_then_and_now(staged: DataFrame, cut_off: str) -> DataFrame:
    """Current gifts as known before ``cut_off`` (a UTC wall time) and as known now, from one pass over the log.

    Adds ``known`` (``then`` or ``now``) and ``refunded_then``: the refund flag
    that the gift had then, NULL if it was not known.  Cancellations are left
    out: every gift counts as not cancelled.
    """
    before = F.coalesce(F.col("utc_requested_at") < F.lit(cut_off).cast("timestamp_ntz"), F.lit(False))
    now, then = _state_fields(F.lit(True)), _state_fields(before)
    names = ["_winner", "_any_refund", "_latest_refund_at"]
    both = staged.groupBy("lineitem_id").agg(
        *[c.alias(f"_now{name}") for c, name in zip(now, names, strict=True)],
        *[c.alias(f"_then{name}") for c, name in zip(then, names, strict=True)],
    )
    states = F.explode(
        F.array(*[F.struct(F.lit(k).alias("known"), *[F.col(f"_{k}{name}").alias(name) for name in names]) for k in ("then", "now")])
    )
    known_then = F.when(F.col("_then_winner").isNotNull(), F.col("_then_any_refund"))
    rows = both.select("lineitem_id", known_then.alias("refunded_then"), states.alias("_s")).select("lineitem_id", "refunded_then", "_s.*")
    rows = rows.where("_winner is not null").withColumn("is_recurring_cancelled", F.lit(0))
    return state_to_current(rows, "known", "refunded_then")


def report_restatements(
    staged: DataFrame,
    client_codes: DataFrame,
    finance_exclusions: DataFrame,
    categories: DataFrame,
    cut_off: str = CUT_OFF,
) -> DataFrame:
    """How each client's daily dollars changed since ``cut_off``.

    One row per client and Eastern day before the cut-off's, with the dollars
    known then and now, the gifts that arrived late and those refunded since.
    """
    gifts = attribute(gifts_then_and_now(staged, cut_off), client_codes, finance_exclusions, categories)
    rows = attributed_columns(gifts, "known", "refunded_then").where(F.col("et_created_date") < eastern_date(F.lit(cut_off).cast("timestamp_ntz")))
    now, gift = F.col("known") == "now", F.col("transaction_id")
    per_gift = rows.groupBy("wdl_client_code", "et_created_date", "transaction_id").agg(
        F.sum(F.when(now, F.col("post_refund_amount"))).alias("_now"),
        F.sum(F.when(~now, F.col("post_refund_amount"))).alias("_then"),
        F.max(now & F.col("refunded_then").isNull()).alias("_late"),
        F.max(now & (F.col("is_refunded") == 1) & F.coalesce(F.col("refunded_then") == 0, F.lit(False))).alias("_refunded"),
    )
    report = per_gift.groupBy("wdl_client_code", "et_created_date").agg(
        money_sum_or_zero("_then").alias("dollars_then"),
        money_sum_or_zero("_now").alias("dollars_now"),
        F.count(F.when(F.col("_late"), gift)).alias("late_gifts"),
        F.count(F.when(F.col("_refunded"), gift)).alias("refunded_since"),
    )
    change = (F.col("dollars_now") - F.col("dollars_then")).cast(S.MONEY_SUM).alias("change")
    return report.select("wdl_client_code", "et_created_date", "dollars_then", "dollars_now", change, "late_gifts", "refunded_since")


def gift_state_history(staged: DataFrame) -> DataFrame:
    """Every state of every gift with the time for which it was known: (valid_from, valid_to).

    Each delivery of a gift's payloads begins a stretch with the state of all
    payloads so far.  A stretch in which the first cancellation of its order
    arrives is cut in two there.  Neighbouring stretches with the same state are
    one; the last has no ``valid_to``.  Payloads without a readable delivery time
    stay out.
    """
    known = staged.where("utc_requested_at is not null")
    moments = known.groupBy("lineitem_id", "utc_requested_at").agg(*_state_fields(F.lit(True)))
    gift = Window.partitionBy("lineitem_id").orderBy("utc_requested_at")
    stretches = moments.select(
        "lineitem_id",
        F.col("utc_requested_at").alias("_from"),
        F.lead("utc_requested_at").over(gift).alias("_to"),
        *[F.max(c).over(gift).alias(c) for c in ("_winner", "_any_refund", "_latest_refund_at")],
    )
    cancelled = known.where((F.col("payload_type") == CANCELLATIONS) & F.col("order_number").isNotNull())
    cancelled = cancelled.groupBy(F.col("order_number").alias("_order")).agg(F.min("utc_requested_at").alias("_cancelled"))
    joined = stretches.join(cancelled, F.col("_winner.order_number") == F.col("_order"), "left")

    def piece(start: str, end: str, flag: int) -> Column:
        return F.struct(F.col(start).alias("valid_from"), F.col(end).alias("valid_to"), F.lit(flag).alias("is_recurring_cancelled"))

    inside = (F.col("_cancelled") > F.col("_from")) & F.coalesce(F.col("_cancelled") < F.col("_to"), F.lit(True))
    pieces = (
        F.when(inside, F.array(piece("_from", "_cancelled", 0), piece("_cancelled", "_to", 1)))
        .when(F.col("_cancelled") <= F.col("_from"), F.array(piece("_from", "_to", 1)))
        .otherwise(F.array(piece("_from", "_to", 0)))
    )
    state = ["_winner", "_any_refund", "_latest_refund_at"]
    rows = state_to_current(joined.select("lineitem_id", *state, F.inline(pieces)), "valid_from", "valid_to")
    gift = Window.partitionBy("lineitem_id").orderBy("valid_from")
    same = F.struct(*[c for c in S.CURRENT_GIFT_NAMES if c != "lineitem_id"])
    changed = rows.withColumn("_changed", ~F.coalesce(F.lag(same).over(gift).eqNullSafe(same), F.lit(False)))
    kept = changed.where("_changed").withColumn("valid_to", F.lead("valid_from").over(gift))
    return kept.select("lineitem_id", "valid_from", "valid_to", *[c for c in S.CURRENT_GIFT_NAMES if c != "lineitem_id"])


# ---------------------------------------------------------------- jobs

def report_restatements_job(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return report_restatements(staged_from(spark, folder), i.client_codes, i.finance_exclusions, i.source_categories)


def gift_state_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history and store it, replacing the previous one."""
    return publish_table(gift_state_history(staged_from(spark, folder)), "gift_state_history")
