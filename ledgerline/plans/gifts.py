"""From staged payloads to one current row per gift.

Refunds attach to a gift by line item and cancellations to every gift of an
order (retroactively: the cancellation of a plan flags all of its gifts).
History is recomputed in full, so a refund of any age restates its gift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import eastern_date, month_start, recurring_type, utc_to_eastern
from ledgerline.functions.codes import is_recurring
from ledgerline.operators.versions import latest_by_key, number_versions
from ledgerline.plans.staging import stage_payloads
from ledgerline.sources.tables import Inputs

REFUNDS = "refunds"
CANCELLATIONS = "cancellations"


def reconcile_events(staged: DataFrame) -> DataFrame:
    """Every payload with refund and cancellation state and a version number.

    Each payload row (repeats kept) is joined to every refund payload of its
    line item and every cancellation payload of its order; without a match it
    counts once.  ``most_recent`` numbers a line item's rows newest first.
    The fan-out of repeated events is kept on purpose: it is what the
    project's version-key test looks at.
    """
    p = staged.select(
        "lineitem_id",
        "order_number",
        "payload_type",
        "utc_modified_at",
        "utc_requested_at",
        "utc_refunded_at",
        "utc_cancelled_at",
        "key",
    )
    refunds = staged.where(F.col("payload_type") == REFUNDS).select(
        "lineitem_id", F.col("utc_refunded_at").alias("_refund_at"), F.lit(1).alias("_refund_hit")
    )
    cancels = staged.where(F.col("payload_type") == CANCELLATIONS).select(
        "order_number", F.col("utc_cancelled_at").alias("_cancel_at"), F.lit(1).alias("_cancel_hit")
    )
    joined = p.join(refunds, "lineitem_id", "left").join(cancels, "order_number", "left")
    out = joined.select(
        "lineitem_id",
        "order_number",
        "payload_type",
        "utc_modified_at",
        "utc_requested_at",
        F.coalesce("_refund_hit", F.lit(0)).alias("is_refunded"),
        F.coalesce("_cancel_hit", F.lit(0)).alias("is_recurring_cancelled"),
        F.coalesce("utc_refunded_at", "_refund_at").alias("utc_refunded_at"),
        F.coalesce("utc_cancelled_at", "_cancel_at").alias("utc_cancelled_at"),
        "key",
    )
    tiebreak = [
        F.col("utc_cancelled_at").desc_nulls_first(),
        F.col("utc_refunded_at").desc_nulls_first(),
        F.col("payload_type").desc_nulls_first(),
        F.col("key").desc_nulls_first(),
    ]
    return out.withColumn("most_recent", number_versions(out, "lineitem_id", tiebreak)).drop("key")


# Columns of the winning payload carried into a current gift.
CURRENT_CARRY = [
    "order_number",
    "entity_id",
    "committee_name",
    "payload_type",
    "recurring_period",
    "recurring_gift_seq",
    "form_managing_entity_committee_name",
    "refcode",
    "form_name",
    "email",
    "amount",
    "utc_created_at",
    "utc_refunded_at",
]


def cancelled_orders(staged: DataFrame) -> DataFrame:
    """Distinct order numbers with at least one cancellation payload."""
    return (
        staged.where((F.col("payload_type") == CANCELLATIONS) & F.col("order_number").isNotNull())
        .select("order_number")
        .distinct()
        .withColumn("_cancelled", F.lit(1))
    )


def current_gift_rows(staged: DataFrame, extra_carry: Sequence[str] = ()) -> DataFrame:
    """``current_gifts`` plus any extra columns of the winning payload.

    One aggregation keyed by line item picks the newest version and, in the
    same pass, whether any refund arrived and the latest refund time.  The
    cancelled orders are a small distinct set joined back by order number.
    """
    is_refund = F.col("payload_type") == REFUNDS
    carry = CURRENT_CARRY + [c for c in extra_carry if c not in CURRENT_CARRY]
    latest = latest_by_key(
        staged,
        "lineitem_id",
        carry,
        extra_aggs=[
            F.max(F.when(is_refund, 1).otherwise(0)).alias("_any_refund"),
            F.max(F.when(is_refund, F.col("utc_refunded_at"))).alias("_latest_refund_at"),
        ],
    )
    joined = latest.join(cancelled_orders(staged), "order_number", "left")
    refunded = F.when(F.col("lineitem_id").isNotNull(), F.col("_any_refund")).otherwise(F.lit(0))
    return joined.select(
        "lineitem_id",
        "order_number",
        "entity_id",
        "committee_name",
        "payload_type",
        "recurring_period",
        "recurring_gift_seq",
        "form_managing_entity_committee_name",
        "refcode",
        "form_name",
        "email",
        "amount",
        "utc_created_at",
        eastern_date("utc_created_at").alias("et_created_date"),
        refunded.alias("is_refunded"),
        F.coalesce(
            "utc_refunded_at", F.when(F.col("lineitem_id").isNotNull(), F.col("_latest_refund_at"))
        ).alias("utc_refunded_at"),
        F.coalesce("_cancelled", F.lit(0)).alias("is_recurring_cancelled"),
        is_recurring("recurring_period").cast("int").alias("is_recurring"),
        F.when(refunded == 1, F.lit(0).cast(S.MONEY)).otherwise(F.col("amount")).alias("post_refund_amount"),
        *[c for c in extra_carry if c not in CURRENT_CARRY],
    )


def current_gifts(staged: DataFrame) -> DataFrame:
    """One current row per gift: newest version, refund and cancellation
    state, Eastern date and net amount (0 once refunded)."""
    return current_gift_rows(staged).select(*S.CURRENT_GIFT_NAMES)


def latest_payload_version(staged: DataFrame) -> DataFrame:
    """The newest payload of each gift and how many payloads arrived for it."""
    return latest_by_key(
        staged,
        "lineitem_id",
        ["payload_type", "utc_modified_at", "utc_requested_at", "key"],
        extra_aggs=[F.count(F.lit(1)).alias("versions")],
    )


def refund_state(staged: DataFrame) -> DataFrame:
    """Per refunded gift: refund payloads and latest refund, disbursement and
    recovery times."""
    return (
        staged.where((F.col("payload_type") == REFUNDS) & F.col("lineitem_id").isNotNull())
        .groupBy("lineitem_id")
        .agg(
            F.count(F.lit(1)).alias("refund_payloads"),
            F.max("utc_refunded_at").alias("refunded_at"),
            F.max("utc_disbursed_at").alias("disbursed_at"),
            F.max("utc_recovered_at").alias("recovered_at"),
        )
    )


def cancellation_state(staged: DataFrame) -> DataFrame:
    """Per cancelled order: cancellation payloads, latest cancel time,
    pledged and completed counts, and the order's distinct gifts.

    One aggregation over all payloads of the order; orders without a
    cancellation are dropped after it.
    """
    is_cancel = F.col("payload_type") == CANCELLATIONS
    return (
        staged.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.count(F.when(is_cancel, 1)).alias("cancellation_payloads"),
            F.max(F.when(is_cancel, F.col("utc_cancelled_at"))).alias("cancelled_at"),
            F.max(F.when(is_cancel, F.col("recurring_pledged_count"))).alias("pledged"),
            F.max(F.when(is_cancel, F.col("recurring_completed_count"))).alias("completed"),
            F.count_distinct("lineitem_id").alias("gifts"),
        )
        .where(F.col("cancellation_payloads") > 0)
    )


def to_eastern_calendar(gifts: DataFrame) -> DataFrame:
    """Each gift's paid time as US Eastern wall time and its calendar parts."""
    et = utc_to_eastern("utc_created_at")
    return gifts.select(
        "lineitem_id",
        "utc_created_at",
        et.alias("et_created_at"),
        et.cast("date").alias("et_created_date"),
        F.year(et).alias("et_created_year"),
        F.month(et).alias("et_created_month"),
        month_start(et.cast("date")).alias("et_created_month_trunc"),
    )


def classify_recurring(gifts: DataFrame) -> DataFrame:
    """Each gift as a New recurring plan, an Existing recurring gift or One-time."""
    return gifts.select(
        "lineitem_id",
        "recurring_period",
        "recurring_gift_seq",
        is_recurring("recurring_period").alias("is_recurring"),
        recurring_type("recurring_period", "recurring_gift_seq").alias("recurring_type"),
    )


# ---------------------------------------------------------------- jobs

def staged_from(spark: SparkSession, folder: str) -> DataFrame:
    return stage_payloads(Inputs(spark, folder).payloads)


def reconcile_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_events(staged_from(spark, folder))


def current_gifts_compute(spark: SparkSession, folder: str) -> DataFrame:
    return current_gifts(staged_from(spark, folder))


def current_gifts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current-gift table and store it, replacing the previous one."""
    from ledgerline.sources.storage import publish_table

    return publish_table(current_gifts_compute(spark, folder), "current_gifts")


def latest_payload_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_payload_version(staged_from(spark, folder))


def refund_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return refund_state(staged_from(spark, folder))


def cancellation_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_state(staged_from(spark, folder))


def to_eastern_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return to_eastern_calendar(current_gifts_compute(spark, folder))


def classify_recurring_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify_recurring(current_gifts_compute(spark, folder))
