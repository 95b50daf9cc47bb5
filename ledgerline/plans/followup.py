"""Plans and gifts that need someone's attention: terms and settlement, overdue plans, refund delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import eastern_date
from ledgerline.functions.codes import is_recurring
from ledgerline.operators.metrics import money_sum_or_zero
from ledgerline.operators.versions import latest_by_key
from ledgerline.plans.attribution import attribute, attributed_columns
from ledgerline.plans.gifts import CANCELLATIONS, CURRENT_CARRY, REFUNDS, current_gifts, staged_from
from ledgerline.sources.storage import ensure_checkpoint_dir
from ledgerline.sources.tables import Inputs

PLAN_TERMS = ["recurring_type", "recurring_pledged_count", "recurring_completed_count", "utc_cancelled_at"]
SETTLEMENT = ["utc_disbursed_at", "utc_recovered_at", "utc_refunded_at"]


def gift_plan_and_settlement(staged: DataFrame) -> DataFrame:
    """Each current gift with its plan's start, terms and cancellation and its settlement times.

    What the gift's newest payload says stays.  What it lacks comes from
    events: settlement times from refunds of the gift, plan terms from
    cancellations of its order.  Each field takes the latest or largest value
    that any event has, on its own, so one event may fill what another lacks.
    """
    refund = (F.col("payload_type") == REFUNDS) & F.col("lineitem_id").isNotNull()
    carry = [*CURRENT_CARRY, *[c for c in (*PLAN_TERMS, *SETTLEMENT, "utc_initial_contribution_created_at") if c not in CURRENT_CARRY]]
    events = [F.max(F.when(refund, F.col(c))).alias(f"_event_{c}") for c in SETTLEMENT]
    gifts = latest_by_key(staged, "lineitem_id", carry, extra_aggs=events)
    cancelled = staged.where((F.col("payload_type") == CANCELLATIONS) & F.col("order_number").isNotNull())
    plans = cancelled.groupBy("order_number").agg(*[F.max(c).alias(f"_event_{c}") for c in PLAN_TERMS])

    def filled(name: str) -> F.Column:
        return F.coalesce(name, f"_event_{name}")

    return gifts.join(plans, "order_number", "left").select(
        "lineitem_id",
        "order_number",
        F.when(is_recurring("recurring_period"), F.col("utc_initial_contribution_created_at")).alias("utc_recurring_started_at"),
        *[filled(c).alias(c) for c in PLAN_TERMS[:3]],
        filled("utc_cancelled_at").alias("utc_recurring_cancelled_at"),
        *[filled(c).alias(c) for c in SETTLEMENT],
        F.coalesce("refcode", F.lit("none")).alias("refcode_join_key"),
    )


def overdue_recurring_plans(gifts: DataFrame) -> DataFrame:
    """Recurring plans whose next gift is overdue on the day of the newest gift, though nobody cancelled them.

    A weekly plan is due seven days after its last gift, a monthly one a month
    after it.  Plans with another period or without a dated gift are left out.
    """
    ensure_checkpoint_dir(gifts.sparkSession)
    recurring = (F.col("is_recurring") == 1) & F.col("order_number").isNotNull()
    last = F.struct("utc_created_at", "lineitem_id", "entity_id", "email", "recurring_period", "amount", "et_created_date")
    orders = gifts.groupBy("order_number").agg(
        F.max(F.when(recurring, last)).alias("_last"),
        F.max(F.when(recurring, F.col("is_recurring_cancelled"))).alias("_cancelled"),
        F.max("et_created_date").alias("_newest"),
    ).checkpoint()
    today = orders.agg(F.max("_newest").alias("_today"))
    plans = orders.where("_last is not null and _cancelled = 0").select("order_number", "_last.*")
    due = F.when(F.col("recurring_period") == "weekly", F.date_add("et_created_date", 7)).when(
        F.col("recurring_period") == "monthly", F.add_months("et_created_date", 1)
    )
    return plans.crossJoin(today).select(
        "order_number",
        "entity_id",
        "email",
        "recurring_period",
        F.col("amount").alias("last_amount"),
        F.col("et_created_date").alias("last_date"),
        due.alias("due_date"),
        F.date_diff("_today", due).alias("days_overdue"),
    ).where("days_overdue > 0")


def refund_lag_report(gifts: DataFrame, client_codes: DataFrame, finance_exclusions: DataFrame, categories: DataFrame) -> DataFrame:
    """Days from gift to refund per client and channel.

    A refunded gift counts once for each client and channel it has, however
    often a lookup repeats it.
    """
    refunded = attribute(gifts.where("is_refunded = 1"), client_codes, finance_exclusions, categories)
    rows = attributed_columns(refunded, "utc_refunded_at").select(
        "wdl_client_code",
        F.coalesce("likely_source_type", F.lit("None")).alias("channel"),
        "transaction_id",
        "amount",
        F.date_diff(eastern_date("utc_refunded_at"), "et_created_date").alias("lag"),
    )

    def reached(share: float) -> F.Column:
        return F.expr(f"percentile_disc({share}) within group (order by lag)").cast("int")

    return rows.distinct().groupBy("wdl_client_code", "channel").agg(
        F.count("*").alias("refunded_gifts"),
        F.count_if(F.col("lag").isNull()).alias("unknown_lag"),
        reached(0.5).alias("median_days"),
        reached(0.95).alias("p95_days"),
        F.max("lag").alias("max_days"),
        money_sum_or_zero("amount").cast(S.MONEY_SUM).alias("refunded_dollars"),
    )


# ---------------------------------------------------------------- jobs

def gift_plan_and_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    return gift_plan_and_settlement(staged_from(spark, folder))


def overdue_recurring_plans_job(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_recurring_plans(current_gifts(staged_from(spark, folder)))


def refund_lag_report_job(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return refund_lag_report(current_gifts(staged_from(spark, folder)), i.client_codes, i.finance_exclusions, i.source_categories)
