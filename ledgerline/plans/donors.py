"""Donor, plan and platform analytics over the ledger and current gifts.

Emails stand in for donors and compare exactly as stored.  A few donors and
one entity carry a large share of all rows, so per-donor work is always
pre-aggregated (to one row per donor and day, month or group) before any
window or join on the donor; no task ever holds one donor's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import month_start, parse_utc
from ledgerline.operators.metrics import money_sum, money_sum_or_zero, ratio_money, share
from ledgerline.plans.attribution import ab_test_gifts
from ledgerline.plans.gifts import current_gifts, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.reports import eligible_gifts

RECURRING = ("New", "Existing")


def _platform() -> Column:
    starts = F.col("wdl_transaction_id").startswith(S.PROCESSOR_PREFIX)
    return F.when(F.coalesce(starts, F.lit(False)), F.lit("actblue")).otherwise(F.lit("store"))


def _distinct_when(cond: Column, c: str) -> Column:
    return F.count_distinct(F.when(cond, F.col(c)))


def donor_lifetime_summary(ledger: DataFrame) -> DataFrame:
    """One row per email: first and last date, gifts, dollars, clients and
    recurring gifts across all clients and platforms."""
    rec = F.col("recurring_type").isin(*RECURRING)
    return (
        ledger.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.min("et_created_date").alias("first_date"),
            F.max("et_created_date").alias("last_date"),
            F.count_distinct("wdl_transaction_id").alias("gifts"),
            money_sum_or_zero("post_refund_amount").alias("dollars"),
            F.count_distinct("wdl_client_code").alias("clients"),
            _distinct_when(rec, "wdl_transaction_id").alias("recurring_gifts"),
        )
    )


def recurring_plan_summary(gifts: DataFrame) -> DataFrame:
    """One row per recurring plan (order) of current gifts."""
    return (
        gifts.where((F.col("is_recurring") == 1) & F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.min("entity_id").alias("entity_id"),
            F.mode("recurring_period", deterministic=True).alias("recurring_period"),
            F.count(F.lit(1)).alias("gifts"),
            F.max("recurring_gift_seq").alias("max_seq"),
            F.min("et_created_date").alias("first_date"),
            F.max("et_created_date").alias("last_date"),
            money_sum_or_zero("post_refund_amount").alias("dollars"),
            F.count(F.when(F.col("is_refunded") == 1, 1)).alias("refunded_gifts"),
            F.coalesce(F.max(F.col("is_recurring_cancelled") == 1), F.lit(False)).alias("cancelled"),
        )
    )


def plan_survival_curve(plans: DataFrame) -> DataFrame:
    """Share of each cadence's plans reaching gift number k, k = 0..max."""
    p = plans.where(F.col("max_seq").isNotNull() & F.col("recurring_period").isNotNull())
    per_seq = p.groupBy("recurring_period", F.col("max_seq").alias("k")).agg(F.count(F.lit(1)).alias("_ending"))
    per_period = p.groupBy("recurring_period").agg(
        F.count(F.lit(1)).alias("plans"), F.max("max_seq").alias("_top")
    )
    grid = per_period.where(F.col("_top") >= 0).select(
        "recurring_period", "plans", F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("k")
    )
    at_least = Window.partitionBy("recurring_period").orderBy(F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = grid.join(per_seq, ["recurring_period", "k"], "left").select(
        "recurring_period",
        F.col("k").cast("int").alias("k"),
        "plans",
        F.sum(F.coalesce("_ending", F.lit(0))).over(at_least).alias("reaching"),
    )
    return curve.select("recurring_period", "k", "plans", "reaching", share("reaching", "plans").alias("share"))


def _eligible_donors(ledger: DataFrame) -> DataFrame:
    return eligible_gifts(ledger).where(F.col("email").isNotNull())


def top_donors_by_client(ledger: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` largest donors of each client by eligible net dollars.

    ``row_number <= top`` lets Spark keep only each partition's leaders
    before the shuffle (a window group limit), so a client with millions of
    donors sends a handful of rows per task, not all of them.
    """
    per_donor = _eligible_donors(ledger).groupBy("wdl_client_code", "email").agg(
        money_sum("post_refund_amount").alias("dollars"),
        F.count_distinct("wdl_transaction_id").alias("gifts"),
    )
    order = Window.partitionBy("wdl_client_code").orderBy(F.col("dollars").desc(), F.col("email").asc())
    ranked = per_donor.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("wdl_client_code", "rank", "email", "dollars", "gifts")


def cross_client_donors(ledger: DataFrame) -> DataFrame:
    """Emails giving to at least two clients (ZZZ counts as a client)."""
    return (
        ledger.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count_distinct("wdl_client_code").alias("clients"),
            money_sum_or_zero("post_refund_amount").alias("dollars"),
            F.count_distinct("wdl_transaction_id").alias("gifts"),
        )
        .where(F.col("clients") >= 2)
    )


def new_donor_first_channel(ledger: DataFrame) -> DataFrame:
    """New donors per month by the channel of their first eligible gift."""
    first = F.min(F.struct(F.col("et_created_date").isNull(), "et_created_date", "likely_source_type"))
    per_email = _eligible_donors(ledger).groupBy("email").agg(first.alias("_f"))
    return per_email.groupBy(
        month_start(F.col("_f.et_created_date")).alias("first_month"),
        F.col("_f.likely_source_type").alias("first_channel"),
    ).agg(F.count(F.lit(1)).alias("new_donors"))


def donor_reactivation(ledger: DataFrame, gap_days: int = 365) -> DataFrame:
    """Lapsed donors who came back: an eligible gift ``gap_days`` or more
    after the same email's previous eligible gift, counted per client and
    month of the return."""
    rows = _eligible_donors(ledger).where(F.col("et_created_date").isNotNull())
    days = rows.select("email", "et_created_date").distinct()
    prev = F.lag("et_created_date").over(Window.partitionBy("email").orderBy("et_created_date"))
    returns = days.withColumn("_prev", prev).where(
        F.datediff("et_created_date", "_prev") >= gap_days
    ).select("email", "et_created_date")
    givers = rows.select("email", "et_created_date", "wdl_client_code").distinct()
    return (
        givers.join(returns, ["email", "et_created_date"], "inner")
        .groupBy("wdl_client_code", month_start("et_created_date").alias("month"))
        .agg(F.count_distinct("email").alias("reactivated"))
    )


def amount_outliers(gifts: DataFrame, factor: int = 10) -> DataFrame:
    """Gifts at least ``factor`` times their entity's lower median amount.

    The exact median is found on (entity, amount, count) rows, folded with
    map-side combining, so a hot entity's gifts are never sorted in one task:
    its distinct amounts are.
    """
    g = gifts.where(F.col("amount").isNotNull() & F.col("entity_id").isNotNull())
    counts = g.groupBy("entity_id", "amount").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("entity_id")
    upto = w.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "entity_id",
        "amount",
        F.sum("_n").over(upto).alias("_cum"),
        (F.sum("_n").over(w) + 1).cast("bigint").alias("_total_plus_1"),
    )
    # lower median: the ceil(n/2)-th smallest amount = first amount whose
    # running count reaches ceil(n/2) = floor((n+1)/2)
    medians = (
        ranked.where(F.col("_cum") >= F.floor(F.col("_total_plus_1") / 2))
        .groupBy("entity_id")
        .agg(F.min("amount").alias("entity_median"))
    )
    joined = g.join(medians, "entity_id", "inner")
    return joined.where(F.col("amount") >= F.col("entity_median") * factor).select(
        "lineitem_id",
        "entity_id",
        "amount",
        F.col("entity_median").cast(S.MONEY).alias("entity_median"),
        F.when(F.col("entity_median") != 0, F.col("amount").cast("double") / F.col("entity_median").cast("double")).alias(
            "ratio"
        ),
    )


def recurring_revenue_by_month(ledger: DataFrame) -> DataFrame:
    """Recurring dollars, active, new and cancelled plans per client and month."""
    return (
        ledger.where(F.col("recurring_type").isin(*RECURRING))
        .groupBy("wdl_client_code", month_start("et_created_date").alias("month"))
        .agg(
            money_sum_or_zero("post_refund_amount").alias("dollars"),
            F.count_distinct("order_number").alias("active_plans"),
            _distinct_when(F.col("recurring_type") == "New", "order_number").alias("new_plans"),
            _distinct_when(F.col("is_recurring_cancelled") == 1, "order_number").alias("cancelled_plans"),
        )
    )


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Of each first-gift month's new donors, how many give in each later month."""
    active = (
        _eligible_donors(ledger)
        .where(F.col("et_created_date").isNotNull())
        .select("email", month_start("et_created_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("email").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "email").select(
        "cohort", (_month_index(F.col("month")) - _month_index(F.col("cohort"))).cast("int").alias("m"), "email"
    )
    per = offsets.groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("donors"))
    return per.join(sizes, "cohort").select(
        "cohort", "m", "donors", "cohort_size", share("donors", "cohort_size").alias("rate")
    )


def monthly_by_client(ledger: DataFrame) -> DataFrame:
    """Dollars, donations, donors and refunds per client, platform and month."""
    return ledger.groupBy(
        "wdl_client_code", _platform().alias("platform"), month_start("et_created_date").alias("month")
    ).agg(
        money_sum_or_zero("post_refund_amount").alias("dollars"),
        F.count_distinct("wdl_transaction_id").alias("donations"),
        F.count_distinct("email").alias("donors"),
        _distinct_when(F.col("is_refunded") == 1, "wdl_transaction_id").alias("refunded"),
    )


def daily_by_platform(ledger: DataFrame) -> DataFrame:
    """Net and gross dollars and donations per client, day and platform."""
    return ledger.groupBy("wdl_client_code", "et_created_date", _platform().alias("platform")).agg(
        money_sum_or_zero("post_refund_amount").alias("dollars"),
        F.count_distinct("wdl_transaction_id").alias("donations"),
        money_sum_or_zero("amount").alias("gross"),
    )


def refund_rate_by_channel(ledger: DataFrame) -> DataFrame:
    """Refund rate and refunded gross dollars per client and channel."""
    refunded = F.col("is_refunded") == 1
    agg = ledger.groupBy("wdl_client_code", F.coalesce("likely_source_type", F.lit("None")).alias("channel")).agg(
        F.count_distinct("wdl_transaction_id").alias("donations"),
        _distinct_when(refunded, "wdl_transaction_id").alias("refunded"),
        money_sum_or_zero(F.when(refunded, F.col("amount") - F.col("post_refund_amount"))).alias("refunded_gross"),
    )
    return agg.select(
        "wdl_client_code", "channel", "donations", "refunded", share("refunded", "donations").alias("refund_rate"),
        "refunded_gross",
    )


def refcode_performance(ledger: DataFrame) -> DataFrame:
    """Per client and refcode (not finance-excluded): donations, dollars,
    donors and the channel of most rows (ties to the smallest name)."""
    return (
        ledger.where(F.col("is_finance_exclusion").eqNullSafe(False))
        .groupBy("wdl_client_code", "refcode")
        .agg(
            F.count_distinct("wdl_transaction_id").alias("donations"),
            money_sum_or_zero("post_refund_amount").alias("dollars"),
            F.count_distinct("email").alias("donors"),
            F.mode("likely_source_type", deterministic=True).alias("channel"),
        )
    )


def ab_test_results(tested: DataFrame) -> DataFrame:
    """Gifts, dollars, average gift and recurring gifts per A/B variation."""
    agg = (
        tested.where(F.col("ab_test_name").isNotNull())
        .groupBy("wdl_client_code", "ab_test_name", "ab_test_variation")
        .agg(
            F.count_distinct("wdl_transaction_id").alias("gifts"),
            money_sum_or_zero("post_refund_amount").alias("dollars"),
            _distinct_when(F.col("recurring_type").isin(*RECURRING), "wdl_transaction_id").alias("recurring_gifts"),
        )
    )
    return agg.select(
        "wdl_client_code", "ab_test_name", "ab_test_variation", "gifts", "dollars",
        ratio_money("dollars", "gifts").alias("avg_gift"), "recurring_gifts",
    )


def duplicate_payload_report(raw: DataFrame) -> DataFrame:
    """Per gift and payload type with repeats: payloads, distinct whole
    payloads and the first and last delivery times.

    Whole rows are first folded to (row, copies), which also collapses the
    repeats before the shuffle, then summed per gift and type.
    """
    whole = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    requested = parse_utc("utc_requested_at")
    return (
        whole.groupBy(F.col("lineitems_lineitem_id").alias("lineitem_id"), "payload_type")
        .agg(
            F.sum("_copies").alias("payloads"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.min(requested).alias("first_requested_at"),
            F.max(requested).alias("last_requested_at"),
        )
        .where(F.col("payloads") > 1)
    )


HOUR_US = 3_600_000_000
# Delay bands in upper bounds of hours, first match wins.
DELAY_BANDS = [("under_1h", 1), ("under_1d", 24), ("under_7d", 24 * 7), ("under_30d", 24 * 30)]


def late_payload_report(staged: DataFrame) -> DataFrame:
    """Payloads per type and delay band, with the largest delay in hours."""
    event = (
        F.when(F.col("payload_type") == "refunds", F.col("utc_refunded_at"))
        .when(F.col("payload_type") == "cancellations", F.col("utc_cancelled_at"))
        .otherwise(F.col("utc_created_at"))
    )
    delay_us = F.timestamp_diff("MICROSECOND", event, F.col("utc_requested_at"))
    band = None
    for name, hours in DELAY_BANDS:
        cond = F.col("_delay") < F.lit(hours * HOUR_US)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = F.when(F.col("_delay").isNull(), F.lit("unknown")).otherwise(band.otherwise(F.lit("over_30d")))
    return (
        staged.select("payload_type", delay_us.alias("_delay"))
        .groupBy("payload_type", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("payloads"), F.max("_delay").alias("_max"))
        .select("payload_type", "band", "payloads", F.floor(F.col("_max") / F.lit(HOUR_US)).cast("bigint").alias("max_delay_hours"))
    )


# ---------------------------------------------------------------- jobs

def donor_lifetime_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return donor_lifetime_summary(ledger_from(spark, folder))


def recurring_plan_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return recurring_plan_summary(current_gifts(staged_from(spark, folder)))


def plan_survival_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return plan_survival_curve(recurring_plan_summary(current_gifts(staged_from(spark, folder))))


def top_donors_by_client_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_donors_by_client(ledger_from(spark, folder))


def cross_client_donors_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_client_donors(ledger_from(spark, folder))


def new_donor_first_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_donor_first_channel(ledger_from(spark, folder))


def donor_reactivation_job(spark: SparkSession, folder: str) -> DataFrame:
    return donor_reactivation(ledger_from(spark, folder))


def amount_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return amount_outliers(current_gifts(staged_from(spark, folder)))


def recurring_revenue_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return recurring_revenue_by_month(ledger_from(spark, folder))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(ledger_from(spark, folder))


def monthly_by_client_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_by_client(ledger_from(spark, folder))


def daily_by_platform_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_by_platform(ledger_from(spark, folder))


def refund_rate_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    return refund_rate_by_channel(ledger_from(spark, folder))


def refcode_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return refcode_performance(ledger_from(spark, folder))


def ab_test_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return ab_test_results(ab_test_gifts(spark, folder))


def duplicate_payload_report_job(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.sources.tables import Inputs

    return duplicate_payload_report(Inputs(spark, folder).payloads)


def late_payload_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_payload_report(staged_from(spark, folder))
