"""Daily reports over the ledger.

``daily_by_category`` totals every ledger row (finance and refunded gifts
included).  ``daily_donor_metrics`` keeps only eligible rows and counts
donors; an email's first gift date is global (across clients) and computed
before any later filter, so a donor is "new" in every group they give to on
that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.metrics import ratio_money, ratio_tenths
from ledgerline.plans.ledger import ledger_from
from ledgerline.sources.exports import export_sorted, read_export
from ledgerline.sources.storage import ensure_checkpoint_dir

CATEGORY_KEYS = [
    "wdl_client_code",
    "et_created_date",
    "likely_source_type",
    "form_managing_entity_committee_name",
    "committee_name",
    "recurring",
]
DONOR_KEYS = ["wdl_client_code", "et_created_date", "likely_source_type", "committee_name"]


def daily_by_category(ledger: DataFrame) -> DataFrame:
    """Dollars and distinct donations per client, Eastern day, channel,
    committees and recurring type.  A NULL channel or recurring type is shown
    (and grouped) as the text ``None``."""
    labelled = ledger.select(
        "wdl_client_code",
        "et_created_date",
        F.coalesce("likely_source_type", F.lit("None")).alias("likely_source_type"),
        "form_managing_entity_committee_name",
        "committee_name",
        F.coalesce("recurring_type", F.lit("None")).alias("recurring"),
        "post_refund_amount",
        "wdl_transaction_id",
    )
    return labelled.groupBy(*CATEGORY_KEYS).agg(
        F.sum("post_refund_amount").cast(S.MONEY_SUM).alias("dollars_raised"),
        F.count_distinct("wdl_transaction_id").alias("number_of_donations"),
    )


def is_eligible() -> Column:
    """Counts for donor metrics: not finance-excluded, positive net, known channel."""
    return (
        F.col("is_finance_exclusion").eqNullSafe(False)
        & F.coalesce(F.col("post_refund_amount") > 0, F.lit(False))
        & F.col("likely_source_type").isNotNull()
    )


def eligible_gifts(ledger: DataFrame) -> DataFrame:
    """Ledger rows that count for donor metrics, unchanged, repeats kept."""
    return ledger.where(is_eligible())


def first_gift_dates(eligible: DataFrame) -> DataFrame:
    """Each donor email's earliest eligible Eastern date, across clients.

    An aggregate rather than a window over email: partial aggregation folds
    a very active donor's rows before the shuffle, so no task holds them all.
    """
    return (
        eligible.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("et_created_date").alias("first_date"))
    )


def first_donation_date(eligible: DataFrame) -> DataFrame:
    """Per email (NULL included): first eligible date, the smallest client
    giving on it, and the number of eligible rows."""
    per_day = eligible.groupBy("email", "et_created_date").agg(
        F.min("wdl_client_code").alias("_client"), F.count(F.lit(1)).alias("_rows")
    )
    first = F.min(F.struct(F.col("et_created_date").isNull(), "et_created_date", "_client"))
    return per_day.groupBy("email").agg(
        first.alias("_first"), F.sum("_rows").alias("eligible_gifts")
    ).select(
        "email",
        F.col("_first.et_created_date").alias("first_date"),
        F.col("_first._client").alias("first_client"),
        "eligible_gifts",
    )


def daily_donor_metrics(ledger: DataFrame) -> DataFrame:
    """Donor and recurring metrics per client, Eastern day, channel, committee.

    Distinct counts over two different columns (transactions and emails) are
    computed as two pre-aggregations instead of one multi-distinct
    aggregate: rows are first folded per (group, transaction) and per
    (group, email), each with map-side combining, then summed per group.
    That keeps the counts exact without expanding every row once per
    distinct expression, and a hot donor is folded before any shuffle.

    The eligible projection feeds three branches (transactions, donors,
    first dates); it is checkpointed once to the shared folder so the
    upstream build runs once instead of once per branch.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    e = eligible_gifts(ledger).select(
        *DONOR_KEYS,
        "wdl_transaction_id",
        "email",
        "post_refund_amount",
        "recurring_type",
        "recurring_gift_seq",
        "is_recurring_cancelled",
    ).checkpoint()
    recurring = F.col("recurring_type").isNotNull() & (F.col("recurring_type") != "One-time")
    cancelled = F.col("is_recurring_cancelled") == 1
    seq = F.col("recurring_gift_seq")

    per_txn = e.groupBy(*DONOR_KEYS, "wdl_transaction_id").agg(
        F.sum("post_refund_amount").alias("_dollars"),
        F.sum(F.when(recurring, F.col("post_refund_amount"))).alias("_rec_dollars"),
        F.max(recurring).alias("_is_rec"),
        F.sum(F.when(recurring, seq)).alias("_rec_seq_sum"),
        F.count(F.when(recurring, seq)).alias("_rec_seq_n"),
        F.sum(F.when(cancelled, seq)).alias("_can_seq_sum"),
        F.count(F.when(cancelled, seq)).alias("_can_seq_n"),
    )
    txn = F.col("wdl_transaction_id")
    money = per_txn.groupBy(*DONOR_KEYS).agg(
        F.count(txn).alias("number_of_donations"),
        F.sum("_dollars").cast(S.MONEY_SUM).alias("dollars_raised"),
        F.sum("_rec_dollars").alias("_rec_dollars"),
        F.count(F.when(F.col("_is_rec"), txn)).alias("_rec_txn"),
        F.sum("_rec_seq_sum").alias("_rec_seq_sum"),
        F.sum("_rec_seq_n").alias("_rec_seq_n"),
        F.sum("_can_seq_sum").alias("_can_seq_sum"),
        F.sum("_can_seq_n").alias("_can_seq_n"),
    )

    donors = e.where(F.col("email").isNotNull())
    per_email = donors.groupBy(*DONOR_KEYS, "email").agg(
        F.max(F.col("recurring_type") == "New").alias("_new_recurring")
    )
    per_email = per_email.join(first_gift_dates(e), "email", "inner")
    people = per_email.groupBy(*DONOR_KEYS).agg(
        F.count(F.lit(1)).alias("unique_donors"),
        F.count(F.when(F.col("first_date") == F.col("et_created_date"), 1)).alias("new_donors"),
        F.count(F.when(F.col("_new_recurring"), 1)).alias("new_recurring_donors"),
    )

    cond = [money[k].eqNullSafe(people[k]) for k in DONOR_KEYS]
    joined = money.join(people, cond, "left")
    return joined.select(
        *[money[k] for k in DONOR_KEYS],
        "number_of_donations",
        "dollars_raised",
        ratio_money("dollars_raised", "number_of_donations").alias("avg_donation_size"),
        F.coalesce(people["unique_donors"], F.lit(0)).alias("unique_donors"),
        F.coalesce(people["new_donors"], F.lit(0)).alias("new_donors"),
        F.coalesce(people["new_recurring_donors"], F.lit(0)).alias("new_recurring_donors"),
        ratio_money("_rec_dollars", "_rec_txn").alias("avg_recurring_donation_size"),
        ratio_tenths("_rec_seq_sum", "_rec_seq_n").alias("avg_recurring_sequence_length"),
        ratio_tenths("_can_seq_sum", "_can_seq_n").alias("avg_sequence_at_cancellation"),
    )


# ---------------------------------------------------------------- jobs

def daily_by_category_compute(spark: SparkSession, folder: str) -> DataFrame:
    return daily_by_category(ledger_from(spark, folder))


def daily_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report and store it clustered by client, sorted by channel."""
    from ledgerline.sources.storage import publish_table

    return publish_table(
        daily_by_category_compute(spark, folder),
        "daily_by_category",
        cluster_by=["wdl_client_code"],
        sort_by=["likely_source_type"],
    )


def daily_donor_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the donor metrics and store them clustered by client."""
    from ledgerline.sources.storage import publish_table

    return publish_table(
        daily_donor_metrics(ledger_from(spark, folder)),
        "daily_donor_metrics",
        cluster_by=["wdl_client_code"],
        sort_by=["likely_source_type"],
    )


def report_order(newest_first: bool) -> list[Column]:
    """How the spreadsheet shows a report: by client, then day, then channel."""
    day = F.col("et_created_date")
    return [F.col("wdl_client_code"), day.desc_nulls_first() if newest_first else day.asc_nulls_last(), F.col("likely_source_type")]


def export_sorted_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export both daily reports as ordered text and return the exported rows of the report by category."""
    ensure_checkpoint_dir(spark)
    ledger = ledger_from(spark, folder).checkpoint()
    by_category = daily_by_category(ledger)
    export_sorted(daily_donor_metrics(ledger), "daily_donor_metrics_export", report_order(newest_first=False))
    path = export_sorted(by_category, "daily_by_category_export", report_order(newest_first=True))
    return read_export(spark, path, by_category.schema)


def eligible_gifts_job(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_gifts(ledger_from(spark, folder))


def first_donation_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_donation_date(eligible_gifts(ledger_from(spark, folder)))
