"""The project's data tests and reconciliation checks over the built models.

Every check is an aggregation returning its violations or counts, so it
runs over whole tables on the cluster; an empty violation table passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.operators.quality import repeated_values, values_outside
from ledgerline.plans.attribution import attribute_gifts, finance_rows
from ledgerline.plans.gifts import current_gifts, reconcile_events, staged_from
from ledgerline.plans.ledger import donation_ledger, store_rows_from
from ledgerline.plans.reports import daily_by_category, daily_donor_metrics, eligible_gifts
from ledgerline.plans.staging import stage_payloads
from ledgerline.sources.storage import ensure_checkpoint_dir
from ledgerline.sources.tables import Inputs


def check_unique_transactions(ledger: DataFrame) -> DataFrame:
    """Transaction ids on more than one ledger row."""
    return repeated_values(ledger, "wdl_transaction_id", "wdl_transaction_id")


def version_key() -> F.Column:
    return F.concat(F.col("lineitem_id").cast("string"), F.lit("-"), F.col("most_recent").cast("string"))


def check_unique_gift_versions(reconciled: DataFrame) -> DataFrame:
    """Version keys (line item, dash, version number) that repeat."""
    return repeated_values(reconciled, version_key(), "version_key")


def check_accepted_values(ledger: DataFrame) -> DataFrame:
    """Ledger values outside the declared sets for recurring type and channel."""
    return values_outside(ledger, "recurring_type", S.RECURRING_TYPES).select(
        F.lit("recurring_type").alias("column_name"), "bad_value", "rows"
    ).unionByName(
        values_outside(ledger, "likely_source_type", S.CHANNELS).select(
            F.lit("likely_source_type").alias("column_name"), "bad_value", "rows"
        )
    )


def check_dollars_without_donations(daily: DataFrame) -> DataFrame:
    """Report rows showing dollars raised but no counted donations."""
    return daily.where((F.col("dollars_raised") > 0) & (F.col("number_of_donations") == 0))


def check_lookup_key_repeats(codes: DataFrame, finance: DataFrame, categories: DataFrame) -> DataFrame:
    """Join keys repeated in the hand-kept lookups, with whole-row repeats.

    Missing parts of a key count as empty text.  Rows are grouped on the parts
    themselves, so a bar inside a value never merges two keys.
    """
    def repeats(df: DataFrame, name: str, *parts: str) -> DataFrame:
        whole = F.struct(*[F.col(c) for c in df.columns])
        keys = [F.coalesce(F.col(p).cast("string"), F.lit("")).alias(f"_{p}") for p in parts]
        return (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), F.concat_ws("|", *[f"_{p}" for p in parts]).alias("key_text"), "rows", "distinct_rows")
        )

    return reduce(
        DataFrame.unionByName,
        [
            repeats(codes, "entity_client_codes", "entity_id"),
            repeats(finance_rows(finance), "finance_exclusions", "wdl_client_code", "order_number"),
            repeats(categories, "source_categories", "wdl_client_code", "refcode", "form_name"),
        ],
    )


def null_key_counts(pairs: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(model, column_name, null_rows) for each (model, column, frame)."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("null_rows")).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"), "null_rows"
            )
            for model, column, df in pairs
        ],
    )


def check_not_null_keys(raw: DataFrame, gifts: DataFrame, attributed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows with a missing key in each built model; all five rows always."""
    return null_key_counts(
        [
            ("donation_payloads", "lineitems_lineitem_id", raw),
            ("current_gifts", "lineitem_id", gifts),
            ("attribute_gifts", "wdl_transaction_id", attributed),
            ("donation_ledger", "wdl_transaction_id", ledger),
            ("donation_ledger", "wdl_client_code", ledger),
        ]
    )


def _sum_by_client(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.groupBy("wdl_client_code").agg(F.sum(column).alias(name))


def check_ledger_reconciles(
    ledger: DataFrame, attributed: DataFrame, store_rows: DataFrame, daily: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Per ledger client: rows and dollars of the ledger, its inputs and both
    reports, side by side so the laws can be read off each row."""
    clients = ledger.groupBy("wdl_client_code").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("post_refund_amount").alias("ledger_dollars")
    )
    sources = (
        attributed.select("wdl_client_code")
        .unionByName(store_rows.select("wdl_client_code"))
        .groupBy("wdl_client_code")
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    parts = [
        sources,
        _sum_by_client(daily, "dollars_raised", "report_dollars"),
        _sum_by_client(eligible_gifts(ledger), "post_refund_amount", "eligible_dollars"),
        _sum_by_client(metrics, "dollars_raised", "metrics_dollars"),
    ]
    out = clients
    for i, p in enumerate(parts):
        p = p.withColumnRenamed("wdl_client_code", f"_client_{i}")
        out = out.join(p, out["wdl_client_code"].eqNullSafe(p[f"_client_{i}"]), "left").drop(f"_client_{i}")

    def money(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(S.MONEY_SUM).alias(c)

    return out.select(
        "wdl_client_code",
        "ledger_rows",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        money("ledger_dollars"),
        money("report_dollars"),
        money("eligible_dollars"),
        money("metrics_dollars"),
    )


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def run_data_tests(raw: DataFrame, reconciled: DataFrame, gifts: DataFrame, attributed: DataFrame, ledger: DataFrame) -> DataFrame:
    """The twelve declared tests with their failure counts; zero passes.

    Unique tests count distinct repeated values, not-null tests count rows,
    accepted-value tests count distinct values outside the set.
    """
    checks = [
        _count(raw.where(F.col("lineitems_lineitem_id").isNull()), "stage_lineitem_not_null"),
        _count(repeated_values(reconciled, version_key()), "version_unique"),
        _count(reconciled.where(version_key().isNull()), "version_not_null"),
        _count(repeated_values(gifts, "lineitem_id"), "gift_unique"),
        _count(gifts.where(F.col("lineitem_id").isNull()), "gift_not_null"),
        _count(repeated_values(attributed, "wdl_transaction_id"), "attributed_unique"),
        _count(attributed.where(F.col("wdl_transaction_id").isNull()), "attributed_not_null"),
        _count(repeated_values(ledger, "wdl_transaction_id"), "ledger_unique"),
        _count(ledger.where(F.col("wdl_transaction_id").isNull()), "ledger_not_null"),
        _count(ledger.where(F.col("wdl_client_code").isNull()), "ledger_client_not_null"),
        _count(values_outside(ledger, "recurring_type", S.RECURRING_TYPES), "recurring_type_accepted"),
        _count(values_outside(ledger, "likely_source_type", S.CHANNELS), "channel_accepted"),
    ]
    return reduce(DataFrame.unionByName, checks)


# ---------------------------------------------------------------- jobs

class Models:
    """The built models of one dataset folder.

    Current gifts feed every later model and most checks read several
    models, so they are checkpointed once to the shared folder; each check
    then starts from stored gifts instead of rebuilding them per branch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ensure_checkpoint_dir(spark)
        self.inputs = Inputs(spark, folder)
        self.raw = self.inputs.payloads
        self.staged = stage_payloads(self.raw)
        self.gifts = current_gifts(self.staged).checkpoint()
        self.attributed = attribute_gifts(
            self.gifts, self.inputs.client_codes, self.inputs.finance_exclusions, self.inputs.source_categories
        )
        self.store_rows = store_rows_from(self.inputs)
        self.ledger = donation_ledger(self.attributed, self.store_rows)

    @property
    def reconciled(self) -> DataFrame:
        return reconcile_events(self.staged)

    @property
    def daily(self) -> DataFrame:
        return daily_by_category(self.ledger)

    @property
    def metrics(self) -> DataFrame:
        return daily_donor_metrics(self.ledger)


def check_unique_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique_transactions(Models(spark, folder).ledger)


def check_unique_gift_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique_gift_versions(reconcile_events(staged_from(spark, folder)))


def check_not_null_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    return check_not_null_keys(m.raw, m.gifts, m.attributed, m.ledger)


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_accepted_values(Models(spark, folder).ledger)


def check_dollars_without_donations_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_dollars_without_donations(Models(spark, folder).daily)


def check_lookup_key_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return check_lookup_key_repeats(i.client_codes, i.finance_exclusions, i.source_categories)


def check_ledger_reconciles_job(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    return check_ledger_reconciles(m.ledger, m.attributed, m.store_rows, m.daily, m.metrics)


def run_data_tests_job(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    return run_data_tests(m.raw, m.reconciled, m.gifts, m.attributed, m.ledger)
