"""The whole model build, and the ways the ledger is published.

``build_reporting_models`` stores each model as a table before building the
next one from the stored copy, so every model is computed once and each
stage's plan starts from files rather than the whole lineage.  Every table
is replaced by writing a complete new version and only then moving the
catalog name, so a rerun after a stop part way never leaves a partial or
doubled table: the unfinished version is simply never referenced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.attribution import attribute_gifts
from ledgerline.plans.gifts import current_gifts
from ledgerline.plans.ledger import donation_ledger, store_rows_from
from ledgerline.plans.reports import daily_by_category, daily_donor_metrics
from ledgerline.plans.staging import stage_payloads
from ledgerline.session import prepare_session
from ledgerline.sources.storage import new_version_path, publish_model, publish_table, shared_dir, write_clustered
from ledgerline.sources.tables import Inputs

MODEL_ORDER = ["current_gifts", "attribute_gifts", "donation_ledger", "daily_by_category", "daily_donor_metrics"]


def build_reporting_models(spark: SparkSession, folder: str, root: str | None = None, prefix: str = "") -> DataFrame:
    """Build and store the five models in dependency order.

    Returns one row per stored model with the number of rows stored.  Inputs
    are read with their declared schemas; storefront tables are discovered
    from the relation listing before the ledger is built; the session time
    zone is pinned to UTC first.
    """
    prepare_session(spark)
    inputs = Inputs(spark, folder)
    # storefront tables are discovered from the relation listing here,
    # before any model is built
    store_rows = store_rows_from(inputs)

    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame, **layout) -> DataFrame:
        stored[name] = publish_table(df, prefix + name, root, **layout)
        return stored[name]

    gifts = keep("current_gifts", current_gifts(stage_payloads(inputs.payloads)), cluster_by=["lineitem_id"])
    attributed = keep(
        "attribute_gifts",
        attribute_gifts(gifts, inputs.client_codes, inputs.finance_exclusions, inputs.source_categories),
        cluster_by=["wdl_transaction_id"],
    )
    ledger = keep("donation_ledger", donation_ledger(attributed, store_rows), cluster_by=["wdl_transaction_id"])
    keep("daily_by_category", daily_by_category(ledger), cluster_by=["wdl_client_code"], sort_by=["likely_source_type"])
    keep("daily_donor_metrics", daily_donor_metrics(ledger), cluster_by=["wdl_client_code"], sort_by=["likely_source_type"])

    counts = [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name in MODEL_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_ledger_table(spark: SparkSession, folder: str, as_table: bool = True, name: str = "donation_ledger") -> DataFrame:
    """Publish the ledger as a view or as a stored table; return what
    readers of ``name`` see."""
    from ledgerline.plans.ledger import ledger_from

    return publish_model(ledger_from(spark, folder), name, as_table)


def write_clustered_ledger(ledger: DataFrame, path: str, num_files: int | None = None) -> DataFrame:
    """Write the ledger clustered by transaction id, sorted within each file,
    replacing ``path``; return the rows read back."""
    write_clustered(ledger, path, ["wdl_transaction_id"], num_files=num_files)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(path)


# ---------------------------------------------------------------- jobs

def build_reporting_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_reporting_models(spark, folder)


def publish_ledger_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_ledger_table(spark, folder, as_table=True)


def write_clustered_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.plans.ledger import ledger_from

    path = new_version_path(f"{shared_dir(spark)}/tables", "donation_ledger_clustered")
    return write_clustered_ledger(ledger_from(spark, folder), path)
