"""The cross-platform donation ledger: processor gifts plus storefront orders.

Storefront orders come from per-client tables found through the relation
listing.  Their columns drift (order, type, presence), so each table is cast
to the ledger schema by name before the union; a missing column becomes a
typed NULL.  Nothing is deduplicated here; the data tests report repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.plans.attribution import attributed_from
from ledgerline.sources.relations import discover_tables, open_tables
from ledgerline.sources.tables import SHOP_ORDERS, SHOP_ORDERS_LEGACY, Inputs


def conform_store_orders(orders: DataFrame) -> DataFrame:
    """One storefront export in the ledger's 22 columns and types.

    Every order is a one-time gift with sequence 0 and no finance exclusion;
    a numeric order number becomes its plain decimal text; the email stays
    as exported.
    """
    present = set(orders.columns)

    def c(name: str, dtype) -> F.Column:
        return F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)

    return orders.select(
        c("wdl_client_code", "string").alias("wdl_client_code"),
        c("wdl_transaction_id", "string").alias("wdl_transaction_id"),
        c("order_id", "bigint").alias("transaction_id"),
        c("order_number", "string").alias("order_number"),
        F.lit(None).cast("string").alias("committee_name"),
        F.lit(None).cast("string").alias("form_managing_entity_committee_name"),
        c("utc_created_at", "timestamp_ntz").alias("utc_created_at"),
        c("et_created_at", "timestamp_ntz").alias("et_created_at"),
        c("et_created_at", "timestamp_ntz").cast("date").alias("et_created_date"),
        c("total_amount", S.MONEY).alias("amount"),
        c("post_refund_total_amount", S.MONEY).alias("post_refund_amount"),
        c("email_address", "string").alias("email"),
        F.lit(False).alias("is_recurring"),
        F.lit("One-time").alias("recurring_type"),
        F.lit(0).alias("recurring_gift_seq"),
        F.lit(None).cast("int").alias("is_recurring_cancelled"),
        c("is_refunded", "boolean").cast("int").alias("is_refunded"),
        c("source_type", "string").alias("source_type"),
        c("likely_source_type", "string").alias("likely_source_type"),
        c("refcode", "string").alias("refcode"),
        c("form_name", "string").alias("form_name"),
        F.lit(False).alias("is_finance_exclusion"),
    )


def union_store_tables(spark: SparkSession, tables: Sequence[DataFrame]) -> DataFrame:
    """Append any number of storefront exports as ledger rows; none gives an
    empty frame with the ledger schema."""
    if not tables:
        return spark.createDataFrame([], S.LEDGER_SCHEMA)
    return reduce(DataFrame.unionByName, [conform_store_orders(t) for t in tables])


def as_ledger_rows(table: DataFrame) -> DataFrame:
    """A prepared storefront table in the ledger's columns and types, matched by name; a missing column is NULL."""
    present = {c.lower() for c in table.columns}
    return table.select(
        *[(F.col(c) if c in present else F.lit(None)).cast(kind).alias(c) for c, kind in S.LEDGER_COLUMNS]
    )


def open_discovered_store_tables(relations: DataFrame) -> DataFrame:
    """Storefront orders of every table that discovery selects from the listing.

    Each selected table is opened by its name in the catalog and read once.
    Orders repeated within a table or held by several tables stay repeated;
    without a selected table there are no rows.
    """
    tables = open_tables(discover_tables(relations))
    nothing = relations.sparkSession.createDataFrame([], S.LEDGER_SCHEMA)
    return reduce(DataFrame.unionByName, [as_ledger_rows(t) for t in tables]) if tables else nothing


def donation_ledger(attributed: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Processor rows followed by storefront rows; repeats are kept."""
    return attributed.select(*S.LEDGER_NAMES).unionByName(store_rows.select(*S.LEDGER_NAMES))


def resolve_store_tables(discovered: DataFrame, exports: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Open the storefront tables a discovery selected.

    ``exports`` maps a consolidated export to the tables it holds; in the
    dataset folder layout the current-layout and legacy-layout exports hold
    the orders of every discovered client schema, so they are read whenever
    discovery finds at least one table.  Only the relation names reach the
    driver, never rows.
    """
    found = discovered.limit(1).count() > 0
    return list(exports.values()) if found else []


def stage_store_orders_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per storefront export: repeated rows, missing ids, shared ids, dates
    inconsistent with the order time, missing totals."""
    from ledgerline.functions import utc_to_eastern

    checks = []
    for name, t in tables.items():
        et = F.col("et_created_at")
        bad_date = (
            (F.year(et) != F.col("et_created_year"))
            | (F.month(et) != F.col("et_created_month"))
            | (F.trunc(et.cast("date"), "month") != F.col("et_created_month_trunc"))
            | ~et.eqNullSafe(utc_to_eastern("utc_created_at"))
        )
        totals = t.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("order_id").isNull() | F.col("wdl_transaction_id").isNull(), 1)).alias("null_ids"),
            F.count(F.when(F.coalesce(bad_date, F.lit(True)), 1)).alias("bad_dates"),
            F.count(F.when(F.col("total_amount").isNull(), 1)).alias("null_totals"),
        )
        distinct_rows = t.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        shared = (
            t.where(F.col("wdl_transaction_id").isNotNull())
            .groupBy("wdl_transaction_id")
            .count()
            .where("count > 1")
            .agg(F.count(F.lit(1)).alias("shared_ids"))
        )
        checks.append(
            totals.crossJoin(distinct_rows)
            .crossJoin(shared)
            .select(
                F.lit(name).alias("source"),
                "rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "null_ids",
                "shared_ids",
                "bad_dates",
                "null_totals",
            )
        )
    return reduce(DataFrame.unionByName, checks)


# ---------------------------------------------------------------- jobs

def store_rows_from(inputs: Inputs) -> DataFrame:
    discovered = discover_tables(inputs.relations)
    return union_store_tables(inputs.spark, resolve_store_tables(discovered, inputs.store_tables()))


def ledger_from(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return donation_ledger(attributed_from(spark, folder), store_rows_from(inputs))


def discover_store_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return discover_tables(Inputs(spark, folder).relations)


def union_store_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return union_store_tables(spark, [inputs.table(SHOP_ORDERS), inputs.table(SHOP_ORDERS_LEGACY)])


def donation_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger and store it clustered by transaction id."""
    from ledgerline.sources.storage import publish_table

    return publish_table(
        ledger_from(spark, folder),
        "donation_ledger",
        cluster_by=["wdl_transaction_id"],
    )


def stage_store_orders_check_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return stage_store_orders_check(
        {SHOP_ORDERS: inputs.table(SHOP_ORDERS), SHOP_ORDERS_LEGACY: inputs.table(SHOP_ORDERS_LEGACY)}
    )
