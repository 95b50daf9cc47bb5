"""Storefront table discovery rules on a made-up relation listing."""

from ledgerline import schemas as S
from ledgerline.plans.ledger import open_discovered_store_tables
from ledgerline.sources.relations import discover_tables

LISTING = [
    ("dbt_aaa", "precore_shopify__orders_v2", "BASE TABLE"),
    ("DBT_BBB", "PRECORE_SHOPIFY__ORDERS_V2", "BASE TABLE"),
    ("dbt_aaa", "precore_shopify__orders_v2", "BASE TABLE"),
    ("dbt_aaa", "precore_shopify__orders_v1", "BASE TABLE"),
    ("dbt_aaa_dev", "precore_shopify__orders_v2", "BASE TABLE"),
    ("dbt_mcdevitt", "precore_shopify__orders_v2", "BASE TABLE"),
    ("dbtx_ccc", "precore_shopify__orders_v2", "VIEW"),
    ("analytics", "precore_shopify__orders_v2", "BASE TABLE"),
    ("dbt_ccc", "precore_shopify__orders_v2_backup", "BASE TABLE"),
]


def found(spark, **kw):
    df = spark.createDataFrame(LISTING, S.RELATIONS_SCHEMA)
    return {tuple(r) for r in discover_tables(df, **kw).collect()}


def test_default_rules(spark):
    assert found(spark) == {
        ("dbt_aaa", "precore_shopify__orders_v2"),
        ("DBT_BBB", "PRECORE_SHOPIFY__ORDERS_V2"),
        ("dbtx_ccc", "precore_shopify__orders_v2"),
    }


def test_dev_schemas_kept_in_dev_mode(spark):
    got = found(spark, include_dev=True)
    assert ("dbt_aaa_dev", "precore_shopify__orders_v2") in got
    assert ("dbt_mcdevitt", "precore_shopify__orders_v2") in got


def test_lists_and_excludes(spark):
    assert found(spark, table=["precore_shopify__orders_v1"]) == {("dbt_aaa", "precore_shopify__orders_v1")}
    got = found(spark, table_include=["precore_shopify__orders_v2_backup"], schema_exclude=["DBT_BBB"])
    assert ("dbt_ccc", "precore_shopify__orders_v2_backup") in got and ("DBT_BBB", "PRECORE_SHOPIFY__ORDERS_V2") not in got
    got = found(spark, table_include=["precore_shopify__orders_v2_backup"], table_exclude=["precore_shopify__orders_v2_backup"])
    assert ("dbt_ccc", "precore_shopify__orders_v2_backup") not in got


def test_no_match_is_empty(spark):
    assert found(spark, schema_pattern="nothing_%") == set()


def test_selected_tables_are_opened_once_and_no_others(spark):
    """Tables are read under any spelling, repeats inside a table stay, and missing columns are NULL."""
    spark.sql("CREATE DATABASE IF NOT EXISTS dbt_aaa")
    spark.sql("CREATE DATABASE IF NOT EXISTS dbt_bbb")
    orders = spark.createDataFrame([("1.5", "AAA", 7), ("1.5", "AAA", 7)], "amount string, WDL_client_code string, transaction_id int")
    orders.write.mode("overwrite").saveAsTable("dbt_aaa.precore_shopify__orders_v2")
    orders.limit(1).write.mode("overwrite").saveAsTable("dbt_bbb.precore_shopify__orders_v2")
    listed = [*LISTING[:6], ("Dbt_Aaa", "precore_shopify__orders_v2", "VIEW")]  # the others have no stored table
    got = open_discovered_store_tables(spark.createDataFrame(listed, S.RELATIONS_SCHEMA))
    assert got.schema.names == S.LEDGER_NAMES and [f.dataType for f in got.schema] == [f.dataType for f in S.LEDGER_SCHEMA]
    assert [(r.wdl_client_code, r.transaction_id, str(r.amount), r.email) for r in got.collect()] == [("AAA", 7, "1.50", None)] * 3
    nothing = open_discovered_store_tables(spark.createDataFrame(LISTING[3:5], S.RELATIONS_SCHEMA))
    assert nothing.schema.names == S.LEDGER_NAMES and nothing.count() == 0
