"""Data tests find planted faults and pass clean input.

Lookup rows below are made up for the test.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.plans import quality, staging
from ledgerline.plans.quality import Models
from ledgerline.sources.tables import PAYLOADS, read_table


def test_repeated_transactions_are_found(spark):
    ledger = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "wdl_transaction_id string")
    assert [tuple(r) for r in quality.check_unique_transactions(ledger).collect()] == [("a", 2)]


def test_bars_inside_keys_do_not_merge_them(spark):
    codes = spark.createDataFrame([], S.CLIENT_CODES_SCHEMA)
    finance = spark.createDataFrame([("A|B", "C", True), ("A", "B|C", True)], S.FINANCE_EXCLUSIONS_SCHEMA)
    labels = spark.createDataFrame([], S.SOURCE_CATEGORIES_SCHEMA)
    assert quality.check_lookup_key_repeats(codes, finance, labels).count() == 0


def test_unreadable_payloads_are_set_aside(spark, odd):
    raw = read_table(spark, odd, PAYLOADS)
    # amounts and types damaged on purpose for the test
    damaged = raw.withColumn("lineitems_amount", F.when(F.col("lineitems_lineitem_id") % 5 == 0, "12 or so").otherwise(F.col("lineitems_amount")))
    report = staging.validate_payloads(damaged, "test_quarantine", "test_staged")
    assert report.where("lineitem_id % 5 = 0 and not bad_money").count() == 0
    assert report.where("bad_money").count() >= raw.where("lineitems_lineitem_id % 5 = 0").count() > 0
    assert spark.table("test_quarantine").count() == report.count()
    assert spark.table("test_staged").count() + report.count() == raw.count()


def test_repeated_crosswalk_row_is_found(spark):
    codes = spark.createDataFrame([(1, "AAA"), (1, "AAA"), (2, "BBB")], S.CLIENT_CODES_SCHEMA)
    finance = spark.createDataFrame([("AAA", "AB1", True), ("AAA", "AB1", True), ("AAA", "AB1", False)],
                                    S.FINANCE_EXCLUSIONS_SCHEMA)
    labels = spark.createDataFrame([("AAA", None, "x", "Email"), ("AAA", "", "x", "Ads")], S.SOURCE_CATEGORIES_SCHEMA)
    got = {tuple(r) for r in quality.check_lookup_key_repeats(codes, finance, labels).collect()}
    assert got == {
        ("entity_client_codes", "1", 2, 1),
        ("finance_exclusions", "AAA|AB1", 2, 1),
        ("source_categories", "AAA||x", 2, 2),
    }


def test_accepted_values_and_dollars_without_donations(spark):
    ledger = spark.createDataFrame(
        [("New", "Mail"), ("One-time", "Email"), ("Weekly", None), (None, "")], "recurring_type string, likely_source_type string"
    )
    got = {tuple(r) for r in quality.check_accepted_values(ledger).collect()}
    assert got == {("recurring_type", "Weekly", 1), ("likely_source_type", "Mail", 1), ("likely_source_type", "", 1)}
    daily = spark.createDataFrame([(Decimal("5.00"), 0), (Decimal("0.00"), 0), (Decimal("5.00"), 1)],
                                  "dollars_raised decimal(30,2), number_of_donations bigint")
    assert quality.check_dollars_without_donations(daily).count() == 1


def test_run_data_tests_has_twelve_rows(spark, sf001):
    m = Models(spark, sf001)
    rows = {r.check_name: r.failures for r in quality.run_data_tests(m.raw, m.reconciled, m.gifts, m.attributed, m.ledger).collect()}
    assert len(rows) == 12
    assert rows["gift_unique"] == 0 and rows["gift_not_null"] == 0 and rows["version_unique"] == 0


def test_ledger_reconciles(spark, sf001):
    m = Models(spark, sf001)
    for r in quality.check_ledger_reconciles(m.ledger, m.attributed, m.store_rows, m.daily, m.metrics).collect():
        assert r.ledger_rows == r.source_rows
        assert r.ledger_dollars == r.report_dollars
        assert r.eligible_dollars == r.metrics_dollars
