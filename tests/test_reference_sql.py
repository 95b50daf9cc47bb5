"""The core Spark jobs agree row for row with their plain-SQL statements."""

import pytest

from helpers import assert_same_rows, duck, duck_rows, rows_of
from ledgerline.plans import attribution, gifts, ledger, reports, staging
from ledgerline.plans.reference_sql import BY_QUERY

COMPUTE = {
    "current_gifts": gifts.current_gifts_compute,
    "attribute_gifts": attribution.attribute_gifts_job,
    "donation_ledger": ledger.ledger_from,
    "daily_by_category": reports.daily_by_category_compute,
    "daily_donor_metrics": lambda s, f: reports.daily_donor_metrics(ledger.ledger_from(s, f)),
    "parse_money": staging.parse_money_job,
    "clean_emails": staging.clean_emails_job,
    "clean_phones": staging.clean_phones_job,
    "parse_payload_times": staging.parse_payload_times_job,
    "discover_store_tables": ledger.discover_store_tables_job,
    "normalize_codes": staging.normalize_codes_job,
    "cancellation_state": gifts.cancellation_state_job,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(COMPUTE))
def test_matches_reference_sql(spark, name, dataset):
    from helpers import data_root

    folder = f"{data_root()}/{dataset}"
    df = COMPUTE[name](spark, folder)
    expected = duck_rows(duck(folder), BY_QUERY[name], df.columns)
    assert_same_rows(expected, rows_of(df))
