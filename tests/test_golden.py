"""A small worked example through every model, with hand-derived results.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline import schemas as S
from ledgerline.plans.attribution import attribute_gifts
from ledgerline.plans.gifts import current_gifts, reconcile_events
from ledgerline.plans.ledger import donation_ledger, union_store_tables
from ledgerline.plans.reports import daily_by_category, daily_donor_metrics
from ledgerline.plans.staging import stage_payloads

# type, item, order, entity, paid at, event time, amount, email, period, seq, refcode, form
PAYLOADS = [
    ("donations", 1, "AB1", 100, "2024-03-09T23:30:00-05:00", None, "1,000.00", "A@Example.org", "once", 0, "EM_Launch", "Main"),
    ("donations", 1, "AB1", 100, "2024-03-09T23:30:00-05:00", None, "1,000.00", "A@Example.org", "once", 0, "EM_Launch", "Main"),
    ("donations", 2, "AB2", 100, "2024-03-10T03:00:00-04:00", None, "25.00", "b@example.org", "once", 0, "ads_fb", "main"),
    ("refunds", 2, "AB2", 100, "2024-03-10T03:00:00-04:00", "2024-03-12T10:00:00-04:00", "25.00", "b@example.org", "once", 0, "ads_fb", "main"),
    ("donations", 3, "AB3", 100, "2024-03-10T12:00:00-04:00", None, "10.00", "c@example.org", "monthly", 0, "em_1", "main"),
    ("donations", 4, "AB3", 100, "2024-04-10T12:00:00-04:00", None, "10.00", "c@example.org", "monthly", 1, "em_1", "main"),
    ("cancellations", 4, "AB3", 100, "2024-04-10T12:00:00-04:00", "2024-04-20T09:00:00-04:00", "10.00", "c@example.org", "monthly", 1, "em_1", "main"),
    ("donations", 5, "AB4", 100, "2024-03-10T13:00:00-04:00", None, "10.01", "a@example.org", "weekly", 3, "em_2", "main"),
    ("donations", 6, "AB5", 100, "2024-03-10T14:00:00-04:00", None, "5,000.00", "d@example.org", "once", 0, "em_1", "main"),
    ("donations", 7, "AB6", 999, "2024-03-10T15:00:00-04:00", None, "5.00", None, "once", 0, None, "ActBlue Express Donor Dashboard Contribution"),
    ("donations", 8, "AB7", 100, "2024-03-10T16:00:00-04:00", None, "7.00", "e@example.org", None, 0, "social_fb", "main"),
    ("donations", 9, "AB8", 100, "2024-03-11T09:00:00-04:00", None, "8.00", "e@example.org", "once", 0, None, "gala"),
]


def raw_payloads(spark):
    names = [n for n, _ in S.RAW_PAYLOAD_COLUMNS]
    rows = []
    for i, (kind, item, order, entity, paid, event, amount, email, period, seq, refcode, form) in enumerate(PAYLOADS, 1):
        r = dict.fromkeys(names)
        r.update(
            payload_type=kind, lineitems_lineitem_id=item, contribution_order_number=order,
            lineitems_entity_id=entity, lineitems_paid_at=paid, lineitems_amount=amount, donor_email=email,
            contribution_recurring_period=period, lineitems_sequence=seq, contribution_refcodes_refcode=refcode,
            form_name=form, lineitems_committee_name="Main PAC", key=f"k{i}",
            utc_requested_at=(dt.datetime(2024, 5, 1) + dt.timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ"),
        )
        if kind == "refunds":
            r["lineitems_refunded_at"] = event
        if kind == "cancellations":
            r["contribution_cancelled_at"] = event
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, S.RAW_PAYLOAD_SCHEMA)


@pytest.fixture(scope="module")
def models(spark):
    staged = stage_payloads(raw_payloads(spark))
    gifts = current_gifts(staged)
    codes = spark.createDataFrame([(100, "AAA")], S.CLIENT_CODES_SCHEMA)
    categories = spark.createDataFrame([("AAA", "", "gala", "Website")], S.SOURCE_CATEGORIES_SCHEMA)
    finance = spark.createDataFrame(
        [("AAA", "AB5", True), ("AAA", "AB1", False), ("ZZZ", "AB6", True)], S.FINANCE_EXCLUSIONS_SCHEMA
    )
    store = spark.createDataFrame(
        [(
            "AAA", "shopify-aaa-1001", 1001, "#1001", dt.datetime(2024, 3, 10, 14), dt.datetime(2024, 3, 10, 10),
            2024, 3, dt.date(2024, 3, 1), None, None, D("30.00"), D("20.00"), None, None, "b@example.org", None,
            None, None, None, None, None, True, "Website", "Website", "store", None,
        )],
        S.STORE_ORDER_SCHEMA,
    )
    attributed = attribute_gifts(gifts, codes, finance, categories)
    ledger = donation_ledger(attributed, union_store_tables(spark, [store]))
    return {"staged": staged, "gifts": gifts, "attributed": attributed, "ledger": ledger}


def test_row_counts(models):
    assert models["staged"].count() == 12
    assert reconcile_events(models["staged"]).count() == 12
    assert models["gifts"].count() == 9
    assert models["attributed"].count() == 9
    assert models["ledger"].count() == 10


def test_cancellation_is_retroactive(models):
    flags = {r.lineitem_id: r.is_recurring_cancelled for r in models["gifts"].collect()}
    assert flags[3] == 1 and flags[4] == 1 and flags[1] == 0


def test_daily_by_category(models):
    got = {tuple(r) for r in daily_by_category(models["ledger"]).collect()}
    d = dt.date
    expected = {
        ("AAA", d(2024, 4, 10), "Email", None, "Main PAC", "Existing", D("10.00"), 1),
        ("AAA", d(2024, 3, 11), "Website", None, "Main PAC", "One-time", D("8.00"), 1),
        ("AAA", d(2024, 3, 10), "Ads", None, "Main PAC", "One-time", D("0.00"), 1),
        ("AAA", d(2024, 3, 10), "Email", None, "Main PAC", "Existing", D("10.01"), 1),
        ("AAA", d(2024, 3, 10), "Email", None, "Main PAC", "New", D("10.00"), 1),
        ("AAA", d(2024, 3, 10), "Finance", None, "Main PAC", "One-time", D("5000.00"), 1),
        ("AAA", d(2024, 3, 10), "None", None, "Main PAC", "One-time", D("7.00"), 1),
        ("AAA", d(2024, 3, 10), "Website", None, None, "One-time", D("20.00"), 1),
        ("AAA", d(2024, 3, 9), "Email", None, "Main PAC", "One-time", D("1000.00"), 1),
        ("ZZZ", d(2024, 3, 10), "ActBlue Donor Dashboard", None, "Main PAC", "One-time", D("5.00"), 1),
    }
    assert got == expected


def test_daily_donor_metrics(models):
    got = {tuple(r) for r in daily_donor_metrics(models["ledger"]).collect()}
    d = dt.date
    expected = {
        ("AAA", d(2024, 3, 9), "Email", "Main PAC", 1, D("1000.00"), D("1000.00"), 1, 1, 0, None, None, None),
        ("AAA", d(2024, 3, 10), "Email", "Main PAC", 2, D("20.01"), D("10.01"), 2, 1, 1, D("10.01"), D("1.5"), D("0.0")),
        ("AAA", d(2024, 3, 10), "Website", None, 1, D("20.00"), D("20.00"), 1, 1, 0, None, None, None),
        ("AAA", d(2024, 3, 11), "Website", "Main PAC", 1, D("8.00"), D("8.00"), 1, 1, 0, None, None, None),
        ("AAA", d(2024, 4, 10), "Email", "Main PAC", 1, D("10.00"), D("10.00"), 1, 0, 0, D("10.00"), D("1.0"), D("1.0")),
        ("ZZZ", d(2024, 3, 10), "ActBlue Donor Dashboard", "Main PAC", 1, D("5.00"), D("5.00"), 0, 0, 0, None, None, None),
    }
    assert got == expected


def test_unmapped_gift_never_matches_zzz_lookup(models):
    row = models["attributed"].where("transaction_id = 7").first()
    assert row.wdl_client_code == "ZZZ" and row.is_finance_exclusion is False
    assert row.wdl_transaction_id == "actblue-zzz-7"
