"""Plan terms, overdue plans, refund delays, zones and donor identities against plain loops over the rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from ledgerline import schemas as S
from ledgerline.plans import followup, identity
from ledgerline.plans.attribution import attribute_gifts
from ledgerline.plans.gifts import current_gifts
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.staging import normalize_timestamps, stage_payloads
from ledgerline.sources.tables import Inputs

EARLY = dt.datetime.min


@pytest.fixture(scope="module")
def staged(spark, odd):
    return stage_payloads(Inputs(spark, odd).payloads).checkpoint()


@pytest.fixture(scope="module")
def gifts(staged):
    return current_gifts(staged).checkpoint()


def latest(values):
    return max((v for v in values if v is not None), default=None)


def test_terms_and_settlement_come_from_events(staged):
    payloads, refunds, cancels = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in staged.collect():
        payloads[p.lineitem_id].append(p)
        refunds[p.lineitem_id] += [p] * (p.payload_type == "refunds")
        cancels[p.order_number] += [p] * (p.payload_type == "cancellations")
    got = {r.lineitem_id: r for r in followup.gift_plan_and_settlement(staged).collect()}
    assert got.keys() == payloads.keys()
    filled = 0
    for gift, rows in payloads.items():
        def rank(p):
            return (p.utc_modified_at is None, p.utc_modified_at or EARLY, p.utc_requested_at is None, p.utc_requested_at or EARLY, p.key or "")

        top = max(map(rank, rows))
        own = [p for p in rows if rank(p) == top]
        if len({tuple(p) for p in own}) > 1:
            continue
        own, r = own[0], got[gift]
        assert r.order_number == own.order_number and r.refcode_join_key == ("none" if own.refcode is None else own.refcode)
        for name in ("utc_disbursed_at", "utc_recovered_at", "utc_refunded_at"):
            assert r[name] == (own[name] or latest(p[name] for p in refunds[gift]))
        terms = {"utc_recurring_cancelled_at": "utc_cancelled_at", "recurring_pledged_count": "recurring_pledged_count", "recurring_completed_count": "recurring_completed_count", "recurring_type": "recurring_type"}
        for name, source in terms.items():
            expected = own[source] if own[source] is not None else latest(p[source] for p in cancels[own.order_number])
            filled += own[source] is None and expected is not None
            assert r[name] == expected
        recurring = own.recurring_period not in (None, "once")
        assert r.utc_recurring_started_at == (own.utc_initial_contribution_created_at if recurring else None)
    assert filled > 10


def test_overdue_plans(gifts):
    rows = gifts.collect()
    today = max(g.et_created_date for g in rows if g.et_created_date)
    plans = defaultdict(list)
    for g in rows:
        if g.is_recurring == 1 and g.order_number is not None:
            plans[g.order_number].append(g)
    expected = {}
    for order, own in plans.items():
        last = max(own, key=lambda g: (g.utc_created_at or EARLY, g.lineitem_id))
        day = last.et_created_date
        if day is None or any(g.is_recurring_cancelled == 1 for g in own) or last.recurring_period not in ("weekly", "monthly"):
            continue
        if last.recurring_period == "weekly":
            due = day + dt.timedelta(7)
        else:
            first = (day.replace(day=1) + dt.timedelta(32)).replace(day=1)
            after = (first + dt.timedelta(32)).replace(day=1)
            due = min(first + dt.timedelta(day.day - 1), after - dt.timedelta(1))
        if due < today:
            expected[order] = (order, last.entity_id, last.email, last.recurring_period, last.amount, day, due, (today - due).days)
    got = {r.order_number: tuple(r) for r in followup.overdue_recurring_plans(gifts).collect()}
    assert got == expected and expected


def test_refund_lags(spark, odd, gifts):
    i = Inputs(spark, odd)
    lookups = (i.client_codes, i.finance_exclusions, i.source_categories)
    refunded = {g.lineitem_id: g for g in gifts.where("is_refunded = 1").collect()}
    groups = defaultdict(set)
    for r in attribute_gifts(gifts, *lookups).where("is_refunded = 1").collect():
        groups[r.wdl_client_code, r.likely_source_type if r.likely_source_type is not None else "None"].add(r.transaction_id)
    expected = set()
    for key, members in groups.items():
        lags = []
        for g in map(refunded.get, members):
            at = g.utc_refunded_at and g.utc_refunded_at.replace(tzinfo=dt.UTC).astimezone(ZoneInfo("America/New_York")).date()
            lags.append((at - g.et_created_date).days if at and g.et_created_date else None)
        known = sorted(x for x in lags if x is not None)
        reached = [known[-(-len(known) * share // 100) - 1] if known else None for share in (50, 95, 100)]
        dollars = sum((refunded[m].amount or Decimal(0) for m in members), Decimal(0))
        expected.add((*key, len(members), lags.count(None), *reached, dollars))
    assert {tuple(r) for r in followup.refund_lag_report(gifts, *lookups).collect()} == expected


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata"])
def test_zones_do_not_depend_on_the_session(spark, session_zone):
    texts = ["2024-03-10T02:30:00.999999Z", "2024-03-10T06:59:59Z", "2024-11-03T01:30:00Z", "2024-11-03T06:30:00.5+02:00", "1969-12-31T23:59:59.9Z", "soon", None]
    raw = spark.createDataFrame([(t, *[None] * (len(S.RAW_TIME_COLUMNS) - 1)) for t in texts], ", ".join(f"{c} string" for c in S.RAW_TIME_COLUMNS))
    settings = [("UTC", "US/Eastern", False), ("America/Phoenix", "US/Eastern", True), ("US/Eastern", "UTC", True)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = {tuple(r)[:4]: r.wall_time for r in normalize_timestamps(raw, settings).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(got) == 18
    for (text, source, target, cut), shown in got.items():
        if text == "soon":
            assert shown is None
            continue
        wall = dt.datetime.fromisoformat(text).astimezone(dt.UTC).replace(tzinfo=None)
        wall = wall.replace(microsecond=0) if cut else wall
        instant = wall.replace(tzinfo=ZoneInfo(source)).astimezone(dt.UTC)
        assert shown == instant.astimezone(ZoneInfo(target)).replace(tzinfo=None)


def test_identity_ledger_merges_chains_and_keeps_everything_else(spark, odd):
    ledger = ledger_from(spark, odd).checkpoint()
    clusters = identity.clusters_with_contacts(spark, odd).checkpoint()
    got = identity.donor_identity_ledger(ledger, clusters)
    others = [c for c in S.LEDGER_NAMES if c != "email"]
    assert got.columns == S.LEDGER_NAMES
    assert got.select(others).exceptAll(ledger.select(others)).count() == 0 == ledger.select(others).exceptAll(got.select(others)).count()
    names = {r.email: r.cluster_id for r in clusters.collect()}
    shown = {r.email for r in got.select("email").distinct().collect()}
    assert shown - {None} <= set(names.values()) and len(shown) < ledger.select("email").distinct().count()


def test_identities_ignore_case_and_outer_space(spark):
    values = dict.fromkeys(S.LEDGER_NAMES)
    rows = [tuple((values | {"transaction_id": i, "email": e}).values()) for i, e in enumerate([" B@X.org ", "b@x.org", "c@x.org", "no email", None])]
    clusters = spark.createDataFrame([("a@x.org", "a@x.org", 2), ("b@x.org", "a@x.org", 2)], "email string, cluster_id string, cluster_size long")
    got = identity.donor_identity_ledger(spark.createDataFrame(rows, S.LEDGER_SCHEMA), clusters).collect()
    assert {r.transaction_id: r.email for r in got} == {0: "a@x.org", 1: "a@x.org", 2: "c@x.org", 3: None, 4: None}
