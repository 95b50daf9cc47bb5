"""Shared donors, donor scores, itemized gifts, plan durations and contact records against plain loops over the rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.plans import disclosure, identity, outreach, retention
from ledgerline.plans.attribution import attribute_gifts
from ledgerline.plans.gifts import cancellation_state, current_gifts
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.staging import stage_payloads
from ledgerline.sources.tables import DONOR_CONTACTS, SHOP_ORDERS, SHOP_ORDERS_LEGACY, Inputs

EARLY = dt.datetime.min


@pytest.fixture(scope="module")
def staged(spark, odd):
    return stage_payloads(Inputs(spark, odd).payloads).checkpoint()


@pytest.fixture(scope="module")
def gifts(staged):
    return current_gifts(staged).checkpoint()


def test_shared_donors_and_orders(gifts):
    donors, orders = defaultdict(set), defaultdict(set)
    for g in gifts.collect():
        if g.post_refund_amount and g.post_refund_amount > 0 and g.email is not None:
            donors[g.entity_id].add(g.email)
            orders[g.entity_id] |= {g.order_number} - {None}
    expected = {}
    for a, b in combinations(sorted(donors), 2):
        if both := donors[a] & donors[b]:
            sizes = (len(donors[a]), len(donors[b]), len(both), len(orders[a] & orders[b]))
            expected[a, b] = (*sizes, pytest.approx(len(both) / len(donors[a] | donors[b])))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in outreach.committee_donor_overlap(gifts).collect()} == expected
    assert any(sizes[3] for sizes in expected.values())


def scores(rows):
    """Scores of (client, email) by counting, for every donor, those of the client with a smaller value."""
    donors = defaultdict(lambda: ([], set(), []))
    for r in rows:
        if r.is_finance_exclusion is False and r.post_refund_amount and r.post_refund_amount > 0 and None not in (r.likely_source_type, r.email):
            days, ids, dollars = donors[r.wdl_client_code, r.email]
            days.append(r.et_created_date or dt.date.min)
            ids |= {r.wdl_transaction_id} - {None}
            dollars.append(r.post_refund_amount)
    values = {k: (max(days), len(ids), sum(dollars)) for k, (days, ids, dollars) in donors.items()}
    clients = defaultdict(list)
    for (client, _), v in values.items():
        clients[client].append(v)
    out = {}
    for k, v in values.items():
        own = clients[k[0]]
        out[k] = (*v, *[1 + 5 * sum(o[i] < v[i] for o in own) // len(own) for i in range(3)])
    return out


def scored(ledger):
    return {tuple(r)[:2]: (r.last_date or dt.date.min, *tuple(r)[3:]) for r in outreach.donor_rfm_segments(ledger).collect()}


def test_donor_scores(spark, odd):
    ledger = ledger_from(spark, odd).checkpoint()
    expected = scores(ledger.collect())
    assert scored(ledger) == expected
    assert {s for v in expected.values() for s in v[3:]} == {1, 2, 3, 4, 5}


def test_donor_scores_with_ties_and_missing_dates(spark):
    made = [("A", f"{i}@x.org", f"t{i}", None if i < 3 else dt.date(2020 + i % 4, 1, 1 + i % 5), Decimal(i % 7 * 60 + 1)) for i in range(23)]
    made += [(None, "0@x.org", "u", dt.date(2024, 1, 1), Decimal(5)), ("B", "0@x.org", None, None, Decimal(5))]
    rows = spark.createDataFrame(made, "wdl_client_code string, email string, wdl_transaction_id string, et_created_date date, post_refund_amount decimal(20,2)")
    ledger = rows.select("*", F.lit(False).alias("is_finance_exclusion"), F.lit("Email").alias("likely_source_type"))
    assert scored(ledger) == scores(ledger.collect())
    assert scored(ledger.where("false")) == {}


def test_itemized_gifts(staged, gifts):
    years, expected = defaultdict(Decimal), {}
    for g in sorted(gifts.where("post_refund_amount > 0 and et_created_date is not null").collect(), key=lambda g: (g.utc_created_at, g.lineitem_id)):
        donor = (g.entity_id, g.email if g.email is not None else g.lineitem_id, g.et_created_date.year)
        years[donor] += g.post_refund_amount
        if years[donor] > 200:
            expected[g.lineitem_id] = (g.entity_id, g.committee_name, g.email, g.et_created_date, g.post_refund_amount, years[donor])
    rows = disclosure.itemized_contributions(staged).collect()
    got = {r.lineitem_id: (r.entity_id, r.committee_name, r.email, r.et_created_date, r.post_refund_amount, r.year_to_date) for r in rows}
    assert got == expected and len(rows) == len(got)
    assert any(v[4] != v[5] for v in expected.values()) and any(v[2] is None for v in expected.values())
    details = defaultdict(set)
    for p in staged.collect():
        details[p.lineitem_id].add(tuple(p[c] for c in disclosure.DONOR_DETAILS))
    assert all(tuple(r[c] for c in disclosure.DONOR_DETAILS) in details[r.lineitem_id] for r in rows)


def test_exactly_the_limit_is_not_itemized(spark):
    raw = {"lineitems_entity_id": 1, "donor_email": "a@x.org", "payload_type": "donations"}
    made = [
        {**raw, "lineitems_lineitem_id": i, "lineitems_amount": amount, "lineitems_paid_at": at}
        for i, (amount, at) in enumerate([("150.00", "2024-02-01T10:00:00Z"), ("50.00", "2024-02-01T10:00:00Z"), ("0.01", "2024-02-01T10:30:00Z"), ("200.00", "2025-01-01T04:59:59Z"), ("200.00", "2025-01-01T05:00:00Z")])
    ]
    payloads = spark.createDataFrame([tuple(m.get(c) for c, _ in S.RAW_PAYLOAD_COLUMNS) for m in made], S.RAW_PAYLOAD_SCHEMA)
    got = {r.lineitem_id: r.year_to_date for r in disclosure.itemized_contributions(stage_payloads(payloads)).collect()}
    assert got == {2: Decimal("200.01"), 3: Decimal("400.01")}


def test_time_to_cancellation(spark, odd, staged, gifts):
    i = Inputs(spark, odd)
    lookups = (i.client_codes, i.finance_exclusions, i.source_categories)
    channels, starts, plans = defaultdict(list), {}, defaultdict(list)
    for r in attribute_gifts(gifts, *lookups).collect():
        channels[r.transaction_id].append(r.likely_source_type)
    for p in staged.where("utc_initial_contribution_created_at is not null").collect():
        starts[p.order_number] = min(starts.get(p.order_number, dt.datetime.max), p.utc_initial_contribution_created_at)
    cancelled = {r.order_number: r.cancelled_at for r in cancellation_state(staged).collect() if r.cancelled_at}
    for g in gifts.where("is_recurring = 1 and order_number is not null").collect():
        plans[g.order_number].append(g)
    ended = defaultdict(list)
    for order, own in plans.items():
        end = cancelled.get(order) or max((g.utc_created_at for g in own if g.utc_created_at), default=None)
        if end and order in starts:
            first = min(own, key=lambda g: (g.utc_created_at is None, g.utc_created_at or EARLY, g.lineitem_id))
            channel = min((c for c in channels[first.lineitem_id] if c is not None), default="None")
            ended[channel].append((max(0, (end - starts[order]).days), order in cancelled))
    expected = {}
    for channel, own in ended.items():
        left = 1.0
        for day in sorted({d for d, gone in own if gone}):
            at_risk, gone = sum(d >= day for d, _ in own), own.count((day, True))
            left *= 1 - gone / at_risk
            expected[channel, day] = (at_risk, gone, pytest.approx(left))
    found = retention.time_to_cancellation(retention.plan_durations(staged, *lookups))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected and expected


def test_contact_records(spark, odd, staged):
    i = Inputs(spark, odd)
    clusters = identity.clusters_with_contacts(spark, odd).checkpoint()
    rows = identity.contact_rows(staged, [i.table(SHOP_ORDERS), i.table(SHOP_ORDERS_LEGACY)], i.table(DONOR_CONTACTS)).checkpoint()
    donor = {r.email: r.cluster_id for r in clusters.collect()}
    seen = defaultdict(list)
    for r in rows.collect():
        seen[donor[r.email]].append(r)

    def newest(own, needed, fields):
        known = [r for r in own if r[needed] is not None]
        last = max((r.seen_at or EARLY for r in known), default=None)
        ties = [tuple(r[f] for f in fields) for r in known if (r.seen_at or EARLY) == last]
        return min(ties, key=lambda t: [(v is not None, v or "") for v in t], default=(None,) * len(fields))

    expected = {
        d: (
            len({r.email for r in own}),
            *newest(own, "email", ["email"]),
            *newest(own, "phone", ["phone"]),
            *newest(own, "last_name", ["first_name", "last_name"]),
            *newest(own, "address", ["address", "city", "state", "zip"]),
            max((r.seen_at for r in own if r.seen_at), default=None),
        )
        for d, own in seen.items()
    }
    assert {r.donor_id: tuple(r)[1:] for r in identity.donor_master_records(rows, clusters).collect()} == expected
    assert set(donor.values()) == expected.keys() and any(v[0] > 1 for v in expected.values())
    repeated = identity.donor_master_records(rows.union(rows), clusters)
    assert {r.donor_id: tuple(r)[1:] for r in repeated.collect()} == expected


def test_blank_contact_text_is_missing(spark, staged):
    # Made-up contact rows.
    contacts = spark.createDataFrame([(1, " A@x.org ", "5550001111", dt.datetime(2024, 1, 1))], S.DONOR_CONTACTS_SCHEMA)
    order = {"email_address": "a@x.org", "first_name": " ", "last_name": " Roe", "address_line_1": " ", "city": "Elm", "utc_updated_at": dt.datetime(2023, 1, 1)}
    orders = spark.createDataFrame([tuple(order.get(f.name) for f in S.STORE_ORDER_SCHEMA)], S.STORE_ORDER_SCHEMA)
    clusters = spark.createDataFrame([("a@x.org", "a@x.org", 1)], "email string, cluster_id string, cluster_size long")
    rows = identity.contact_rows(staged.where("false"), [orders], contacts)
    (got,) = identity.donor_master_records(rows, clusters).collect()
    assert tuple(got) == ("a@x.org", 1, "a@x.org", "5550001111", None, " Roe", None, None, None, None, dt.datetime(2024, 1, 1))
