"""Approximate queries stay within their stated error bounds, and identity
clusters equal a brute-force union-find."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import clean_email, clean_phone
from ledgerline.plans import approx
from ledgerline.plans.gifts import current_gifts, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.plans.reports import eligible_gifts
from ledgerline.sources.tables import SHOP_ORDERS, SHOP_ORDERS_LEGACY, Inputs


@pytest.fixture(scope="module")
def the_ledger(spark, sf001):
    return ledger_from(spark, sf001).cache()


def test_unique_donors_within_bound(the_ledger):
    keys = ["wdl_client_code", "et_created_date", "likely_source_type"]
    exact = {
        tuple(r[:3]): r[3]
        for r in eligible_gifts(the_ledger).groupBy(*keys).agg(F.count_distinct("email")).collect()
    }
    for r in approx.approx_unique_donors_by_day(the_ledger).collect():
        e = exact[tuple(r[:3])]
        tolerance = 2 if e < 40 else 0.05 * e
        assert abs(r.approx_donors - e) <= tolerance


def test_percentiles_within_rank_bound(the_ledger):
    amounts = collections.defaultdict(list)
    for r in eligible_gifts(the_ledger).select("wdl_client_code", "likely_source_type", "post_refund_amount").collect():
        amounts[(r[0], r[1])].append(r[2])
    for r in approx.approx_gift_percentiles(the_ledger).collect():
        values = sorted(amounts[(r.wdl_client_code, r.likely_source_type)])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_refcodes_bounds(spark, sf001):
    gifts = current_gifts(staged_from(spark, sf001)).where("refcode IS NOT NULL")
    counts = {r[0]: r[1] for r in gifts.groupBy("refcode").count().collect()}
    n = sum(counts.values())
    got = {r.refcode: r.approx_gifts for r in approx.approx_top_refcodes(gifts).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_identity_clusters_match_union_find(spark, sf001):
    i = Inputs(spark, sf001)
    pairs = [
        (r[0], r[1])
        for r in i.payloads.select(clean_email("donor_email"), clean_phone("donor_phone")).collect()
    ]
    for t in (i.table(SHOP_ORDERS), i.table(SHOP_ORDERS_LEGACY)):
        pairs += [(r[0], r[1]) for r in t.select(clean_email("email_address"), clean_phone("phone_number")).collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for email, phone in pairs:
        if email is None:
            continue
        parent.setdefault(email, email)
        if phone is not None:
            if phone in by_phone:
                a, b = find(email), find(by_phone[phone])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_phone[phone] = email
    members = collections.defaultdict(list)
    for e in parent:
        members[find(e)].append(e)
    expected = {e: (min(m), len(m)) for m in members.values() for e in m}
    got = {r.email: (r.cluster_id, r.cluster_size) for r in approx.donor_identity_clusters(
        i.payloads, [i.table(SHOP_ORDERS), i.table(SHOP_ORDERS_LEGACY)]).collect()}
    assert got == expected
