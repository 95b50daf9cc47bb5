"""Dashboard queries against brute-force Python over the daily report."""

import collections
import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import dashboard
from ledgerline.plans.reports import daily_by_category_compute


@pytest.fixture(scope="module")
def daily(spark, sf001):
    df = daily_by_category_compute(spark, sf001).cache()
    return df, [r.asDict() for r in df.collect()]


def dollars(r):
    return r["dollars_raised"] or Decimal("0")


def test_rolling_7day(daily):
    df, rows = daily
    per = collections.defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        if r["et_created_date"] is None:
            continue
        k = (r["wdl_client_code"], r["likely_source_type"], r["et_created_date"])
        per[k][0] += dollars(r)
        per[k][1] += r["number_of_donations"]
    expected = set()
    for (c, ch, d) in per:
        tot, n = Decimal(0), 0
        for back in range(7):
            v = per.get((c, ch, d - dt.timedelta(days=back)))
            if v:
                tot += v[0]
                n += v[1]
        expected.add((c, ch, d, tot, n))
    got = {tuple(r) for r in dashboard.rolling_7day_dollars(df).collect()}
    assert got == expected


def test_period_over_period(daily):
    df, rows = daily
    start, end = dashboard.DEFAULT_START, dashboard.DEFAULT_END
    days = (end - start).days + 1
    prev_start, prev_end = start - dt.timedelta(days=days), start - dt.timedelta(days=1)
    cur, prev, seen = collections.Counter(), collections.Counter(), set()
    for r in rows:
        d, k = r["et_created_date"], (r["wdl_client_code"], r["likely_source_type"])
        if d is None:
            continue
        if start <= d <= end:
            cur[k] += dollars(r)
            seen.add(k)
        elif prev_start <= d <= prev_end:
            prev[k] += dollars(r)
            seen.add(k)
    got = {(r[0], r[1]): r for r in dashboard.period_over_period(df).collect()}
    assert set(got) == seen
    for k in seen:
        c, p = cur[k], prev[k]
        row = got[k]
        assert (row.current_dollars, row.previous_dollars, row.change) == (c, p, c - p)
        if p == 0:
            assert row.pct_change is None
        else:
            assert abs(row.pct_change - float(100 * (c - p) / p)) < 1e-9


def test_running_totals_never_decrease(daily):
    df, _ = daily
    last = {}
    for r in dashboard.daily_running_totals(df).orderBy("wdl_client_code", "et_created_date").collect():
        prev = last.get(r.wdl_client_code)
        if prev is not None:
            assert r.cumulative_dollars >= prev[0] and r.cumulative_donations >= prev[1]
        last[r.wdl_client_code] = (r.cumulative_dollars, r.cumulative_donations)


def test_scorecards_and_rollup(daily):
    df, rows = daily
    start, end = dashboard.DEFAULT_START, dashboard.DEFAULT_END
    by_client = collections.defaultdict(lambda: collections.Counter())
    for r in rows:
        c = by_client[r["wdl_client_code"]]
        in_range = r["et_created_date"] is not None and start <= r["et_created_date"] <= end
        c["campaign_dollars"] += dollars(r)
        c["campaign_donations"] += r["number_of_donations"]
        if in_range:
            c["range_dollars"] += dollars(r)
            c["range_donations"] += r["number_of_donations"]
            if r["number_of_donations"] > 0:
                c["num"] += dollars(r)
    for row in dashboard.summary_scorecards(df).collect():
        c = by_client[row.wdl_client_code]
        assert row.campaign_dollars == c["campaign_dollars"]
        assert row.range_donations == c["range_donations"]
        if c["range_donations"]:
            exact = Decimal(c["num"]) / Decimal(c["range_donations"])
            assert row.range_avg_gift == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        else:
            assert row.range_avg_gift is None


def test_source_share_sums_to_100(daily):
    df, _ = daily
    totals = collections.defaultdict(float)
    for r in dashboard.source_share(df).collect():
        if r.share_pct is not None:
            totals[r.wdl_client_code] += r.share_pct
    assert all(abs(v - 100.0) < 1e-6 for v in totals.values())


def test_recurring_split_adds_up(daily):
    df, rows = daily
    total = collections.Counter()
    for r in rows:
        total[(r["wdl_client_code"], r["likely_source_type"])] += dollars(r)
    for r in dashboard.recurring_split_by_source(df).collect():
        assert r.recurring_dollars + r.one_time_dollars == total[(r.wdl_client_code, r.likely_source_type)]
