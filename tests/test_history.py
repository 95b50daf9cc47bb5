"""Past states of gifts against separate builds over the payloads known at the time."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from ledgerline import schemas as S
from ledgerline.plans.attribution import attribute_gifts
from ledgerline.plans.gifts import current_gifts
from ledgerline.plans.history import CUT_OFF, gift_state_history, report_restatements
from ledgerline.plans.staging import stage_payloads
from ledgerline.sources.tables import Inputs


@pytest.fixture(scope="module")
def staged(spark, odd):
    return stage_payloads(Inputs(spark, odd).payloads).checkpoint()


def known_by(staged, moment, inclusive):
    moment = F.lit(moment).cast("timestamp_ntz")
    return staged.where(F.col("utc_requested_at") <= moment if inclusive else F.col("utc_requested_at") < moment)


def test_restatements_equal_two_builds(spark, odd, staged):
    i = Inputs(spark, odd)
    lookups = (i.client_codes, i.finance_exclusions, i.source_categories)
    now = attribute_gifts(current_gifts(staged), *lookups).collect()
    then = attribute_gifts(current_gifts(known_by(staged, CUT_OFF, inclusive=False)), *lookups).collect()
    refunded_then = {r.transaction_id: r.is_refunded for r in then}
    days = defaultdict(lambda: [Decimal(0), Decimal(0), set(), set()])
    for at, rows in enumerate((then, now)):
        for r in rows:
            if r.et_created_date is None or str(r.et_created_date) >= "2024-07-01":
                continue
            day = days[r.wdl_client_code, r.et_created_date]
            day[at] += r.post_refund_amount or 0
            if at and r.transaction_id not in refunded_then:
                day[2].add(r.transaction_id)
            if at and r.is_refunded == 1 and refunded_then.get(r.transaction_id) == 0:
                day[3].add(r.transaction_id)
    expected = {(*key, a, b, b - a, len(late), len(refunded)) for key, (a, b, late, refunded) in days.items()}
    assert {tuple(r) for r in report_restatements(staged, *lookups).collect()} == expected
    assert any(r[5] for r in expected) and any(r[6] for r in expected)
    twice = report_restatements(staged.unionAll(staged), *lookups)
    assert {tuple(r) for r in twice.collect()} == expected


def test_history_shows_every_past_state(staged):
    history = gift_state_history(staged).checkpoint()
    for moment in ("2023-03-01", "2024-01-15 12:00:00", "2024-11-05 01:02:03", "2026-01-01"):
        at = F.lit(moment).cast("timestamp_ntz")
        shown = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        expected = current_gifts(known_by(staged, moment, inclusive=True))
        assert_same_rows(rows_of(expected.select(*S.CURRENT_GIFT_NAMES)), rows_of(shown.select(*S.CURRENT_GIFT_NAMES)))
    assert history.where("valid_to is null").count() == staged.where("utc_requested_at is not null").select("lineitem_id").distinct().count()
    assert_same_rows(rows_of(history), rows_of(gift_state_history(staged.unionAll(staged))))
    rows = sorted(history.collect(), key=lambda r: (r.lineitem_id, r.valid_from))
    for a, b in zip(rows, rows[1:], strict=False):
        assert a.lineitem_id != b.lineitem_id or (a.valid_to == b.valid_from and a[3:] != b[3:])
