"""Column rules on small hand-made rows, including odd ones.

Emails, phone numbers and time texts below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    classify_source,
    clean_email,
    clean_phone,
    normalize_code,
    parse_money,
    parse_utc,
    recurring_type,
    utc_to_eastern,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-10T06:59:59Z", dt.datetime(2024, 3, 10, 6, 59, 59)),
        ("2024-03-10T03:00:00-04:00", dt.datetime(2024, 3, 10, 7, 0, 0)),
        ("2024-07-01T09:00:00-07:00", dt.datetime(2024, 7, 1, 16, 0, 0)),
        ("2024-01-01T04:16:07.993+00:00", dt.datetime(2024, 1, 1, 4, 16, 7, 993000)),
        ("2024-04-20T20:05:51+02:00", dt.datetime(2024, 4, 20, 18, 5, 51)),
        ("2024-01-01 04:59:59", dt.datetime(2024, 1, 1, 4, 59, 59)),
        ("2024-01-01 04:59:59.123456789", dt.datetime(2024, 1, 1, 4, 59, 59, 123456)),
        ("pending", None),
        ("2024-02-30T01:00:00Z", None),
        ("2024-01-01", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_utc(spark, text, expected):
    assert one_column(spark, [text], parse_utc) == [expected]


def test_same_instant_any_offset(spark):
    texts = ["2024-03-10T03:00:00-04:00", "2024-03-10T07:00:00Z", "2024-03-10T09:00:00+02:00", "2024-03-10 07:00:00"]
    assert len(set(one_column(spark, texts, parse_utc))) == 1


@pytest.mark.parametrize(
    "utc, eastern",
    [
        (dt.datetime(2024, 3, 10, 6, 59, 59), dt.datetime(2024, 3, 10, 1, 59, 59)),
        (dt.datetime(2024, 3, 10, 7, 0, 0), dt.datetime(2024, 3, 10, 3, 0, 0)),
        (dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 1, 30)),
        (dt.datetime(2024, 11, 3, 6, 30), dt.datetime(2024, 11, 3, 1, 30)),
        (dt.datetime(2024, 1, 1, 4, 59, 59), dt.datetime(2023, 12, 31, 23, 59, 59)),
    ],
)
def test_eastern_wall_time(spark, utc, eastern):
    assert one_column(spark, [utc], utc_to_eastern, "timestamp_ntz") == [eastern]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1,000.00", Decimal("1000.00")),
        ("1000.00", Decimal("1000.00")),
        (" 25 ", Decimal("25.00")),
        ("-3.5", Decimal("-3.50")),
        ("N/A", None),
        ("", None),
        ("1.234", None),
        ("1e3", None),
        ("12345678901234567890.00", None),
    ],
)
def test_parse_money(spark, text, expected):
    assert one_column(spark, [text], parse_money) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" A@Example.org ", "a@example.org"),
        ("ANAÏS.DRUMMOND@EXAMPLE.NET", "anaïs.drummond@example.net"),
        ("first.last+tag@example.com", "first.last+tag@example.com"),
        ("no-domain", None),
        ("a@b", None),
        ("a@@b.com", None),
        ("a b@c.com", None),
        ("\ta@b.co\n", "a@b.co"),
        ("", None),
    ],
)
def test_clean_email(spark, raw, expected):
    assert one_column(spark, [raw], clean_email) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("(202) 555-0100", "2025550100"),
        ("+1 202 555 0100", "2025550100"),
        ("2025550100", "2025550100"),
        ("12025550100", "2025550100"),
        ("22025550100", None),
        ("555", None),
        ("", None),
    ],
)
def test_clean_phone(spark, raw, expected):
    assert one_column(spark, [raw], clean_phone) == [expected]


def test_normalize_code(spark):
    assert one_column(spark, [" EM_Launch ", "   ", "Main Form"], normalize_code) == ["em_launch", "", "main form"]


@pytest.mark.parametrize(
    "refcode, form, expected",
    [
        ("embed_web", None, "Email"),
        ("ADS_p2p", None, "Ads"),
        ("p2p_rental_a", None, "Texting - P2P Rental"),
        ("p2p_rental", None, "Texting - Owned P2P"),
        ("sms_p2p", None, "Texting - Owned P2P"),
        ("fall_sms", None, "Texting - Broadcast"),
        ("Social", None, "Social"),
        ("social_fb", None, None),
        ("homeweb", "em_form", "Website"),
        ("flyer", "em_form", "Email"),
        (None, "ActBlue Express Donor Dashboard Contribution", "ActBlue Donor Dashboard"),
        (None, None, None),
    ],
)
def test_classify_source(spark, refcode, form, expected):
    df = spark.createDataFrame([(refcode, form)], "r string, f string")
    assert df.select(classify_source("r", "f")).first()[0] == expected


def test_manual_label_wins_even_when_empty(spark):
    df = spark.createDataFrame([("em_x", None, ""), ("em_x", None, None)], "r string, f string, t string")
    assert [r[0] for r in df.select(classify_source("r", "f", source_type="t")).collect()] == ["", "Email"]


def test_recurring_type(spark):
    rows = [("monthly", 0), ("weekly", 3), ("monthly", None), ("once", 0), (None, 0)]
    df = spark.createDataFrame(rows, "p string, s int")
    got = [r[0] for r in df.select(recurring_type("p", "s")).collect()]
    assert got == ["New", "Existing", "Existing", "One-time", "One-time"]
