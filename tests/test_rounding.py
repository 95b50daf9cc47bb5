"""Averages of money are rounded once, half a cent away from zero."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.money import parse_money
from ledgerline.functions.times import parse_utc
from ledgerline.operators.metrics import ratio_money


def test_mean_of_many_gifts_is_rounded_once(spark):
    rows = [("2009998.99", 2000001), ("10.05", 10), ("-10.05", 10), ("1.00", 0), ("0.00", 3)]
    df = spark.createDataFrame(rows, "total string, n long").select(F.col("total").cast("decimal(30,2)").alias("total"), "n")
    got = [r[0] for r in df.select(ratio_money("total", "n")).collect()]
    assert got == [Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), None, Decimal("0.00")]


def test_white_space_and_offsets(spark):
    df = spark.createDataFrame([("\t1,000.50\n", "2024-01-01T00:00:00Z\n", "2024-01-01T00:00:00+99:99")], "m string, a string, b string")
    assert df.select(parse_money("m"), parse_utc("a"), parse_utc("b")).first() == (Decimal("1000.50"), None, None)
