"""Ordered text exports read back exactly, whatever the values hold."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans.reports import report_order
from ledgerline.sources.exports import export_sorted, read_export

# made up to hold everything that text files tend to lose
ODD = [None, "", " ", "a,b", '"', " x ", "\\", '\\"', "a\nb", "a\r\nb", "\r", '""', "null", "\\N", "'", "#c", "é", "\t", 'a"b,c\\', "\n"]
SCHEMA = "wdl_client_code string, et_created_date date, likely_source_type string, name string, dollars decimal(30,2), n long"


def rows():
    day = dt.date(2024, 1, 1)
    for i, text in enumerate(ODD * 5):
        yield ("BCA"[i % 3], None if i % 7 == 0 else day + dt.timedelta(i % 5), ODD[3 + i % 6], text, Decimal(f"{i / 4:.2f}") if i % 4 else None, i)


def test_exports_keep_values_and_order(spark):
    report = spark.createDataFrame(list(rows()), SCHEMA)
    name = f"export_{uuid.uuid4().hex[:8]}"
    for newest_first in (True, False):
        path = export_sorted(report.repartition(5), name, report_order(newest_first))
        back = read_export(spark, path, report.schema).collect()
        back.sort(key=lambda r: r.position)
        assert [r.position for r in back] == list(range(1, 101))
        assert sorted(map(repr, (tuple(r)[1:] for r in back))) == sorted(map(repr, rows()))
        far = dt.date.max
        day = (lambda d: -(d or far).toordinal()) if newest_first else (lambda d: (d or far).toordinal())
        order = [(r.wdl_client_code, day(r.et_created_date), r.likely_source_type) for r in back]
        assert order == sorted(order)
        # the name always shows the newest export, and only that
        assert sorted(map(repr, map(tuple, spark.table(name).collect()))) == sorted(map(repr, rows()))
        assert spark.table(name).select(F.input_file_name()).first()[0].count(os.path.basename(path)) == 1


def test_an_empty_report_has_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    path = export_sorted(nothing, f"export_{uuid.uuid4().hex[:8]}", report_order(newest_first=True))
    assert read_export(spark, path, nothing.schema).count() == 0
