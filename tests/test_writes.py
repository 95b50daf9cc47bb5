"""Round trips of published and clustered ledgers; reconciliation fan-out."""

import uuid

from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows_of
from ledgerline.plans import build
from ledgerline.plans.gifts import reconcile_events, staged_from
from ledgerline.plans.ledger import ledger_from
from ledgerline.sources.storage import publish_table, shared_dir


def test_clustered_write_round_trip(spark, sf001):
    ledger = ledger_from(spark, sf001)
    path = f"{shared_dir(spark)}/test-clustered-{uuid.uuid4().hex[:8]}"
    back = build.write_clustered_ledger(ledger, path, num_files=4)
    assert_same_rows(rows_of(ledger), rows_of(back))
    with_file = back.select("wdl_transaction_id", F.input_file_name().alias("file")).distinct()
    files_per_id = with_file.groupBy("wdl_transaction_id").agg(F.count(F.lit(1)).alias("n"))
    assert files_per_id.where("n > 1").count() == 0
    # writing again replaces the contents
    again = build.write_clustered_ledger(ledger, path, num_files=2)
    assert again.count() == ledger.count()


def test_publish_replaces_whole_table(spark, sf001):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = publish_table(spark.range(5), name)
    assert first.count() == 5
    second = publish_table(spark.range(3), name)
    assert second.count() == 3 and spark.table(name).count() == 3


def test_reconcile_fan_out(spark, sf001):
    got = reconcile_events(staged_from(spark, sf001))
    con = duck(sf001)
    expected = con.sql("""
        SELECT count(*) FROM donation_payloads p
        LEFT JOIN (SELECT lineitems_lineitem_id AS id FROM donation_payloads WHERE payload_type = 'refunds') r
          ON r.id = p.lineitems_lineitem_id
        LEFT JOIN (SELECT contribution_order_number AS o FROM donation_payloads WHERE payload_type = 'cancellations') c
          ON c.o = p.contribution_order_number
    """).fetchall()[0][0]
    assert got.count() == expected
    keys = got.select(F.concat_ws("-", "lineitem_id", "most_recent").alias("k"))
    assert keys.distinct().count() == got.count()
