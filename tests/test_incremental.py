"""Incremental and streaming maintenance equal the full rebuild."""

import uuid

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from ledgerline import schemas as S
from ledgerline.plans.gifts import current_gifts
from ledgerline.plans.staging import stage_payloads
from ledgerline.sources.tables import PAYLOADS, read_table
from ledgerline.streaming import jobs
from ledgerline.streaming.merge import GiftStore


@pytest.fixture(scope="module")
def raw(spark):
    from helpers import data_root

    return read_table(spark, f"{data_root()}/sf0.001", PAYLOADS)


@pytest.fixture()
def scratch(spark):
    from ledgerline.sources.storage import shared_dir

    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:10]}"


def expected_current(raw):
    return rows_of(current_gifts(stage_payloads(raw)).select(*S.CURRENT_GIFT_NAMES))


def counted(rows, seen):
    """``rows``, which add to the accumulator ``seen`` each time they are read."""
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema)


def test_yearly_upserts_equal_rebuild(spark, raw, scratch):
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=scratch, buckets=4)
    got = jobs.upsert_hourly_batches(spark, raw, store, merge_per="year")
    assert_same_rows(expected_current(raw), rows_of(got))


def test_merge_order_and_repeats_do_not_matter(spark, raw, scratch):
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=scratch, buckets=4)
    years = sorted(r[0] for r in raw.select("payload_year").distinct().collect())
    for y in reversed(years):
        batch = raw.where(F.col("payload_year") == y)
        store.merge_raw(batch)
        store.merge_raw(batch)  # a replayed batch changes nothing
    assert_same_rows(expected_current(raw), rows_of(store.current()))


def test_stream_equals_rebuild(spark, raw, scratch):
    landing = f"{scratch}/landing"
    raw.repartitionByRange(4, "payload_year", "payload_month", "payload_day").write.parquet(landing)
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=f"{scratch}/tables", buckets=4)
    got = jobs.stream_current_gifts(spark, landing, f"{scratch}/checkpoint", store, files_per_batch=1)
    assert_same_rows(expected_current(raw), rows_of(got))


def test_ingest_resumes_without_loss_or_doubles(spark, raw, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/checkpoint"
    first = raw.where("payload_year < 2024")
    rest = raw.where("payload_year >= 2024 OR payload_year IS NULL")
    first.repartition(3).write.parquet(landing)
    jobs.ingest_payload_files(spark, landing, table, checkpoint, files_per_batch=1)
    # restart with the same checkpoint after more files arrived
    rest.repartition(2).write.mode("append").parquet(landing)
    got = jobs.ingest_payload_files(spark, landing, table, checkpoint, files_per_batch=1)
    assert_same_rows(rows_of(raw), rows_of(got.select(*raw.columns)))
    # a third run with nothing new adds nothing
    again = jobs.ingest_payload_files(spark, landing, table, checkpoint)
    assert again.count() == raw.count()


def test_a_batch_rewrites_only_its_buckets(spark, raw, scratch):
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=scratch, buckets=8)
    store.merge_raw(raw.where("payload_type = 'donations'"))
    before = store.gifts.folders()
    assert len(before) == 9
    one = raw.where(F.col("lineitems_lineitem_id") == raw.agg(F.max("lineitems_lineitem_id")).first()[0])
    old, new = store.merge_raw(one)
    after = store.gifts.folders()
    assert old.count() == new.count() == 1 and sum(before[b] != after[b] for b in before) == 1
    store.merge_raw(raw.limit(0))
    assert store.gifts.folders() == after
    reader = store.current()
    store.merge_raw(raw)
    store.merge_raw(one)
    assert reader.count() == raw.where("payload_type = 'donations'").select("lineitems_lineitem_id").distinct().count()
    assert_same_rows(expected_current(raw), rows_of(store.current()))


def test_small_batches_leave_large_folders_alone(spark, raw, scratch):
    """What is stored is rewritten when as much has arrived again, not by every batch; few folders stay."""
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=scratch, buckets=1)
    part = F.pmod(F.xxhash64("lineitems_lineitem_id"), F.lit(12))
    store.merge_raw(raw.where(part < 8))
    first = store.gifts.folders()[0]
    for i in range(8, 12):
        store.merge_raw(raw.where(part == i))
        assert store.gifts.folders()[0][:1] == first and len(store.gifts.folders()[0]) <= 4
    assert_same_rows(expected_current(raw), rows_of(store.current()))


def test_changed_days_come_from_one_narrow_read(spark, scratch):
    """The days that a batch's gifts leave or enter, line items without a number and repeats among them, are found without folding the stored gifts."""
    from test_golden import raw_payloads

    gifts = raw_payloads(spark).where("lineitems_lineitem_id in (1, 9)").dropDuplicates(["lineitems_lineitem_id"])
    unnumbered = gifts.where("lineitems_lineitem_id = 9").withColumn("lineitems_lineitem_id", F.lit(None).cast("long"))

    def paid(rows, time):
        return rows.withColumns({"lineitems_paid_at": F.lit(time), "key": F.lit(time)})

    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=scratch, buckets=4)
    store.merge_raw(gifts.unionByName(paid(unnumbered, "2024-02-02T12:00:00Z")))
    moved = paid(gifts.where("lineitems_lineitem_id = 9"), "2024-05-20T12:00:00Z")
    dates = store.merge_raw(moved.unionByName(moved).unionByName(paid(unnumbered, "2024-06-06T12:00:00Z"))).created_dates()
    assert {str(d) for (d,) in dates.collect()} == {"2024-03-11", "2024-05-20", "2024-02-02", "2024-06-06"}
    plan = dates._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "_winner:struct<utc_created_at:timestamp_ntz>" in plan and "email" not in plan


def test_merge_reads_payloads_once(spark, raw, scratch):
    """Gifts and cancelled orders come from one read of a batch, also where an item cancels two orders or has no number."""
    cancels = raw.where("payload_type = 'cancellations'").limit(20)
    other = cancels.withColumns({"contribution_order_number": F.concat(F.lit("other-"), "contribution_order_number"), "key": F.lit("")})
    unnumbered = cancels.withColumn("lineitems_lineitem_id", F.lit(None).cast("long"))
    folder, seen = f"{scratch}/batch", spark.sparkContext.accumulator(0)
    raw.unionByName(cancels).unionByName(other).unionByName(unnumbered).write.parquet(folder)
    rows = spark.read.parquet(folder)
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=scratch, buckets=4)
    store.merge_raw(counted(rows, seen))
    assert seen.value == rows.count()
    assert_same_rows(expected_current(rows), rows_of(store.current()))
    orders = rows.where("payload_type = 'cancellations'").select("contribution_order_number").distinct()
    assert store.cancelled.rows().count() == orders.count()


def test_ingest_writes_a_file_for_each_day(spark, raw, scratch):
    """A batch read by many tasks does not leave a file of each task in every day."""
    landing, table = f"{scratch}/landing", f"{scratch}/raw"
    raw.repartition(12).write.parquet(landing)
    got = jobs.ingest_payload_files(spark, landing, table, f"{scratch}/checkpoint")
    days = raw.select(*jobs.DELIVERY_PARTITIONS).distinct().count()
    assert got.select(F.input_file_name()).distinct().count() <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(rows_of(raw), rows_of(got.select(*raw.columns)))


def test_ingest_reads_payloads_once(spark, raw, scratch, monkeypatch):
    """Dealing rows to delivery days takes no read of its own; repeated rows and rows without a day are kept."""
    few = raw.limit(40)
    rows = raw.unionByName(few).unionByName(few.withColumns({"payload_day": F.lit(None).cast("int"), "payload_type": F.lit(None).cast("string")}))
    landing, seen, stream = f"{scratch}/landing", spark.sparkContext.accumulator(0), jobs.payload_stream
    rows.repartition(3).write.parquet(landing)
    landed = spark.read.parquet(landing)
    monkeypatch.setattr(jobs, "payload_stream", lambda *args: counted(stream(*args), seen))
    got = jobs.ingest_payload_files(spark, landing, f"{scratch}/raw", f"{scratch}/checkpoint")
    assert seen.value == landed.count()
    assert_same_rows(rows_of(landed), rows_of(got.select(*landed.columns)))


def test_ingest_shares_out_a_large_day(spark, raw, scratch):
    """A day with far more payloads than others is written by several tasks."""
    landing, name = f"{scratch}/landing", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    day = {"payload_year": F.lit(2024), "payload_month": F.lit(1), "payload_day": F.lit(1)}
    raw.withColumns(day).repartition(6).write.parquet(landing)
    before = spark.conf.get(name)
    spark.conf.set(name, "32k")
    try:
        got = jobs.ingest_payload_files(spark, landing, f"{scratch}/raw", f"{scratch}/checkpoint")
    finally:
        spark.conf.set(name, before)
    assert got.select(F.input_file_name()).distinct().count() > 1 and got.count() == raw.count()


def test_arrivals_keep_state_on_disk(spark, raw, scratch):
    """Counts equal a plain grouping, and the many gifts kept between batches are not held in memory."""
    landing, name = f"{scratch}/landing", "spark.sql.streaming.stateStore.providerClass"
    raw.repartition(2).write.parquet(landing)
    before = spark.conf.get(name)
    got = jobs.stream_payload_arrivals(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1)
    hour = F.date_trunc("hour", jobs.parse_utc("utc_requested_at")).cast("timestamp_ntz")
    plain = raw.groupBy(hour, "payload_type").agg(F.count(F.lit(1)), F.count_distinct("lineitems_lineitem_id"))
    assert_same_rows(rows_of(plain), rows_of(got.drop("late_payloads")))
    assert spark.conf.get(name) == before
    for stream in ("counts", "gifts"):
        settings = spark.read.text(f"{scratch}/checkpoint/{stream}/offsets").where(F.col("value").contains(name))
        assert settings.count() == settings.where(F.col("value").contains("RocksDB")).count() > 0


class Stopped(Exception):
    pass


def test_report_stream_stopped_between_merge_and_report(spark, scratch, monkeypatch):
    """A gift moves to another day in the batch whose report is never written, and leaves its old day empty."""
    from test_golden import raw_payloads

    first = raw_payloads(spark).where("lineitems_lineitem_id in (1, 9)").dropDuplicates(["lineitems_lineitem_id"])
    moved = first.where("lineitems_lineitem_id = 9").withColumn("lineitems_paid_at", F.lit("2024-05-20T09:00:00-04:00")).withColumn("key", F.lit("later"))
    lookups = [spark.createDataFrame([], s) for s in (S.CLIENT_CODES_SCHEMA, S.FINANCE_EXCLUSIONS_SCHEMA, S.SOURCE_CATEGORIES_SCHEMA)]
    landing = f"{scratch}/landing"
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=f"{scratch}/tables", buckets=4)

    def run():
        return jobs.stream_daily_by_category(spark, landing, f"{scratch}/checkpoint", store, f"{scratch}/report", *lookups, [])

    first.coalesce(1).write.parquet(landing)
    assert {str(r.et_created_date) for r in run().collect()} == {"2024-03-09", "2024-03-11"}
    moved.coalesce(1).write.mode("append").parquet(landing)
    merge = GiftStore.merge_raw

    def merge_and_stop(self, batch):
        merge(self, batch)
        raise Stopped

    monkeypatch.setattr(GiftStore, "merge_raw", merge_and_stop)
    with pytest.raises(Exception, match="Stopped"):
        run()
    monkeypatch.setattr(GiftStore, "merge_raw", merge)
    gifts = current_gifts(stage_payloads(first.unionByName(moved)))
    expected = jobs.daily_by_category(jobs.attribute_gifts(gifts, *lookups))
    assert_same_rows(rows_of(expected), rows_of(run()))


def test_report_stream_stores_months(spark, scratch):
    """A batch writes a folder for each month, not for each day, and only for months its gifts are in."""
    from test_golden import raw_payloads

    one = raw_payloads(spark).where("lineitems_lineitem_id = 9").dropDuplicates(["lineitems_lineitem_id"])
    paid = F.concat(F.lit("2024-0"), (F.col("n") % 2 + 3).cast("string"), F.lit("-1"), F.floor(F.col("n") / 2).cast("string"), F.lit("T12:00:00Z"))
    gifts = one.drop("lineitems_lineitem_id", "lineitems_paid_at").crossJoin(spark.range(8).withColumnRenamed("id", "n"))
    gifts = gifts.withColumns({"lineitems_lineitem_id": F.col("n") + 100, "lineitems_paid_at": paid}).select(*one.columns)
    lookups = [spark.createDataFrame([], s) for s in (S.CLIENT_CODES_SCHEMA, S.FINANCE_EXCLUSIONS_SCHEMA, S.SOURCE_CATEGORIES_SCHEMA)]
    landing, report = f"{scratch}/landing", f"{scratch}/report"
    store = GiftStore(spark, prefix=f"t_{uuid.uuid4().hex[:8]}", root=f"{scratch}/tables", buckets=4)

    def run():
        got = jobs.stream_daily_by_category(spark, landing, f"{scratch}/checkpoint", store, report, *lookups, [])
        return rows_of(got), {r[0] for r in spark.read.parquet(report).select(F.input_file_name()).distinct().collect()}

    gifts.coalesce(1).write.parquet(landing)
    rows, files = run()
    assert len(rows) == 8 and len({f.rsplit("/", 2)[1] for f in files}) == 2
    gifts.where("lineitems_lineitem_id = 100").withColumn("key", F.lit("again")).coalesce(1).write.mode("append").parquet(landing)
    again, later = run()
    assert_same_rows(rows, again)
    assert {f.rsplit("/", 2)[1] for f in later - files} == {"et_month=2024-03-01"}
