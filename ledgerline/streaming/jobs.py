"""Structured Streaming jobs over the webhook feed.

Payload files land in a folder over time.  Each job reads them with the
declared raw schema as a file stream, keeps its progress in a checkpoint so
a restart neither loses nor repeats files, and keeps its output correct
under unbounded lateness: a refund or cancellation of any age still
restates its gift, so no watermark ever drops data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions import hour_start, parse_utc
from ledgerline.plans.attribution import attribute_gifts
from ledgerline.plans.ledger import union_store_tables
from ledgerline.plans.reports import CATEGORY_KEYS, daily_by_category
from ledgerline.session import prepare_session
from ledgerline.sources.storage import ensure_checkpoint_dir, shared_dir
from ledgerline.streaming.merge import GiftStore


def payload_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw payload files under ``source`` as a stream, declared schema."""
    reader = spark.readStream.schema(S.RAW_PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run_available(stream_writer, query_name: str) -> None:
    """Process everything available now, in as many micro-batches as the
    source's rate limit asks for, then stop."""
    query = stream_writer.queryName(query_name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/streams/{name}"


# ------------------------------------------------------------ current gifts

def stream_current_gifts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    store: GiftStore,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep ``store`` equal to current gifts over every payload file seen.

    Each micro-batch is merged into the stored state keyed by line item.
    The merge is idempotent, so a micro-batch replayed after a failure
    leaves the same table.
    """
    prepare_session(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge_raw(batch)

    writer = payload_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    _run_available(writer, f"current_gifts_{store.prefix}")
    return store.current()


def upsert_current_gifts(store: GiftStore, batch: DataFrame) -> DataFrame:
    """Merge one batch of raw payloads into the stored current-gift table
    (update matched gifts, insert new ones) and return the table."""
    store.merge_raw(batch)
    return store.current()


def delivery_hour() -> F.Column:
    """(year, month, day, hour) of delivery packed as one sortable number."""
    return (
        F.col("payload_year") * 1_000_000
        + F.col("payload_month") * 10_000
        + F.col("payload_day") * 100
        + F.col("payload_hour")
    )


# Divisor of the packed delivery hour that groups hourly batches into runs.
RUN_DIVISORS = {"hour": 1, "day": 100, "month": 10_000, "year": 1_000_000}


def upsert_hourly_batches(spark: SparkSession, raw: DataFrame, store: GiftStore, merge_per: str = "month") -> DataFrame:
    """Merge the log's hourly delivery batches into ``store`` in hour order.

    Consecutive hourly batches are merged a run at a time (``merge_per`` an
    hour, day, month or year of deliveries): the merge is a per-key
    associative and commutative combine, so merging a run of hourly batches
    at once leaves exactly the table that merging them one after another
    would, with far fewer table rewrites.  Only the run numbers reach the
    driver, never rows.  Rows without a delivery hour form the last batch.
    """
    keyed = raw.withColumn("_run", F.floor(delivery_hour() / F.lit(RUN_DIVISORS[merge_per])))
    runs = [r["_run"] for r in keyed.select("_run").where("_run IS NOT NULL").distinct().orderBy("_run").collect()]
    for r in runs:
        store.merge_raw(keyed.where(F.col("_run") == F.lit(r)).drop("_run"))
    undated = keyed.where(F.col("_run").isNull()).drop("_run")
    if undated.limit(1).count() > 0:
        store.merge_raw(undated)
    return store.current()


# ------------------------------------------------------------ raw ingest

DELIVERY_PARTITIONS = ["payload_year", "payload_month", "payload_day"]


def ingest_payload_files(spark: SparkSession, source: str, raw_table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Append arriving payload files to a raw table partitioned by delivery
    date, exactly once.

    The file sink records each committed micro-batch in its own log, and the
    checkpoint records which files were read, so a restart after a stop at
    any point resumes without losing or doubling rows; readers of the table
    only see committed files.  All rows of a delivery day go to one task, or to
    several if the day is large, so a batch makes about a file for each day, not
    one for each day and task.
    """
    writer = (
        payload_stream(spark, source, files_per_batch)
        .hint("rebalance", *DELIVERY_PARTITIONS)
        .writeStream.format("parquet")
        .partitionBy(*DELIVERY_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .option("path", raw_table)
    )
    _run_available(writer, "payload_ingest")
    return spark.read.schema(S.RAW_PAYLOAD_SCHEMA).parquet(raw_table)


def rows_per_delivery_day(raw: DataFrame) -> DataFrame:
    """Rows per delivery day and payload type."""
    return raw.groupBy(*DELIVERY_PARTITIONS, "payload_type").agg(F.count(F.lit(1)).alias("rows_ingested"))


# ------------------------------------------------------------ daily report

def stream_daily_by_category(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    store: GiftStore,
    report_path: str,
    client_codes: DataFrame,
    finance_exclusions: DataFrame,
    categories: DataFrame,
    store_tables: list[DataFrame],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the daily-by-category report current as payloads stream in.

    The report is stored partitioned by Eastern month, so that a batch with
    refunds of many old gifts writes dozens of files and not one for each
    day.  Each micro-batch merges its payloads into the current-gift state,
    then recomputes only the months that any version of its gifts is in (a refund of a year-old gift rewrites that old month) and
    overwrites those partitions; storefront orders are static and fill every
    month at start.

    Each batch is noted before it is merged.  If it comes again, the run
    stopped somewhere between merge and report, and every month is written
    anew, those that only the stored report still has too.  Every rewritten
    month gets one row without a count, so that one that lost its last gift
    is rewritten as well; readers of the report skip it.
    """
    prepare_session(spark)
    ensure_checkpoint_dir(spark)
    store_rows = union_store_tables(spark, store_tables)

    def month_of(rows: DataFrame) -> F.Column:
        return F.trunc(rows["et_created_date"], "month")

    def within(rows: DataFrame, months: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(months), month_of(rows).eqNullSafe(months["et_month"]), "left_semi")

    def report_for(gifts: DataFrame, shop: DataFrame) -> DataFrame:
        attributed = attribute_gifts(gifts, client_codes, finance_exclusions, categories)
        return daily_by_category(attributed.select(*S.LEDGER_NAMES).unionByName(shop.select(*S.LEDGER_NAMES)))

    def begun_before(batch_id: int) -> bool:
        noted = f"{report_path}-batches"
        try:
            again = spark.read.schema("id long").parquet(noted).where(F.col("id") == batch_id).limit(1).count() > 0
        except AnalysisException:
            again = False
        spark.range(batch_id, batch_id + 1).write.mode("append").parquet(noted)
        return again

    def reported_months() -> DataFrame:
        """The months the report holds; gifts may have left them in a batch whose report was never written."""
        try:
            return spark.read.parquet(report_path).select(F.col("et_month").cast("date").alias("et_month")).distinct()
        except AnalysisException:
            return spark.createDataFrame([], "et_month date")

    def write_months(report: DataFrame, months: DataFrame) -> None:
        (
            report.withColumn("et_month", month_of(report))
            .unionByName(months, allowMissingColumns=True)
            .repartition("et_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("et_month")
            .parquet(report_path)
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id == 0 or begun_before(batch_id) or not store.exists()
        merged = store.merge_raw(batch)
        if whole:
            write_months(report_for(store.current(), store_rows), reported_months().checkpoint())
            return
        dates = merged.created_dates()
        months = dates.select(month_of(dates).alias("et_month")).distinct().checkpoint()
        write_months(report_for(within(store.current(), months), within(store_rows, months)), months)

    writer = payload_stream(spark, source, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    _run_available(writer, f"daily_by_category_{store.prefix}")
    return spark.read.parquet(report_path).where("number_of_donations is not null").select(
        *CATEGORY_KEYS, "dollars_raised", "number_of_donations"
    )


# ------------------------------------------------------------ arrivals

# Every gift of every hour is kept as state: on the executors' disks, with little of it in memory,
# and each batch saves only what it changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; the session's own settings come back after."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    try:
        for k, v in STATE_SETTINGS.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _is_late() -> F.Column:
    event = F.greatest(
        parse_utc("lineitems_paid_at"), parse_utc("lineitems_refunded_at"), parse_utc("contribution_cancelled_at")
    )
    requested = parse_utc("utc_requested_at")
    return F.coalesce(requested > F.timestamp_add("HOUR", F.lit(24), event), F.lit(False))


def stream_payload_arrivals(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Payload deliveries per hour and payload type, maintained as a stream.

    Two stateful streaming aggregations, both checkpointed: counts of all
    and of late payloads per (hour, type), and exact distinct gifts per
    (hour, type) through streaming deduplication of (hour, type, gift).
    Each writes its complete result per micro-batch; the two are joined on
    read.  State is kept without a watermark because every payload counts,
    however late it arrives; it lies on disk, so memory does not bound it.
    """
    prepare_session(spark)
    stream = payload_stream(spark, source, files_per_batch).select(
        hour_start(parse_utc("utc_requested_at")).alias("hour_start"),
        "payload_type",
        F.col("lineitems_lineitem_id").alias("lineitem_id"),
        _is_late().alias("_late"),
    )
    counts = stream.groupBy("hour_start", "payload_type").agg(
        F.count(F.lit(1)).alias("payloads"), F.count(F.when(F.col("_late"), 1)).alias("late_payloads")
    )
    gifts = (
        stream.where(F.col("lineitem_id").isNotNull())
        .dropDuplicates(["hour_start", "payload_type", "lineitem_id"])
        .groupBy("hour_start", "payload_type")
        .agg(F.count(F.lit(1)).alias("distinct_gifts"))
    )

    def sink(path: str) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)

        return write

    for name, agg in (("counts", counts), ("gifts", gifts)):
        writer = agg.writeStream.outputMode("complete").foreachBatch(sink(f"{output}/{name}")).option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        with state_on_disk(spark):
            _run_available(writer, f"payload_arrivals_{name}")
    c = spark.read.parquet(f"{output}/counts")
    g = spark.read.parquet(f"{output}/gifts")
    cond = c["hour_start"].eqNullSafe(g["hour_start"]) & c["payload_type"].eqNullSafe(g["payload_type"])
    return c.join(g, cond, "left").select(
        c["hour_start"], c["payload_type"], "payloads",
        F.coalesce(g["distinct_gifts"], F.lit(0)).alias("distinct_gifts"), "late_payloads",
    )


# ---------------------------------------------------------------- jobs

def upsert_current_gifts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the payload log's hourly delivery batches into a stored table."""
    import uuid

    from ledgerline.sources.tables import Inputs

    store = GiftStore(spark, prefix=f"upsert_gifts_{uuid.uuid4().hex[:8]}")
    return upsert_hourly_batches(spark, Inputs(spark, folder).payloads, store, merge_per="year")
