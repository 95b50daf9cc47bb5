"""A stored keyed table in hash buckets, where a batch rewrites only the buckets it touches.

Every bucket is a few folders of files.  A merge writes one new folder for each
bucket its rows fall into and then publishes a new list of folders in one step,
so a reader sees the table before the merge or after it, and a merge that fails
leaves no trace in it.

The new folder takes in the bucket's newest folders that hold no more rows than
it does; larger ones stay.  So a bucket's folders at least halve in size from
old to new, there are few of them, and a row is rewritten only when its folder
about doubles: many small batches cost little more than one large one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import new_version_path, publish_table, shared_dir

#: Buckets of a new table.  A bucket is written by one task, so large tables need more.
BUCKETS = 64
#: Merges for which replaced folders stay, for readers that began before.
KEPT_MERGES = 2


@dataclass
class Merge:
    """A batch that was merged into ``table``; the folders of its keys are read only when one of its rows is asked for.

    Folders that the merge replaced stay for ``KEPT_MERGES`` merges.
    """

    table: BucketedTable
    batch: DataFrame
    touched: list[int]
    before: dict[int, list[str]]
    after: dict[int, list[str]]

    def _own(self, rows: DataFrame) -> DataFrame:
        keys = self.batch.select(F.col(self.table.key).alias("_key"))
        return rows.join(keys, F.col(self.table.key).eqNullSafe(F.col("_key")), "left_semi")

    def old(self) -> DataFrame | None:
        """The rows of the batch's keys as they were, None for a new table."""
        return self._own(self.table.read(self.before, self.touched)) if self.before else None

    def new(self) -> DataFrame:
        """The rows of the batch's keys as they are now."""
        return self._own(self.table.read(self.after, self.touched))

    def versions(self, column: Column) -> DataFrame:
        """``column`` of every row that the batch has and that the table had for its keys, replaced ones among them.

        That is each value the keys had before or have now, from one read of two columns and without folding.
        """
        arrived = self.batch.select(column)
        if not self.before:
            return arrived
        stored = self.table.read_unfolded(self.before, self.touched).select(self.table.key, column)
        return arrived.unionByName(self._own(stored).drop(self.table.key))


class BucketedTable:
    """Rows by ``key``, whose folders the catalog table ``name`` lists.

    ``combine`` folds all rows with the same values in the given columns, the
    key among them, into one, with the same result in any order and for repeated
    rows; a batch merged again thus changes nothing.
    The number of buckets is fixed when the table is first written.
    """

    def __init__(
        self, spark: SparkSession, name: str, key: str, combine: Callable[[DataFrame, list[str]], DataFrame], root: str | None = None, buckets: int = BUCKETS
    ) -> None:
        self.spark, self.name, self.key, self.combine, self.buckets = spark, name, key, combine, buckets
        self.root = root or f"{shared_dir(spark)}/tables"
        self._made: set[str] = set()
        self._replaced: list[list[str]] = []

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _listed(self) -> dict[int, list[Row]]:
        """The listed folders of every bucket that has rows, oldest first, and under -1 one without rows that shows the columns."""
        listed: dict[int, list[Row]] = {}
        for r in sorted(self.spark.table(self.name).collect(), key=lambda r: r.place) if self.exists() else []:
            listed.setdefault(r.bucket, []).append(r)
        return listed

    def folders(self) -> dict[int, list[str]]:
        """The folders of every bucket that has rows, oldest first, and under -1 one without rows that shows the columns."""
        return {b: [r.path for r in rows] for b, rows in self._listed().items()}

    def read_unfolded(self, folders: dict[int, list[str]], buckets: Iterable[int]) -> DataFrame:
        """The rows of some buckets, for each key one from every folder that has it."""
        return self.spark.read.parquet(*folders[-1], *[p for b in buckets for p in folders.get(b, [])])

    def read(self, folders: dict[int, list[str]], buckets: Iterable[int]) -> DataFrame:
        """The rows of some buckets, one for each key."""
        rows = self.read_unfolded(folders, buckets)
        return self.combine(rows, [self.key]) if any(len(folders.get(b, [])) > 1 for b in buckets) else rows

    def rows(self) -> DataFrame:
        """All rows of the table."""
        folders = self.folders()
        return self.read(folders, [b for b in folders if b >= 0])

    def stored(self, rows: DataFrame, *apart: str) -> DataFrame:
        """``rows``, computed once: written to a fresh folder beside the table, in a part for each value of ``apart``, and read from there."""
        path = f"{new_version_path(self.root, self.name)}/batch"
        rows.write.partitionBy(*apart).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def merge(self, batch: DataFrame) -> Merge:
        """Fold ``batch`` into the table; the result tells what its keys had before and have now.

        The batch is read several times, so it should be ``stored``.
        """
        listed, path = self._listed(), new_version_path(self.root, self.name)
        before = {b: [r.path for r in rows] for b, rows in listed.items()}
        if listed:
            self.buckets = listed[-1][0].buckets
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        sizes = {r.bucket: r["count"] for r in batch.groupBy(bucket.alias("bucket")).count().collect()}
        replaced = []
        for b in sizes:
            while listed.get(b) and listed[b][-1].rows <= sizes[b]:
                last = listed[b].pop()
                sizes[b] += last.rows
                replaced.append(last.path)
        rows = batch.unionByName(self.spark.read.schema(batch.schema).parquet(*replaced)) if replaced else batch
        merged = self.combine(rows.withColumn("_bucket", bucket).repartition("_bucket"), ["_bucket", self.key])
        merged.write.partitionBy("_bucket").parquet(f"{path}/rows")
        if not listed:
            batch.limit(0).write.parquet(f"{path}/none")
            listed[-1] = [Row(bucket=-1, path=f"{path}/none", buckets=self.buckets, rows=0, place=0)]
        written = {b: f"{path}/rows/_bucket={b}" for b in sizes}
        for b, p in written.items():
            kept = listed.setdefault(b, [])
            kept.append(Row(bucket=b, path=p, buckets=self.buckets, rows=sizes[b], place=len(kept)))
        lines = self.spark.createDataFrame([r for rows in listed.values() for r in rows], "bucket int, path string, buckets int, rows long, place int")
        publish_table(lines.coalesce(1), self.name, self.root)
        self._drop_replaced(replaced, written)
        return Merge(self, batch, list(sizes), before, {b: [r.path for r in rows] for b, rows in listed.items()})

    def _drop_replaced(self, replaced: list[str], written: dict[int, str]) -> None:
        """Delete folders that this object wrote and replaced more than ``KEPT_MERGES`` merges ago; others stay."""
        self._replaced.append([p for p in replaced if p in self._made])
        self._made.update(written.values())
        if len(self._replaced) > KEPT_MERGES:
            hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
            for folder in self._replaced.pop(0):
                path = hadoop.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(folder)
