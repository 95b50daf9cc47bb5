"""Where results are stored and how they are published.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is read from the session, never
assumed.  Tables are published copy-on-write: a new version is written
completely into its own folder and only then does the catalog name point at
it, so a reader sees the old version or the new one, never a mix.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and stored tables"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_version_path(root: str, name: str) -> str:
    """A fresh, never used folder for one version of a stored table."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def point_table_at(
    spark: SparkSession, name: str, path: str, source: str = "parquet", schema: StructType | None = None, **options: object
) -> None:
    """Create the catalog table ``name`` over ``path``, or move it there.

    Files that do not hold their own schema need ``schema`` and the ``options``
    to read them with.

    A view of that name gives way to the table.  If the columns changed, the
    table is defined anew; its files are only referenced and stay.
    """
    if "." not in name:
        spark.catalog.dropTempView(name)
    known = spark.catalog.tableExists(name)
    columns = schema or spark.read.parquet(path).schema
    if known and [(c.name, c.dataType) for c in spark.table(name).schema] != [(c.name, c.dataType) for c in columns]:
        spark.sql(f"DROP TABLE {_quote(name)}")
        known = False
    if known:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source=source, schema=schema, **{k: str(v) for k, v in options.items()})


def publish_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    num_files: int | None = None,
) -> DataFrame:
    """Store ``df`` as a complete new version of table ``name`` and return it.

    The version is written in full before the name moves to it, which makes
    the replacement atomic for readers and a rerun after a failed write
    harmless (the half-written folder is never referenced).  Optional
    clustering puts all rows of a key in one file, sorted within the file.
    """
    spark = df.sparkSession
    root = root or f"{shared_dir(spark)}/tables"
    path = new_version_path(root, name)
    write_clustered(df, path, cluster_by, sort_by, num_files) if cluster_by else df.write.parquet(path)
    point_table_at(spark, name, path)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a view; its plan runs when read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_model(df: DataFrame, name: str, as_table: bool, root: str | None = None) -> DataFrame:
    """Publish a result as a view (``as_table=False``) or a stored table."""
    return publish_table(df, name, root) if as_table else publish_view(df, name)


def write_clustered(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    sort: Sequence[str] = (),
    num_files: int | None = None,
) -> None:
    """Write ``df`` to ``path`` so each key's rows share one file, sorted.

    Rows are hash-partitioned on ``by`` (one file per partition, no record
    cap), then sorted within each file on ``by`` and ``sort``; NULL keys sit
    together.  Existing contents of ``path`` are replaced.
    """
    spark = df.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by]
    order = [F.col(c).asc_nulls_first() for c in list(by) + [c for c in sort if c not in by]]
    (
        df.repartition(n, *keys)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .parquet(path)
    )
