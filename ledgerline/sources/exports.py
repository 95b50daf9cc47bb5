"""Reports as ordered text files that spreadsheets load as they are.

A report is sorted over all files: reading them in the order of their names
gives the whole order, and no task ever holds more than its own part.  Values
come back exactly: a NULL is an empty field and an empty text a quoted one, and
commas, quotes, line breaks and outer spaces are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.storage import ensure_checkpoint_dir, new_version_path, point_table_at, shared_dir

_LAYOUT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE = _LAYOUT | {"nullValue": "", "emptyValue": '""'}
# An unquoted empty field is read as the NULL character, which no text holds, and so stays apart from a quoted one.
_READ = _LAYOUT | {"nullValue": "\0", "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}


def export_sorted(df: DataFrame, name: str, order: Sequence[Column], root: str | None = None) -> str:
    """Write ``df`` as ordered text under ``name``, replacing the export before it; return the folder.

    The files are written completely before the catalog table ``name`` moves
    to them, so a reader never meets half an export.
    """
    spark = df.sparkSession
    path = new_version_path(root or f"{shared_dir(spark)}/exports", name)
    df.orderBy(*order).write.csv(path, **_WRITE)
    point_table_at(spark, name, path, "csv", df.schema, **_READ)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of an export with ``position``, their number in its order, from 1 without gaps.

    Every file is numbered on its own and then moved by the rows of the files
    before it, so only one small row per file is ever looked at together.
    """
    ensure_checkpoint_dir(spark)
    lines = spark.read.schema(schema).csv(path, **_READ).select("*", F.col("_metadata.file_name").alias("_file"))
    lines = lines.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    files = lines.groupBy("_file").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")
    files = files.select("_file", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(files, "_file").select((F.col("_row") + F.col("_shift")).alias("position"), *schema.names)
