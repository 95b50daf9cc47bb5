"""Reading the text tables and storing intermediate results where every executor reaches them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.storage import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs its own tasks
    and never the steps before, and several readers share one computation.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
