"""From raw documents to a training mix.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the input tables and ``docs`` the documents that the step
before kept, and returns the documents it keeps.  The last one says how often
each document is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.contamination import clean_documents
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.near_duplicates import distinct_documents
from ledgerline.llm.privacy import replace_personal_data, session_key
from ledgerline.llm.quality import good_documents
from ledgerline.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality score rejects."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return distinct_documents(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return clean_documents(docs, read_table(spark, folder, "benchmark")).select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put stand-ins in the place of personal data."""
    return replace_personal_data(docs, session_key(spark))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next step reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
