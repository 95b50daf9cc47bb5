"""Readers for the raw inputs, each with its declared schema.

Inputs live as Parquet datasets named after the table under one folder
(``<folder>/<table>.parquet``).  Reading with an explicit schema avoids
schema inference and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas as S

PAYLOADS = "donation_payloads"
CLIENT_CODES = "entity_client_codes"
SOURCE_CATEGORIES = "source_categories"
FINANCE_EXCLUSIONS = "finance_exclusions"
SHOP_ORDERS = "shop_orders"
SHOP_ORDERS_LEGACY = "shop_orders_legacy"
RELATIONS = "warehouse_relations"
DONOR_CONTACTS = "donor_contacts"

DECLARED: dict[str, StructType] = {
    PAYLOADS: S.RAW_PAYLOAD_SCHEMA,
    CLIENT_CODES: S.CLIENT_CODES_SCHEMA,
    SOURCE_CATEGORIES: S.SOURCE_CATEGORIES_SCHEMA,
    FINANCE_EXCLUSIONS: S.FINANCE_EXCLUSIONS_SCHEMA,
    SHOP_ORDERS: S.STORE_ORDER_SCHEMA,
    SHOP_ORDERS_LEGACY: S.LEGACY_STORE_ORDER_SCHEMA,
    RELATIONS: S.RELATIONS_SCHEMA,
    DONOR_CONTACTS: S.DONOR_CONTACTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table under ``folder`` with its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(folder, name))


@dataclass
class Inputs:
    """Lazily read inputs of one dataset folder; each table is read once."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def payloads(self) -> DataFrame:
        return self.table(PAYLOADS)

    @property
    def client_codes(self) -> DataFrame:
        return self.table(CLIENT_CODES)

    @property
    def source_categories(self) -> DataFrame:
        return self.table(SOURCE_CATEGORIES)

    @property
    def finance_exclusions(self) -> DataFrame:
        return self.table(FINANCE_EXCLUSIONS)

    @property
    def relations(self) -> DataFrame:
        return self.table(RELATIONS)

    def store_tables(self) -> dict[str, DataFrame]:
        """The storefront order exports held in this folder, by table name."""
        return {SHOP_ORDERS: self.table(SHOP_ORDERS), SHOP_ORDERS_LEGACY: self.table(SHOP_ORDERS_LEGACY)}
