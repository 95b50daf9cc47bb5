"""Discovery of per-client storefront tables from a relation listing.

Each client keeps its storefront orders in a same-named table in its own
schema.  The listing (schema, table, type) is filtered with SQL LIKE rules;
everything runs as one small Spark filter.  Opening the tables brings their
names to the driver, never their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SCHEMA_PATTERN = "dbt_%"
DEFAULT_TABLE_PATTERN = "precore_shopify__orders_v2"
# Development schemas; '_' is a LIKE wildcard here too, on purpose.
DEV_SCHEMA_PATTERN = "%_dev%"


def discover_tables(
    relations: DataFrame,
    schema_pattern: str = DEFAULT_SCHEMA_PATTERN,
    table: str | Sequence[str] = DEFAULT_TABLE_PATTERN,
    schema_exclude: Sequence[str] = (),
    table_include: Sequence[str] = (),
    table_exclude: Sequence[str] = (),
    include_dev: bool = False,
) -> DataFrame:
    """Select (table_schema, table_name) of the relations to union.

    Rules, in order:
    1. the schema matches ``schema_pattern`` as a case-insensitive LIKE;
    2. unless ``include_dev``, schemas matching ``%_dev%`` (case-sensitive
       LIKE, so ``_`` is any character) are dropped;
    3. schemas named in ``schema_exclude`` are dropped;
    4. a list of table names matches exactly (``table_include`` is ignored);
    5. a single table name is a case-insensitive LIKE, widened by the exact
       names in ``table_include``;
    6. ``table_exclude`` applies last and beats the include list.
    The result is distinct; the relation type plays no part.
    """
    schema = F.col("table_schema")
    name = F.col("table_name")
    cond = schema.ilike(schema_pattern)
    if not include_dev:
        cond = cond & ~schema.like(DEV_SCHEMA_PATTERN)
    if schema_exclude:
        cond = cond & ~schema.isin(list(schema_exclude))
    if isinstance(table, str):
        table_cond = name.ilike(table)
        if table_include:
            table_cond = table_cond | name.isin(list(table_include))
    else:
        table_cond = name.isin(list(table))
    cond = cond & table_cond
    if table_exclude:
        cond = cond & ~name.isin(list(table_exclude))
    return relations.filter(cond).select("table_schema", "table_name").distinct()


def open_tables(selected: DataFrame) -> list[DataFrame]:
    """The tables of a selection (table_schema, table_name), each opened once by its name.

    The catalog does not tell names by their case, so a table listed in
    several spellings is one table.  Other tables are never touched.
    """
    names = selected.select(F.lower("table_schema").alias("schema"), F.lower("table_name").alias("name")).distinct().collect()
    quoted = [".".join("`{}`".format(part.replace("`", "``")) for part in row) for row in sorted(names)]
    return [selected.sparkSession.table(name) for name in quoted]
