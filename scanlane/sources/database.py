"""Copy the store tables from a live relational database into the lake.

Each table is read with Spark's JDBC source in parallel slices of a numeric
key range: ``id`` where the key is numeric, ``user_id`` for trips and
payments, whose own ids are strings.  The key bounds come from one small
MIN/MAX query per table, run by the database.  The copy is published as a
store version, so readers never see a half-copied store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.schemas import STORE_TABLES
from scanlane.sources.versions import publish

# Column each table is split on, and the source table name in the database.
SPLIT_COLUMN = {
    "accounts": "id",
    "products": "id",
    "shop_sessions": "user_id",
    "cart_lines": "id",
    "payments": "user_id",
    "alerts": "id",
}
SOURCE_TABLE = {
    "accounts": "users",
    "products": "products",
    "shop_sessions": "sessions",
    "cart_lines": "session_items",
    "payments": "transactions",
    "alerts": "alerts",
}


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def jdbc_snapshot(spark: SparkSession, url: str, name: str, partitions: int, properties: dict) -> DataFrame:
    """One store table read from the database in ``partitions`` parallel key ranges.

    Rows whose split key is null are read too (Spark's first slice takes them).
    Columns are cast to the declared store types; the account password is
    never selected.
    """
    schema = STORE_TABLES[name]
    column = SPLIT_COLUMN[name]
    source = SOURCE_TABLE[name]
    cols = ", ".join(schema.fieldNames())
    lo, hi = key_bounds(spark, url, source, column, properties)
    df = spark.read.jdbc(
        url,
        f"(SELECT {cols} FROM {source}) {name}",
        column=column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, partitions),
        properties=properties,
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def import_store_from_database(spark: SparkSession, url: str, root: str, label: str,
                               partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Copy the six tables and publish them as one store version; returns the manifest rows."""
    props = dict(properties or {})
    tables = {name: jdbc_snapshot(spark, url, name, partitions, props) for name in STORE_TABLES}
    return publish(spark, root, label, tables, count_rows=True)
