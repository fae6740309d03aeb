"""The store snapshot: six tables read with declared types."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.schemas import STORE_TABLES


@dataclass(frozen=True)
class Store:
    """One consistent snapshot of the six store tables."""

    accounts: DataFrame
    products: DataFrame
    shop_sessions: DataFrame
    cart_lines: DataFrame
    payments: DataFrame
    alerts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changed: DataFrame) -> "Store":
        return Store(**{**self.tables(), **changed})

    def register_views(self) -> None:
        """Expose every table to SQL under its own name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def table_path(path: str, name: str) -> str:
    """Location of one table under a snapshot folder (``<path>/<name>.parquet``)."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one store table with its declared schema (never inferred)."""
    schema = STORE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(path, name)).select(*schema.fieldNames())


def load_store(spark: SparkSession, path: str) -> Store:
    """Read the six store tables of the snapshot at ``path``.

    The account password hash is not part of the declared schema, so the
    Parquet reader never loads it.
    """
    return Store(**{name: read_table(spark, path, name) for name in STORE_TABLES})


def load_store_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load the store, register each table for SQL, and count rows per table.

    Nothing is dropped or deduplicated: counts include nulls and repeats.
    """
    store = load_store(spark, path)
    store.register_views()
    counts = [
        df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name, df in store.tables().items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
