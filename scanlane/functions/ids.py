"""Identifiers for new rows.

Numeric ids continue after the current maximum: in a stated order where the
order matters (new accounts and products), or merely unique otherwise.  A
global ``row_number()`` would pull every row into one task, so ranks are
computed on range partitions instead: each partition numbers its own rows
and adds the row count of the partitions before it (a small table with one
row per partition).  String ids of new trips and payments are derived from
the request id, so reruns give the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlane.sources.lake import materialize


def rank_in_order(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order).

    Rows are range-partitioned on the order columns and sorted inside each
    partition; ``monotonically_increasing_id`` then holds the partition index
    in its upper bits and the row's position inside the partition in its
    lower 33 bits, so no window (and no second shuffle) is needed.  Each row's
    rank is its position plus the sizes of the partitions before it, taken
    from a small table with one row per partition.  The partitioned rows are
    written once first, so every use of them sees the same split even though
    range bounds come from a sample.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    position = F.monotonically_increasing_id()
    ranged = materialize(
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pos", position)
        .withColumn("_part", F.shiftright(F.col("_pos"), 33))
        .withColumn("_local", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .drop("_pos")
    )
    sizes = ranged.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: bounded by spark.sql.shuffle.partitions.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def next_ids(df: DataFrame, order: Sequence[Column | str], start: Column, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``.

    ``start`` is a scalar, for example the current maximum id as a scalar
    subquery (``DataFrame.scalar()``).
    """
    ranked = rank_in_order(df, order, "_rank")
    return ranked.withColumn(name, start + F.col("_rank")).drop("_rank")


def unique_ids_after(df: DataFrame, start: Column, name: str = "id") -> DataFrame:
    """Give every row a distinct id above ``start`` (a scalar, such as a scalar subquery).

    Used where ids only need to be new and unique, not ordered: Spark's
    ``monotonically_increasing_id`` is unique across partitions, so no rank
    and no extra job is needed.
    """
    return df.withColumn(name, start + F.lit(1) + F.monotonically_increasing_id())


def hashed_id(prefix: str, request_id: Column | str) -> Column:
    """``prefix`` plus the first 24 hex digits (upper case) of SHA-256 of the
    request id as text: fits a 36-character id column and cannot equal an id
    of the eight-digit form already in the store."""
    r = F.col(request_id) if isinstance(request_id, str) else request_id
    return F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(r.cast("string"), 256), 1, 24)))
