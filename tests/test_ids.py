"""Ranks from range partitions equal a global row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from scanlane.functions.ids import rank_in_order


def test_rank_in_order_equals_global_row_number(spark):
    rng = random.Random(3)
    # Repeated first keys and a tie broken by the second key.
    rows = [(rng.randint(0, 50), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(7)
    got = {r["i"]: r["rank"] for r in rank_in_order(df, ["k", "i"]).collect()}
    expected = {
        r["i"]: r["r"]
        for r in df.select("i", F.row_number().over(Window.orderBy("k", "i")).alias("r")).collect()
    }
    assert got == expected
