"""Basket work: cart totals, cart arrays, trip views and shopper history.

Carts are aggregated per trip with partial (map-side) aggregation, so a trip
with many lines never lands whole in one shuffle partition before it is
reduced.  Arrays are built only per cart, which is the unit the API returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlane.functions.keys import line_amount, line_weight, money_total, weight_total
from scanlane.operators.lookups import session_headers
from scanlane.schemas import LIVE_STATUSES

LIVE_ITEM_TYPE = (
    "array<struct<product_id:bigint,qty:bigint,unit_price:bigint,name:string,emoji:string,"
    "weight_kg:decimal(6,3)>>"
)
DETAIL_ITEM_TYPE = (
    "array<struct<product_id:bigint,qty:bigint,unit_price:bigint,scanned_at:timestamp,name:string,"
    "emoji:string,weight_kg:decimal(6,3),barcode:string,age_restricted:boolean>>"
)


def known_product_lines(cart_lines: DataFrame, products: DataFrame, *product_cols: str) -> DataFrame:
    """Cart lines whose product exists, with the requested product columns."""
    prod = products.select(F.col("id").alias("_pid"), *product_cols)
    return cart_lines.join(prod, cart_lines["product_id"] == prod["_pid"], "inner").drop("_pid")


def cart_summary(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per stored cart with the figures every report needs.

    line_count, units and value count every line (unknown products
    included); known_lines, known_value and weight only lines whose product
    exists (weight also skips null weights).  The sums are partially
    aggregated before the shuffle on session_id, so reports join one small
    row per cart instead of shuffling cart lines; the same plan in several
    sections of one query is computed once.
    """
    prod = products.select(F.col("id").alias("_pid"), "weight_kg")
    lines = cart_lines.join(prod, cart_lines["product_id"] == prod["_pid"], "left")
    known = F.col("_pid").isNotNull()
    return lines.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_total(F.col("qty")).alias("units"),
        money_total(line_amount()).alias("value"),
        F.count("_pid").alias("known_lines"),
        money_total(F.when(known, line_amount())).alias("known_value"),
        weight_total(line_weight()).alias("weight"),
    )


def cart_totals(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored cart with at least one known product: line_count, money total
    at stored prices and weight at current catalog weights."""
    lines = known_product_lines(cart_lines, products, "weight_kg")
    return lines.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_total(line_amount()).alias("total"),
        weight_total(line_weight()).alias("total_weight"),
    )


def live_session_items(shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """For every live trip, its cart as an array ordered by product_id, then line id."""
    live = shop_sessions.where(F.col("status").isin(*LIVE_STATUSES)).select(F.col("id").alias("session_id"))
    lines = known_product_lines(
        cart_lines.join(live, "session_id", "left_semi"), products, "name", "emoji", "weight_kg"
    )
    carts = lines.groupBy("session_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("product_id", "id", "qty", "unit_price", "name", "emoji", "weight_kg")
            )
        ).alias("_lines")
    )
    items = F.transform(
        "_lines",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["qty"].alias("qty"),
            x["unit_price"].alias("unit_price"),
            x["name"].alias("name"),
            x["emoji"].alias("emoji"),
            x["weight_kg"].alias("weight_kg"),
        ),
    )
    return live.join(carts, "session_id", "left").select(
        "session_id", F.coalesce(items, F.array().cast(LIVE_ITEM_TYPE)).alias("items")
    )


def session_detail(
    shop_sessions: DataFrame, accounts: DataFrame, cart_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Full view of every trip with an owner: header, ordered lines and totals."""
    headers = session_headers(shop_sessions, accounts)
    lines = known_product_lines(
        cart_lines.join(headers.select(F.col("id").alias("session_id")), "session_id", "left_semi"),
        products,
        "name", "emoji", "weight_kg", "barcode", "age_restricted",
    )
    carts = lines.groupBy(F.col("session_id").alias("_sid")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "scanned_at", "product_id", "id", "qty", "unit_price",
                    "name", "emoji", "weight_kg", "barcode", "age_restricted",
                )
            )
        ).alias("_lines"),
        money_total(line_amount()).alias("_total"),
        weight_total(line_weight()).alias("_weight"),
    )
    items = F.transform(
        "_lines",
        lambda x: F.struct(
            *[
                x[c].alias(c)
                for c in [
                    "product_id", "qty", "unit_price", "scanned_at", "name",
                    "emoji", "weight_kg", "barcode", "age_restricted",
                ]
            ]
        ),
    )
    out = headers.join(carts, headers["id"] == carts["_sid"], "left")
    return out.select(
        "id",
        "user_id",
        "status",
        "started_at",
        "ended_at",
        "full_name",
        "phone",
        F.coalesce(items, F.array().cast(DETAIL_ITEM_TYPE)).alias("items"),
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("_weight", F.lit(0)).cast("decimal(38,3)").alias("total_weight"),
    )


def shopper_history(
    shop_sessions: DataFrame, cart_lines: DataFrame, payments: DataFrame, k: int = 20
) -> DataFrame:
    """Each user's k latest completed or active trips with cart and payment facts.

    The per-user limit is a ``row_number() <= k`` filter, which Spark turns
    into a partial top-k before the shuffle (WindowGroupLimit), so a user with
    very many trips sends at most k rows per input partition.
    payment_method and txn_id are independent text maxima over all payments of
    the trip, as the history screen showed them; the ``_fanout`` columns repeat
    its figures multiplied by the payment count.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("started_at").desc_nulls_last(), F.col("id").asc())
    top = (
        shop_sessions.where(F.col("status").isin("completed", "active"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    # Per-cart and per-trip payment figures are reduced map-side and joined
    # once to the kept trips (one small row per trip, no cart lines shuffled).
    lines = cart_lines.groupBy(F.col("session_id").alias("_lsid")).agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(line_amount()).alias("total")
    )
    pays = payments.groupBy(F.col("session_id").alias("_psid")).agg(
        F.max("payment_method").alias("payment_method"),
        F.max("id").alias("txn_id"),
        F.count(F.lit(1)).alias("payment_count"),
    )
    out = top.join(lines, top["id"] == lines["_lsid"], "left").join(pays, top["id"] == pays["_psid"], "left")
    item_count = F.coalesce("item_count", F.lit(0)).cast("bigint")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    fan = F.greatest(F.coalesce("payment_count", F.lit(0)), F.lit(1))
    return out.select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "status",
        "started_at",
        "ended_at",
        item_count.alias("item_count"),
        total.alias("total"),
        "payment_method",
        "txn_id",
        (item_count * fan).alias("item_count_fanout"),
        (total * fan).alias("total_fanout"),
    )
