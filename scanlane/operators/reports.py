"""Store reports: the admin dashboard's sections, user spend and revenue.

All reports read one snapshot and take the report day ``as_of`` as a
parameter instead of the server clock.  Day filters are written as UTC
timestamp ranges, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlane.functions.keys import line_amount, money_total, on_utc_day, utc_date, utc_midnight
from scanlane.operators.baskets import cart_summary, live_session_items
from scanlane.operators.lookups import session_headers
from scanlane.schemas import DEFAULT_AS_OF, LIVE_STATUSES

ALERT_COLUMNS = ["id", "type", "icon", "title", "detail", "session_id", "resolved", "created_at"]


def _live(shop_sessions: DataFrame) -> DataFrame:
    return shop_sessions.where(F.col("status").isin(*LIVE_STATUSES))


def live_sessions(
    shop_sessions: DataFrame, accounts: DataFrame, cart_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Every live trip with an owner: line count, cart value and cart weight.

    item_count and cart_total count every line; cart_weight only lines of
    known products with a weight.  Empty carts stay with 0, 0 and 0.000.
    """
    trips = session_headers(_live(shop_sessions), accounts)
    carts = cart_summary(cart_lines, products)
    out = trips.join(carts, trips["id"] == carts["session_id"], "left")
    return out.select(
        "id",
        "status",
        "started_at",
        "full_name",
        "phone",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("value", F.lit(0)).cast("bigint").alias("cart_total"),
        F.coalesce("weight", F.lit(0)).cast("decimal(38,3)").alias("cart_weight"),
    )


def completed_today(
    shop_sessions: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    cart_lines: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    products: DataFrame | None = None,
) -> DataFrame:
    """Trips completed on ``as_of`` (UTC) with owner, latest payment and line counts.

    The latest payment of any status is taken by (created_at, id).  The
    ``item_count_fanout`` column multiplies the line count by the number of
    payments, as the dashboard showed it.  ``products`` is accepted for a
    signature like the other dashboard sections and not needed.
    """
    done = shop_sessions.where((F.col("status") == "completed") & on_utc_day("ended_at", as_of))
    trips = session_headers(done, accounts)
    ids = trips.select(F.col("id").alias("session_id"))
    pays = (
        payments.join(ids, "session_id", "left_semi")
        .groupBy(F.col("session_id").alias("_psid"))
        .agg(
            F.max_by(
                F.struct("total_amount", "payment_method", F.col("id").alias("txn_id")),
                F.struct("created_at", "id"),
            ).alias("_last"),
            F.count(F.lit(1)).alias("_payments"),
        )
    )
    # Few trips complete on one day: count their lines after a (broadcast) semi-join.
    lines = (
        cart_lines.join(ids, "session_id", "left_semi")
        .groupBy(F.col("session_id").alias("_lsid"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = trips.join(pays, trips["id"] == pays["_psid"], "left").join(
        lines, trips["id"] == lines["_lsid"], "left"
    )
    item_count = F.coalesce("_n", F.lit(0)).cast("bigint")
    return out.select(
        "id",
        "ended_at",
        "full_name",
        "phone",
        F.col("_last.total_amount").alias("total_amount"),
        F.col("_last.payment_method").alias("payment_method"),
        F.col("_last.txn_id").alias("txn_id"),
        item_count.alias("item_count"),
        (item_count * F.greatest(F.coalesce("_payments", F.lit(0)), F.lit(1))).alias("item_count_fanout"),
    )


def store_kpis(
    shop_sessions: DataFrame,
    cart_lines: DataFrame,
    payments: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    products: DataFrame | None = None,
) -> DataFrame:
    """Exactly one row of headline figures; empty inputs give zeros.

    Five global aggregates, each evaluated once as a scalar subquery and
    placed in a single row.  With ``products`` the cart figures come from the
    shared per-cart summary (so the dashboard computes it once).
    """
    live = _live(shop_sessions)
    trips = live.agg(F.count(F.lit(1)).cast("bigint").alias("active_sessions"))
    summary = cart_summary(cart_lines, products) if products is not None else cart_lines.groupBy("session_id").agg(
        money_total(F.col("qty")).alias("units"), money_total(line_amount()).alias("value")
    )
    carts = summary.join(live.select(F.col("id").alias("session_id")), "session_id", "left_semi").agg(
        money_total(F.col("units")).alias("live_items"),
        money_total(F.col("value")).alias("live_value"),
    )
    paid = payments.where((F.col("status") == "success") & on_utc_day("created_at", as_of)).agg(
        money_total(F.col("total_amount")).alias("today_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("today_txns"),
    )
    return shop_sessions.sparkSession.range(1).select(
        trips.scalar().alias("active_sessions"),
        carts.select("live_items").scalar().alias("live_items"),
        carts.select("live_value").scalar().alias("live_value"),
        paid.select("today_revenue").scalar().alias("today_revenue"),
        paid.select("today_txns").scalar().alias("today_txns"),
    )


def product_movement(
    products: DataFrame,
    cart_lines: DataFrame,
    shop_sessions: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Per product: units in live carts, and units and revenue of trips completed on ``as_of``.

    Trips are classified first and joined to the lines by an inner join, so
    only lines of live or sold-today trips are shuffled; the per-product sums
    are partially aggregated before their shuffle, and the small result is
    joined to the catalog.
    """
    is_live = F.col("status").isin(*LIVE_STATUSES)
    sold_today = (F.col("status") == "completed") & on_utc_day("ended_at", as_of)
    # The filter stands on its own so the Parquet scan can skip row groups.
    trips = shop_sessions.where(is_live | sold_today).select(
        F.col("id").alias("session_id"),
        F.when(is_live, F.lit("live")).otherwise(F.lit("sold")).alias("state"),
    )
    lines = cart_lines.join(trips, "session_id", "inner")
    live = F.col("state") == "live"
    sold = F.col("state") == "sold"
    moved = lines.groupBy("product_id").agg(
        money_total(F.when(live, F.col("qty"))).alias("active_qty"),
        money_total(F.when(sold, F.col("qty"))).alias("sold_qty"),
        money_total(F.when(sold, line_amount())).alias("revenue"),
    ).where((F.col("active_qty") > 0) | (F.col("sold_qty") > 0))
    prod = products.select("id", "name", "emoji", "price")
    return prod.join(moved, prod["id"] == moved["product_id"], "inner").select(
        "id", "name", "emoji", "price", "active_qty", "sold_qty", "revenue"
    )


def user_spend(accounts: DataFrame, shop_sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Every account with its trip count and successful spend.

    Trips and payments are aggregated per user separately before joining, so
    the true spend is exact; ``total_spent_fanout`` repeats the admin list's
    figure, in which every payment was counted once per trip of the user.
    """
    trips = shop_sessions.groupBy(F.col("user_id").alias("_tuid")).agg(
        F.count_distinct("id").alias("_trips")
    )
    spent = (
        payments.where(F.col("status") == "success")
        .groupBy(F.col("user_id").alias("_puid"))
        .agg(F.sum("total_amount").alias("_spent"))
    )
    out = accounts.join(trips, accounts["id"] == trips["_tuid"], "left").join(
        spent, accounts["id"] == spent["_puid"], "left"
    )
    sessions = F.coalesce("_trips", F.lit(0)).cast("bigint")
    total = F.coalesce("_spent", F.lit(0)).cast("bigint")
    return out.select(
        "id",
        "full_name",
        "phone",
        "role",
        "created_at",
        sessions.alias("total_sessions"),
        total.alias("total_spent"),
        (total * F.greatest(sessions, F.lit(1))).alias("total_spent_fanout"),
    )


def daily_revenue(payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Successful payments per UTC day from midnight of ``as_of - days`` onward.

    There is no upper bound, so later days appear too; days without sales are absent.
    """
    start = utc_midnight(as_of) - dt.timedelta(days=days)
    recent = payments.where((F.col("status") == "success") & (F.col("created_at") >= F.lit(start)))
    return recent.groupBy(utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("total_amount").cast("bigint").alias("revenue"),
    )


def _newest_alerts(alerts: DataFrame, k: int) -> DataFrame:
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = alerts.orderBy(*order).limit(k)
    # At most k rows remain, so a single ordered window is cheap here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ALERT_COLUMNS
    )


def open_alerts(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The k newest unresolved alerts (resolved false; null is left out)."""
    return _newest_alerts(alerts.where(F.col("resolved") == F.lit(False)), k)


def recent_alerts(alerts: DataFrame, k: int = 50) -> DataFrame:
    """The k newest alerts, resolved or not."""
    return _newest_alerts(alerts, k)


def _json_payload(df: DataFrame, section: str, key) -> DataFrame:
    cols = [c for c in df.columns]
    return df.select(
        F.lit(section).alias("section"),
        key.alias("item_key"),
        F.to_json(
            F.struct(*cols), {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": _TS_FORMAT}
        ).alias("payload"),
    )


_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def dashboard_lines(store, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The cart lines that the dashboard shows or sums: those of live trips and of trips completed on ``as_of``."""
    done = (F.col("status") == "completed") & on_utc_day("ended_at", as_of)
    shown = store.shop_sessions.where(F.col("status").isin(*LIVE_STATUSES) | done).select(F.col("id").alias("session_id"))
    return store.cart_lines.join(shown, "session_id", "left_semi").select(*store.cart_lines.columns)


def dashboard_snapshot(store, as_of: str | dt.date = DEFAULT_AS_OF, open_k: int = 20) -> DataFrame:
    """The whole admin dashboard as one table of (section, item_key, JSON payload).

    All five sections are plans over the same ``store`` snapshot.  Each item is
    its own row, never one giant document.
    """
    kpis = store_kpis(store.shop_sessions, store.cart_lines, store.payments, as_of, store.products)
    live = live_sessions(store.shop_sessions, store.accounts, store.cart_lines, store.products)
    items = live_session_items(store.shop_sessions, store.cart_lines, store.products)
    live = live.join(items, live["id"] == items["session_id"], "left").drop("session_id")
    done = completed_today(store.shop_sessions, store.accounts, store.payments, store.cart_lines, as_of, store.products)
    moved = product_movement(store.products, store.cart_lines, store.shop_sessions, as_of)
    alerts = open_alerts(store.alerts, open_k)
    parts = [
        _json_payload(kpis, "kpis", F.lit("")),
        _json_payload(live, "live_sessions", F.col("id")),
        _json_payload(done, "completed_today", F.col("id")),
        _json_payload(moved, "product_movement", F.col("id").cast("string")),
        _json_payload(alerts, "open_alerts", F.col("id").cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_user_sessions(accounts: DataFrame, shop_sessions: DataFrame) -> DataFrame:
    """Number of trips per account, 0 without any.

    Trip ids are unique, so trips are counted as rows, which is exact and costs less than a sketch per account.
    """
    trips = shop_sessions.groupBy(F.col("user_id").alias("_uid")).agg(F.count("id").alias("_trips"))
    out = accounts.join(trips, accounts["id"] == trips["_uid"], "left")
    return out.select("id", F.coalesce("_trips", F.lit(0)).alias("approx_sessions"))


def approx_top_products(cart_lines: DataFrame, shop_sessions: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most units in live carts.

    The per-product sums are computed exactly: the catalog bounds the number of
    groups, partial aggregation keeps the shuffle at one row per product per
    partition, and a distributed top-k picks the winners.  Exact figures lie
    within any approximation tolerance, at the cost of a sketch.
    """
    live = _live(shop_sessions).select(F.col("id").alias("session_id"))
    units = (
        cart_lines.join(live, "session_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("qty").cast("bigint").alias("est_units"))
    )
    return units.orderBy(F.col("est_units").desc(), F.col("product_id").asc()).limit(k)
