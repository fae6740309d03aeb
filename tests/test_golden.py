"""Reports on the tiny store against rows worked out by hand, in display order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from scanlane.operators import baskets, lookups, reports

from .tiny import AS_OF, build_store


def ids(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_catalog_order_ignores_case_accents_and_trailing_spaces(spark):
    store = build_store(spark)
    got = ids(lookups.catalog_in_stock(store.products).orderBy("position"), "id")
    assert [g[0] for g in got] == [4, 1, 5, 11, 2, 3, 7, 10, 9, 6, 8]


def test_shopper_history(spark):
    store = build_store(spark)
    h = baskets.shopper_history(store.shop_sessions, store.cart_lines, store.payments)
    cols = ("id", "item_count", "total", "payment_method", "txn_id", "item_count_fanout", "total_fanout")
    two = ids(h.where("user_id = 2").orderBy("rank"), *cols)
    three = ids(h.where("user_id = 3").orderBy("rank"), *cols)
    assert two == [
        ("SESS-2", 2, 5100, None, None, 2, 5100),
        ("SESS-1", 2, 2900, "momo", "TXN-1", 2, 2900),
        ("SESS-7", 1, 2400, "cash", "TXN-5", 1, 2400),
    ]
    assert three == [
        ("SESS-4", 0, 0, None, None, 0, 0),
        ("SESS-5", 2, 3400, "momo", "TXN-3", 4, 6800),
        ("SESS-8", 1, 300, "cash", "TXN-6", 1, 300),
    ]


def test_history_limit_per_user(spark):
    store = build_store(spark)
    extra = spark.createDataFrame(
        [(f"SESS-X{i:02d}", 1, "completed", None, None) for i in range(21)], store.shop_sessions.schema
    )
    h = baskets.shopper_history(store.shop_sessions.unionByName(extra), store.cart_lines, store.payments, k=20)
    assert h.where("user_id = 1").count() == 20
    assert h.where("user_id = 1").agg(F.max("rank")).first()[0] == 20


def test_live_completed_movement_spend_revenue_alerts(spark):
    s = build_store(spark)
    live = reports.live_sessions(s.shop_sessions, s.accounts, s.cart_lines, s.products)
    assert ids(live.orderBy(F.col("started_at").desc(), "id"), "id", "item_count", "cart_total", "cart_weight") == [
        ("SESS-4", 0, 0, Decimal("0.000")),
        ("SESS-3", 2, 4500, Decimal("5.001")),
        ("SESS-2", 2, 5100, Decimal("5.000")),
    ]
    done = reports.completed_today(s.shop_sessions, s.accounts, s.payments, s.cart_lines, AS_OF)
    assert ids(done.orderBy(F.col("ended_at").desc(), "id"), "id", "total_amount", "payment_method", "txn_id",
               "item_count", "item_count_fanout") == [
        ("SESS-1", 2900, "momo", "TXN-1", 2, 2),
        ("SESS-5", 3400, "cash", "TXN-3", 2, 4),
    ]
    moved = reports.product_movement(s.products, s.cart_lines, s.shop_sessions, AS_OF)
    order = [(F.col("active_qty") + F.col("sold_qty")).desc(), F.col("id")]
    assert ids(moved.orderBy(*order), "id", "active_qty", "sold_qty", "revenue") == [
        (2, 5, 2, 1500), (1, 0, 4, 1400), (7, 3, 0, 0), (4, 0, 2, 2400), (9, 2, 0, 0), (5, 0, 1, 1000), (11, 1, 0, 0),
    ]
    spend = reports.user_spend(s.accounts, s.shop_sessions, s.payments)
    assert ids(spend.orderBy(F.col("created_at").desc(), "id"), "id", "total_sessions", "total_spent",
               "total_spent_fanout") == [(3, 4, 7100, 28400), (2, 4, 5300, 21200), (1, 0, 0, 0)]
    revenue = reports.daily_revenue(s.payments, AS_OF)
    assert [(r["date"].day, r["transactions"], r["revenue"]) for r in revenue.orderBy("date").collect()] == [
        (23, 1, 2400), (29, 1, 3400), (30, 2, 6300),
    ]
    assert ids(reports.open_alerts(s.alerts).orderBy("rank"), "id") == [(3,), (1,)]
    assert ids(reports.recent_alerts(s.alerts).orderBy("rank"), "id") == [(3,), (2,), (1,)]


def test_trips_per_account(spark):
    store = build_store(spark)
    got = {r.id: r.approx_sessions for r in reports.approx_user_sessions(store.accounts, store.shop_sessions).collect()}
    assert got == {1: 0, 2: 4, 3: 4}


def test_dashboard_needs_only_the_lines_of_live_and_just_completed_trips(spark):
    s = build_store(spark)
    lines = reports.dashboard_lines(s, AS_OF)
    assert {r.session_id for r in lines.collect()} == {"SESS-1", "SESS-2", "SESS-3", "SESS-5"}
    whole, picked = (reports.dashboard_snapshot(x, AS_OF) for x in (s, s.replace(cart_lines=lines)))
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, whole.collect()))
