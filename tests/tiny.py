"""A tiny store and request log built in the tests.

The names, phones and bodies are made up for the tests.  Times are in
2024, UTC; ``AS_OF`` is the report day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from scanlane.schemas import ACCOUNTS, ALERTS, API_REQUESTS, CART_LINES, PAYMENTS, PRODUCTS, SHOP_SESSIONS
from scanlane.sources.store import Store

AS_OF = "2024-01-30"


def t(month_day: str, hms: str = "00:00:00") -> dt.datetime:
    m, d = (int(x) for x in month_day.split("-"))
    h, mi, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, m, d, h, mi, s)


def build_store(spark: SparkSession) -> Store:
    accounts = [
        (1, "Store Admin", "+250700000001", "admin", t("01-01", "08:00:00"), None),
        (2, "Shopper A", "+250700000002", "shopper", t("01-02", "08:00:00"), None),
        (3, "Shopper B", "+250700000003 ", "shopper", t("01-03", "08:00:00"), None),
    ]
    catalog = [
        ("T-01", "2900000000010", "Cardamom biscuits", 410, "0.075", "Snacks", False, True),
        ("T-02", "2900000000027", "Goat yoghurt", 870, "1.000", "Chilled", False, True),
        ("T-03", "2900000000034", "Hibiscus cordial", 330, "0.500", "Drinks", False, True),
        ("T-04", "2900000000041", "Banana cider", 1310, "0.500", "Cellar", True, True),
        ("T-05", "2900000000058", "Cassava crackers", 950, "0.400", "Snacks", False, True),
        ("T-06", "2900000000065", "Sesame paste", 2650, "0.500", "Pantry", False, True),
        ("T-07", "2900000000072", "Millet flour", 980, "1.000", "Pantry", False, True),
        ("T-08", "2900000000089", "Smoked tilapia", 2210, "0.700", "Chilled", False, True),
        ("T-09", "2900000000096", "Red lentils", 1150, "1.000", "Pantry", False, True),
        ("T-10", "2900000000102", "Passion fruit jam", 690, "0.400", "Snacks", False, True),
        ("T-11", "2900000000119", "éclair", 500, "0.001", "Bakery", False, True),
        ("T-12", "2900000000126", "Chilli salt", 200, "0.250", "Pantry", False, False),
    ]
    products = [
        (i + 1, c, b, n, None, p, Decimal(w), cat, age, stock, t("01-01"), t("01-01"))
        for i, (c, b, n, p, w, cat, age, stock) in enumerate(catalog)
    ]
    sessions = [
        ("SESS-1", 2, "completed", t("01-30", "09:00:00"), t("01-30", "09:20:00")),
        ("SESS-2", 2, "active", t("01-30", "10:00:00"), None),
        ("SESS-3", 3, "paying", t("01-30", "10:05:00"), None),
        ("SESS-4", 3, "active", t("01-30", "11:00:00"), None),
        ("SESS-5", 3, "completed", t("01-29", "23:50:00"), t("01-30", "00:00:00")),
        ("SESS-6", 2, "abandoned", t("01-28", "12:00:00"), None),
        ("SESS-7", 2, "completed", t("01-22", "23:40:00"), t("01-23", "00:00:00")),
        ("SESS-8", 3, "completed", t("01-22", "23:30:00"), t("01-22", "23:59:59")),
    ]
    carts = {
        "SESS-1": [(1, 4, 350), (2, 2, 750)],
        "SESS-2": [(7, 3, 900), (9, 2, 1200)],
        "SESS-3": [(2, 5, 800), (11, 1, 500)],
        "SESS-5": [(4, 2, 1200), (5, 1, 1000)],
        "SESS-6": [(6, 1, 2500)],
        "SESS-7": [(8, 1, 2400)],
        "SESS-8": [(3, 1, 300)],
    }
    started = {s[0]: s[3] for s in sessions}
    lines, line_id = [], 0
    for sid, items in carts.items():
        for pid, qty, price in items:
            line_id += 1
            lines.append((line_id, sid, pid, qty, price, started[sid]))
    payments = [
        ("TXN-1", "SESS-1", 2, 2900, Decimal("2.300"), "momo", None, "success", t("01-30", "09:20:00")),
        ("TXN-2", "SESS-5", 3, 3400, Decimal("1.400"), "momo", None, "success", t("01-29", "23:59:00")),
        ("TXN-3", "SESS-5", 3, 3400, Decimal("1.400"), "cash", None, "success", t("01-30", "00:00:00")),
        ("TXN-4", "SESS-6", 2, 2500, Decimal("0.500"), "airtel", None, "failed", t("01-28", "12:10:00")),
        ("TXN-5", "SESS-7", 2, 2400, Decimal("0.700"), "cash", None, "success", t("01-23", "00:00:00")),
        ("TXN-6", "SESS-8", 3, 300, Decimal("0.500"), "cash", None, "success", t("01-22", "23:59:59")),
    ]
    alerts = [
        (1, "price_mismatch", "⚠️", "Price mismatch", "", None, False, t("01-01", "08:00:00")),
        (2, "weight_exceeded", "⚖️", "Weight limit exceeded", "", "SESS-3", True, t("01-30", "10:06:00")),
        (3, "weight_exceeded", "⚖️", "Weight limit exceeded", "", "SESS-3", False, t("01-30", "10:06:00")),
    ]
    return Store(
        accounts=spark.createDataFrame(accounts, ACCOUNTS),
        products=spark.createDataFrame(products, PRODUCTS),
        shop_sessions=spark.createDataFrame(sessions, SHOP_SESSIONS),
        cart_lines=spark.createDataFrame(lines, CART_LINES),
        payments=spark.createDataFrame(payments, PAYMENTS),
        alerts=spark.createDataFrame(alerts, ALERTS),
    )


JSON = "application/json"
FORM = "application/x-www-form-urlencoded"


def requests_frame(spark: SparkSession, rows):
    """rows: (request_id, 'MM-DD HH:MM:SS', caller_id, route, path_param, content_type, body)."""
    out = []
    for rid, when, caller, route, param, ctype, body in rows:
        day, hms = when.split(" ")
        ts = t(day, hms)
        out.append((rid, ts, ts, caller, route, param, ctype, body))
    return spark.createDataFrame(out, API_REQUESTS)
