"""The sales reports equal plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from scanlane.operators import analysis
from scanlane.sources.store import load_store

from .conftest import assert_same_rows
from .plain_store import key, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def store(spark, path):
    return load_store(spark, path)


def completed_lines(path):
    """Completed trips by key, and (trip, line, category) of their lines with a known product."""
    trips = {key(t["id"]): t for t in rows_of(path, "shop_sessions") if t["status"] == "completed"}
    catalog = {p["id"]: p["category"] for p in rows_of(path, "products")}
    lines = [(trips.get(key(x["session_id"])), x) for x in rows_of(path, "cart_lines") if x["product_id"] in catalog]
    return [(trip, line, catalog[line["product_id"]]) for trip, line in lines if trip]


def test_sales_report(path, store):
    units, revenue, trips = Counter(), Counter(), defaultdict(set)
    for trip, line, category in completed_lines(path):
        if trip["ended_at"]:
            day, category = trip["ended_at"].date(), "general" if category is None else category.rstrip(" ").lower()
            for row in (("day_category", day, category), ("day", day, None), ("category", None, category), ("all", None, None)):
                units[row] += line["qty"]
                revenue[row] += line["qty"] * line["unit_price"]
                trips[row].add(trip["id"])
    got = analysis.sales_report(store.shop_sessions, store.cart_lines, store.products)
    assert_same_rows(got.collect(), [(*row, units[row], revenue[row], len(trips[row])) for row in trips])


def test_shopper_retention(path, store):
    weeks = defaultdict(Counter)
    for p in rows_of(path, "payments"):
        if p["status"] == "success" and p["created_at"]:
            day = p["created_at"].date()
            weeks[p["user_id"]][day - dt.timedelta(days=day.weekday())] += p["total_amount"]
    shoppers, revenue = Counter(), Counter()
    for own in weeks.values():
        for week, paid in own.items():
            row = min(own), (week - min(own)).days // 7
            shoppers[row] += 1
            revenue[row] += paid
    wanted = [(first, later, shoppers[first, 0], n, revenue[first, later]) for (first, later), n in shoppers.items()]
    assert_same_rows(analysis.shopper_retention(store.payments).collect(), wanted)


def test_products_bought_together(path, store):
    baskets = defaultdict(set)
    for trip, line, _ in completed_lines(path):
        if line["qty"] > 0:
            baskets[trip["id"]].add(line["product_id"])
    alone = Counter(item for items in baskets.values() for item in items)
    together = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    wanted = {
        (a, b): (n, alone[a], alone[b], pytest.approx(n * len(baskets) / (alone[a] * alone[b])), pytest.approx(n / alone[a]), pytest.approx(n / alone[b]))
        for (a, b), n in together.items()
        if 1000 * n >= len(baskets) and n * len(baskets) > alone[a] * alone[b]
    }
    got = analysis.products_bought_together(store.shop_sessions, store.cart_lines, store.products).collect()
    assert {tuple(row)[:2]: tuple(row)[2:] for row in got} == wanted and len(got) == len(wanted)


def test_peak_shoppers(path, store):
    steps = defaultdict(Counter)
    for trip in rows_of(path, "shop_sessions"):
        start, end = trip["started_at"], trip["ended_at"]
        while start and end and start < end:
            midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time(), start.tzinfo)
            steps[start.date()][start] += 1
            steps[start.date()][min(end, midnight)] -= 1
            start = midnight
    wanted = []
    for day, changes in steps.items():
        now, peak = 0, (0, None)
        for at in sorted(changes):
            now += changes[at]
            peak = (now, at) if now > peak[0] else peak
        wanted.append((day, *peak))
    assert_same_rows(analysis.peak_shoppers(store.shop_sessions).collect(), [(d, n, at.replace(tzinfo=None)) for d, n, at in wanted])


def test_reconcile_payments(path, store):
    catalog = {p["id"] for p in rows_of(path, "products")}
    due, paid = Counter(), defaultdict(list)
    for line in rows_of(path, "cart_lines"):
        if line["product_id"] in catalog:
            due[key(line["session_id"])] += line["qty"] * line["unit_price"]
    for p in rows_of(path, "payments"):
        if p["status"] == "success":
            paid[key(p["session_id"])].append(p)
    trips = {key(t["id"]): t for t in rows_of(path, "shop_sessions")}
    wanted = []
    for k, trip in trips.items():
        total = sum(p["total_amount"] for p in paid[k])
        if trip["status"] == "completed" and due[k] > 0 and not paid[k]:
            wanted.append(("unpaid", trip["id"], "", 0, due[k]))
        if len(paid[k]) > 1:
            wanted.append(("paid_again", trip["id"], "", total, due[k]))
    for k, payments in paid.items():
        trip = trips.get(k)
        for p in payments:
            if trip is None:
                wanted.append(("unknown_trip", p["session_id"], p["id"], p["total_amount"], None))
                continue
            row = (trip["id"], p["id"], p["total_amount"], due[k])
            wanted += [("wrong_amount", *row)] * (p["total_amount"] != due[k])
            wanted += [("wrong_payer", *row)] * (p["user_id"] != trip["user_id"])
            wanted += [("not_completed", *row)] * (trip["status"] != "completed")
    got = analysis.reconcile_payments(store.shop_sessions, store.cart_lines, store.products, store.payments)
    assert_same_rows(got.collect(), wanted)
