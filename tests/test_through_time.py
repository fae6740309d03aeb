"""Jobs that follow the log through time equal a store that runs one request at a time."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scanlane.operators.replay import replay_session_log
from scanlane.schemas import ROUTE_KINDS
from scanlane.sources.requests import read_open_replies, read_request_logs
from scanlane.sources.store import load_store

from .plain_store import TABLES, PlainStore, key, rows_of

def plain(path, every_write):
    tables = {name: rows_of(path, name) for name in TABLES}
    replies = {r["request_id"]: r["session_id"] for r in rows_of(path, "open_replies")}
    return PlainStore(tables, replies, every_write).run(rows_of(path, "api_requests") + rows_of(path, "trip_requests"))


@pytest.fixture(scope="module")
def path(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def one_by_one(path):
    return plain(path, every_write=False)


@pytest.fixture(scope="module")
def whole_store(path):
    return plain(path, every_write=True)


def paid(payments):
    return Counter((r.created_at.replace(tzinfo=None), r.session_id, r.total_amount, r.total_weight) for r in payments.collect())


def wanted_payments(model):
    return Counter((ts.replace(tzinfo=None), trip, amount, weight) for ts, trip, amount, weight in model.payments)


def carts(cart_lines):
    return Counter((r.session_id, r.product_id, r.qty, r.unit_price) for r in cart_lines.collect())


def wanted_carts(model):
    return Counter((trip, *line) for trip, lines in model.carts.items() for line in lines)


def test_replay(spark, path, one_by_one):
    """Outcomes, carts, payments with their amounts, alerts and statuses, also of trips opened within the log."""
    outcomes, store, added = replay_session_log(load_store(spark, path), read_request_logs(spark, path), read_open_replies(spark, path))
    got = {r.request_id: (r.kind, r.reason) for r in outcomes.collect()}
    assert got == {i: (ROUTE_KINDS[route], reason) for i, (route, reason, _) in one_by_one.outcomes.items()}
    assert paid(added["payments"]) == wanted_payments(one_by_one)
    assert len(one_by_one.payments) > 50 and set(one_by_one.opened) & {trip for _, trip, _, _ in one_by_one.payments}
    assert carts(store.cart_lines) == wanted_carts(one_by_one)
    assert Counter(r.session_id for r in added["alerts"].collect()) == Counter(trip for _, trip in one_by_one.alerts)
    assert {key(r.id): r.status for r in store.shop_sessions.collect()} == {k: t["status"] for k, t in one_by_one.trips.items()}
