"""Upkeep jobs against plain versions, and the change feed by applying it."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from scanlane.plans.upkeep import run_close_idle_trips_job, run_merge_accounts_job, run_price_mismatch_job, run_store_change_feed_job
from scanlane.sources.lake import lake_path
from scanlane.sources.store import load_store
from scanlane.sources.versions import read_version, version_label

from .plain_store import key, rows_of
from .test_through_time import one_by_one, path, whole_store


def published(spark, job, path):
    return read_version(spark, lake_path(spark, "store"), version_label(spark, job, path))


def test_idle_trips_are_closed(spark, path, one_by_one):
    got = run_close_idle_trips_job(spark, path).collect()
    seen = defaultdict(list)
    for r in rows_of(path, "shop_sessions"):
        seen[key(r["id"])].append(r["started_at"])
    written = {trip for _, reason, r in one_by_one.outcomes.values() if reason is None and "items" in r["route"] for trip in [key(r["path_param"])]}
    for r in rows_of(path, "cart_lines"):
        if key(r["session_id"]) not in written:
            seen[key(r["session_id"])].append(r["scanned_at"])
    for r in rows_of(path, "api_requests") + rows_of(path, "trip_requests"):
        trip = one_by_one.trips.get(key(r["path_param"]))
        if trip and trip["user"] == r["caller_id"]:
            seen[key(trip["id"])].append(r["ts"])
    for trip, own in one_by_one.opened.items():
        seen[key(trip)].append(own["ts"])
    wanted = {}
    for k, trip in one_by_one.trips.items():
        times = [ts for ts in seen[k] if ts]
        if trip["status"] in ("active", "paying") and times and max(times) < dt.datetime(2026, 12, 7, tzinfo=dt.timezone.utc):
            wanted[trip["id"]] = (trip["user"], max(times).replace(tzinfo=None), sum(q * p for _, q, p in one_by_one.carts[trip["id"]]))
    assert {r.session_id: tuple(r)[1:] for r in got} == wanted
    store = published(spark, "close_idle_trips_20261208T000000_24h", path)
    status = {r.id: r.status for r in store.shop_sessions.collect()}
    assert {status[trip] for trip in wanted} == {"abandoned"}
    assert sum(x in ("active", "paying") for x in status.values()) == sum(t["status"] in ("active", "paying") for t in one_by_one.trips.values()) - len(wanted)


def test_price_mismatches(spark, path, whole_store):
    got = run_price_mismatch_job(spark, path)
    assert Counter(map(tuple, got.collect())) == Counter(whole_store.mismatches)
    assert run_price_mismatch_job(spark, path).count() == len(whole_store.mismatches) > 0
    alerts = published(spark, "price_mismatch", path).alerts
    stored = load_store(spark, path).alerts.where("type = 'price_mismatch'").count()
    assert alerts.where("type = 'price_mismatch'").count() == stored + len(whole_store.mismatches)
    assert alerts.select("id").distinct().count() == alerts.count()
