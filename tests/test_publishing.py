"""Published versions round-trip, reruns write nothing twice, exports keep nulls."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from scanlane.operators.reports import dashboard_snapshot, live_sessions, product_movement
from scanlane.sources.export import trip_documents
from scanlane.sources.store import load_store
from scanlane.sources.versions import manifest, merge_appended, publish_store_version, read_table_at, read_version, write_once

from .conftest import assert_same_rows
from .tiny import AS_OF, build_store


def test_version_round_trip_and_rerun(spark, data_dir, tmp_path):
    store = load_store(spark, f"{data_dir}/odd")
    root = str(tmp_path / "store")
    first = {r["table_name"]: r["rows_written"] for r in publish_store_version(spark, store, root, "v1").collect()}
    again = {r["table_name"]: r["rows_written"] for r in publish_store_version(spark, store, root, "v1").collect()}
    assert first == again
    assert manifest(spark, root).where(F.col("label") == "v1").count() == 6
    back = read_version(spark, root, "v1")
    for name, df in store.tables().items():
        assert first[name] == df.count()
        assert_same_rows(getattr(back, name).collect(), df.collect())


def test_write_once_keeps_first_output(spark, tmp_path):
    location = str(tmp_path / "out")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    assert sorted(r["x"] for r in write_once(a, location).collect()) == [1, 2]
    assert sorted(r["x"] for r in write_once(b, location).collect()) == [1, 2]


def test_trip_documents_keep_nulls_and_nesting(spark):
    store = build_store(spark)
    docs = {r["id"]: json.loads(r["doc"]) for r in trip_documents(
        store.shop_sessions, store.accounts, store.cart_lines, store.products
    ).collect()}
    assert set(docs) == {f"SESS-{i}" for i in range(1, 9)}
    two = docs["SESS-2"]
    assert list(two) == [
        "id", "user_id", "status", "started_at", "ended_at", "full_name", "phone", "items", "total", "total_weight",
    ]
    assert two["ended_at"] is None and two["total"] == 5100 and two["total_weight"] == 5.0
    assert [i["product_id"] for i in two["items"]] == [7, 9]
    assert two["items"][0]["emoji"] is None
    assert docs["SESS-4"]["items"] == [] and docs["SESS-4"]["total"] == 0
    assert two["started_at"] == "2024-01-30T10:00:00.000000Z"


def test_dashboard_sections_match_reports(spark):
    store = build_store(spark)
    board = dashboard_snapshot(store, AS_OF).collect()
    sections = {}
    for r in board:
        sections.setdefault(r["section"], {})[r["item_key"]] = json.loads(r["payload"])
    assert list(sections["kpis"]) == [""]
    assert sections["kpis"][""] == {
        "active_sessions": 3, "live_items": 11, "live_value": 9600, "today_revenue": 6300, "today_txns": 2,
    }
    live = {r["id"] for r in live_sessions(store.shop_sessions, store.accounts, store.cart_lines, store.products).collect()}
    assert set(sections["live_sessions"]) == live == {"SESS-2", "SESS-3", "SESS-4"}
    assert sections["live_sessions"]["SESS-4"]["items"] == []
    moved = {str(r["id"]) for r in product_movement(store.products, store.cart_lines, store.shop_sessions, AS_OF).collect()}
    assert set(sections["product_movement"]) == moved
    assert set(sections["completed_today"]) == {"SESS-1", "SESS-5"}
    assert sections["completed_today"]["SESS-5"]["item_count_fanout"] == 4
    assert set(sections["open_alerts"]) == {"1", "3"}
    assert sections["open_alerts"]["3"]["rank"] == 1


def test_appended_rows_are_written_alone_and_read_with_the_base(spark, data_dir, tmp_path):
    from scanlane.sources.versions import publish_store

    path = f"{data_dir}/sf0.001"
    store = load_store(spark, path)
    root = str(tmp_path / "store")
    new = store.payments.limit(3).withColumn("id", F.concat(F.lit("TXN-NEW-"), F.col("id")))
    entries = {r["table_name"]: r for r in publish_store(spark, path, root, "v2", appended={"payments": new}).collect()}
    assert "," in entries["payments"]["location"] and entries["accounts"]["written"] is False
    back = read_version(spark, root, "v2")
    assert back.payments.count() == store.payments.count() + 3
    assert_same_rows(back.payments.collect(), store.payments.unionByName(new).collect())


def test_appended_folders_stay_few(spark, sf001, tmp_path):
    stored = load_store(spark, sf001).alerts.limit(1).persist()
    location, counts = "", []
    for i in range(30):
        folder = f"{tmp_path}/{i}"
        stored.withColumn("id", F.lit(i).cast("bigint")).write.parquet(folder)
        location = merge_appended(spark, f"{location},{folder}" if i else folder, "alerts", f"{folder}-merged", most=3)
        counts.append(len(location.split(",")))
    assert max(counts) <= 8
    assert sorted(r.id for r in read_table_at(spark, location, "alerts").collect()) == list(range(30))
