"""Outputs follow their input files and parameters, and repeated runs write nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanlane.operators.changes import seed_catalog_load
from scanlane.operators.validation import judge_checkouts, judge_product_creates
from scanlane.plans import jobs, reports
from scanlane.sources.requests import REPEATED_KEYS_SETTING, classify_requests, parse_cart_sync_lines
from scanlane.sources.versions import manifest, stable_label, version_label

from .tiny import JSON, build_store, requests_frame

CHECKOUT, CREATE, SYNC = "POST /api/sessions/:id/checkout", "POST /api/products", "PUT /api/sessions/:id/items"


@pytest.fixture
def snapshot(spark, tmp_path) -> str:
    for name, table in build_store(spark).tables().items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    write_log(spark, tmp_path, [(1, "01-30 12:00:00", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":"cash"}')])
    return str(tmp_path)


def write_log(spark, path, rows) -> None:
    requests_frame(spark, rows).write.mode("overwrite").parquet(f"{path}/api_requests.parquet")


def test_a_replaced_log_gives_a_new_result(spark, snapshot):
    assert jobs.run_ingest_request_log(spark, snapshot).count() == 1
    assert jobs.run_checkout_job(spark, snapshot).count() == 1
    published = manifest(spark, jobs._store_root(spark)).count()
    jobs.run_checkout_job(spark, snapshot)
    assert manifest(spark, jobs._store_root(spark)).count() == published
    rows = [(i, f"01-30 12:00:0{i}", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":"momo"}') for i in range(3)]
    write_log(spark, snapshot, rows)
    assert jobs.run_ingest_request_log(spark, snapshot).count() == 3
    assert jobs.run_checkout_job(spark, snapshot).first()["payments_added"] == 3


def test_parameters_are_part_of_the_label(spark, snapshot):
    assert version_label(spark, "x", snapshot, "a") != version_label(spark, "x", snapshot, "b")
    assert stable_label("x", snapshot) == stable_label("x", snapshot + "/")
    early = jobs.run_cascade_delete(spark, snapshot, "2024-01-02").count()
    assert (early, jobs.run_cascade_delete(spark, snapshot, "2024-02-01").count()) == (1, 3)
    days = [reports.run_dashboard_snapshot(spark, snapshot, day).where("section = 'kpis'").collect() for day in ("2024-01-30", "2024-01-23")]
    assert days[0] != days[1] or not days[0]


def test_bodies_are_read_as_sent(spark):
    """The bodies are made up for the test."""
    store = build_store(spark)
    spark.conf.set(REPEATED_KEYS_SETTING, "true")
    log = requests_frame(
        spark,
        [
            (1, "01-30 12:00:00", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":["cash"]}'),
            (2, "01-30 12:00:00", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":null}'),
            (3, "01-30 12:00:00", 1, CREATE, None, JSON, '{"code":"H","barcode":"8","name":"Anvil","price":9,"weight_kg":5000}'),
            (4, "01-30 12:00:01", 1, CREATE, None, JSON, '{"code":"I","barcode":"9","name":"Tea","price":9,"weight_kg":0.2,"emoji":"T","category":"Drinks","age_restricted":{}}'),
            (5, "01-30 12:00:02", 2, SYNC, "SESS-2", JSON, '{"items":[],"items":[{"product_id":"1\\n","qty":"2"}]}'),
            (6, "01-30 12:00:03", None, "POST /api/auth/register", None, JSON, '{"password":"********"}'),
        ],
    )
    checkouts = judge_checkouts(log, store.shop_sessions, store.cart_lines, store.products)
    assert {r.request_id: r.reason for r in checkouts.collect()} == {1: "bad_method", 2: "method_required"}
    creates = {r.request_id: r for r in judge_product_creates(log, store.accounts, store.products).collect()}
    assert (creates[3].reason, creates[4].reason, creates[4].age_restricted) == ("bad_value", None, False)
    (tea,) = seed_catalog_load(log, store.products).where("code = 'I'").collect()
    assert (tea.emoji, str(tea.weight_kg), tea.category, tea.age_restricted) == ("T", "0.200", "Drinks", False)
    assert [(r.product_id, r.qty) for r in parse_cart_sync_lines(log).collect()] == [(None, 2)]
    landed = {r.request_id: r for r in classify_requests(log).where(F.col("request_id") > 4).collect()}
    assert landed[5].body_format == "json" and landed[6].body is None
