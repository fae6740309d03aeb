"""Streams equal their batch jobs, across micro-batches, repeats and a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scanlane.operators import changes, reports, validation
from scanlane.plans import streams
from scanlane.schemas import API_REQUESTS
from scanlane.sources.buckets import newest_buckets
from scanlane.sources.lake import lake_path
from scanlane.sources.requests import ingest_request_log, read_api_requests
from scanlane.sources.store import load_store
from scanlane.sources.versions import read_version, stable_label
from scanlane.streaming import streams as S

from .conftest import assert_same_rows


@pytest.fixture(scope="module")
def log_parts(data_dir):
    """The sf0.001 request log cut into three parts in arrival order; the
    third part also repeats the first 50 requests of the first one."""
    table = pq.read_table(f"{data_dir}/sf0.001/api_requests.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("request_id", "ascending")]))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
    return parts[0], parts[1], pa.concat_tables([parts[2], parts[0].slice(0, 50)])


def write_parts(folder, parts) -> None:
    for i, part in parts:
        pq.write_table(part, folder / f"api_requests-{i}.parquet")


def test_ingest_stream_equals_batch(spark, data_dir, log_parts, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    pattern = f"{folder}/api_requests*.parquet"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start():
        return S.start_request_ingest(spark, pattern, out, ck, max_files_per_trigger=1)

    write_parts(folder, [(0, log_parts[0]), (1, log_parts[1])])
    start().awaitTermination()
    write_parts(folder, [(2, log_parts[2])])  # a new file arrives, then the stream restarts
    start().awaitTermination()
    got = S.read_ingested(spark, out)
    expected = ingest_request_log(read_api_requests(spark, f"{data_dir}/sf0.001")).select(*got.columns)
    assert got.count() == got.select("request_id").distinct().count()
    assert_same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)], ids=["in time", "days late"])
def test_weight_alerts_and_cart_state_equal_batch(spark, data_dir, log_parts, tmp_path, order):
    log_parts = [log_parts[i] for i in order]
    folder = tmp_path / "log"
    folder.mkdir()
    write_parts(folder, [(0, log_parts[0]), (1, log_parts[1])])
    pattern = f"{folder}/api_requests*.parquet"
    store = load_store(spark, f"{data_dir}/sf0.001")
    alerts_out, alerts_ck = str(tmp_path / "a"), str(tmp_path / "ack")
    state_out, state_ck = str(tmp_path / "s"), str(tmp_path / "sck")

    def start_alerts():
        return S.start_weight_alerts(
            spark, pattern, store.shop_sessions, store.products, store.alerts, alerts_out, alerts_ck, 1
        )

    def start_state():
        return S.start_cart_state(spark, pattern, store.shop_sessions, store.products, state_out, state_ck, 1)

    start_alerts().awaitTermination()
    start_state().awaitTermination()
    write_parts(folder, [(2, log_parts[2])])
    start_alerts().awaitTermination()
    start_state().awaitTermination()

    requests = read_api_requests(spark, f"{data_dir}/sf0.001")
    judged, lines = validation.judge_cart_syncs(requests, store.shop_sessions, store.products)
    batch_alerts = changes.weight_alerts(changes.sync_weights(judged, lines, store.products), store.alerts)
    stream_alerts = S.read_weight_alerts(spark, alerts_out)
    cols = ["request_id", "session_id", "type", "icon", "title", "detail", "resolved", "created_at"]
    assert_same_rows(stream_alerts.select(*cols).collect(), batch_alerts.select(*cols).collect())
    ids = [r["id"] for r in stream_alerts.collect()]
    assert len(ids) == len(set(ids))

    latest = (
        judged.where(F.col("reason").isNull())
        .groupBy("session_id")
        .agg(F.max_by(F.struct("request_id", "ts", "line_count"), F.struct("ts", "request_id")).alias("w"))
        .select("session_id", "w.request_id", "w.ts", "w.line_count")
    )
    assert_same_rows(S.read_cart_state(spark, state_out).collect(), latest.collect())


def test_a_cart_batch_rewrites_only_its_buckets(spark, data_dir, log_parts, tmp_path):
    store = load_store(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path)
    sink = S.cart_state_sink(store.shop_sessions, store.products, out)
    log = read_api_requests(spark, f"{data_dir}/sf0.001")
    sink(log, 0)
    _, first = newest_buckets(spark, out)
    carts = S.read_cart_state(spark, out).collect()
    newest = max(carts, key=lambda r: (r.ts, r.request_id))
    again = log.where(F.col("request_id") == newest.request_id).withColumn("request_id", F.lit(10**9).cast("bigint"))
    for _ in range(2):  # the second call is a batch that is replayed after a failure
        sink(again, 1)
        number, then = newest_buckets(spark, out)
        assert number == 1 and sum(then[b] != first[b] for b in first) == 1
    expected = [r if r != newest else (r.session_id, 10**9, r.ts, r.line_count) for r in carts]
    assert_same_rows(S.read_cart_state(spark, out).collect(), expected)


def test_daily_revenue_stream_equals_batch(spark, data_dir, tmp_path):
    payments = pq.read_table(f"{data_dir}/sf0.01/payments.parquet")
    folder = tmp_path / "payments"
    folder.mkdir()
    half = payments.num_rows // 2
    pq.write_table(payments.slice(half), folder / "payments-0.parquet")  # later rows first: late data
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.start_daily_revenue(spark, f"{folder}/payments*.parquet", out, ck).awaitTermination()
    pq.write_table(payments.slice(0, half), folder / "payments-1.parquet")
    S.start_daily_revenue(spark, f"{folder}/payments*.parquet", out, ck).awaitTermination()
    got = S.read_daily_revenue(spark, out)
    store = load_store(spark, f"{data_dir}/sf0.01")
    expected = reports.daily_revenue(store.payments, "1970-01-02", days=1)
    assert_same_rows(got.collect(), expected.collect())


def test_debounce_matches_gap_rule(spark, data_dir, tmp_path):
    """On the log, and on made-up edits whose bursts cross the hour; one of them fills a whole hour."""
    start = dt.datetime(2026, 12, 3, 8, 59, 58)
    steps = {"long": [600] * 6100, "edge": [1500, 600, 300, 601, 2000], "apart": [2600, 3_600_000]}
    made = []
    for trip, gaps in steps.items():
        at = start
        for i, gap in enumerate([0, *gaps]):
            at += dt.timedelta(milliseconds=gap)
            made.append((1_000_000 + len(made), at, at, 1, "PUT /api/sessions/:id/items", trip + " " * (i % 2), None, "{}"))
    stored = spark.read.schema(API_REQUESTS).parquet(f"{data_dir}/sf0.001/api_requests.parquet")
    stored.unionByName(spark.createDataFrame(made, API_REQUESTS)).write.parquet(f"{tmp_path}/api_requests.parquet")
    requests = read_api_requests(spark, str(tmp_path))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.start_debounce(spark, f"{tmp_path}/api_requests*.parquet", out, ck).awaitTermination()
    got = S.read_bursts(spark, out).collect()
    assert max(r.edits for r in got) == 6101

    rows = (
        requests.where((F.col("route") == "PUT /api/sessions/:id/items") & F.col("path_param").isNotNull())
        .dropDuplicates(["request_id"])
        .select(F.upper(F.rtrim("path_param")).alias("k"), "ts", "request_id")
        .collect()
    )
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["k"], r["ts"], r["request_id"])):
        by_key.setdefault(r["k"], []).append(r)
    expected = []
    gap = dt.timedelta(milliseconds=600)
    for k, edits in by_key.items():
        burst = [edits[0]]
        for e in edits[1:]:
            if e["ts"] - burst[-1]["ts"] > gap:
                expected.append((k, burst[0]["ts"], burst[-1]["ts"], len(burst), burst[-1]["request_id"]))
                burst = [e]
            else:
                burst.append(e)
        expected.append((k, burst[0]["ts"], burst[-1]["ts"], len(burst), burst[-1]["request_id"]))
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_streamed_alerts_reach_the_published_store_once(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    stored = load_store(spark, path).alerts.count()
    raised = {streams.run_stream_weight_alerts(spark, path).count() for _ in range(2)}
    published = read_version(spark, lake_path(spark, "store"), stable_label("stream_weight_alerts", path)).alerts
    assert {published.count() - stored} == raised and published.select("id").distinct().count() == published.count()
