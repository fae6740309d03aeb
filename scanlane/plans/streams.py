"""Streaming jobs run over a snapshot folder until its logs are drained.

Each ``run_<stream>(spark, path)`` streams the log files of ``path``
(``<table>*.parquet``) with an available-now trigger, keeps its checkpoint
and output under the session's shared folder, and returns the result as it
stands.  Running it again resumes from the checkpoint: files already read
are skipped and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlane.schemas import STORE_TABLES
from scanlane.sources.lake import lake_path
from scanlane.sources.store import load_store, table_path
from scanlane.sources.versions import publish, stable_label
from scanlane.streaming import lifecycle as L
from scanlane.streaming import streams as S


def log_pattern(path: str, table: str) -> str:
    """Files of one log table in a snapshot folder, including files added later."""
    return f"{path.rstrip('/')}/{table}*.parquet"


def _dirs(spark: SparkSession, name: str, path: str) -> tuple[str, str]:
    base = lake_path(spark, "streams", stable_label(name, path))
    return f"{base}/out", f"{base}/checkpoint"


def run_stream_request_ingest(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _dirs(spark, "request_ingest", path)
    S.start_request_ingest(spark, log_pattern(path, "api_requests"), out, ck).awaitTermination()
    return S.read_ingested(spark, out)


def run_debounce_cart_edits(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _dirs(spark, "cart_edit_bursts", path)
    S.start_debounce(spark, log_pattern(path, "api_requests"), out, ck).awaitTermination()
    return S.read_bursts(spark, out)


def run_stream_cart_state(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    out, ck = _dirs(spark, "cart_state", path)
    S.start_cart_state(spark, log_pattern(path, "api_requests"), s.shop_sessions, s.products, out, ck).awaitTermination()
    return S.read_cart_state(spark, out)


def run_stream_weight_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Raise weight alerts as cart syncs arrive, and publish a store whose alerts table lists them.

    The published alerts table names the stream's output folder, so alerts of later runs join it without another version.
    """
    s = load_store(spark, path)
    out, ck = _dirs(spark, "weight_alerts", path)
    S.start_weight_alerts(
        spark, log_pattern(path, "api_requests"), s.shop_sessions, s.products, s.alerts, out, ck
    ).awaitTermination()
    raised = S.read_weight_alerts(spark, out)
    if not raised.isEmpty():
        tables = {name: table_path(path, name) for name in STORE_TABLES}
        tables["alerts"] += f",{out}"
        publish(spark, lake_path(spark, "store"), stable_label("stream_weight_alerts", path), {}, tables)
    return raised


def run_stream_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _dirs(spark, "daily_revenue", path)
    S.start_daily_revenue(spark, log_pattern(path, "payments"), out, ck).awaitTermination()
    return S.read_daily_revenue(spark, out)


def run_stream_session_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """Apply the logged opens, syncs and checkouts as a stream, one store version per micro-batch.

    Returns the outcome of every applied request (request_id, kind,
    session_id, reason).
    """
    out, ck = _dirs(spark, "session_lifecycle", path)
    prefix = stable_label("session_lifecycle", path)
    L.start_session_lifecycle(
        spark, log_pattern(path, "api_requests"), path, lake_path(spark, "store"), prefix, out, ck
    ).awaitTermination()
    return L.read_outcomes(spark, out)


def run_stream_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Keep the store current from the request stream and refresh the dashboard on every version.

    A long-running deployment passes ``processing_time='4 seconds'`` to
    ``start_session_lifecycle``; here the available log is drained and the
    newest dashboard returned.
    """
    out, ck = _dirs(spark, "dashboard_stream", path)
    prefix = stable_label("dashboard_stream", path)
    L.start_session_lifecycle(
        spark, log_pattern(path, "api_requests"), path, lake_path(spark, "store"), prefix, out, ck,
        dashboard_out=f"{out}-dashboard",
    ).awaitTermination()
    return L.read_dashboard(spark, f"{out}-dashboard")
