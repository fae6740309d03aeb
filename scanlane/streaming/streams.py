"""Streaming versions of the ingest, cart and revenue jobs.

Sources are file streams over the log folders; every job keeps its progress
(and any streaming state) in a checkpoint folder and resumes from it after a
stop.  Sinks are written with ``foreachBatch`` into one folder per
micro-batch id, overwritten when Spark replays a batch after a failure, so
every batch is written exactly once.  Readers combine the batch folders into
the current result.

Lateness: a request counts once however late it arrives.  The ids seen so far
are state that is kept for good, so it lies in RocksDB on the executors'
disks and only its changes are written to the checkpoint.  Only the append
mode of the cart edit bursts needs a watermark, and leaves out edits that come
more than 12 hours late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.storagelevel import StorageLevel

from scanlane.functions.keys import utc_date
from scanlane.operators.changes import ALERT_OUTPUT, sync_weights, weight_alert_rows
from scanlane.operators.validation import judge_cart_syncs
from scanlane.schemas import API_REQUESTS, PAYMENTS, ROUTE_CART_SYNC
from scanlane.sources.buckets import bucket_of, list_buckets, newest_buckets, write_in_buckets
from scanlane.sources.requests import (
    LANDED_COLUMNS,
    LANDED_SCHEMA,
    REPEATED_KEYS_SETTING,
    classify_requests,
    land_requests,
    read_landed_requests,
)

LATENESS = "12 hours"
_STATE_STORE = "spark.sql.streaming.stateStore"
STREAM_SETTINGS = {
    REPEATED_KEYS_SETTING: "true",
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the kept ids, a figure for progress reports only, would look up every id once more when it is stored.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, pattern: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def request_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None,
                   event_time: str | None = None, routes: tuple[str, ...] = ()) -> DataFrame:
    """The request log as a stream, repeats removed across micro-batches and restarts.

    Every request passes once, whenever it arrives.  With ``event_time`` that column gets a
    watermark instead, ids are forgotten after the lateness bound, and later requests are dropped.
    With ``routes`` the stream has only their requests, and keeps no state for others.
    """
    for setting, value in STREAM_SETTINGS.items():
        spark.conf.set(setting, value)
    raw = table_stream(spark, pattern, API_REQUESTS, max_files_per_trigger)
    if routes:
        raw = raw.where(F.col("route").isin(*routes))
    if event_time:
        return raw.withWatermark(event_time, LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    return raw.dropDuplicates(["request_id"])


def cached_batch(df: DataFrame) -> DataFrame | None:
    """Persist a micro-batch and count it once; None when it holds no rows.

    Sinks read the batch in several branches, so it is computed once (the
    count fills the cache); empty batches, such as the ones Spark runs only
    to advance the watermark, are skipped.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.count() == 0:
        df.unpersist()
        return None
    return df


def batch_writer(location: str, partition_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each micro-batch to ``location/batch=<id>``.

    A replayed batch overwrites its own folder, so nothing is written twice.
    Batches without rows write nothing.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df = cached_batch(df)
        if df is None:
            return
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{location}/batch={batch_id}")
        df.unpersist()

    return write


def read_batches(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs under ``location`` with their ``batch`` id."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch int" if schema else "batch int")


def run_stream(query_df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", processing_time: str | None = None) -> StreamingQuery:
    """Start a foreachBatch stream; without ``processing_time`` it drains what is available and stops."""
    writer = query_df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ request ingest


def ingest_sink(out: str) -> Callable[[DataFrame, int], None]:
    """Typed requests go to one folder per kind, malformed bodies to quarantine, in one write per batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df = cached_batch(df)
        if df is None:
            return
        landed = land_requests(classify_requests(df))
        landed.write.mode("overwrite").partitionBy("landing", "kind").parquet(f"{out}/batch={batch_id}")
        df.unpersist()

    return write


def start_request_ingest(spark: SparkSession, pattern: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    return run_stream(request_stream(spark, pattern, max_files_per_trigger), ingest_sink(out), checkpoint)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    try:
        return read_landed_requests(spark, out)
    except AnalysisException:
        return spark.createDataFrame([], LANDED_SCHEMA).select(*LANDED_COLUMNS)


# --------------------------------------------------------- cart edit bursts


BURST_COLUMNS = ["session_key", "burst_start", "burst_end", "edits", "last_request_id"]
BURST_SCHEMA = "session_key string, burst_start timestamp, burst_end timestamp, edits bigint, last_request_id bigint"


def hourly_bursts(requests: DataFrame, gap: str = "600 milliseconds") -> DataFrame:
    """Bursts of cart edits per trip and hour: an edit more than ``gap`` after the previous one starts a new burst.

    A session window per trip key (the path parameter without trailing
    spaces, upper-cased) and hour of ``ts``, so the edits of a busy trip are
    spread over as many groups as it has hours.  Each burst keeps its first
    and last edit time, its size and its last request: enough to join it
    with a neighbour.  To be written in append mode, ``requests`` must carry a watermark on ``ts``.
    """
    edits = requests.where((F.col("route") == ROUTE_CART_SYNC) & F.col("path_param").isNotNull()).select(
        F.upper(F.rtrim("path_param")).alias("session_key"), F.date_trunc("hour", "ts").alias("hour"), "ts", "request_id"
    )
    bursts = edits.groupBy("session_key", "hour", F.session_window("ts", gap).alias("burst")).agg(
        F.min("ts").alias("burst_start"),
        F.max("ts").alias("burst_end"),
        F.count(F.lit(1)).alias("edits"),
        F.max_by("request_id", F.struct("ts", "request_id")).alias("last_request_id"),
    )
    return bursts.select(*BURST_COLUMNS)


def join_bursts(bursts: DataFrame, gap: str = "600 milliseconds") -> DataFrame:
    """Whole bursts from ``hourly_bursts``: those that meet at an hour's edge within ``gap`` become one.

    Only the first and last burst of a trip's hour can meet a neighbour.  Chains of them are found on these rows alone, at most two per trip
    and hour, so a busy trip's bursts are never sorted in one task.
    """
    hour = F.date_trunc("hour", "burst_start")
    bursts = bursts.withColumn("hour", hour)
    edges = bursts.groupBy("session_key", "hour").agg(F.min("burst_start").alias("first"), F.max("burst_start").alias("last"), F.max("burst_end").alias("end"))
    hours = Window.partitionBy("session_key").orderBy("hour")
    meets = F.coalesce(F.col("first") <= F.lag("end").over(hours) + F.expr(f"INTERVAL {gap}"), F.lit(False))
    # Where the chain of an hour's last burst begins: in this hour, unless its only burst continues the one before.
    begins = F.when(~F.col("meets") | (F.col("first") < F.col("last")), F.col("last"))
    chains = edges.withColumn("meets", meets).withColumn("begins", begins)
    before = F.last("begins", ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    joined = chains.withColumn("chain", before).where("meets").select("session_key", F.col("first").alias("burst_start"), "chain")
    parts = bursts.drop("hour").join(joined, ["session_key", "burst_start"], "left")
    return (
        parts.groupBy("session_key", F.coalesce("chain", "burst_start").alias("burst_start"))
        .agg(F.max("burst_end").alias("burst_end"), F.sum("edits").alias("edits"), F.max_by("last_request_id", F.struct("burst_end", "last_request_id")).alias("last_request_id"))
        .select(*BURST_COLUMNS)
    )


def start_debounce(spark: SparkSession, pattern: str, out: str, checkpoint: str, output_mode: str = "complete",
                   gap: str = "600 milliseconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the burst aggregation per trip and hour.

    ``complete`` mode rewrites every burst each batch, so the newest batch is
    the whole answer even for bursts still open at the end of the input;
    ``append`` mode emits each burst once the watermark passes it and lets
    Spark drop its state (the long-running choice).
    """
    event_time = "ts" if output_mode == "append" else None
    bursts = hourly_bursts(request_stream(spark, pattern, max_files_per_trigger, event_time, (ROUTE_CART_SYNC,)), gap)
    return run_stream(bursts, batch_writer(out), checkpoint, output_mode)


def read_bursts(spark: SparkSession, out: str, output_mode: str = "complete", gap: str = "600 milliseconds") -> DataFrame:
    """The bursts written so far, whole across hours."""
    batches = read_batches(spark, out, BURST_SCHEMA)
    if output_mode == "complete":
        last = batches.agg(F.max("batch").alias("_last"))
        batches = batches.join(last, F.col("batch") == F.col("_last"))
    return join_bursts(batches.select(*BURST_COLUMNS), gap)


# ----------------------------------------------------------- cart state


CART_STATE_SCHEMA = "session_id string, request_id bigint, ts timestamp, line_count int"
CART_BUCKETS = 32


def latest_carts(accepted: DataFrame) -> DataFrame:
    """Each trip's newest accepted sync."""
    newest = F.max_by(F.struct("request_id", "ts", "line_count"), F.struct("ts", "request_id")).alias("_w")
    return accepted.groupBy("session_id").agg(newest).select("session_id", "_w.request_id", "_w.ts", "_w.line_count")


def cart_state_sink(shop_sessions: DataFrame, products: DataFrame, out: str, buckets: int = CART_BUCKETS) -> Callable[[DataFrame, int], None]:
    """Judge each micro-batch's syncs and merge them into the kept carts.

    A batch reads and writes only the buckets of trips that it touches.  A batch that
    Spark replays after it was written changes nothing.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        done, held = newest_buckets(spark, out)
        if done is not None and done >= batch_id:
            return
        df = cached_batch(df)
        if df is None:
            return
        judged, _ = judge_cart_syncs(df, shop_sessions, products)
        latest = cached_batch(latest_carts(judged.where(F.col("reason").isNull())))
        if latest is not None:
            numbers = latest.select(bucket_of("session_id", buckets).alias("bucket")).distinct().collect()
            before = [held[row.bucket] for row in numbers if row.bucket in held]
            merged = latest
            if before:
                merged = latest_carts(latest.unionByName(spark.read.schema(CART_STATE_SCHEMA).parquet(*before)))
            written = write_in_buckets(merged, "session_id", f"{out}/batch={batch_id}", buckets)
            list_buckets(spark, out, batch_id, held | written)
            latest.unpersist()
        df.unpersist()

    return write


def start_cart_state(spark: SparkSession, pattern: str, shop_sessions: DataFrame, products: DataFrame, out: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    syncs = request_stream(spark, pattern, max_files_per_trigger, routes=(ROUTE_CART_SYNC,))
    return run_stream(syncs, cart_state_sink(shop_sessions, products, out), checkpoint)


def read_cart_state(spark: SparkSession, out: str) -> DataFrame:
    """Latest accepted cart per trip: a late sync never wins over a newer one.  Reads one row per trip, however many batches there were."""
    _, held = newest_buckets(spark, out)
    if not held:
        return spark.createDataFrame([], CART_STATE_SCHEMA)
    return spark.read.schema(CART_STATE_SCHEMA).parquet(*held.values())


# --------------------------------------------------------- weight alerts


ALERT_SCHEMA = (
    "request_id bigint, id bigint, session_id string, type string, icon string, title string, "
    "detail string, resolved boolean, created_at timestamp"
)


def weight_alert_sink(shop_sessions: DataFrame, products: DataFrame, alerts: DataFrame, out: str):
    """Raise the batch's weight alerts; ids follow the stored alerts and never repeat.

    The id of an alert is the largest stored alert id plus its request id
    (request ids are positive log sequence numbers and each request raises
    at most one alert), so a replayed or restarted batch produces the same
    ids without any coordination between batches.
    """
    base = alerts.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()

    def write(df: DataFrame, batch_id: int) -> None:
        # The batch feeds two branches (judgement and lines): read it once.
        df = cached_batch(df)
        if df is None:
            return
        judged, lines = judge_cart_syncs(df, shop_sessions, products)
        raised = weight_alert_rows(sync_weights(judged, lines, products))
        raised = raised.withColumn("id", base + F.col("request_id")).select(*ALERT_OUTPUT)
        raised.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        df.unpersist()

    return write


def start_weight_alerts(spark: SparkSession, pattern: str, shop_sessions: DataFrame, products: DataFrame,
                        alerts: DataFrame, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    syncs = request_stream(spark, pattern, max_files_per_trigger, routes=(ROUTE_CART_SYNC,))
    return run_stream(syncs, weight_alert_sink(shop_sessions, products, alerts, out), checkpoint)


def read_weight_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, ALERT_SCHEMA).drop("batch")


# ---------------------------------------------------------- daily revenue


REVENUE_SCHEMA = "date date, transactions bigint, revenue bigint"


def daily_revenue_updates(payments: DataFrame) -> DataFrame:
    """Running count and revenue of successful payments per UTC day.

    No watermark: a late payment still adds to its own day, and the state is
    one row per day.
    """
    ok = payments.where((F.col("status") == "success") & F.col("created_at").isNotNull())
    return ok.groupBy(utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").cast("bigint").alias("revenue")
    )


def start_daily_revenue(spark: SparkSession, pattern: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    updates = daily_revenue_updates(table_stream(spark, pattern, PAYMENTS, max_files_per_trigger))
    return run_stream(updates, batch_writer(out), checkpoint, output_mode="update")


def read_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Each day's figures from the latest batch that updated it."""
    batches = read_batches(spark, out, REVENUE_SCHEMA)
    newest = Window.partitionBy("date").orderBy(F.col("batch").desc())
    # One row per day and batch: the days are few, so this window stays small.
    return batches.withColumn("_r", F.row_number().over(newest)).where("_r = 1").select(
        "date", "transactions", "revenue"
    )
