"""Trips, carts and payments kept current from the request stream.

Each micro-batch of opens, syncs and checkouts is replayed (in event-time
order within the batch) against the latest published store version, and
the result is published as the next version, labelled by batch id.  The
store itself is the state: a restart continues from the last published
version, and a replayed batch finds its version already published and
writes nothing twice.  Optionally each new version also refreshes the admin
dashboard, written as one table per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanlane.functions.ids import hashed_id
from scanlane.functions.keys import utc_date
from scanlane.operators.replay import replay_session_log
from scanlane.operators.reports import dashboard_lines, dashboard_snapshot
from scanlane.schemas import ROUTE_CART_SYNC, ROUTE_CHECKOUT, ROUTE_SESSION_OPEN, SESSION_ID_PREFIX
from scanlane.sources.buckets import TRIP_COLUMN, bucket_of, folders_by_bucket, write_buckets
from scanlane.sources.lake import materialize
from scanlane.sources.store import Store
from scanlane.sources.versions import locations, manifest, merge_appended, publish, read_table_at, read_version
from scanlane.streaming.streams import cached_batch, read_batches, request_stream, run_stream

LIFECYCLE_ROUTES = (ROUTE_SESSION_OPEN, ROUTE_CART_SYNC, ROUTE_CHECKOUT)
#: Folders that trips and carts are spread over.
BUCKETS = 32
#: Each batch numbers its new rows in a range of this many bits.
BATCH_ID_BITS = 43
OUTCOME_SCHEMA = "request_id bigint, kind string, session_id string, reason string"


def _label(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:09d}"


def latest_version(spark: SparkSession, root: str, prefix: str) -> str | None:
    """Label of the newest published version of this stream, if any."""
    rows = manifest(spark, root).where(F.col("label").startswith(f"{prefix}-")).agg(F.max("label")).first()
    return rows[0] if rows else None


def touched_buckets(batch: DataFrame, buckets: int) -> list[int]:
    """Buckets of the trips that a batch names or opens: at most ``buckets`` numbers."""
    opened = hashed_id(SESSION_ID_PREFIX, "request_id")
    trip = F.when(F.col("route") == ROUTE_SESSION_OPEN, opened).otherwise(F.col("path_param"))
    named = batch.select(bucket_of(trip, buckets).alias("bucket")).where(F.col("bucket").isNotNull())
    return sorted(row["bucket"] for row in named.distinct().collect())


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, snapshot: str, root: str, label: str, previous: str | None, out: str, buckets: int) -> None:
    """Replay a batch against the buckets of the trips it touches, and publish the next version.

    The first version writes every bucket.  Later ones read and write only the touched ones, and list the others
    where they are; new payments and alerts are appended, and their small folders merged now and then.
    """
    located = locations(spark, root, previous, snapshot)
    # Without a previous version there are no buckets to keep.
    touched = touched_buckets(batch, buckets) if previous else []
    held = {name: folders_by_bucket(located[name]) for name in TRIP_COLUMN}
    store = Store(**{name: read_table_at(spark, at, name) for name, at in located.items()})
    if previous:
        store = store.replace(
            **{name: read_table_at(spark, ",".join(own[b] for b in touched if b in own), name) for name, own in held.items()}
        )
    # Ids of different batches never meet, so no batch has to look for the largest one.
    # The stream has dropped repeated requests already.
    outcomes, new_store, added = replay_session_log(store, batch, first_id=(batch_id + 1) << BATCH_ID_BITS, repeats=False)
    outcomes.select("request_id", "kind", "session_id", "reason").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    for name, own in held.items():
        written = write_buckets(new_store.tables()[name], name, f"{root}/{label}/{name}", buckets)
        kept = {b: folder for b, folder in own.items() if b not in touched}
        located[name] = ",".join((kept | written).values())
    for name in added.keys() - held.keys():
        located[name] = merge_appended(spark, located[name], name, f"{root}/{label}/{name}-merged")
    unchanged = {name: at for name, at in located.items() if name not in added}
    publish(spark, root, label, {}, unchanged, appended={name: (located[name], rows) for name, rows in added.items()})


def lifecycle_sink(snapshot: str, root: str, prefix: str, out: str, dashboard_out: str | None = None, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        label = _label(prefix, batch_id)
        batch = cached_batch(batch)
        if batch is None:
            return
        previous = latest_version(spark, root, prefix)
        # A batch that was stopped after publishing still gets its dashboard.
        if previous != label:
            apply_batch(spark, batch, batch_id, snapshot, root, label, previous, out, buckets)
        if dashboard_out:
            day = batch.agg(F.max(utc_date("ts"))).first()[0]
            if day is not None:
                store = read_version(spark, root, label)
                # Most carts are of trips long over: pick the others once, instead of in every section.
                board = dashboard_snapshot(store.replace(cart_lines=materialize(dashboard_lines(store, day))), day)
                board.write.mode("overwrite").parquet(f"{dashboard_out}/batch={batch_id}")
        batch.unpersist()

    return write


def start_session_lifecycle(spark: SparkSession, pattern: str, snapshot: str, root: str, prefix: str, out: str,
                            checkpoint: str, dashboard_out: str | None = None,
                            processing_time: str | None = None,
                            max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Apply opens, syncs and checkouts as they arrive; publish a version per micro-batch.

    Trips and carts are kept in ``buckets`` folders; take several times as many as a batch has trips.
    """
    requests = request_stream(spark, pattern, max_files_per_trigger, routes=LIFECYCLE_ROUTES)
    sink = lifecycle_sink(snapshot, root, prefix, out, dashboard_out, buckets)
    return run_stream(requests, sink, checkpoint, processing_time=processing_time)


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, OUTCOME_SCHEMA).drop("batch")


DASHBOARD_SCHEMA = "section string, item_key string, payload string"


def read_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The dashboard written by the newest micro-batch."""
    boards = read_batches(spark, out, DASHBOARD_SCHEMA)
    newest = boards.agg(F.max("batch").alias("_newest"))
    return boards.join(newest, F.col("batch") == F.col("_newest")).select("section", "item_key", "payload")
