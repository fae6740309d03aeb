"""Upkeep jobs over a snapshot folder and its request log; each publishes what it changes as a store version."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.functions.ids import unique_ids_after
from scanlane.operators import changes, upkeep, validation
from scanlane.operators.replay import replay_session_log
from scanlane.operators.roll_forward import roll_forward
from scanlane.plans.daily import daily_versions
from scanlane.schemas import ACCOUNTS_TO_COPY, STORE_TABLES
from scanlane.sources.current import Change, apply_job
from scanlane.sources.lake import at_once, lake_path, materialize
from scanlane.sources.requests import read_api_requests, read_open_replies, read_request_logs
from scanlane.sources.store import Store, load_store, table_path
from scanlane.sources.versions import publish_next, read_version, version_label, write_once

#: The end of the logged week.
LOG_END = dt.datetime(2026, 12, 8, tzinfo=dt.timezone.utc)


def run_close_idle_trips_job(spark: SparkSession, path: str, as_of: dt.datetime = LOG_END, idle_hours: int = 24) -> DataFrame:
    """Abandon trips that their owners left, as the log up to ``as_of`` shows; one row per trip closed."""
    requests = read_request_logs(spark, path).where(F.col("ts") <= F.lit(as_of))

    def work(store: Store) -> Change:
        _, after, added = replay_session_log(store, requests, read_open_replies(spark, path))
        idle = materialize(upkeep.idle_trips(after, requests, as_of, idle_hours))
        changed = {"shop_sessions": upkeep.abandon(after.shop_sessions, idle), "cart_lines": after.cart_lines}
        return Change(changed, added, lambda _: idle)

    return apply_job(spark, path, f"close_idle_trips_{as_of:%Y%m%dT%H%M%S}_{idle_hours}h", work)


def run_merge_accounts_job(spark: SparkSession, path: str) -> DataFrame:
    """Write phone numbers one way and merge accounts of the same number, those of logged sign-ups included; one row per account that stays.

    The table from each merged id to the kept one is written beside the new version.
    """
    store = load_store(spark, path)
    signups = validation.judge_registrations(read_api_requests(spark, path), store.accounts)
    new = changes.register_users(signups, store.accounts).drop("request_id")
    # Kept accounts are written anew, so their password hashes have to be carried over.
    accounts = spark.read.schema(ACCOUNTS_TO_COPY).parquet(table_path(path, "accounts")).unionByName(new)
    kept = materialize(upkeep.kept_accounts(accounts))
    label = version_label(spark, "merge_accounts", path)
    write_once(kept.where("id <> kept_id").select(F.col("id").alias("merged_id"), "kept_id"), lake_path(spark, "merged_accounts", label))
    phones = kept.where("id = kept_id").select("id", F.col("phone").alias("_phone"))
    people = accounts.join(phones, "id").withColumn("phone", F.col("_phone")).drop("_phone")
    root = lake_path(spark, "store")
    owned = {name: upkeep.moved(store.tables()[name], kept) for name in ("shop_sessions", "payments")}
    publish_next(spark, root, label, None, path, {"accounts": people, **owned}, {})
    after = read_version(spark, root, label)
    return upkeep.merged_accounts(kept, after.shop_sessions, after.payments)


def run_price_mismatch_job(spark: SparkSession, path: str) -> DataFrame:
    """Raise an alert for every paid cart line charged at another price than the shopper's phone showed; one row per such line."""
    requests, replies = read_request_logs(spark, path), read_open_replies(spark, path)

    def work(store: Store) -> Change:
        rolled = roll_forward(store, requests, replies)
        found = materialize(upkeep.price_mismatches(rolled.trips))
        alerts = materialize(rolled.changed["alerts"])
        raised = unique_ids_after(upkeep.mismatch_alert_rows(found), changes.max_id(alerts))
        return Change({**rolled.changed, "alerts": alerts.unionByName(raised)}, rolled.appended, lambda _: found.drop("ts"))

    return apply_job(spark, path, "price_mismatch", work)


def run_store_change_feed_job(spark: SparkSession, path: str) -> DataFrame:
    """Write what the request log changed in each table, and count it; one row per table.

    A feed has each row's kind of change and its full new values, so a copy of the store catches up by applying it.
    """
    old, versions = load_store(spark, path), daily_versions(spark, path)
    new = read_version(spark, lake_path(spark, "store"), versions[-1][1]) if versions else old
    feeds = lake_path(spark, "change_feed", version_label(spark, "change_feed", path))

    def feed(name: str) -> DataFrame:
        before, after = old.tables()[name], new.tables()[name]
        found = upkeep.line_changes(before, after) if name == "cart_lines" else upkeep.row_changes(before, after)
        written = write_once(found, f"{feeds}/{name}")
        copies = F.col("copies") if name == "cart_lines" else F.lit(1)
        counts = [F.coalesce(F.sum(F.when(F.col("change") == kind, copies)), F.lit(0)).cast("bigint").alias(kind) for kind in ("added", "changed", "removed")]
        return written.agg(*counts).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, at_once(*[lambda name=name: feed(name) for name in STORE_TABLES]))
