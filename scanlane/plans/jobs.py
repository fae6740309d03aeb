"""Batch jobs over a snapshot folder: validators, table changes and audits.

Every ``run_<job>(spark, path)`` reads the snapshot at ``path``.  Jobs that
change the store publish a new store version under the session's shared
folder (see ``scanlane.sources.lake``) and return what they wrote, read back
from the published files, so the returned DataFrame no longer depends on
the job's plan.  Rejected requests are written to a quarantine folder with
their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.operators import changes, quality, validation
from scanlane.operators.baskets import session_detail, shopper_history
from scanlane.operators.catalog_history import applied_edits
from scanlane.operators.lookups import session_visibility
from scanlane.operators.replay import replay_session_log
from scanlane.schemas import ROUTE_HISTORY
from scanlane.sources.current import Change, apply_job
from scanlane.sources.export import trip_documents
from scanlane.sources.lake import lake_path, materialize
from scanlane.sources.requests import (
    cart_sync_elements,
    cart_sync_requests,
    distinct_requests,
    ingest_request_log,
    LANDED_COLUMNS,
    land_requests,
    parse_cart_sync_lines,
    read_api_requests,
    read_open_replies,
    read_request_logs,
)
from scanlane.sources.store import Store, load_store, load_store_snapshot
from scanlane.sources.versions import (
    publish_store,
    publish_store_version,
    read_published_table,
    version_label,
    write_once,
)

CASCADE_DEFAULT_BEFORE = "2025-03-01"


def _store_root(spark: SparkSession) -> str:
    return lake_path(spark, "store")


def _quarantine(judged: DataFrame, spark: SparkSession, job: str, path: str, line: str | None = None) -> None:
    rejected = judged.where(F.col("reason").isNotNull())
    write_once(rejected, lake_path(spark, "quarantine", version_label(spark, job, path, *([line] if line else []))))


# ------------------------------------------------------------------ snapshot


def run_load_store_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return load_store_snapshot(spark, path)


def run_publish_store_version(spark: SparkSession, path: str) -> DataFrame:
    store = load_store(spark, path)
    return publish_store_version(spark, store, _store_root(spark), version_label(spark, "snapshot", path))


def run_apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    return quality.apply_defaults(load_store(spark, path).products)


# ------------------------------------------------------------------- quality


def run_column_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.column_violations(load_store(spark, path))


def run_orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_rows(load_store(spark, path))


def run_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_keys(load_store(spark, path))


def run_store_quality_audit(spark: SparkSession, path: str) -> DataFrame:
    """Write the three detail reports and their summary; return the summary."""
    store = load_store(spark, path)
    base = lake_path(spark, "audit", version_label(spark, "audit", path))
    violations = write_once(quality.column_violations(store), f"{base}/column_violations")
    orphans = write_once(quality.orphan_rows(store), f"{base}/orphan_rows")
    duplicates = write_once(quality.duplicate_keys(store), f"{base}/duplicate_keys")
    return write_once(quality.quality_summary(violations, orphans, duplicates), f"{base}/summary")


# ------------------------------------------------------------- requests


def run_ingest_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Land typed requests in one folder per kind; malformed bodies go to quarantine.

    One write lays out ``landing=typed/kind=<kind>/`` and
    ``landing=quarantine/kind=<kind>/``, so the log is classified once.
    """
    typed = ingest_request_log(read_api_requests(spark, path))
    location = lake_path(spark, "requests", version_label(spark, "ingest", path))
    landed = write_once(land_requests(typed), location, partition_by=("landing", "kind"))
    return landed.select(*LANDED_COLUMNS)


def run_parse_cart_sync_lines(spark: SparkSession, path: str) -> DataFrame:
    return parse_cart_sync_lines(read_api_requests(spark, path))


def run_price_cart_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = parse_cart_sync_lines(read_api_requests(spark, path))
    return changes.price_cart_lines(lines, load_store(spark, path).products)


# ---------------------------------------------------------------- validators


def run_validate_cart_syncs(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return validation.validate_cart_syncs(read_api_requests(spark, path), s.shop_sessions, s.products)


def run_validate_checkouts(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return validation.validate_checkouts(read_api_requests(spark, path), s.shop_sessions, s.cart_lines, s.products)


def run_validate_registrations(spark: SparkSession, path: str) -> DataFrame:
    return validation.validate_registrations(read_api_requests(spark, path), load_store(spark, path).accounts)


def run_validate_products(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    return validation.validate_products(read_api_requests(spark, path), s.accounts, s.products)


# ---------------------------------------------------------------- cart syncs


def _judged_syncs(spark: SparkSession, path: str, store: Store | None = None):
    s = store or load_store(spark, path)
    elements = materialize(cart_sync_elements(cart_sync_requests(read_api_requests(spark, path))))
    judged, lines = validation.judge_cart_sync_elements(elements, s.shop_sessions, s.products)
    return s, materialize(judged), lines


def run_sync_weights(spark: SparkSession, path: str) -> DataFrame:
    s, judged, lines = _judged_syncs(spark, path)
    return changes.sync_weights(judged, lines, s.products).select("request_id", "synced", "total_weight")


def run_weight_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Raise weight alerts and publish the alerts table extended with them."""
    s, judged, lines = _judged_syncs(spark, path)
    raised = changes.weight_alerts(changes.sync_weights(judged, lines, s.products), s.alerts)
    location = lake_path(spark, "weight_alerts", version_label(spark, "weight_alerts", path))
    raised = write_once(raised, location)
    label = version_label(spark, "weight_alerts-store", path)
    publish_store(spark, path, _store_root(spark), label, appended={"alerts": raised.drop("request_id")})
    return raised


def run_replace_carts(spark: SparkSession, path: str) -> DataFrame:
    s, judged, lines = _judged_syncs(spark, path)
    _quarantine(judged, spark, "replace_carts", path)
    new_cart_lines, _ = changes.replace_carts(judged, lines, s.cart_lines, s.products)
    label = version_label(spark, "replace_carts", path)
    publish_store(spark, path, _store_root(spark), label, cart_lines=new_cart_lines)
    out = read_published_table(spark, _store_root(spark), label, "cart_lines")
    return out.select("session_id", "product_id", "qty", "unit_price", "scanned_at")


def run_cart_sync_job(spark: SparkSession, path: str, line: str | None = None) -> DataFrame:
    """Whole cart-sync job: validate, replace carts, raise alerts, publish one version.

    Returns one row per trip whose cart a sync decided: its new cart's line
    count, value and weight, and the weight alerts its syncs raised.  With a
    ``line`` the job extends that line's current version (see ``apply_job``).
    """

    def work(store: Store) -> Change:
        _, judged, lines = _judged_syncs(spark, path, store)
        new_cart_lines, _ = changes.replace_carts(judged, lines, store.cart_lines, store.products)
        raised = changes.weight_alerts(changes.sync_weights(judged, lines, store.products), store.alerts)

        def report(after: Store) -> DataFrame:
            _quarantine(judged, spark, "cart_sync_job", path, line)
            return _synced_carts(judged, raised, after)

        return Change({"cart_lines": new_cart_lines}, {"alerts": raised.drop("request_id")}, report)

    return apply_job(spark, path, "cart_sync_job", work, line)


def _synced_carts(judged: DataFrame, raised: DataFrame, after: Store) -> DataFrame:
    touched = judged.where(F.col("reason").isNull() | (F.col("reason") == "bad_line")).select("session_id").distinct()
    weights = after.products.select(F.col("id").alias("_pid"), "weight_kg")
    cart = (
        after.cart_lines.join(touched, "session_id", "left_semi")
        .join(weights, F.col("product_id") == F.col("_pid"), "left")
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("qty") * F.col("unit_price")).alias("_v"),
            F.sum(F.col("qty").cast("decimal(20,0)") * F.col("weight_kg")).alias("_w"),
        )
    )
    new_alerts = raised.groupBy("session_id").agg(F.count(F.lit(1)).alias("_a"))
    out = touched.join(cart, "session_id", "left").join(new_alerts, "session_id", "left")
    return out.select(
        "session_id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("_v", F.lit(0)).cast("bigint").alias("cart_total"),
        F.coalesce("_w", F.lit(0)).cast("decimal(38,3)").alias("cart_weight"),
        F.coalesce("_a", F.lit(0)).cast("bigint").alias("alerts_raised"),
    )


# ----------------------------------------------------------------- checkouts


def _judged_checkouts(spark: SparkSession, path: str, store: Store | None = None):
    s = store or load_store(spark, path)
    judged = validation.judge_checkouts(read_api_requests(spark, path), s.shop_sessions, s.cart_lines, s.products)
    return s, materialize(judged)


def run_checkout_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Record payments and publish the payments table, partitioned by created date."""
    s, judged = _judged_checkouts(spark, path)
    new = changes.checkout_transactions(judged)
    location = lake_path(spark, "checkout_transactions", version_label(spark, "checkout_transactions", path))
    new = write_once(new, location)
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "checkout_transactions-store", path),
        appended={"payments": new.drop("request_id")},
    )
    return new


def run_complete_sessions(spark: SparkSession, path: str) -> DataFrame:
    s, judged = _judged_checkouts(spark, path)
    label = version_label(spark, "complete_sessions", path)
    publish_store(spark, path, _store_root(spark), label, shop_sessions=changes.complete_sessions(judged, s.shop_sessions))
    return read_published_table(spark, _store_root(spark), label, "shop_sessions")


def run_checkout_job(spark: SparkSession, path: str, line: str | None = None) -> DataFrame:
    """Whole checkout job: validate, record payments, complete trips, publish one version.

    With a ``line`` the job extends that line's current version, so it charges the carts that earlier jobs published there.
    """

    def work(store: Store) -> Change:
        _, judged = _judged_checkouts(spark, path, store)
        new = changes.checkout_transactions(judged)

        def report(after: Store) -> DataFrame:
            _quarantine(judged, spark, "checkout_job", path, line)
            return _paid_trips(judged, new, after.shop_sessions)

        return Change({"shop_sessions": changes.complete_sessions(judged, store.shop_sessions)}, {"payments": new.drop("request_id")}, report)

    return apply_job(spark, path, "checkout_job", work, line)


def _paid_trips(judged: DataFrame, new: DataFrame, trips: DataFrame) -> DataFrame:
    touched = judged.where(F.col("reason").isNull() | (F.col("reason") == "bad_method")).select("session_id").distinct()
    added = new.groupBy(F.col("session_id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amount")
    )
    out = (
        touched.join(trips.select(F.col("id").alias("session_id"), "status", "ended_at"), "session_id", "left")
        .join(added, F.col("session_id") == F.col("_sid"), "left")
    )
    return out.select(
        "session_id",
        "status",
        "ended_at",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("payments_added"),
        F.coalesce("_amount", F.lit(0)).cast("bigint").alias("amount_added"),
    )


# ------------------------------------------------------------ registrations


def run_register_users(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    judged = validation.judge_registrations(read_api_requests(spark, path), s.accounts)
    new = write_once(changes.register_users(judged, s.accounts), lake_path(spark, "register_users", version_label(spark, "register_users", path)))
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "register_users-store", path),
        appended={"accounts": new.drop("request_id")},
    )
    return new.drop("password_hash")


def run_registration_job(spark: SparkSession, path: str, line: str | None = None) -> DataFrame:
    """Whole sign-up job: judge in order, create accepted accounts, publish them.

    With a ``line`` the job extends that line's current version (see ``apply_job``).
    """

    def work(store: Store) -> Change:
        judged = materialize(validation.judge_registrations(read_api_requests(spark, path), store.accounts))
        new = materialize(changes.register_users(judged, store.accounts))

        def report(_: Store) -> DataFrame:
            _quarantine(judged.drop("password_hash"), spark, "registration_job", path, line)
            ids = new.select("request_id", F.col("id").alias("new_id"))
            return judged.select("request_id", "reason").join(ids, "request_id", "left")

        return Change({}, {"accounts": new.drop("request_id")}, report)

    return apply_job(spark, path, "registration_job", work, line)


# ------------------------------------------------------------------ products


def run_create_products(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    judged = validation.judge_product_creates(read_api_requests(spark, path), s.accounts, s.products)
    new = write_once(changes.create_products(judged, s.products), lake_path(spark, "create_products", version_label(spark, "create_products", path)))
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "create_products-store", path),
        appended={"products": new.drop("request_id")},
    )
    return new


def run_update_products(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    updated = changes.update_products(read_api_requests(spark, path), s.accounts, s.products)
    label = version_label(spark, "update_products", path)
    publish_store(spark, path, _store_root(spark), label, products=updated)
    return read_published_table(spark, _store_root(spark), label, "products").drop("created_at")


def run_product_admin_job(spark: SparkSession, path: str, line: str | None = None) -> DataFrame:
    """Creates and edits applied together in arrival order, published as a new catalog.

    Edits never change codes or barcodes, so creates are judged on their own;
    an edit may target a product created earlier in the same run.  With a
    ``line`` the job extends that line's current version.
    """
    requests = read_api_requests(spark, path)

    def work(store: Store) -> Change:
        judged = materialize(validation.judge_product_creates(requests, store.accounts, store.products))
        created = changes.create_products(judged, store.products)
        edits = applied_edits(changes.valid_product_edits(requests, store.accounts), store.products, created)
        final = changes.apply_product_edits(store.products.unionByName(created.drop("request_id")), edits)

        def report(after: Store) -> DataFrame:
            _quarantine(judged, spark, "product_admin_job", path, line)
            return _changed_products(store.products, created, after.products)

        return Change({"products": final}, {}, report)

    return apply_job(spark, path, "product_admin_job", work, line)


def _changed_products(old: DataFrame, created: DataFrame, new: DataFrame) -> DataFrame:
    new_ids = created.select(F.col("id").alias("_new"))
    before = old.select(
        F.col("id").alias("_old"),
        F.struct(*[F.col(c) for c in changes.EDITABLE]).alias("_was"),
    )
    cur = new.select("*", F.struct(*[F.col(c) for c in changes.EDITABLE]).alias("_now"))
    out = cur.join(new_ids, cur["id"] == new_ids["_new"], "left").join(before, cur["id"] == before["_old"], "left")
    is_new = F.col("_new").isNotNull()
    changed = F.col("_old").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_was"))
    return out.where(is_new | changed).select("id", "code", "name", "price", "in_stock", is_new.alias("created"))


def run_seed_catalog_load(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    new = changes.seed_catalog_load(read_api_requests(spark, path), s.products)
    new = write_once(new, lake_path(spark, "seed_catalog_load", version_label(spark, "seed_catalog_load", path)))
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "seed_catalog_load-store", path),
        appended={"products": new.drop("request_id")},
    )
    return new.select("request_id", "id", "code", "barcode", "name", "price")


# ----------------------------------------------------------- trips and alerts


def run_open_sessions(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    new = changes.open_sessions(read_api_requests(spark, path), s.accounts)
    new = write_once(new, lake_path(spark, "open_sessions", version_label(spark, "open_sessions", path)))
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "open_sessions-store", path),
        appended={"shop_sessions": new.drop("request_id")},
    )
    return new


def run_resolve_alerts(spark: SparkSession, path: str) -> DataFrame:
    s = load_store(spark, path)
    label = version_label(spark, "resolve_alerts", path)
    publish_store(
        spark, path, _store_root(spark), label,
        alerts=changes.resolve_alerts(read_api_requests(spark, path), s.accounts, s.alerts),
    )
    return read_published_table(spark, _store_root(spark), label, "alerts").select("id", "resolved")


def run_cascade_delete(spark: SparkSession, path: str, before: str = CASCADE_DEFAULT_BEFORE) -> DataFrame:
    """Delete accounts created before ``before`` with their trips and lines, unless paid for."""
    s = load_store(spark, path)
    ids = changes.accounts_created_before(s.accounts, before)
    outcomes, new_store = changes.cascade_delete(s, ids)
    outcomes = write_once(outcomes, lake_path(spark, "cascade_delete", version_label(spark, "cascade_delete", path, before)))
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "cascade_delete-store", path, before),
        accounts=new_store.accounts, shop_sessions=new_store.shop_sessions, cart_lines=new_store.cart_lines,
    )
    return outcomes


# ----------------------------------------------------------- batch answers


def run_request_outcome_summary(spark: SparkSession, path: str) -> DataFrame:
    """Accepted and rejected write requests per kind and reason."""
    s = load_store(spark, path)
    req = read_api_requests(spark, path)
    parts = [
        ("cart_sync", validation.validate_cart_syncs(req, s.shop_sessions, s.products)),
        ("checkout", validation.validate_checkouts(req, s.shop_sessions, s.cart_lines, s.products)),
        ("registration", validation.validate_registrations(req, s.accounts)),
        ("product_create", validation.validate_products(req, s.accounts, s.products)),
    ]
    out = None
    for kind, df in parts:
        counted = df.groupBy(F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
            F.count(F.lit(1)).alias("requests")
        ).select(F.lit(kind).alias("kind"), "reason", "requests")
        out = counted if out is None else out.unionByName(counted)
    return out


def run_answer_history_requests(spark: SparkSession, path: str) -> DataFrame:
    """Answer every logged own-history request with the caller's latest trips."""
    s = load_store(spark, path)
    reqs = distinct_requests(read_api_requests(spark, path), ROUTE_HISTORY).where(F.col("caller_id").isNotNull())
    history = shopper_history(s.shop_sessions, s.cart_lines, s.payments)
    return reqs.select("request_id", "caller_id").join(
        history, F.col("caller_id") == F.col("user_id")
    ).select("request_id", "rank", "id", "item_count_fanout", "total_fanout", "payment_method", "txn_id")


def run_answer_session_reads(spark: SparkSession, path: str) -> DataFrame:
    """Answer every logged trip read: the trip's totals when visible, else the reason."""
    s = load_store(spark, path)
    vis = session_visibility(read_api_requests(spark, path), s.shop_sessions, s.accounts)
    seen = vis.where(F.col("reason").isNull()).select("session_id").distinct()
    detail = session_detail(
        s.shop_sessions.join(seen.select(F.col("session_id").alias("id")), "id", "left_semi"),
        s.accounts, s.cart_lines, s.products,
    ).select(F.col("id").alias("_sid"), F.size("items").cast("int").alias("_n"), "total", "total_weight")
    out = vis.join(detail, (F.col("session_id") == F.col("_sid")) & F.col("reason").isNull(), "left")
    return out.select(
        "request_id",
        "session_id",
        "reason",
        F.col("_n").alias("line_count"),
        F.col("total").alias("total"),
        F.col("total_weight").alias("total_weight"),
    )


def run_export_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Write one JSON document per trip as JSON-lines files and return them by id."""
    s = load_store(spark, path)
    docs = trip_documents(s.shop_sessions, s.accounts, s.cart_lines, s.products)
    location = lake_path(spark, "exports", version_label(spark, "trip_documents", path))
    back = write_once(docs.select("doc"), location, fmt="text")
    return back.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("doc"))


def run_session_log_replay_job(spark: SparkSession, path: str) -> DataFrame:
    """Replay logged opens, syncs and checkouts in time order; publish the resulting store.

    Trips opened within the log are filled and paid like stored ones.  Returns one row per replayed request: request_id, kind, session_id and
    reason (null when the request took effect).
    """
    s = load_store(spark, path)
    outcomes, new_store, added = replay_session_log(s, read_request_logs(spark, path), read_open_replies(spark, path))
    location = lake_path(spark, "replay", version_label(spark, "session_log_replay", path))
    outcomes = write_once(outcomes.select("request_id", "kind", "session_id", "reason"), location)
    publish_store(
        spark, path, _store_root(spark), version_label(spark, "session_log_replay-store", path),
        appended=added,
        shop_sessions=new_store.shop_sessions, cart_lines=new_store.cart_lines,
    )
    return outcomes
