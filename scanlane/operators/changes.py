"""Table changes: batches of write requests applied to a snapshot.

An insert is a union, a delete an anti join, an update a left join with
``when``.  Every operator returns new rows or new tables and leaves its
inputs untouched; requests take effect in (ts, request_id) order and the
request's ts stands in for the server clock.  "Last request wins" per key is
a ``max_by`` aggregation, which reduces map-side, so a trip that receives a
large share of all requests is never gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.ids import hashed_id, next_ids, unique_ids_after
from scanlane.functions.json import INTEGER_TEXT
from scanlane.functions.keys import key_text, line_weight, utc_midnight, weight_total
from scanlane.functions.weights import weight_alert_detail
from scanlane.sources.lake import materialize
from scanlane.operators.lookups import admin_ids
from scanlane.operators.validation import first_on_keys
from scanlane.schemas import (
    DEFAULT_CATEGORY,
    DEFAULT_EMOJI,
    PAYMENT_ID_PREFIX,
    ROUTE_ALERT_RESOLVE,
    ROUTE_SESSION_OPEN,
    SESSION_ID_PREFIX,
    UNSIGNED_MAX,
    WEIGHT_ALERT_ICON,
    WEIGHT_ALERT_TITLE,
    WEIGHT_ALERT_TYPE,
    WEIGHT_LIMIT_KG,
)
from scanlane.sources.requests import distinct_requests, product_create_requests, product_update_requests


def _order() -> Column:
    return F.struct("ts", "request_id")


def max_id(df: DataFrame, column: str = "id") -> Column:
    """The current maximum of ``column`` (0 when empty) as a scalar subquery."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def _numbered(rows: DataFrame, existing: DataFrame, order: list[Column | str], name: str = "id") -> DataFrame:
    """Number ``rows`` after the current maximum id of ``existing``, in ``order``."""
    return next_ids(rows, order, max_id(existing), name)


def _fresh_ids(rows: DataFrame, existing: DataFrame, name: str = "id") -> DataFrame:
    """Give ``rows`` new unique ids above the current maximum id of ``existing``."""
    return unique_ids_after(rows, max_id(existing), name)


# ---------------------------------------------------------------- cart syncs


def price_cart_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stamp the current catalog price on parsed cart lines (0 for unknown products)."""
    prices = products.select(F.col("id").alias("_pid"), F.col("price").alias("_price"))
    j = lines.join(prices, lines["product_id"] == prices["_pid"], "left")
    return j.select(
        "request_id", "position", "product_id", "qty", F.coalesce("_price", F.lit(0)).cast("bigint").alias("unit_price")
    )


def sync_weights(judged: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line count and total weight of every accepted sync, as the sync reply reports them."""
    accepted = judged.where(F.col("reason").isNull())
    weights = products.select(F.col("id").alias("_pid"), "weight_kg")
    acc_lines = lines.join(accepted.select("request_id"), "request_id", "left_semi")
    per_sync = (
        acc_lines.join(weights, acc_lines["product_id"] == weights["_pid"], "left")
        .groupBy(F.col("request_id").alias("_rid"))
        .agg(weight_total(line_weight()).alias("_w"))
    )
    out = accepted.join(per_sync, accepted["request_id"] == per_sync["_rid"], "left")
    return out.select(
        "request_id",
        "ts",
        "session_id",
        F.col("line_count").alias("synced"),
        F.coalesce("_w", F.lit(0)).cast("decimal(38,3)").alias("total_weight"),
    )


def weight_alert_rows(weights: DataFrame, limit_kg: float = WEIGHT_LIMIT_KG) -> DataFrame:
    """Alert rows (without ids) for accepted syncs weighing strictly more than ``limit_kg``."""
    heavy = weights.where(F.col("total_weight") > F.lit(limit_kg))
    return heavy.select(
        "request_id",
        "session_id",
        F.lit(WEIGHT_ALERT_TYPE).alias("type"),
        F.lit(WEIGHT_ALERT_ICON).alias("icon"),
        F.lit(WEIGHT_ALERT_TITLE).alias("title"),
        weight_alert_detail(F.col("total_weight")).alias("detail"),
        F.lit(False).alias("resolved"),
        F.col("ts").alias("created_at"),
    )


ALERT_OUTPUT = ["request_id", "id", "session_id", "type", "icon", "title", "detail", "resolved", "created_at"]


def weight_alerts(weights: DataFrame, alerts: DataFrame, limit_kg: float = WEIGHT_LIMIT_KG) -> DataFrame:
    """One security alert per accepted sync weighing strictly more than ``limit_kg``.

    Every such sync raises its own alert, even on the same trip.  New ids
    are unique and above the largest stored alert id.
    """
    numbered = _fresh_ids(weight_alert_rows(weights, limit_kg), alerts)
    return numbered.select(*ALERT_OUTPUT)


def replace_carts(judged: DataFrame, lines: DataFrame, cart_lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every sync: each trip's cart becomes its last sync that reached the store.

    Returns (new_cart_lines, new_lines): the complete new table and the
    inserted lines.  Per trip, the last sync (by ts, request_id) accepted or
    rejected as 'bad_line' decides: an accepted one replaces the cart with its
    lines at catalog prices, a 'bad_line' one leaves it empty, as the store
    deletes the old cart before the failing insert.  Other trips keep their
    lines, repeats included.
    """
    deciding = judged.where(F.col("reason").isNull() | (F.col("reason") == "bad_line"))
    last = deciding.groupBy("session_id").agg(
        F.max_by(F.struct("request_id", "reason", "ts"), _order()).alias("_last")
    )
    winners = last.where(F.col("_last.reason").isNull()).select(
        "session_id", F.col("_last.request_id").alias("request_id"), F.col("_last.ts").alias("scanned_at")
    )
    priced = price_cart_lines(lines.join(winners.select("request_id"), "request_id", "left_semi"), products)
    fresh = priced.join(winners, "request_id")
    fresh = _fresh_ids(fresh, cart_lines)
    new_lines = fresh.select("id", "session_id", "product_id", "qty", "unit_price", "scanned_at")
    kept = cart_lines.join(last.select("session_id"), "session_id", "left_anti")
    return kept.unionByName(new_lines), new_lines


# ----------------------------------------------------------------- checkouts


def checkout_transactions(judged: DataFrame) -> DataFrame:
    """One 'success' payment per accepted checkout, totalled from the stored cart."""
    ok = judged.where(F.col("reason").isNull())
    return ok.select(
        "request_id",
        hashed_id(PAYMENT_ID_PREFIX, "request_id").alias("id"),
        "session_id",
        F.col("caller_id").alias("user_id"),
        F.col("total_amount").cast("bigint").alias("total_amount"),
        F.col("total_weight").try_cast("decimal(8,3)").alias("total_weight"),
        "payment_method",
        "payment_phone",
        F.lit("success").alias("status"),
        F.col("ts").alias("created_at"),
    )


def complete_sessions(judged: DataFrame, shop_sessions: DataFrame) -> DataFrame:
    """Trips after the checkouts: the last accepted or 'bad_method' checkout decides.

    An accepted checkout completes the trip at its ts; a 'bad_method' one
    leaves it 'paying', since the store marks the trip before the payment
    fails.  ended_at is the ts of the trip's last accepted checkout.
    """
    events = judged.where(F.col("reason").isNull() | (F.col("reason") == "bad_method"))
    per_trip = events.groupBy(F.col("session_id").alias("_sid")).agg(
        F.max_by("reason", _order()).alias("_last_reason"),
        F.max(_order()).alias("_last"),
        F.max(F.when(F.col("reason").isNull(), _order())).alias("_paid"),
    )
    out = shop_sessions.join(per_trip, shop_sessions["id"] == per_trip["_sid"], "left")
    touched = F.col("_sid").isNotNull()
    status = F.when(touched, F.when(F.col("_last_reason").isNull(), F.lit("completed")).otherwise(F.lit("paying")))
    return out.select(
        "id",
        "user_id",
        F.coalesce(status, F.col("status")).alias("status"),
        "started_at",
        F.coalesce(F.col("_paid.ts"), F.col("ended_at")).alias("ended_at"),
    )


# ---------------------------------------------------------------- accounts


def register_users(judged: DataFrame, accounts: DataFrame) -> DataFrame:
    """New accounts for accepted sign-ups, numbered after the largest id in arrival order.

    The password is kept only as its SHA-256 hash.
    """
    ok = judged.where(F.col("reason").isNull())
    numbered = _numbered(ok, accounts, [F.col("ts"), F.col("request_id")])
    return numbered.select(
        "request_id",
        "id",
        "full_name",
        "phone",
        F.lit("shopper").alias("role"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        "password_hash",
    )


def open_sessions(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """One new active trip per trip-start request from a known account."""
    reqs = distinct_requests(api_requests, ROUTE_SESSION_OPEN)
    known = reqs.join(accounts.select(F.col("id").alias("caller_id")), "caller_id", "left_semi")
    return known.select(
        "request_id",
        hashed_id(SESSION_ID_PREFIX, "request_id").alias("id"),
        F.col("caller_id").alias("user_id"),
        F.lit("active").alias("status"),
        F.col("ts").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
    )


# ------------------------------------------------------------------ products


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def create_products(judged: DataFrame, products: DataFrame) -> DataFrame:
    """New catalog rows for accepted creates, with declared defaults filled.

    emoji, weight and category take their defaults when missing, null or '';
    weight also when 0.  New products are in stock.
    """
    ok = judged.where(F.col("reason").isNull())
    numbered = _numbered(ok, products, [F.col("ts"), F.col("request_id")])
    return numbered.select(
        "request_id",
        "id",
        "code",
        "barcode",
        "name",
        F.coalesce(_nonempty(F.col("emoji")), F.lit(DEFAULT_EMOJI)).alias("emoji"),
        F.col("price").cast("bigint").alias("price"),
        F.coalesce("weight_kg", F.lit(0).cast("decimal(6,3)")).cast("decimal(6,3)").alias("weight_kg"),
        F.coalesce(_nonempty(F.col("category")), F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.coalesce("age_restricted", F.lit(False)).alias("age_restricted"),
        F.lit(True).alias("in_stock"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )


EDITABLE = ["name", "emoji", "price", "weight_kg", "category", "age_restricted", "in_stock"]


def judge_product_edits(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Product edits with the values they set, or the first rule they break.

    Only admins may edit ('forbidden'), and the body has to set a valid name,
    price and weight ('bad_value').  Each edit overwrites every editable
    field: omitted emoji and category become null and omitted flags false.
    """
    e = product_update_requests(api_requests)
    e = e.join(admin_ids(accounts), e["caller_id"] == F.col("admin_id"), "left")
    w = F.col("weight_value")
    valid = (
        F.col("is_object")
        & F.col("product_id").isNotNull()
        & F.col("name").isNotNull()
        & (F.char_length("name") <= 150)
        & F.col("price").isNotNull() & (F.col("price") >= 0) & (F.col("price") <= UNSIGNED_MAX)
        & w.isNotNull() & (w >= 0) & (w <= 999.999)
    )
    reason = F.when(F.col("admin_id").isNull(), F.lit("forbidden")).when(~valid, F.lit("bad_value"))
    return e.select(
        "request_id",
        "ts",
        "product_id",
        F.struct(
            F.col("name").alias("name"),
            F.col("emoji").alias("emoji"),
            F.col("price").alias("price"),
            w.try_cast("decimal(6,3)").alias("weight_kg"),
            F.col("category").alias("category"),
            F.col("age_restricted").alias("age_restricted"),
            F.col("in_stock").alias("in_stock"),
        ).alias("vals"),
        reason.alias("reason"),
    )


def valid_product_edits(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The edits that ``judge_product_edits`` accepts."""
    return judge_product_edits(api_requests, accounts).where(F.col("reason").isNull()).drop("reason")


def fold_product_edits(edits: DataFrame, current: DataFrame) -> DataFrame:
    """Per product, the values after all its edits and when they last changed.

    ``edits`` has product_id, ts, request_id and vals; ``current`` has
    product_id and vals before the edits.  An edit changes the product when
    its values differ from the state before it.  The last change is the first
    edit after the last edit whose values differ from the final ones (or the
    first edit, if the original values differ and no edit does).  Written as
    aggregations keyed by product, so an often-edited product is reduced
    map-side instead of being sorted in one task.
    Columns: product_id, vals (final), changed_at (null when nothing changed).
    """
    order = _order()
    # The edits feed four branches below: write them once.
    edits = materialize(edits)
    final = edits.groupBy("product_id").agg(
        F.max_by("vals", order).alias("_final"), F.min(order).alias("_first")
    )
    e = edits.join(final, "product_id")
    last_diff = (
        e.where(~F.col("vals").eqNullSafe(F.col("_final")))
        .groupBy("product_id")
        .agg(F.max(order).alias("_diff"))
    )
    e = e.join(last_diff, "product_id", "left")
    after_diff = (
        e.where(F.col("_diff").isNotNull() & (order > F.col("_diff")))
        .groupBy("product_id")
        .agg(F.min(order).alias("_change"))
    )
    base = current.select("product_id", F.col("vals").alias("_before"))
    out = final.join(last_diff, "product_id", "left").join(after_diff, "product_id", "left").join(
        base, "product_id", "left"
    )
    first_changes = F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_final"))
    changed = F.when(F.col("_diff").isNotNull(), F.col("_change.ts")).when(first_changes, F.col("_first.ts"))
    return out.select("product_id", F.col("_final").alias("vals"), changed.alias("changed_at"))


def _product_vals(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), F.struct(*[F.col(c).alias(c) for c in EDITABLE]).alias("vals")
    )


def apply_product_edits(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Catalog after ``edits`` (already restricted to existing targets)."""
    folded = fold_product_edits(edits, _product_vals(products))
    out = products.join(folded, products["id"] == folded["product_id"], "left")
    hit = F.col("product_id").isNotNull()
    cols = [F.when(hit, F.col(f"vals.{c}")).otherwise(F.col(c)).alias(c) for c in EDITABLE]
    return out.select(
        "id",
        "code",
        "barcode",
        *cols,
        "created_at",
        F.coalesce(F.col("changed_at"), F.col("updated_at")).alias("updated_at"),
    )


def update_products(api_requests: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog after admin edits; unknown targets and invalid bodies change nothing."""
    edits = valid_product_edits(api_requests, accounts)
    edits = edits.join(products.select(F.col("id").alias("product_id")).distinct(), "product_id", "left_semi")
    return apply_product_edits(products, edits)


# ------------------------------------------------------------------- alerts


def judge_alert_resolves(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve requests with the alert they name; only admins may resolve ('forbidden'), and the id has to be an integer ('not_found')."""
    reqs = distinct_requests(api_requests, ROUTE_ALERT_RESOLVE)
    reqs = reqs.join(admin_ids(accounts), reqs["caller_id"] == F.col("admin_id"), "left")
    alert_id = F.when(F.col("path_param").rlike(INTEGER_TEXT), F.col("path_param").try_cast("bigint"))
    reason = F.when(F.col("admin_id").isNull(), F.lit("forbidden")).when(alert_id.isNull(), F.lit("not_found"))
    return reqs.select("request_id", "ts", alert_id.alias("alert_id"), reason.alias("reason"))


def resolve_alerts(api_requests: DataFrame, accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts after admins' resolve requests; unknown and repeated ids change nothing."""
    return mark_resolved(judge_alert_resolves(api_requests, accounts), alerts)


def mark_resolved(judged: DataFrame, alerts: DataFrame, raised_in_log: bool = False) -> DataFrame:
    """Alerts with those resolved that an accepted request names; alerts ``raised_in_log`` only by requests after them."""
    named = judged.where(F.col("reason").isNull()).groupBy("alert_id").agg(F.max("ts").alias("_asked"))
    out = alerts.join(named, alerts["id"] == named["alert_id"], "left")
    hit = F.col("_asked") > F.col("created_at") if raised_in_log else F.col("_asked").isNotNull()
    return out.select(*[F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "resolved" else F.col(c) for c in alerts.columns])


# ---------------------------------------------------------------- deletions


def cascade_delete(store, ids: DataFrame) -> tuple[DataFrame, object]:
    """Delete accounts with their trips and those trips' cart lines.

    ``ids`` has one column ``id``.  A payment that names the account, or one of
    its trips, blocks the delete; alerts always stay.  Returns (outcomes, new
    store) where outcomes has id, outcome ('not_found', 'blocked' or
    'deleted'), sessions_deleted and lines_deleted.
    """
    wanted = ids.select("id").distinct()
    known = wanted.join(store.accounts.select("id"), "id", "left_semi")
    trips = store.shop_sessions.join(known.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        F.col("id").alias("session_id"), F.col("user_id").alias("owner")
    )
    by_user = store.payments.select(F.col("user_id").alias("blocked_id")).join(known.select(F.col("id").alias("blocked_id")), "blocked_id", "left_semi")
    by_trip = store.payments.join(trips, "session_id").select(F.col("owner").alias("blocked_id"))
    blocked = by_user.unionByName(by_trip).distinct()
    lines_per_trip = store.cart_lines.join(trips.select("session_id"), "session_id", "left_semi").groupBy(
        "session_id"
    ).agg(F.count(F.lit(1)).alias("_lines"))
    per_user = (
        trips.join(lines_per_trip, "session_id", "left")
        .groupBy(F.col("owner").alias("_uid"))
        .agg(F.count(F.lit(1)).alias("_trips"), F.sum(F.coalesce("_lines", F.lit(0))).alias("_lines"))
    )
    out = (
        wanted.join(known.select(F.col("id").alias("_known")), wanted["id"] == F.col("_known"), "left")
        .join(blocked, wanted["id"] == blocked["blocked_id"], "left")
        .join(per_user, wanted["id"] == per_user["_uid"], "left")
    )
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("not_found"))
        .when(F.col("blocked_id").isNotNull(), F.lit("blocked"))
        .otherwise(F.lit("deleted"))
    )
    deleted = outcome == "deleted"
    outcomes = out.select(
        "id",
        outcome.alias("outcome"),
        F.when(deleted, F.coalesce("_trips", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("sessions_deleted"),
        F.when(deleted, F.coalesce("_lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("lines_deleted"),
    )
    gone_users = outcomes.where(F.col("outcome") == "deleted").select(F.col("id").alias("_gone"))
    gone_trips = store.shop_sessions.join(gone_users, store.shop_sessions["user_id"] == gone_users["_gone"], "left_semi")
    new_store = store.replace(
        accounts=store.accounts.join(gone_users, store.accounts["id"] == gone_users["_gone"], "left_anti"),
        shop_sessions=store.shop_sessions.join(gone_users, store.shop_sessions["user_id"] == gone_users["_gone"], "left_anti"),
        cart_lines=store.cart_lines.join(
            gone_trips.select(F.col("id").alias("session_id")), "session_id", "left_anti"
        ),
    )
    return outcomes, new_store


def accounts_created_before(accounts: DataFrame, day: str | dt.date) -> DataFrame:
    """Ids of accounts created before midnight UTC of ``day`` (cascade_delete's default set)."""
    return accounts.where(F.col("created_at") < F.lit(utc_midnight(day))).select("id")


# ------------------------------------------------------------- seed loading


def seed_catalog_load(api_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Insert a batch of catalog rows, silently skipping key collisions.

    The batch is every distinct new-product request whose body is a JSON
    object, ignoring callers.  A row is skipped without blocking anything when
    code, barcode or name is missing or empty, or price is not a non-negative
    integer; otherwise it is inserted unless its code or barcode equals
    (ignoring case and trailing spaces) a catalog row's or an earlier inserted
    row's.  Returns the inserted catalog rows with new ids; fields that were not
    sent, or whose weight fits no catalog row, take their defaults.
    """
    rows = product_create_requests(api_requests).where(F.col("is_object"))
    usable = (
        F.col("has_code") & F.col("has_barcode") & F.col("has_name")
        & F.col("price").isNotNull() & (F.col("price") >= 0)
    )
    chosen = insert_ignoring_duplicates(products, rows.where(usable), ["code", "barcode"], ["ts", "request_id"])
    weight = F.when(F.col("weight_value") >= 0, F.col("weight_value").try_cast("decimal(6,3)"))
    return create_products(chosen.withColumns({"weight_kg": weight, "reason": F.lit(None).cast("string")}), products)


def insert_ignoring_duplicates(
    existing: DataFrame, rows: DataFrame, keys: list[str], order: list[str], key_form=key_text
) -> DataFrame:
    """Rows of ``rows`` that an insert skipping unique-key collisions would keep.

    ``rows`` needs a ``request_id`` column (any unique row id) and the
    ``order`` columns.  A row is kept unless one of its ``keys`` equals, in
    comparison form (by default ignoring case and trailing spaces), that of
    an ``existing`` row or of a kept earlier row; skipped rows block nothing.
    Null keys never collide.
    """
    forms = [f"_k{i}" for i in range(len(keys))]
    batch = rows
    for key, form in zip(keys, forms):
        batch = batch.withColumn(form, key_form(F.col(key)))
        taken = existing.where(F.col(key).isNotNull()).select(key_form(F.col(key)).alias(form)).distinct()
        batch = batch.join(taken, form, "left_anti")
    # A null key collides with nothing: give it a form no other row shares.
    for form in forms:
        batch = batch.withColumn(form, F.coalesce(F.col(form), F.concat(F.lit("\u0000"), F.col("request_id").cast("string"))))
    batch = batch.withColumn("_ord", F.struct(*order))
    kept = first_on_keys(batch, forms, "_ord")
    return rows.join(kept, "request_id", "left_semi")
