"""Request validators: each request gets the first rule it breaks as ``reason``.

Single-request rules are one ``when`` chain after left joins to the store.
Rules that depend on earlier requests of the same batch (a phone or a
product code accepted earlier blocks later ones) are solved set-wise with
aggregations keyed on the contested value, never by replaying requests one
by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.keys import key_text
from scanlane.operators.baskets import cart_totals
from scanlane.operators.lookups import admin_ids, trips_by_key
from scanlane.schemas import PAYMENT_METHODS
from scanlane.sources.lake import materialize
from scanlane.sources.requests import (
    cart_sync_elements,
    cart_sync_lines,
    cart_sync_requests,
    checkout_requests,
    product_create_requests,
    registration_requests,
)


def _order() -> Column:
    return F.struct("ts", "request_id")


# ---------------------------------------------------------------- cart syncs


def judge_cart_syncs(api_requests: DataFrame, shop_sessions: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge every distinct cart sync against the snapshot.

    Returns (judged, lines): judged has request_id, ts, caller_id, session_id,
    line_count and reason; lines holds the parsed elements of every sync
    (request_id, position, product_id, qty).  Elements are checked against
    the catalog and regrouped per request in one pass: the rows are still
    partitioned by request_id from deduplication, so the regrouping needs no
    further shuffle.
    """
    elements = cart_sync_elements(cart_sync_requests(api_requests))
    return judge_cart_sync_elements(elements, shop_sessions, products)


def judge_cart_sync_elements(elements: DataFrame, shop_sessions: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``judge_cart_syncs`` over already parsed sync elements (see ``cart_sync_elements``)."""
    known = products.select(F.col("id").alias("_pid")).distinct()
    checked = elements.join(known, elements["product_id"] == known["_pid"], "left")
    is_line = F.col("position").isNotNull()
    bad_element = is_line & (
        F.col("product_id").isNull() | F.col("_pid").isNull() | F.col("qty").isNull() | (F.col("qty") < 0)
    )
    per_sync = checked.groupBy("request_id").agg(
        F.first("ts").alias("ts"),
        F.first("caller_id").alias("caller_id"),
        F.first("session_key").alias("session_key"),
        F.first("line_count").alias("line_count"),
        F.max(bad_element).alias("_bad"),
        F.count("product_id").alias("_ids"),
        F.size(F.collect_set("product_id")).alias("_distinct_ids"),
    )
    trips = trips_by_key(shop_sessions)
    j = per_sync.join(trips, "session_key", "left")
    bad_line = F.coalesce(F.col("_bad"), F.lit(False)) | (F.col("_ids") > F.col("_distinct_ids"))
    reason = (
        F.when(F.col("caller_id").isNull(), F.lit("unauthenticated"))
        .when(F.col("line_count").isNull(), F.lit("items_required"))
        .when(F.col("session_id").isNull(), F.lit("not_found"))
        .when(F.col("caller_id") != F.col("user_id"), F.lit("forbidden"))
        .when(~F.coalesce(F.col("status") == "active", F.lit(False)), F.lit("not_active"))
        .when(bad_line, F.lit("bad_line"))
    )
    judged = j.select("request_id", "ts", "caller_id", "session_id", "line_count", reason.alias("reason"))
    return judged, cart_sync_lines(elements)


def validate_cart_syncs(api_requests: DataFrame, shop_sessions: DataFrame, products: DataFrame) -> DataFrame:
    judged, _ = judge_cart_syncs(api_requests, shop_sessions, products)
    return judged.select("request_id", "session_id", "line_count", "reason")


# ----------------------------------------------------------------- checkouts


def judge_checkouts(
    api_requests: DataFrame, shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Judge every distinct checkout alone against the snapshot.

    Columns: request_id, ts, caller_id, session_id, payment_method,
    payment_phone, reason, total_amount and total_weight of the stored cart.
    Trip status is not tested, so a trip can be paid more than once.
    """
    co = checkout_requests(api_requests)
    trips = trips_by_key(shop_sessions)
    j = co.join(trips, "session_key", "left")
    referenced = j.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    totals = cart_totals(cart_lines.join(referenced, "session_id", "left_semi"), products).select(
        F.col("session_id").alias("_csid"), "total", "total_weight"
    )
    j = j.join(totals, j["session_id"] == totals["_csid"], "left")
    method = F.lower(F.rtrim(F.col("method_sent")))
    reason = (
        F.when(F.col("caller_id").isNull(), F.lit("unauthenticated"))
        .when(~F.col("has_method"), F.lit("method_required"))
        .when(F.col("session_id").isNull(), F.lit("not_found"))
        .when(F.col("caller_id") != F.col("user_id"), F.lit("forbidden"))
        .when(F.col("_csid").isNull(), F.lit("empty_cart"))
        .when(~F.coalesce(method.isin(*PAYMENT_METHODS), F.lit(False)), F.lit("bad_method"))
    )
    return j.select(
        "request_id",
        "ts",
        "caller_id",
        "session_id",
        F.when(reason.isNull(), method).alias("payment_method"),
        "payment_phone",
        reason.alias("reason"),
        F.col("total").alias("total_amount"),
        "total_weight",
    )


def validate_checkouts(
    api_requests: DataFrame, shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame
) -> DataFrame:
    judged = judge_checkouts(api_requests, shop_sessions, cart_lines, products)
    return judged.select("request_id", "session_id", "payment_method", "payment_phone", "reason")


# ------------------------------------------------------------- registrations


def judge_registrations(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Judge sign-ups in (ts, request_id) order; a phone accepted earlier blocks later ones.

    A request is accepted exactly when it is the earliest, on its phone key,
    among requests that pass every other rule; so the earliest such request
    per phone key is found with one aggregation, and every later request of
    that key is 'phone_taken'.  Rejected requests block nothing.
    """
    r = registration_requests(api_requests).withColumn("_pkey", key_text("phone")).withColumn("_ord", _order())
    missing = (
        ~F.col("is_object")
        | F.col("full_name").isNull() | (F.col("full_name") == "")
        | F.col("phone").isNull() | (F.col("phone") == "")
        | F.col("password_length").isNull() | (F.col("password_length") == 0)
    )
    short = F.col("password_length") < 6
    too_long = (F.char_length("full_name") > 100) | (F.char_length("phone") > 20)
    stored = accounts.where(F.col("phone").isNotNull()).select(key_text("phone").alias("_skey")).distinct()
    r = r.join(stored, r["_pkey"] == stored["_skey"], "left")
    in_store = F.col("_skey").isNotNull()
    first = (
        r.where(~missing & ~short & ~in_store & ~too_long)
        .groupBy(F.col("_pkey").alias("_fkey"))
        .agg(F.min("_ord").alias("_first"))
    )
    r = r.join(first, r["_pkey"] == first["_fkey"], "left")
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(short, F.lit("short_password"))
        .when(in_store | (F.col("_first") < F.col("_ord")), F.lit("phone_taken"))
        .when(too_long, F.lit("bad_value"))
    )
    return r.select(
        "request_id", "ts", "full_name", "phone", "password_length",
        F.when(reason.isNull(), F.col("password_hash")).alias("password_hash"), reason.alias("reason")
    )


def validate_registrations(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    return judge_registrations(api_requests, accounts).select("request_id", "phone", "password_length", "reason")


# ------------------------------------------------------------------ products


def first_on_keys(candidates: DataFrame, keys: list[str], order: str = "_ord") -> DataFrame:
    """Request ids accepted when candidates are inserted one by one in ``order``
    under unique ``keys``, each rejected row blocking nothing.

    Round by round: a candidate that comes first on every one of its keys
    among the remaining ones is accepted; every remaining candidate sharing a
    key with an accepted one is rejected; the rest go to the next round.  Each
    round accepts at least the earliest remaining candidate, and the result
    equals one-by-one insertion.  The remaining set is written out every
    round, so plans stay short however many rounds a batch needs.
    """
    remaining = materialize(candidates.select("request_id", *keys, order))
    accepted: DataFrame | None = None
    while not remaining.isEmpty():
        winners = remaining
        for i, key in enumerate(keys):
            first = remaining.groupBy(key).agg(F.min(order).alias(f"_f{i}"))
            winners = winners.join(first, key).where(F.col(order) == F.col(f"_f{i}")).drop(f"_f{i}")
        winners = winners.select("request_id", *keys)
        rest = remaining
        for key in keys:
            rest = rest.join(winners.select(key).distinct(), key, "left_anti")
        # One pass writes both the winners and the survivors of this round.
        both = materialize(
            remaining.join(winners.select("request_id", F.lit(True).alias("_won")), "request_id", "left")
            .join(rest.select("request_id", F.lit(True).alias("_kept")), "request_id", "left")
            .where(F.col("_won").isNotNull() | F.col("_kept").isNotNull())
        )
        won = both.where(F.col("_won").isNotNull()).select("request_id")
        accepted = won if accepted is None else accepted.unionByName(won)
        remaining = both.where(F.col("_kept").isNotNull()).select("request_id", *keys, order)
    if accepted is None:
        return candidates.sparkSession.createDataFrame([], "request_id bigint")
    return accepted


def first_on_two_keys(candidates: DataFrame, key1: str, key2: str, order: str = "_ord") -> DataFrame:
    """``first_on_keys`` for two unique keys (product code and barcode)."""
    return first_on_keys(candidates, [key1, key2], order)


def _catalog_keys(products: DataFrame, column: str, alias: str) -> DataFrame:
    return products.where(F.col(column).isNotNull()).select(key_text(column).alias(alias)).distinct()


def judge_product_creates(api_requests: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Judge new-product requests in (ts, request_id) order under the unique code and barcode."""
    p = product_create_requests(api_requests)
    admins = admin_ids(accounts)
    p = p.join(admins, p["caller_id"] == admins["admin_id"], "left")
    missing = ~F.col("is_object") | ~F.col("has_code") | ~F.col("has_barcode") | ~F.col("has_name") | ~F.col("has_price")
    weight = F.col("weight_value")
    bad = (
        F.col("price").isNull()
        | (F.col("price") < 0)
        | (F.col("has_weight") & (weight.isNull() | (weight < 0) | (weight > 999.999)))
        | (F.char_length("code") > 30)
        | (F.char_length("barcode") > 50)
        | (F.char_length("name") > 150)
    )
    early = (
        F.when(F.col("admin_id").isNull(), F.lit("forbidden"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_value"))
    )
    p = (
        p.withColumn("_early", early)
        .withColumn("_ck", key_text("code"))
        .withColumn("_bk", key_text("barcode"))
        .withColumn("_ord", _order())
    )
    codes = _catalog_keys(products, "code", "_cc")
    barcodes = _catalog_keys(products, "barcode", "_cb")
    p = p.join(codes, p["_ck"] == codes["_cc"], "left").join(barcodes, p["_bk"] == barcodes["_cb"], "left")
    clash = F.col("_cc").isNotNull() | F.col("_cb").isNotNull()
    p = materialize(p)
    candidates = p.where(F.col("_early").isNull() & ~clash)
    accepted = first_on_two_keys(candidates, "_ck", "_bk").withColumn("_accepted", F.lit(True))
    p = p.join(accepted, "request_id", "left")
    reason = F.coalesce(
        F.col("_early"), F.when(F.col("_accepted").isNull(), F.lit("duplicate_key"))
    )
    weight_kg = F.when(F.col("has_weight"), weight.try_cast("decimal(6,3)")).otherwise(F.lit(0).cast("decimal(6,3)"))
    return p.select(
        "request_id",
        "ts",
        "code",
        "barcode",
        "name",
        "emoji",
        "price",
        weight_kg.alias("weight_kg"),
        "category",
        "age_restricted",
        reason.alias("reason"),
    )


def validate_products(api_requests: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    judged = judge_product_creates(api_requests, accounts, products)
    return judged.select("request_id", "code", "barcode", "reason")

