"""Lookups: catalog listing, barcode and phone resolution, trips and their owners.

Each API read that answered one key at a time becomes a join against a whole
table of keys.  The catalog (products) stays small whatever the traffic, so
Spark plans its joins as broadcast hash joins on its size statistics; the
other tables grow with the store and are joined by shuffling on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlane.functions.ids import rank_in_order
from scanlane.functions.keys import NAME_COLLATION, key_text
from scanlane.schemas import ROUTE_BARCODE, ROUTE_PROFILE, ROUTE_SESSION_READ
from scanlane.sources.requests import distinct_requests, login_requests

PRODUCT_LISTING = [
    "id", "code", "barcode", "name", "emoji", "price", "weight_kg", "category", "age_restricted", "in_stock",
]


def catalog_in_stock(products: DataFrame) -> DataFrame:
    """In-stock products (in_stock true; null and false are left out) in name order.

    ``position`` orders by name compared ignoring case, accents and trailing
    spaces, then by id.  Ranking uses range partitions, not one global window.
    """
    listed = products.where(F.col("in_stock")).select(*PRODUCT_LISTING)
    ranked = rank_in_order(listed, [F.collate(F.col("name"), NAME_COLLATION), F.col("id")], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), *PRODUCT_LISTING)


def _first_by_key(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per key_text(key): the values of the row with the smallest id."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key_text(key).alias("_key"))
        .agg(F.min_by(F.struct(*value_cols), F.col("id")).alias("_hit"))
    )


def barcode_lookup(api_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve every scanned barcode to its product, out-of-stock products included."""
    scans = distinct_requests(api_requests, ROUTE_BARCODE).select(
        "request_id", F.col("path_param").alias("barcode")
    )
    by_barcode = _first_by_key(products, "barcode", ["id", "code", "name", "price", "in_stock"])
    hit = scans.join(by_barcode, key_text(scans["barcode"]) == by_barcode["_key"], "left")
    return hit.select(
        "request_id",
        "barcode",
        F.col("_hit").isNotNull().alias("found"),
        *[F.col(f"_hit.{c}").alias(c) for c in ["id", "code", "name", "price", "in_stock"]],
    )


def users_by_phone(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each login's phone to an account (smallest id when several match)."""
    logins = login_requests(api_requests)
    by_phone = _first_by_key(accounts.where(F.col("phone") != ""), "phone", ["id", "full_name", "role"])
    usable = logins["phone"].isNotNull() & (logins["phone"] != "")
    hit = logins.join(by_phone, usable & (key_text(logins["phone"]) == by_phone["_key"]), "left")
    return hit.select(
        "request_id",
        "phone",
        F.col("_hit").isNotNull().alias("found"),
        F.col("_hit.id").alias("id"),
        F.col("_hit.full_name").alias("name"),
        F.col("_hit.role").alias("role"),
    )


def user_profiles(api_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Answer each profile request with the caller's stored account details."""
    reqs = distinct_requests(api_requests, ROUTE_PROFILE).select("request_id", "caller_id")
    acc = accounts.select(
        F.col("id").alias("_id"), "full_name", "phone", "role", "created_at"
    )
    hit = reqs.join(acc, reqs["caller_id"] == acc["_id"], "left")
    return hit.select(
        "request_id",
        "caller_id",
        F.col("_id").isNotNull().alias("found"),
        F.col("_id").alias("id"),
        "full_name",
        "phone",
        "role",
        "created_at",
    )


def session_headers(shop_sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Trips whose owner exists, with the owner's full_name and phone."""
    owners = accounts.select(F.col("id").alias("_owner"), "full_name", "phone")
    return shop_sessions.join(owners, shop_sessions["user_id"] == owners["_owner"], "inner").select(
        "id", "user_id", "status", "started_at", "ended_at", "full_name", "phone"
    )


def session_lines(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stored cart lines of known products, with the product as it is now."""
    prod = products.select(
        F.col("id").alias("_pid"), "name", "emoji", "weight_kg", "barcode", "age_restricted"
    )
    return cart_lines.join(prod, cart_lines["product_id"] == prod["_pid"], "inner").select(
        F.col("id").alias("line_id"),
        "session_id",
        "product_id",
        "qty",
        "unit_price",
        "scanned_at",
        "name",
        "emoji",
        "weight_kg",
        "barcode",
        "age_restricted",
    )


def trips_by_key(shop_sessions: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """One trip per comparison key (id ignoring case and trailing spaces).

    With ``accounts``, only trips whose owner exists are kept.  If two stored
    ids share a key, the smallest id wins.  Columns: session_key, session_id,
    user_id, status.
    """
    trips = shop_sessions.where(F.col("id").isNotNull())
    if accounts is not None:
        trips = trips.join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return trips.groupBy(key_text("id").alias("session_key")).agg(
        F.min_by(F.struct("id", "user_id", "status"), F.col("id")).alias("_t")
    ).select(
        "session_key",
        F.col("_t.id").alias("session_id"),
        F.col("_t.user_id").alias("user_id"),
        F.col("_t.status").alias("status"),
    )


def admin_ids(accounts: DataFrame) -> DataFrame:
    """Ids of accounts whose role is exactly 'admin' (column ``admin_id``)."""
    return accounts.where(F.col("role") == "admin").select(F.col("id").alias("admin_id")).distinct()


def session_visibility(api_requests: DataFrame, shop_sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every trip read: the matched trip and why the caller may not see it.

    reason: 'unauthenticated' (no caller), 'not_found', 'forbidden' (neither
    owner nor admin) or null when the caller may see the trip.
    """
    reads = distinct_requests(api_requests, ROUTE_SESSION_READ).select(
        "request_id", "caller_id", key_text("path_param").alias("session_key")
    )
    trips = trips_by_key(shop_sessions, accounts)
    admins = admin_ids(accounts)
    hit = reads.join(trips, "session_key", "left").join(
        admins, F.col("caller_id") == F.col("admin_id"), "left"
    )
    reason = (
        F.when(F.col("caller_id").isNull(), F.lit("unauthenticated"))
        .when(F.col("session_id").isNull(), F.lit("not_found"))
        .when((F.col("caller_id") != F.col("user_id")) & F.col("admin_id").isNull(), F.lit("forbidden"))
    )
    return hit.select("request_id", "session_id", reason.alias("reason"))
