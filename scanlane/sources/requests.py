"""The raw API request log: declared schema, repeat removal and typed bodies.

The log holds one row per logged request.  The same request may be logged
twice as an exact copy, so every reader keeps one row per ``request_id``.
Readers filter on the route before deduplicating, so the Parquet scan skips
row groups of other routes and the deduplication shuffle only carries the
rows it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlane.functions import json as J
from scanlane.functions.keys import key_text
from scanlane.schemas import (
    API_REQUESTS,
    FORM_CONTENT_TYPE,
    OPEN_REPLIES,
    OTHER_KIND,
    ROUTE_CART_SYNC,
    ROUTE_CHECKOUT,
    ROUTE_KINDS,
    ROUTE_LOGIN,
    ROUTE_PRODUCT_CREATE,
    ROUTE_PRODUCT_UPDATE,
    ROUTE_REGISTER,
)
from scanlane.sources.lake import materialize
from scanlane.sources.store import table_path


REPEATED_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def read_api_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read ``api_requests`` under a snapshot folder with its declared schema.

    A JSON body may repeat a key; the last value counts.  Spark's parser accepts such
    bodies only with a session setting, which is set here.
    """
    spark.conf.set(REPEATED_KEYS_SETTING, "true")
    return spark.read.schema(API_REQUESTS).parquet(table_path(path, "api_requests"))


def read_request_logs(spark: SparkSession, path: str) -> DataFrame:
    """The logs of both API servers: all requests, and those on trips opened within the log."""
    second = spark.read.schema(API_REQUESTS).parquet(table_path(path, "trip_requests"))
    return read_api_requests(spark, path).unionByName(second)


def read_open_replies(spark: SparkSession, path: str) -> DataFrame:
    """request_id of each answered trip open, and the id of the trip it opened."""
    return spark.read.schema(OPEN_REPLIES).parquet(table_path(path, "open_replies"))


#: A cart body as the shop's app writes it: lines of whole numbers, quoted or not, and nothing else.  Possessive, so a cart of any length takes one pass.
_SPACE = r"[ \t\r\n]*+"
_FIELD = rf'{_SPACE}"(?:product_id|qty|unit_price)"{_SPACE}:{_SPACE}(?:0|-?[1-9][0-9]{{0,17}}+|"-?[0-9]{{1,18}}+"){_SPACE}'
_LINE = rf"{_SPACE}\{{{_FIELD}(?:,{_FIELD})*+\}}{_SPACE}"
PLAIN_CART = rf'^{_SPACE}\{{{_SPACE}"items"{_SPACE}:{_SPACE}\[{_SPACE}(?:{_LINE}(?:,{_LINE})*+)?+\]{_SPACE}\}}{_SPACE}\z'


def distinct_requests(raw: DataFrame, route: str | None = None, parse_body: bool = False, repeats: bool = True) -> DataFrame:
    """One row per request_id (exact repeats count once), optionally of one route.

    Without ``repeats``, ``raw`` is known to have one row per request_id already and isn't shuffled again.

    With ``parse_body`` the row also carries ``_v``: the body parsed once as a
    VARIANT (null unless it is exactly one JSON object), after the
    deduplicating shuffle, so the parse is spread over the shuffle
    partitions.  Deduplication then keeps the body as an aggregate value
    (``dropDuplicates`` on request_id), so a later filter on a parsed field
    cannot be pushed below it into the scan, where it would parse every
    logged body in one task.  Without a parse, columns that the caller does not use,
    such as the body, are neither read nor shuffled.
    """
    df = raw if route is None else raw.where(F.col("route") == route)
    df = df.dropDuplicates(["request_id"]) if repeats else df
    return df.withColumn("_v", J.json_object(F.col("body"))) if parse_body else df


def route_kind(route: Column) -> Column:
    expr = None
    for r, kind in ROUTE_KINDS.items():
        expr = F.when(route == r, F.lit(kind)) if expr is None else expr.when(route == r, F.lit(kind))
    return expr.otherwise(F.lit(OTHER_KIND))


def is_form(content_type: Column) -> Column:
    return F.coalesce(content_type.startswith(FORM_CONTENT_TYPE), F.lit(False))


def body_format(body: Column, content_type: Column) -> Column:
    """'none' (null or empty body), 'form', 'json' (exactly one object) or 'malformed'."""
    return (
        F.when(body.isNull() | (body == ""), F.lit("none"))
        .when(is_form(content_type), F.lit("form"))
        .when(J.is_json_object(body), F.lit("json"))
        .otherwise(F.lit("malformed"))
    )


def classify_requests(raw: DataFrame) -> DataFrame:
    """Kind, body format and quarantine reason of every logged request (no dedup)."""
    fmt = body_format(F.col("body"), F.col("content_type"))
    # Sign-ups and logins carry a password; their bodies are classified but never kept.
    without_password = F.when(~F.col("route").isin(ROUTE_REGISTER, ROUTE_LOGIN), F.col("body"))
    return raw.select(
        "request_id",
        route_kind(F.col("route")).alias("kind"),
        "ts",
        "received_at",
        "caller_id",
        "path_param",
        fmt.alias("body_format"),
        F.when(fmt == "malformed", F.lit("malformed_body")).alias("reason"),
        without_password.alias("body"),
        "content_type",
    )


def ingest_request_log(raw: DataFrame) -> DataFrame:
    """One typed row per distinct request_id (see ``classify_requests``)."""
    return classify_requests(raw.dropDuplicates(["request_id"]))


LANDED_COLUMNS = ["request_id", "kind", "ts", "received_at", "caller_id", "path_param", "body_format", "reason"]
LANDED_SCHEMA = (
    "request_id bigint, ts timestamp, received_at timestamp, caller_id bigint, path_param string, "
    "body_format string, reason string, body string, content_type string, landing string, kind string"
)


def land_requests(typed: DataFrame) -> DataFrame:
    """Classified requests with their landing area: 'typed', or 'quarantine' for malformed bodies.

    Written partitioned by (landing, kind), typed requests land in one folder
    per kind and quarantined ones keep their reason.
    """
    landing = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    return typed.withColumn("landing", landing)


def read_landed_requests(spark: SparkSession, location: str) -> DataFrame:
    """Typed and quarantined requests written by ``land_requests`` (without bodies)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(location).select(*LANDED_COLUMNS)


# ---------------------------------------------------------------- cart syncs


def cart_sync_requests(raw: DataFrame, repeats: bool = True) -> DataFrame:
    """Distinct cart syncs with the trip key, the body and its ``items`` array.

    ``items`` is null unless the body is a JSON object whose items is an array.
    """
    df = distinct_requests(raw, ROUTE_CART_SYNC, parse_body=True, repeats=repeats)
    v = F.col("_v")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    return df.select(
        "request_id",
        "ts",
        "received_at",
        "caller_id",
        "path_param",
        key_text("path_param").alias("session_key"),
        "body",
        items.alias("items"),
    )


def _besides_body(syncs: DataFrame) -> list[str]:
    return [c for c in syncs.columns if c not in ("body", "items")]


def cart_sync_carts(syncs: DataFrame) -> DataFrame:
    """Every sync with its items read into one array of ``lines``: product_id, qty and the client's unit_price as shown_price.

    Values are coerced as in ``cart_sync_elements``.  A sync stays one row, so nothing has to be regrouped.  Bodies of whole
    numbers only are read by their schema, which takes about half the time; only the others are parsed as VARIANT.
    """
    fields = {"product_id": "product_id", "qty": "qty", "unit_price": "shown_price"}
    sent = F.transform("items", lambda item: F.try_variant_get(item, "$", "struct<product_id: variant, qty: variant, unit_price: variant>"))
    lines = F.transform(sent, lambda item: F.struct(*[J.integer_value(item[name]).alias(alias) for name, alias in fields.items()]))
    plain = F.from_json("body", f"items array<struct<{', '.join(f'{name}: string' for name in fields)}>>")["items"]
    plain = plain.cast(f"array<struct<{', '.join(f'{alias}: bigint' for alias in fields.values())}>>")
    lines = F.when(F.col("body").rlike(PLAIN_CART), plain).otherwise(lines)
    return syncs.select(*_besides_body(syncs), lines.alias("lines"))


def cart_sync_elements(syncs: DataFrame) -> DataFrame:
    """Every sync with one row per items element (one row with null position
    when items is null or empty), product_id and qty coerced.

    product_id and qty take a JSON integer or a string of only an integer;
    anything else is null.  The client's unit_price is not read: carts take catalog prices.  All sync
    columns are kept, so per-sync checks can regroup these rows on
    request_id without joining back to the syncs (and parsing them again).
    """
    keep = _besides_body(syncs)
    exploded = syncs.select(
        *keep,
        F.array_size("items").cast("int").alias("line_count"),
        F.posexplode_outer("items").alias("position", "element"),
    )
    fields = exploded.select(
        *keep,
        "line_count",
        F.col("position").cast("int").alias("position"),
        F.try_variant_get("element", "$.product_id", "variant").alias("_product_id"),
        F.try_variant_get("element", "$.qty", "variant").alias("_qty"),
    )
    return fields.select(
        *keep,
        "line_count",
        "position",
        J.integer_value(F.col("_product_id")).alias("product_id"),
        J.integer_value(F.col("_qty")).alias("qty"),
    )


def cart_sync_lines(elements: DataFrame) -> DataFrame:
    """Typed cart lines (request_id, position, product_id, qty) of the elements."""
    return elements.where(F.col("position").isNotNull()).select("request_id", "position", "product_id", "qty")


def parse_cart_sync_lines(raw: DataFrame) -> DataFrame:
    """Typed cart lines of every distinct cart-sync request (empty arrays give none)."""
    return cart_sync_lines(cart_sync_elements(cart_sync_requests(raw)))


# ----------------------------------------------------------------- checkouts


def checkout_requests(raw: DataFrame, repeats: bool = True) -> DataFrame:
    """Distinct checkouts with the payment fields read from JSON or form bodies."""
    df = distinct_requests(raw, ROUTE_CHECKOUT, parse_body=True, repeats=repeats)
    form = is_form(F.col("content_type"))
    v = F.col("_v")
    method = F.when(form, J.form_value("body", "payment_method")).otherwise(J.json_text(v, "payment_method"))
    has_method = F.when(form, method != "").otherwise(J.is_present(v, "payment_method"))
    phone = F.when(form, J.form_value("body", "payment_phone")).otherwise(J.json_text(v, "payment_phone"))
    return df.select(
        "request_id",
        "ts",
        "caller_id",
        "path_param",
        key_text("path_param").alias("session_key"),
        method.alias("method_sent"),
        F.coalesce(has_method, F.lit(False)).alias("has_method"),
        F.when(phone != "", phone).alias("payment_phone"),
    )


# ------------------------------------------------------------- registrations


def registration_requests(raw: DataFrame) -> DataFrame:
    """Distinct sign-ups with name, phone, password length and a salted hash (never the password).

    The typed fields are written once, so rules that read them again don't parse bodies again.
    """
    df = distinct_requests(raw, ROUTE_REGISTER, parse_body=True)
    v = F.col("_v")
    password = J.json_string(v, "password")
    salt = F.substring(F.sha2(F.concat_ws("|", "request_id", "ts"), 256), 1, 16)
    typed = df.select(
        "request_id",
        "ts",
        v.isNotNull().alias("is_object"),
        J.json_string(v, "full_name").alias("full_name"),
        J.json_string(v, "phone").alias("phone"),
        F.length(password).cast("int").alias("password_length"),
        F.concat(salt, F.lit("$"), F.sha2(F.concat(salt, password), 256)).alias("password_hash"),
    )
    return materialize(typed)


def login_requests(raw: DataFrame) -> DataFrame:
    df = distinct_requests(raw, ROUTE_LOGIN, parse_body=True)
    v = F.col("_v")
    return df.select("request_id", "ts", J.json_string(v, "phone").alias("phone"))


# ------------------------------------------------------------------ products


def product_create_requests(raw: DataFrame) -> DataFrame:
    """Distinct new-product requests with every field read and coerced, written once."""
    df = distinct_requests(raw, ROUTE_PRODUCT_CREATE, parse_body=True)
    v = F.col("_v")
    price_raw = J.field(v, "price")
    price_type = F.schema_of_variant(price_raw)
    price_is_zero = price_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | price_type.startswith(
        "DECIMAL"
    )
    price_is_zero = price_is_zero & (F.try_variant_get(price_raw, "$", "double") == 0)
    typed = df.select(
        "request_id",
        "ts",
        "caller_id",
        v.isNotNull().alias("is_object"),
        J.json_text(v, "code").alias("code"),
        J.json_text(v, "barcode").alias("barcode"),
        J.json_text(v, "name").alias("name"),
        J.json_text(v, "emoji").alias("emoji"),
        J.json_text(v, "category").alias("category"),
        J.is_present(v, "code").alias("has_code"),
        J.is_present(v, "barcode").alias("has_barcode"),
        J.is_present(v, "name").alias("has_name"),
        (J.is_present(v, "price") & ~price_is_zero).alias("has_price"),
        J.json_integer(v, "price").alias("price"),
        J.is_present(v, "weight_kg").alias("has_weight"),
        J.json_number(v, "weight_kg").alias("weight_value"),
        J.json_truthy(v, "age_restricted").alias("age_restricted"),
    )
    return materialize(typed)


def product_update_requests(raw: DataFrame) -> DataFrame:
    """Distinct product edits with the target id and every editable field, written once."""
    df = distinct_requests(raw, ROUTE_PRODUCT_UPDATE, parse_body=True)
    v = F.col("_v")
    target = F.when(F.col("path_param").rlike(J.INTEGER_TEXT), F.col("path_param").try_cast("bigint"))
    typed = df.select(
        "request_id",
        "ts",
        "caller_id",
        target.alias("product_id"),
        v.isNotNull().alias("is_object"),
        J.json_text(v, "name").alias("name"),
        J.json_text(v, "emoji").alias("emoji"),
        J.json_integer(v, "price").alias("price"),
        J.json_number(v, "weight_kg").alias("weight_value"),
        J.json_text(v, "category").alias("category"),
        J.json_truthy(v, "age_restricted").alias("age_restricted"),
        J.json_truthy(v, "in_stock").alias("in_stock"),
    )
    return materialize(typed)
