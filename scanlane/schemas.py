"""Declared schemas, vocabularies and constants of the store.

Tables are always read with these schemas and never inferred.  The account
password hash is deliberately absent from ``ACCOUNTS``: a Parquet scan with
this schema never reads that column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WEIGHT = DecimalType(6, 3)
BASKET_WEIGHT = DecimalType(8, 3)
WEIGHT_SUM = DecimalType(38, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("id", LongType()),
    ("full_name", StringType()),
    ("phone", StringType()),
    ("role", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

# For jobs that write kept accounts anew and have to carry their password hashes over.
ACCOUNTS_TO_COPY = StructType([*ACCOUNTS.fields, StructField("password_hash", StringType(), True)])

PRODUCTS = _schema(
    ("id", LongType()),
    ("code", StringType()),
    ("barcode", StringType()),
    ("name", StringType()),
    ("emoji", StringType()),
    ("price", LongType()),
    ("weight_kg", WEIGHT),
    ("category", StringType()),
    ("age_restricted", BooleanType()),
    ("in_stock", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

SHOP_SESSIONS = _schema(
    ("id", StringType()),
    ("user_id", LongType()),
    ("status", StringType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
)

CART_LINES = _schema(
    ("id", LongType()),
    ("session_id", StringType()),
    ("product_id", LongType()),
    ("qty", LongType()),
    ("unit_price", LongType()),
    ("scanned_at", TimestampType()),
)

PAYMENTS = _schema(
    ("id", StringType()),
    ("session_id", StringType()),
    ("user_id", LongType()),
    ("total_amount", LongType()),
    ("total_weight", BASKET_WEIGHT),
    ("payment_method", StringType()),
    ("payment_phone", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
)

ALERTS = _schema(
    ("id", LongType()),
    ("type", StringType()),
    ("icon", StringType()),
    ("title", StringType()),
    ("detail", StringType()),
    ("session_id", StringType()),
    ("resolved", BooleanType()),
    ("created_at", TimestampType()),
)

API_REQUESTS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("caller_id", LongType()),
    ("route", StringType()),
    ("path_param", StringType()),
    ("content_type", StringType()),
    ("body", StringType()),
)

# The server's answers to trip opens: the id of the trip that each one opened.
OPEN_REPLIES = _schema(
    ("request_id", LongType()),
    ("session_id", StringType()),
)

STORE_TABLES: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "shop_sessions": SHOP_SESSIONS,
    "cart_lines": CART_LINES,
    "payments": PAYMENTS,
    "alerts": ALERTS,
}

# The request logs, and the server's answers to trip opens.
LOG_TABLES = ("api_requests", "trip_requests", "open_replies")

# Trip states in which a cart is still open ("live").
LIVE_STATUSES = ("active", "paying")

# Declared value sets (the store schema's ENUM columns).
ROLES = ("shopper", "admin")
SESSION_STATUSES = ("active", "paying", "completed", "abandoned")
PAYMENT_METHODS = ("momo", "airtel", "cash")
PAYMENT_STATUSES = ("pending", "success", "failed")
ALERT_TYPES = ("price_mismatch", "age_restricted", "weight_exceeded", "system")

# Largest value of an unsigned 32-bit integer column.
UNSIGNED_MAX = 4294967295

# Declared defaults of the catalog columns.
DEFAULT_EMOJI = "🛒"
DEFAULT_CATEGORY = "General"

# The weight alert raised by a cart sync: limit, icon, title and message parts.
WEIGHT_LIMIT_KG = 5
WEIGHT_ALERT_TYPE = "weight_exceeded"
WEIGHT_ALERT_ICON = "⚖️"
WEIGHT_ALERT_TITLE = "Weight limit exceeded"
WEIGHT_ALERT_DETAIL = "Cart weight {w}kg exceeds 5kg — security check required"

# The alert for a cart line charged at another price than the shopper's phone showed.
MISMATCH_ALERT_TYPE = "price_mismatch"
MISMATCH_ALERT_ICON = "⚠️"
MISMATCH_ALERT_TITLE = "Price mismatch"
MISMATCH_ALERT_DETAIL = "Product %d was charged at %d RWF, shown at %d RWF"

# Prefixes of generated trip and payment ids.
SESSION_ID_PREFIX = "SESS-"
PAYMENT_ID_PREFIX = "TXN-"

# Routes of the API request log and the request kind each one carries.
ROUTE_KINDS: dict[str, str] = {
    "PUT /api/sessions/:id/items": "cart_sync",
    "POST /api/sessions/:id/checkout": "checkout",
    "POST /api/sessions": "session_open",
    "POST /api/auth/register": "registration",
    "POST /api/auth/login": "login",
    "POST /api/products": "product_create",
    "PUT /api/products/:id": "product_update",
    "PATCH /api/admin/alerts/:id/resolve": "alert_resolve",
    "GET /api/products/barcode/:barcode": "barcode_lookup",
    "GET /api/sessions/:id": "session_read",
    "GET /api/auth/me": "profile",
}
OTHER_KIND = "read"

ROUTE_CART_SYNC = "PUT /api/sessions/:id/items"
ROUTE_CHECKOUT = "POST /api/sessions/:id/checkout"
ROUTE_SESSION_OPEN = "POST /api/sessions"
ROUTE_REGISTER = "POST /api/auth/register"
ROUTE_LOGIN = "POST /api/auth/login"
ROUTE_PRODUCT_CREATE = "POST /api/products"
ROUTE_PRODUCT_UPDATE = "PUT /api/products/:id"
ROUTE_ALERT_RESOLVE = "PATCH /api/admin/alerts/:id/resolve"
ROUTE_BARCODE = "GET /api/products/barcode/:barcode"
ROUTE_SESSION_READ = "GET /api/sessions/:id"
ROUTE_PROFILE = "GET /api/auth/me"
ROUTE_HISTORY = "GET /api/sessions/my"

# Requests that change the store.
WRITE_ROUTES = (
    ROUTE_REGISTER, ROUTE_PRODUCT_CREATE, ROUTE_PRODUCT_UPDATE, ROUTE_ALERT_RESOLVE,
    ROUTE_SESSION_OPEN, ROUTE_CART_SYNC, ROUTE_CHECKOUT,
)

FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"

# Report day used when a caller gives none: the last full day before the snapshot cut.
DEFAULT_AS_OF = "2026-11-30"
