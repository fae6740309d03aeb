"""Data-quality checks that stand in for the database's constraints.

Parquet enforces no keys, types or defaults, so the store's NOT NULL, ENUM,
unsigned-range and length rules, its foreign keys and its unique keys become
checks that list every breaking value.  Each check is one scan per table:
the rules of a row are evaluated together and the failures exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.keys import key_text
from scanlane.schemas import (
    ALERT_TYPES,
    DEFAULT_CATEGORY,
    DEFAULT_EMOJI,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    ROLES,
    SESSION_STATUSES,
    STORE_TABLES,
    UNSIGNED_MAX,
)
from scanlane.sources.lake import at_once

#: Rows of a table per task that counts its key values.
VALUES_PER_TASK = 500_000

# Column rules of the store schema, per table: (column, rule, argument).
# not_null takes no argument; enum takes the allowed spellings; range is
# 0..UNSIGNED_MAX; length is the maximum number of Unicode code points.
COLUMN_RULES: dict[str, list[tuple[str, str, object]]] = {
    "accounts": [
        ("full_name", "not_null", None),
        ("phone", "not_null", None),
        ("role", "enum", ROLES),
        ("full_name", "length", 100),
        ("phone", "length", 20),
    ],
    "products": [
        ("code", "not_null", None),
        ("barcode", "not_null", None),
        ("name", "not_null", None),
        ("price", "not_null", None),
        ("weight_kg", "not_null", None),
        ("price", "range", None),
        ("code", "length", 30),
        ("barcode", "length", 50),
        ("name", "length", 150),
        ("emoji", "length", 10),
        ("category", "length", 60),
    ],
    "shop_sessions": [
        ("user_id", "not_null", None),
        ("status", "enum", SESSION_STATUSES),
        ("user_id", "range", None),
        ("id", "length", 36),
    ],
    "cart_lines": [
        ("session_id", "not_null", None),
        ("product_id", "not_null", None),
        ("qty", "not_null", None),
        ("unit_price", "not_null", None),
        ("qty", "range", None),
        ("unit_price", "range", None),
        ("product_id", "range", None),
        ("session_id", "length", 36),
    ],
    "payments": [
        ("session_id", "not_null", None),
        ("user_id", "not_null", None),
        ("total_amount", "not_null", None),
        ("total_weight", "not_null", None),
        ("payment_method", "not_null", None),
        ("payment_method", "enum", PAYMENT_METHODS),
        ("status", "enum", PAYMENT_STATUSES),
        ("total_amount", "range", None),
        ("user_id", "range", None),
        ("id", "length", 36),
        ("session_id", "length", 36),
        ("payment_phone", "length", 20),
    ],
    "alerts": [
        ("title", "not_null", None),
        ("type", "enum", ALERT_TYPES),
        ("session_id", "length", 36),
        ("icon", "length", 10),
        ("title", "length", 200),
        ("detail", "length", 500),
    ],
}


def _breaks(column: str, rule: str, arg: object) -> Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "enum":
        return c.isNotNull() & ~c.isin(*arg)
    if rule == "range":
        return c.isNotNull() & ((c < 0) | (c > UNSIGNED_MAX))
    if rule == "length":
        return c.isNotNull() & (F.char_length(c) > arg)
    raise ValueError(f"unknown rule {rule}")


def column_violations_of(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, column_name, rule) for every broken rule of one table."""
    rules = COLUMN_RULES[table]
    findings = F.array_compact(
        F.array(
            *[
                F.when(_breaks(col, rule, arg), F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                for col, rule, arg in rules
            ]
        )
    )
    key = df.columns[0]
    return (
        df.select(F.col(key).cast("string").alias("row_key"), F.explode(findings).alias("f"))
        .select(F.lit(table).alias("table_name"), "row_key", "f.column_name", "f.rule")
    )


def column_violations(store) -> DataFrame:
    """Every stored value that breaks a column rule, over all six tables."""
    parts = [column_violations_of(df, name) for name, df in store.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(child: DataFrame, table: str, column: str, parent_keys: DataFrame, normalize: bool) -> DataFrame:
    key = child.columns[0]
    value = F.col(column)
    probe = key_text(value) if normalize else value
    kids = child.where(value.isNotNull()).select(
        F.col(key).cast("string").alias("row_key"), value.cast("string").alias("missing_value"), probe.alias("_k")
    )
    return kids.join(parent_keys, "_k", "left_anti").select(
        F.lit(table).alias("table_name"), "row_key", F.lit(column).alias("column_name"), "missing_value"
    )


def orphan_rows(store) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, for the five foreign keys.

    Trip ids match ignoring case and trailing spaces.  Each parent key set is
    deduplicated once and anti-joined; small ones are broadcast by Spark.
    """
    users = store.accounts.select(F.col("id").alias("_k")).distinct()
    trips = store.shop_sessions.where(F.col("id").isNotNull()).select(key_text("id").alias("_k")).distinct()
    prods = store.products.select(F.col("id").alias("_k")).distinct()
    parts = [
        _orphans(store.shop_sessions, "shop_sessions", "user_id", users, False),
        _orphans(store.cart_lines, "cart_lines", "session_id", trips, True),
        _orphans(store.cart_lines, "cart_lines", "product_id", prods, False),
        _orphans(store.payments, "payments", "session_id", trips, True),
        _orphans(store.payments, "payments", "user_id", users, False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dupes(df: DataFrame, key_name: str, value: Column, present: Column, parts: int) -> DataFrame:
    return (
        df.where(present)
        .select(value.alias("key_value"))
        .repartition(parts, "key_value")
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), "key_value", "occurrences")
    )


def _text_key(col: str) -> tuple[Column, Column]:
    return key_text(col), F.col(col).isNotNull()


def _id_key(col: str) -> tuple[Column, Column]:
    return F.col(col).cast("string"), F.col(col).isNotNull()


def duplicate_keys(store) -> DataFrame:
    """Key values held by two or more rows, for the six primary and four unique keys.

    Strings compare ignoring case and trailing spaces and are reported in that
    form; nulls are ignored.  Nearly every value is held by one row, so counting
    before the shuffle would only keep a whole file's values in memory.  Values
    are dealt out first, to more tasks the more rows a table has.
    """
    tables = store.tables()
    sizes = dict(zip(tables, at_once(*[df.count for df in tables.values()]), strict=True))
    pair_value = F.concat_ws("|", key_text("session_id"), F.col("product_id").cast("string"))
    pair_present = F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
    specs = [
        ("accounts", "accounts.id", *_id_key("id")),
        ("accounts", "accounts.phone", *_text_key("phone")),
        ("products", "products.id", *_id_key("id")),
        ("products", "products.code", *_text_key("code")),
        ("products", "products.barcode", *_text_key("barcode")),
        ("shop_sessions", "shop_sessions.id", *_text_key("id")),
        ("cart_lines", "cart_lines.id", *_id_key("id")),
        ("cart_lines", "cart_lines (session_id, product_id)", pair_value, pair_present),
        ("payments", "payments.id", *_text_key("id")),
        ("alerts", "alerts.id", *_id_key("id")),
    ]
    parts = [
        _dupes(tables[table], name, value, present, 1 + sizes[table] // VALUES_PER_TASK) for table, name, value, present in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_defaults(products: DataFrame) -> DataFrame:
    """Fill the catalog's declared defaults where a product row holds null.

    Empty strings are values, not nulls, and stay; updated_at falls back to
    the row's created_at.
    """
    return products.select(
        "id",
        "code",
        "barcode",
        "name",
        F.coalesce("emoji", F.lit(DEFAULT_EMOJI)).alias("emoji"),
        "price",
        F.coalesce("weight_kg", F.lit(0).cast("decimal(6,3)")).alias("weight_kg"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.coalesce("age_restricted", F.lit(False)).alias("age_restricted"),
        F.coalesce("in_stock", F.lit(True)).alias("in_stock"),
        F.coalesce("updated_at", "created_at").alias("updated_at"),
    )


def quality_summary(violations: DataFrame, orphans: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Findings per check and table (duplicate keys count key values)."""
    dup_table = F.trim(F.regexp_extract("key_name", r"^([^.(]*)", 1))
    parts = [
        violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("findings"))
        .select(F.lit("column_violations").alias("check"), "table_name", "findings"),
        orphans.groupBy("table_name").agg(F.count(F.lit(1)).alias("findings"))
        .select(F.lit("orphan_rows").alias("check"), "table_name", "findings"),
        duplicates.groupBy(dup_table.alias("table_name")).agg(F.count(F.lit(1)).alias("findings"))
        .select(F.lit("duplicate_keys").alias("check"), "table_name", "findings"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Declared column defaults of the store tables; "now" stands for the
# time given by the caller.
TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "accounts": {"role": "shopper", "created_at": "now", "updated_at": "now"},
    "products": {
        "emoji": DEFAULT_EMOJI, "weight_kg": 0, "category": DEFAULT_CATEGORY, "age_restricted": False,
        "in_stock": True, "created_at": "now", "updated_at": "now",
    },
    "shop_sessions": {"status": "active", "started_at": "now"},
    "cart_lines": {"qty": 1, "scanned_at": "now"},
    "payments": {"total_weight": 0, "status": "pending", "created_at": "now"},
    "alerts": {"type": "system", "icon": "⚠️", "detail": "", "resolved": False, "created_at": "now"},
}


def apply_table_defaults(df: DataFrame, table: str, now) -> DataFrame:
    """Fill every declared default of ``table`` where ``df`` holds null.

    ``now`` (a timestamp value or Column) stands in for the current time;
    columns missing from ``df`` are added with their default.
    """
    schema = STORE_TABLES[table]
    now_col = now if isinstance(now, Column) else F.lit(now)
    out = df
    for column, default in TABLE_DEFAULTS[table].items():
        dtype = schema[column].dataType
        value = now_col.cast(dtype) if default == "now" else F.lit(default).cast(dtype)
        current = F.col(column) if column in df.columns else F.lit(None).cast(dtype)
        out = out.withColumn(column, F.coalesce(current, value))
    return out
