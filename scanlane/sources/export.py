"""JSON documents of shopping trips, as the trip endpoint returned them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlane.operators.baskets import session_detail

# ISO-8601 instants in UTC with microseconds, e.g. 2026-11-30T08:15:00.123456Z.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": JSON_TIME_FORMAT}


def trip_documents(shop_sessions: DataFrame, accounts: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One JSON document per trip with an owner: header, items and totals.

    Nulls are written as JSON null, never dropped, and nesting is kept.
    """
    detail = session_detail(shop_sessions, accounts, cart_lines, products)
    return detail.select("id", F.to_json(F.struct(*detail.columns), JSON_OPTIONS).alias("doc"))

