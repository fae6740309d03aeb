"""Key comparison, dates and money/weight arithmetic as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlane.schemas import WEIGHT_SUM

# Collation used to order names the way the store database compares text:
# ignoring case, accents and trailing spaces.
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"

MICROS_PER_DAY = 86_400_000_000


def key_text(col: Column | str) -> Column:
    """Comparison form of a string key: lower case, trailing spaces removed.

    Store keys (trip ids, phones, codes, barcodes) compare ignoring case and
    trailing spaces; every other character, leading zeros included, counts.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_midnight(day: str | dt.date) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def on_utc_day(col: Column | str, day: str | dt.date) -> Column:
    """True when the instant falls on ``day`` in UTC.

    Written as a half-open timestamp range so Parquet row groups can be
    skipped on the column's min/max statistics.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = utc_midnight(day)
    return (c >= F.lit(start)) & (c < F.lit(start + dt.timedelta(days=1)))


def line_amount(qty: Column | str = "qty", price: Column | str = "unit_price") -> Column:
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def line_weight(qty: Column | str = "qty", weight: Column | str = "weight_kg") -> Column:
    """qty × weight in exact decimal arithmetic (null weight gives null)."""
    q = F.col(qty) if isinstance(qty, str) else qty
    w = F.col(weight) if isinstance(weight, str) else weight
    return q.cast("decimal(20,0)") * w


def weight_total(col: Column) -> Column:
    """Sum of line weights as decimal(38,3); no lines or only nulls give 0.000."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(WEIGHT_SUM)


def money_total(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")
