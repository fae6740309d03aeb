"""Store upkeep: forgotten trips, accounts held twice, wrongly charged carts, and what changed between two versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.keys import key_text, line_amount, money_total
from scanlane.schemas import LIVE_STATUSES, MISMATCH_ALERT_DETAIL, MISMATCH_ALERT_ICON, MISMATCH_ALERT_TITLE, MISMATCH_ALERT_TYPE

# ------------------------------------------------------------ forgotten trips


def idle_trips(store, requests: DataFrame, as_of: dt.datetime, idle_hours: int) -> DataFrame:
    """Live trips without a sign of their owner for more than ``idle_hours`` before ``as_of``.

    Columns: session_id, user_id, last_activity and cart_value.  Signs are the trip's start, the scans in its cart
    and every request up to ``as_of`` that the owner sent for it, whether it succeeded or not.  A trip without any known time isn't idle.
    """
    live = store.shop_sessions.where(F.col("status").isin(*LIVE_STATUSES)).select(F.col("id").alias("session_id"), "user_id", "started_at")
    carts = store.cart_lines.join(live, "session_id", "left_semi").groupBy("session_id").agg(
        F.max("scanned_at").alias("scanned_at"), money_total(line_amount()).alias("cart_value")
    )
    # One row per trip and caller, so a busy trip's requests are reduced before they meet the trips.
    asked = requests.where((F.col("ts") <= F.lit(as_of)) & F.col("path_param").isNotNull() & F.col("caller_id").isNotNull())
    asked = asked.groupBy(key_text("path_param").alias("_key"), F.col("caller_id").alias("user_id")).agg(F.max("ts").alias("asked_at"))
    seen = live.withColumn("_key", key_text("session_id")).join(asked, ["_key", "user_id"], "left").join(carts, "session_id", "left")
    last = F.greatest("started_at", "scanned_at", "asked_at")
    found = seen.select("session_id", "user_id", last.alias("last_activity"), F.coalesce("cart_value", F.lit(0)).alias("cart_value"))
    return found.where(F.col("last_activity") < F.lit(as_of - dt.timedelta(hours=idle_hours)))


def abandon(shop_sessions: DataFrame, idle: DataFrame) -> DataFrame:
    """Trips with the ``idle`` ones abandoned."""
    closed = idle.select(F.col("session_id").alias("id"), F.lit("abandoned").alias("_closed"))
    return shop_sessions.join(closed, "id", "left").withColumn("status", F.coalesce("_closed", "status")).select(*shop_sessions.columns)


# ------------------------------------------------------- accounts held twice


def one_way(phone: Column | str) -> Column:
    """A phone number without spaces, and with the country code in place of a leading 0."""
    digits = F.replace(F.col(phone) if isinstance(phone, str) else phone, F.lit(" "), F.lit(""))
    return F.when(digits.rlike(r"^07[0-9]{8}\z"), F.concat(F.lit("+250"), F.substring(digits, 2, 9))).otherwise(digits)


def kept_accounts(accounts: DataFrame) -> DataFrame:
    """id, phone and kept_id of every account: accounts with one phone number are one person, who keeps the lowest id.

    An account without a phone number stays by itself.
    """
    own = accounts.select("id", one_way("phone").alias("phone"))
    first = own.where("phone <> ''").groupBy("phone").agg(F.min("id").alias("_first"))
    return own.join(first, "phone", "left").select("id", "phone", F.coalesce("_first", "id").alias("kept_id"))


def moved(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows with user_id changed to the account that is kept; users without an account stay as they are."""
    merged = kept.where("id <> kept_id").select(F.col("id").alias("user_id"), "kept_id")
    return rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("kept_id", "user_id")).select(*rows.columns)


def merged_accounts(kept: DataFrame, shop_sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per account that stays: id, phone, the number of accounts merged into it, and the trips and payments it owns by then."""

    def owned(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias(name))

    people = kept.groupBy("kept_id").agg((F.count("*") - 1).alias("merged"), F.min_by("phone", "id").alias("phone"))
    people = people.withColumnRenamed("kept_id", "id").join(owned(shop_sessions, "trips"), "id", "left").join(owned(payments, "payments"), "id", "left")
    return people.select("id", "phone", "merged", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "payments")])


# ---------------------------------------------------- wrongly charged carts


def price_mismatches(outcomes: DataFrame) -> DataFrame:
    """Lines of paid carts whose price differs from the one that the shopper's phone showed.

    ``outcomes`` are those of ``replay_session_log``.  One row per accepted checkout and product:
    request_id, session_id, product_id, qty, shown_price, charged_price and overcharge, negative when the
    shopper paid less.  Carts that no logged sync wrote have no shown prices; lines without a quantity are left out.
    """
    lines = outcomes.where("kind = 'checkout' AND reason IS NULL").select("request_id", "session_id", "ts", F.inline("mispriced"))
    overcharge = F.col("qty") * (F.col("charged_price") - F.col("shown_price"))
    return lines.select("request_id", "session_id", "product_id", "qty", "shown_price", "charged_price", overcharge.alias("overcharge"), "ts")


def mismatch_alert_rows(mismatches: DataFrame) -> DataFrame:
    """One alert (without an id) per row of ``price_mismatches``."""
    detail = F.format_string(MISMATCH_ALERT_DETAIL, "product_id", "charged_price", "shown_price")
    return mismatches.select(
        F.lit(MISMATCH_ALERT_TYPE).alias("type"),
        F.lit(MISMATCH_ALERT_ICON).alias("icon"),
        F.lit(MISMATCH_ALERT_TITLE).alias("title"),
        detail.alias("detail"),
        "session_id",
        F.lit(False).alias("resolved"),
        F.col("ts").alias("created_at"),
    )


# -------------------------------------------------- changes between versions


def row_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """What happened to the rows of a table: ``change`` ('added', 'changed' or 'removed') and the new values, or the old ones of removed rows."""
    rows = old.select(key, F.struct(*old.columns).alias("_old")).join(new.select(key, F.struct(*old.columns).alias("_new")), key, "full")
    change = F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    differ = rows.where(~F.col("_old").eqNullSafe(F.col("_new")))
    return differ.select(change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select("change", "_row.*")


def line_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``row_changes`` of rows without a lasting id: they are compared by all other columns, and ``copies`` of one count."""
    columns = [c for c in old.columns if c != "id"]
    both = old.select(*columns, F.lit(-1).alias("_n")).unionByName(new.select(*columns, F.lit(1).alias("_n")))
    net = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return net.select(F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"), F.abs("_n").alias("copies"), *columns)


def apply_row_changes(old: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The new table; applying the same changes again changes nothing."""
    return old.join(changes.select(key), key, "left_anti").select(*old.columns).unionByName(changes.where("change <> 'removed'").drop("change"))
