"""Sales analysis over the store tables: sales, retention, baskets, busy hours and payment checks."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlane.functions.keys import MICROS_PER_DAY, key_text, line_amount, money_total, utc_date

_MICROS_PER_MINUTE = 60_000_000


def _sold_lines(shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of completed trips whose product exists, with the trip's id and end, and the product's category."""
    trips = shop_sessions.where("status = 'completed'").select(key_text("id").alias("_key"), F.col("id").alias("trip_id"), "ended_at")
    catalog = products.select(F.col("id").alias("product_id"), "category")
    lines = cart_lines.select(key_text("session_id").alias("_key"), "product_id", "qty", "unit_price")
    return lines.join(catalog, "product_id").join(trips, "_key").drop("_key")


def sales_report(shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and trips sold per day and category, with totals per day, per category and overall.

    ``level`` names what a row sums up: 'day_category', 'day', 'category' or 'all'.  A trip
    counts on the UTC day it ended, once in every row it has a part in.  Lines are
    summed per trip and category before the totals are built.
    """
    category = F.coalesce(F.lower(F.rtrim("category")), F.lit("general"))
    per_trip = (
        _sold_lines(shop_sessions, cart_lines, products)
        .where("ended_at IS NOT NULL")
        .groupBy("trip_id", utc_date("ended_at").alias("date"), category.alias("category"))
        .agg(F.sum("qty").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    totals = per_trip.cube("date", "category").agg(
        F.grouping_id().alias("_summed"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.countDistinct("trip_id").alias("trips"),
    )
    level = F.element_at(F.array(*map(F.lit, ("day_category", "day", "category", "all"))), (F.col("_summed") + 1).cast("int"))
    return totals.select(level.alias("level"), "date", "category", "units", "revenue", "trips")


def shopper_retention(payments: DataFrame) -> DataFrame:
    """How many shoppers of each first week pay again in later weeks, and how much.

    Weeks start on Monday, UTC.  Only successful payments count.  They are summed per
    shopper and week first, so a busy account is a few rows afterwards.
    """
    paid = payments.where("status = 'success' AND created_at IS NOT NULL")
    weekly = paid.groupBy("user_id", F.trunc(utc_date("created_at"), "week").alias("week")).agg(F.sum("total_amount").alias("revenue"))
    first = F.min("week").over(Window.partitionBy("user_id"))
    cohorts = (
        weekly.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count("*").alias("shoppers"), F.sum("revenue").cast("bigint").alias("revenue"))
    )
    # All shoppers of a cohort paid in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("shoppers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", "weeks_later", size.alias("cohort_size"), "shoppers", "revenue")


def products_bought_together(
    shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame, min_share: str | decimal.Decimal = "0.001"
) -> DataFrame:
    """Pairs of products that completed trips hold together more often than chance (lift above 1).

    A pair must occur in at least ``min_share`` of all baskets.  Only products that reach this share
    alone can form such a pair, so others are left out before pairs are made within a basket.
    """
    lines = _sold_lines(shop_sessions, cart_lines, products).where("qty > 0")
    items = lines.select("trip_id", "product_id").distinct()
    number = items.agg(F.countDistinct("trip_id").alias("n")).scalar()
    least = F.lit(decimal.Decimal(min_share)) * number
    sizes = items.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least)
    baskets = items.join(sizes, "product_id", "left_semi").groupBy("trip_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    later = F.explode(F.slice("items", F.col("at") + 2, F.size("items")))
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "product_a"))
        .select("product_a", later.alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= least)
    )
    found = (
        pairs.join(sizes.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .withColumn("_seen", F.col("together").cast("decimal(19,0)") * number.cast("decimal(19,0)"))
        .withColumn("_by_chance", F.col("baskets_a").cast("decimal(19,0)") * F.col("baskets_b").cast("decimal(19,0)"))
        .where("_seen > _by_chance")
    )
    return found.select(
        "product_a",
        "product_b",
        "together",
        "baskets_a",
        "baskets_b",
        (F.col("_seen").cast("double") / F.col("_by_chance").cast("double")).alias("lift"),
        (F.col("together") / F.col("baskets_a")).alias("confidence_ab"),
        (F.col("together") / F.col("baskets_b")).alias("confidence_ba"),
    )


def peak_shoppers(shop_sessions: DataFrame) -> DataFrame:
    """Each UTC day's greatest number of trips under way at once, and when it was first reached.

    A trip is under way from its start until just before its end.  Starts and ends are summed per
    moment and per minute; the minutes of a day carry the count forward, and moments are then
    counted within their minute, so no task holds a whole day of trips.
    """
    trips = shop_sessions.where("ended_at > started_at").select(
        F.unix_micros("started_at").alias("start"), F.unix_micros("ended_at").alias("end")
    )
    first, last = (F.floor(c / F.lit(MICROS_PER_DAY)) for c in (F.col("start"), F.col("end") - 1))
    daily = trips.withColumn("day", F.explode(F.sequence(first, last)))
    enter = F.greatest("start", F.col("day") * MICROS_PER_DAY)
    leave = F.when(F.col("end") < (F.col("day") + 1) * MICROS_PER_DAY, F.col("end"))
    steps = F.array(F.struct(enter.alias("at"), F.lit(1).alias("change")), F.struct(leave.alias("at"), F.lit(-1).alias("change")))
    moments = (
        daily.select("day", F.inline(steps))
        .where("at IS NOT NULL")
        .groupBy("day", F.floor(F.col("at") / F.lit(_MICROS_PER_MINUTE)).alias("minute"), "at")
        .agg(F.sum("change").alias("change"))
    )
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    carried = minutes.select("day", "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    under_way = moments.join(carried, ["day", "minute"]).select("day", "at", (F.col("carried") + within).alias("trips"))
    peak = under_way.groupBy("day").agg(F.max(F.struct("trips", (-F.col("at")).alias("_before"))).alias("top"))
    return peak.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        F.col("top.trips").alias("peak"),
        F.timestamp_micros(-F.col("top._before")).alias("peak_at"),
    )


def reconcile_payments(shop_sessions: DataFrame, cart_lines: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips paid twice or not at all, and payments with a wrong amount, payer or trip.

    Only successful payments count.  A trip's due is what its lines cost whose product exists.
    Findings about a trip have an empty payment_id and the sum of its payments.
    """
    known = products.select(F.col("id").alias("product_id"))
    due = (
        cart_lines.join(known, "product_id", "left_semi")
        .groupBy(key_text("session_id").alias("_key"))
        .agg(money_total(line_amount()).alias("_due"))
    )
    trips = shop_sessions.select(key_text("id").alias("_key"), F.col("id").alias("trip_id"), F.col("user_id").alias("shopper"), "status")
    trips = trips.join(due, "_key", "left").withColumn("due", F.coalesce("_due", F.lit(0).cast("bigint"))).drop("_due")
    good = payments.where("status = 'success'").select(
        key_text("session_id").alias("_key"), "session_id", F.col("id").alias("payment_id"), "user_id", F.col("total_amount").alias("paid")
    )
    per_trip = good.groupBy("_key").agg(F.sum("paid").alias("paid"), F.count("*").alias("_times"))
    completed = F.col("status").eqNullSafe("completed")
    unpaid = F.when(completed & (F.col("due") > 0) & F.col("_times").isNull(), F.lit("unpaid"))
    of_trips = (
        trips.join(per_trip, "_key", "left")
        .withColumn("finding", F.coalesce(unpaid, F.when(F.col("_times") > 1, F.lit("paid_again"))))
        .where("finding IS NOT NULL")
        .select("finding", F.col("trip_id").alias("session_id"), F.lit("").alias("payment_id"), F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"), "due")
    )
    unknown = F.col("trip_id").isNull()
    findings = F.array_compact(
        F.array(
            F.when(unknown, F.lit("unknown_trip")),
            F.when(F.col("paid") != F.col("due"), F.lit("wrong_amount")),
            F.when(F.col("user_id") != F.col("shopper"), F.lit("wrong_payer")),
            F.when(~unknown & ~completed, F.lit("not_completed")),
        )
    )
    of_payments = good.join(trips, "_key", "left").select(
        F.explode(findings).alias("finding"), F.coalesce("trip_id", "session_id").alias("session_id"), "payment_id", "paid", "due"
    )
    return of_trips.unionByName(of_payments)


def trip_funnel(outcomes: DataFrame) -> DataFrame:
    """How far the trips opened on each day got: opened, filled, tried to pay, paid, with revenue and seconds_to_pay.

    ``outcomes`` are those of ``replay_session_log``.  A trip counts on the UTC date of its open, whenever its later steps
    happen.  It is filled by an accepted sync of one line or more, and tried by any checkout that its owner sends.
    seconds_to_pay is the mean time from the open to the first accepted checkout.
    """
    accepted = F.col("reason").isNull()
    opened = outcomes.where((F.col("kind") == "session_open") & accepted).select("session_id", F.col("caller_id").alias("owner"), F.col("ts").alias("opened_at"))
    paid = (F.col("kind") == "checkout") & accepted
    # One row per trip and caller before the join, so a busy trip is reduced where its requests are.
    steps = outcomes.where("kind <> 'session_open' AND session_id IS NOT NULL").groupBy("session_id", "caller_id").agg(
        F.max((F.col("kind") == "cart_sync") & accepted & (F.col("line_count") > 0)).alias("filled"),
        F.max(F.col("kind") == "checkout").alias("tried"),
        F.sum("total_amount").alias("revenue"),
        F.min(F.when(paid, F.col("ts"))).alias("paid_at"),
    )
    own = opened.join(steps.withColumnRenamed("caller_id", "owner"), ["session_id", "owner"], "left")
    seconds = (F.unix_micros("paid_at") - F.unix_micros("opened_at")) / 1e6
    return own.groupBy(utc_date("opened_at").alias("date")).agg(
        F.count("*").alias("opened"),
        F.count_if(F.coalesce("filled", F.lit(False))).alias("filled"),
        F.count_if(F.coalesce("tried", F.lit(False))).alias("tried"),
        F.count("paid_at").alias("paid"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.avg(seconds).alias("seconds_to_pay"),
    )
