"""Replay of the logged trip opens, cart syncs and checkouts in time order.

Each request sees the effects of the requests before it.  A sync needs an
active trip and a checkout needs a non-empty cart, so the two kinds depend
on each other; but a trip leaves 'active' only at its first checkout that
sees a non-empty cart (call it the trip's *freeze*), and nothing returns it
to 'active'.  So two set-based passes reproduce one-by-one replay:

1. Carry each trip's cart forward through its syncs and find, for every
   checkout, the cart it would see if nothing had frozen the trip; the
   freeze is the earliest checkout that sees a non-empty cart.
2. Syncs after the freeze fail as 'not_active'; checkouts before it saw an
   empty cart; checkouts from the freeze on see the cart as it stood then.

The cart carried forward is a reference to the sync that decided it.  A trip
that receives a large share of all requests is split by time instead of
landing in a single task (see ``with_previous``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.ids import hashed_id, unique_ids_after
from scanlane.functions.keys import key_text, line_amount, line_weight, money_total, weight_total
from scanlane.operators.catalog_history import MOMENT, always, holds_at, stored_catalog
from scanlane.operators.changes import max_id, weight_alert_rows
from scanlane.operators.ordered import in_order, with_previous
from scanlane.schemas import PAYMENT_ID_PREFIX, PAYMENT_METHODS, ROUTE_SESSION_OPEN, SESSION_ID_PREFIX, WEIGHT_SUM
from scanlane.sources.lake import at_once, materialize
from scanlane.sources.requests import cart_sync_carts, cart_sync_requests, checkout_requests, distinct_requests

#: Checkouts that fail for one of these reasons have already moved their trip to 'paying'.
PAYMENT_FAILURES = ("bad_method", "bad_weight")


def judge_opens(requests: DataFrame, accounts: DataFrame, replies: DataFrame | None = None, repeats: bool = True) -> DataFrame:
    """Trip opens with their new trip's id, or the reason why there is none.

    ``accounts`` has id and, for accounts made within the log, the moment ``since`` which they exist.  With ``replies`` (request_id and session_id) a trip
    has the id that the server returned, and an open without a reply has failed; otherwise ids are made up.
    """
    opens = distinct_requests(requests, ROUTE_SESSION_OPEN, repeats=repeats).select("request_id", "ts", "caller_id")
    since = F.col("since") if "since" in accounts.columns else always()
    known = accounts.select(F.col("id").alias("caller_id"), since.alias("_since"))
    opens = opens.join(known, "caller_id", "left").withColumn("_known", F.col("_since") < in_order())
    session_id = hashed_id(SESSION_ID_PREFIX, "request_id")
    if replies is not None:
        opens = opens.join(replies.select("request_id", "session_id").dropDuplicates(["request_id"]), "request_id", "left")
        session_id = F.col("session_id")
    reason = (
        F.when(F.col("caller_id").isNull(), F.lit("unauthenticated"))
        .when(~F.coalesce("_known", F.lit(False)), F.lit("unknown_account"))
        .when(session_id.isNull(), F.lit("failed"))
    )
    return opens.select("request_id", "ts", "caller_id", F.when(reason.isNull(), session_id).alias("session_id"), reason.alias("reason"))


def _trips(shop_sessions: DataFrame, opens: DataFrame) -> DataFrame:
    """One stored or opened trip per comparison key, and since when it exists; a stored trip before an opened one."""
    trips = shop_sessions.where(F.col("id").isNotNull()).select("id", "user_id", "status", always().alias("since"))
    opened = opens.where(F.col("reason").isNull()).select(
        F.col("session_id").alias("id"), F.col("caller_id").alias("user_id"), F.lit("active").alias("status"), in_order().cast(MOMENT).alias("since")
    )
    first = F.min_by(F.struct(F.col("id").alias("session_id"), "user_id", "status", "since"), F.struct("since", "id"))
    return trips.unionByName(opened).groupBy(key_text("id").alias("session_key")).agg(first.alias("_t")).select("session_key", "_t.*")


def _trip_by_then() -> Column:
    """The trip that a request names, if it was opened before."""
    return F.when(F.col("since") < in_order(), F.col("session_id")).alias("session_id")


def _trip_reason(*request_rules: Column) -> Column:
    """The first rule broken that doesn't depend on the trip's cart or status."""
    return F.coalesce(
        F.when(F.col("caller_id").isNull(), F.lit("unauthenticated")),
        *request_rules,
        F.when(_trip_by_then().isNull(), F.lit("not_found")),
        F.when(~F.coalesce(F.col("caller_id") == F.col("user_id"), F.lit(False)), F.lit("forbidden")),
    )


def _syncs(requests: DataFrame, trips: DataFrame, catalog: DataFrame, repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    """Cart syncs with the rules applied that don't depend on earlier requests, and the ``lines`` of each at the prices of its moment."""
    carts = materialize(cart_sync_carts(cart_sync_requests(requests, repeats)).drop("received_at", "path_param"))
    catalog = catalog.withColumnRenamed("product_id", "_pid")
    known = (F.col("product_id") == F.col("_pid")) & holds_at(in_order())

    # All lines meet the catalog with no more than their product and quantity.
    each = carts.select("request_id", "ts", F.inline("lines")).drop("shown_price")
    checked = each.join(catalog.drop("price"), known, "left").groupBy("request_id").agg(
        F.max(F.col("_pid").isNull()).alias("_unknown"), F.sum(line_weight()).alias("_weight")
    )
    ids = F.array_compact("lines.product_id")
    wrong = F.exists("lines", lambda line: line["product_id"].isNull() | line["qty"].isNull() | (line["qty"] < 0))
    own = carts.select(
        "request_id", "ts", "caller_id", "session_key", F.array_size("lines").alias("line_count"),
        (wrong | (F.size(ids) > F.size(F.array_distinct(ids)))).alias("_wrong"),
    )
    early = _trip_reason(F.when(F.col("line_count").isNull(), F.lit("items_required")))
    bad_line = F.coalesce(F.col("_wrong"), F.lit(False)) | F.coalesce(F.col("_unknown"), F.lit(False))
    syncs = own.join(checked, "request_id", "left").join(trips, "session_key", "left").select(
        "request_id", "ts", "caller_id", _trip_by_then(), "status", "line_count",
        F.coalesce("_weight", F.lit(0)).cast(WEIGHT_SUM).alias("total_weight"), early.alias("early"), bad_line.alias("bad_line"),
    )

    # Few carts last or are paid.  Callers name them with ``isin``, which Spark applies before lines are priced; a semi join would come after.
    line = F.struct("product_id", "qty", F.col("price").alias("unit_price"), "shown_price")
    priced = carts.select("request_id", "ts", F.inline("lines")).join(catalog.drop("weight_kg"), known, "left")
    return materialize(syncs), priced.groupBy("request_id").agg(F.collect_list(line).alias("lines"))


def _checkouts(requests: DataFrame, trips: DataFrame, repeats: bool = True) -> DataFrame:
    method = F.lower(F.rtrim("method_sent"))
    early = _trip_reason(F.when(~F.col("has_method"), F.lit("method_required")))
    return materialize(
        checkout_requests(requests, repeats).join(trips, "session_key", "left").select(
            "request_id", "ts", "caller_id", _trip_by_then(), "status", "payment_phone", early.alias("early"),
            F.when(method.isin(*PAYMENT_METHODS), method).alias("method"),
        )
    )


def _carts_seen(syncs: DataFrame, checkouts: DataFrame, cart_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Checkouts of known trips with the cart each sees if no checkout came before it: whether it is ``full``, and the sync that decided it."""
    decided = F.struct(
        F.when(~F.col("bad_line"), F.col("request_id")).alias("cart_ref"), (~F.col("bad_line") & (F.col("line_count") > 0)).alias("full")
    )
    deciding = syncs.where(F.col("early").isNull() & (F.col("status") == "active")).select("session_id", "ts", "request_id", decided.alias("state"))
    probes = checkouts.where(F.col("early").isNull()).select("session_id", "ts", "request_id")
    events = deciding.unionByName(probes, allowMissingColumns=True)
    seen = with_previous(events, "session_id", "state", "seen").where(F.col("state").isNull())

    # Stored carts hold something as soon as one of their products exists.
    born = catalog.groupBy("product_id").agg(F.min("since").alias("_born"))
    wanted = cart_lines.join(probes.select("session_id").distinct(), "session_id", "left_semi")
    stored = wanted.join(born, "product_id").groupBy("session_id").agg(F.min("_born").alias("_filled"))
    full = F.when(F.col("seen").isNotNull(), F.col("seen.full")).otherwise(F.coalesce(F.col("_filled") < in_order(), F.lit(False)))
    return seen.join(stored, "session_id", "left").select(
        "request_id", "ts", "session_id", full.alias("full"), F.col("seen").isNotNull().alias("synced"), "seen.cart_ref"
    )


def _totals(payable: DataFrame, lines: DataFrame, cart_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each checkout's cart costs, and weighs by the catalog of its moment; products unknown by then don't count.

    ``mispriced`` has the lines charged at another price than the shopper's phone showed.  Stored carts have no shown prices.
    """
    synced = payable.where("synced").join(lines.withColumnRenamed("request_id", "cart_ref"), "cart_ref").select("request_id", "ts", F.inline("lines"))
    stored = payable.where("NOT synced").join(cart_lines.select("session_id", "product_id", "qty", "unit_price"), "session_id")
    columns = ["request_id", "ts", "product_id", "qty", "unit_price"]
    seen = synced.select(*columns, "shown_price").unionByName(stored.select(*columns), allowMissingColumns=True)
    weighed = seen.join(catalog.drop("price"), (seen["product_id"] == catalog["product_id"]) & holds_at(in_order())).drop(catalog["product_id"])
    line = F.struct("product_id", "qty", "shown_price", F.col("unit_price").alias("charged_price"))
    return weighed.groupBy("request_id").agg(
        money_total(line_amount()).alias("total_amount"),
        weight_total(line_weight()).alias("_weight"),
        F.collect_list(F.when((F.col("qty") > 0) & (F.col("shown_price") != F.col("unit_price")), line)).alias("mispriced"),
    )


def replay_session_log(store, requests: DataFrame, replies: DataFrame | None = None, catalog: DataFrame | None = None, accounts: DataFrame | None = None,
                       first_id: int | None = None, repeats: bool = True):
    """Replay opens, syncs and checkouts against ``store``.

    Returns (outcomes, new_store, added): outcomes has request_id, ts,
    caller_id, kind ('session_open', 'cart_sync' or 'checkout'), session_id,
    reason (null when applied), a sync's line_count, a payment's
    total_amount and the lines of the paid cart that were charged at another price than shown (mispriced: product_id, qty, shown_price and charged_price).  The new store has the opened trips, the carts as
    the replay leaves them, one payment per accepted checkout (totalled from
    the cart that checkout saw), an alert per accepted overweight sync and the
    trips' final status.  ``added`` holds just the new payments and alerts by
    table name, so callers can append them instead of rewriting these tables.

    ``replies`` link opens to the trips they opened (see ``judge_opens``), so later requests of the log can fill and pay them.
    ``catalog`` gives prices and weights by moment (see ``catalog_periods``), and ``accounts`` the accounts by moment;
    without them the store's stand for the whole log.  New cart lines and alerts are numbered after
    ``first_id``, or after the largest stored id.  Pass ``repeats=False`` if ``requests`` has each request once.
    """
    catalog = stored_catalog(store.products) if catalog is None else catalog
    opens = materialize(judge_opens(requests, store.accounts if accounts is None else accounts, replies, repeats))
    trips = materialize(_trips(store.shop_sessions, opens))
    (syncs, lines), checkouts = at_once(lambda: _syncs(requests, trips, catalog, repeats), lambda: _checkouts(requests, trips, repeats))

    carts = materialize(_carts_seen(syncs, checkouts, store.cart_lines, catalog))
    freeze = materialize(
        carts.where("full").groupBy("session_id").agg(F.min(in_order()).alias("freeze"), F.min_by(F.struct("synced", "cart_ref"), in_order()).alias("frozen"))
    )
    early_or_frozen = checkouts.join(freeze, "session_id", "left").withColumn("frozen_by_then", F.coalesce(F.col("freeze") <= in_order(), F.lit(False)))
    payable = early_or_frozen.where(F.col("early").isNull() & F.col("frozen_by_then") & F.col("method").isNotNull())

    active = F.coalesce(F.col("status") == "active", F.lit(False))
    in_time = F.col("freeze").isNull() | (in_order() < F.col("freeze"))
    sync_reason = F.coalesce(
        F.col("early"), F.when(~active | ~in_time, F.lit("not_active")), F.when(F.col("bad_line"), F.lit("bad_line"))
    )
    synced = materialize(syncs.join(freeze.drop("frozen"), "session_id", "left").withColumn("reason", sync_reason).drop("early", "status", "freeze"))

    # Each trip's last sync that reached the store decides its new cart; a 'bad_line' one leaves it empty.
    deciding = synced.where("reason IS NULL OR reason = 'bad_line'")
    last = materialize(
        deciding.groupBy("session_id").agg(F.max_by(F.struct("request_id", "reason", F.col("ts").alias("scanned_at")), in_order()).alias("_last"))
    )
    wanted = last.where("_last.reason IS NULL").select("_last.request_id").union(freeze.where("frozen.synced").select("frozen.cart_ref"))
    lines = materialize(lines.where(F.col("request_id").isin(wanted)))

    totals = _totals(payable.select("request_id", "ts", "session_id", "frozen.*"), lines, store.cart_lines, catalog)
    weight = F.col("_weight").try_cast("decimal(8,3)")
    reason = (
        F.when(F.col("early").isNotNull(), F.col("early"))
        .when(~F.col("frozen_by_then"), F.lit("empty_cart"))
        .when(F.col("method").isNull(), F.lit("bad_method"))
        .when(weight.isNull(), F.lit("bad_weight"))
    )
    paid = materialize(early_or_frozen.join(totals, "request_id", "left").select(
        "request_id", "ts", "caller_id", "session_id", "method", "payment_phone", "total_amount", weight.alias("total_weight"), reason.alias("reason"),
        F.when(reason.isNull(), F.col("mispriced")).alias("mispriced"),
    ))

    fresh = lines.join(last.where("_last.reason IS NULL").select("session_id", "_last.request_id", "_last.scanned_at"), "request_id")
    fresh = fresh.select("session_id", "scanned_at", F.inline("lines")).drop("shown_price")
    new_lines = unique_ids_after(fresh, max_id(store.cart_lines) if first_id is None else F.lit(first_id)).select(*store.cart_lines.columns)
    cart_lines = store.cart_lines.join(last.select("session_id"), "session_id", "left_anti").unionByName(new_lines)

    payments = paid.where("reason IS NULL").select(
        hashed_id(PAYMENT_ID_PREFIX, "request_id").alias("id"),
        "session_id",
        F.col("caller_id").alias("user_id"),
        "total_amount",
        "total_weight",
        F.col("method").alias("payment_method"),
        "payment_phone",
        F.lit("success").alias("status"),
        F.col("ts").alias("created_at"),
    )
    alerts = unique_ids_after(
        weight_alert_rows(synced.where("reason IS NULL")), max_id(store.alerts) if first_id is None else F.lit(first_id)
    ).select(*store.alerts.columns)

    # Trip status: the last checkout that changed it.
    moved = paid.where(F.col("reason").isNull() | F.col("reason").isin(*PAYMENT_FAILURES)).groupBy(F.col("session_id").alias("_trip")).agg(
        F.max_by(F.when(F.col("reason").isNull(), F.lit("completed")).otherwise(F.lit("paying")), in_order()).alias("_status"),
        F.max(F.when(F.col("reason").isNull(), in_order())).alias("_paid"),
    )
    opened = opens.where("reason IS NULL").select(
        F.col("session_id").alias("id"), F.col("caller_id").alias("user_id"), F.lit("active").alias("status"), F.col("ts").alias("started_at")
    )
    shop_sessions = store.shop_sessions.unionByName(opened, allowMissingColumns=True).join(moved, F.col("id") == F.col("_trip"), "left").select(
        "id", "user_id", F.coalesce("_status", "status").alias("status"), "started_at", F.coalesce("_paid.ts", "ended_at").alias("ended_at")
    )

    common = ["request_id", "ts", "caller_id", "session_id", "reason"]
    outcomes = (
        opens.select(F.lit("session_open").alias("kind"), *common)
        .unionByName(synced.select(F.lit("cart_sync").alias("kind"), *common, "line_count"), allowMissingColumns=True)
        .unionByName(paid.select(F.lit("checkout").alias("kind"), *common, "total_amount", "mispriced"), allowMissingColumns=True)
    )
    new_store = store.replace(
        shop_sessions=shop_sessions,
        cart_lines=cart_lines,
        payments=store.payments.unionByName(payments),
        alerts=store.alerts.unionByName(alerts),
    )
    return outcomes, new_store, {"payments": payments, "alerts": alerts}
