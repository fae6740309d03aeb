"""One day of the store: every logged write applied in time order to the version of the day before."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlane.functions.keys import line_amount, money_total
from scanlane.operators import changes
from scanlane.operators.catalog_history import MOMENT, always, applied_edits, catalog_periods
from scanlane.operators.replay import replay_session_log
from scanlane.operators.validation import judge_product_creates, judge_registrations
from scanlane.schemas import LIVE_STATUSES
from scanlane.sources.lake import at_once, materialize


@dataclass(frozen=True)
class RolledStore:
    """What a batch of writes does to the store.

    outcomes has request_id, ts, kind and reason (null when applied) of every write.  ``changed`` holds whole
    new tables, ``appended`` only the new rows of the other tables.  trips are the outcomes of ``replay_session_log``.
    """

    outcomes: DataFrame
    changed: dict[str, DataFrame]
    appended: dict[str, DataFrame]
    trips: DataFrame


def roll_forward(store, requests: DataFrame, replies: DataFrame) -> RolledStore:
    """Apply sign-ups, catalog changes, trips, carts, checkouts and alert resolves in (ts, request_id) order.

    Sign-ups depend only on accounts, and catalog changes only on the catalog and on admins, who aren't made by sign-ups.  So
    both are settled first, as rows that hold from their own moment on; trips are then replayed
    against the accounts and prices of each request's moment.
    """
    def new_accounts() -> tuple[DataFrame, DataFrame]:
        judged = materialize(judge_registrations(requests, store.accounts))
        return judged, materialize(changes.register_users(judged, store.accounts))

    def new_products() -> tuple[DataFrame, DataFrame]:
        judged = materialize(judge_product_creates(requests, store.accounts, store.products))
        return judged, materialize(changes.create_products(judged, store.products))

    (signups, accounts), (creates, created), judged_edits, resolves = at_once(
        new_accounts,
        new_products,
        lambda: materialize(changes.judge_product_edits(requests, store.accounts)),
        lambda: materialize(changes.judge_alert_resolves(requests, store.accounts)),
    )
    edits = materialize(applied_edits(judged_edits.where("reason IS NULL"), store.products, created))
    catalog = materialize(catalog_periods(store.products, created, edits))

    callers = store.accounts.select("id", always().alias("since")).unionByName(
        accounts.select("id", F.struct(F.col("created_at").alias("ts"), "request_id").cast(MOMENT).alias("since"))
    )
    trips, replayed, added = replay_session_log(store, requests, replies, catalog, callers)

    # Written before resolves name them, so that their ids hold.
    raised = materialize(added["alerts"])
    alerts = changes.mark_resolved(resolves, store.alerts).unionByName(changes.mark_resolved(resolves, raised, raised_in_log=True))

    applied = edits.select("request_id", F.lit(True).alias("_applied"))
    missed = F.when(F.col("_applied").isNull(), F.lit("not_found"))
    edit_outcomes = judged_edits.join(applied, "request_id", "left").withColumn("reason", F.coalesce("reason", missed))
    known = store.alerts.select(F.col("id").alias("alert_id")).union(raised.select("id"))
    known = known.join(resolves.select("alert_id"), "alert_id", "left_semi").select("alert_id", F.lit(True).alias("_known")).distinct()
    resolve_outcomes = resolves.join(known, "alert_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_known").isNull(), F.lit("not_found")))
    )
    outcomes = trips.select("request_id", "ts", "kind", "reason")
    for kind, judged in (
        ("registration", signups), ("product_create", creates), ("product_update", edit_outcomes), ("alert_resolve", resolve_outcomes),
    ):
        outcomes = outcomes.unionByName(judged.select("request_id", "ts", F.lit(kind).alias("kind"), "reason"))
    return RolledStore(
        outcomes,
        {
            "products": changes.apply_product_edits(store.products.unionByName(created.drop("request_id")), edits),
            "shop_sessions": replayed.shop_sessions,
            "cart_lines": replayed.cart_lines,
            "alerts": alerts,
        },
        {"accounts": accounts, "payments": added["payments"]},
        trips,
    )


def closing_figures(before, after, accounts: DataFrame, payments: DataFrame) -> list[Column]:
    """What was added between two versions of the store, and what is live in the second, as scalars.

    ``accounts`` and ``payments`` are the rows added.  Products, trips and alerts never leave the store, so their
    numbers are compared; that reads no column.
    """

    def number(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    live = after.shop_sessions.where(F.col("status").isin(*LIVE_STATUSES)).select(F.col("id").alias("session_id"))
    carts = after.cart_lines.join(live, "session_id", "left_semi")
    return [
        number(accounts).alias("accounts_added"),
        (number(after.products) - number(before.products)).alias("products_added"),
        (number(after.shop_sessions) - number(before.shop_sessions)).alias("trips_opened"),
        number(payments).alias("payments"),
        payments.agg(money_total(F.col("total_amount"))).scalar().alias("revenue"),
        (number(after.alerts) - number(before.alerts)).alias("alerts_raised"),
        number(live).alias("live_trips"),
        carts.agg(money_total(line_amount())).scalar().alias("live_value"),
    ]
