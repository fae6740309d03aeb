"""The set-based replay equals replaying the log one request at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from scanlane.operators.replay import  replay_session_log
from scanlane.operators.upkeep import price_mismatches
from scanlane.sources.requests import cart_sync_carts, cart_sync_elements, cart_sync_requests, parse_cart_sync_lines, read_api_requests
from scanlane.sources.store import load_store

from .plain_store import TABLES, PlainStore, rows_of
from .tiny import JSON, build_store, requests_frame

SYNC, CHECKOUT = "PUT /api/sessions/:id/items", "POST /api/sessions/:id/checkout"
# Made up for the test: a cart whose phone shows one wrong price and one line without any, then its checkout.
CART = '{"items":[{"product_id":1,"qty":2,"unit_price":400},{"product_id":2,"qty":"1","unit_price":870},{"product_id":3,"qty":1}]}'
PAID = [
    (1, "01-30 12:00:00", 2, SYNC, "SESS-2", JSON, CART),
    (2, "01-30 12:00:01", 2, SYNC, "SESS-2", JSON, '{"items":[]}'),
    (3, "01-30 12:00:02", 2, SYNC, "SESS-2", JSON, CART),
    (4, "01-30 12:00:03", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":"momo"}'),
]


def test_replay_without_replies(spark, data_dir):
    """Trips opened in the log have made-up ids then, which no request names; all others go as one by one."""
    path = f"{data_dir}/sf0.001"
    requests = read_api_requests(spark, path)
    tables = {name: rows_of(path, name) for name in TABLES}
    model = PlainStore(tables, {}, every_write=False).run(rows_of(path, "api_requests"))
    outcomes, new_store, added = replay_session_log(load_store(spark, path), requests)
    opens = {r.request_id: r.reason for r in outcomes.where("kind = 'session_open'").collect()}
    got = {r.request_id: r.reason for r in outcomes.where("kind <> 'session_open'").collect()}
    assert got == {i: reason for i, (_, reason, _) in model.outcomes.items() if i not in opens}
    assert added["payments"].count() == len(model.payments) > 0
    opened = {i for i, reason in opens.items() if reason is None}
    assert opened == {i for i, (_, reason, _) in model.outcomes.items() if reason == "failed"}
    assert new_store.shop_sessions.count() == len(tables["shop_sessions"]) + len(opened)


def test_replay_raises_an_alert_per_accepted_overweight_sync(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    store = load_store(spark, path)
    requests = read_api_requests(spark, path)
    outcomes, new_store, added = replay_session_log(store, requests)
    accepted = {r.request_id for r in outcomes.where("kind = 'cart_sync' AND reason IS NULL").collect()}
    kilos = {r.id: r.weight_kg or 0 for r in store.products.collect()}
    weight, trip = defaultdict(int), {}
    for r in parse_cart_sync_lines(requests).collect():
        if r.request_id in accepted:
            weight[r.request_id] += r.qty * kilos[r.product_id]
    for r in outcomes.collect():
        trip[r.request_id] = r.session_id
    heavy = Counter(trip[request] for request, total in weight.items() if total > 5)
    assert heavy and Counter(r.session_id for r in added["alerts"].collect()) == heavy
    assert new_store.alerts.count() == store.alerts.count() + sum(heavy.values())


def test_lines_of_a_cart_are_read_as_single_elements_are(spark):
    # Made up for the test: items that are no objects, and values of the wrong kind.
    items = '[5,null,{"qty":2},"x",[1],{"product_id":"7","qty":2.0,"unit_price":1,"z":{}},{"product_id":{"a":1},"qty":null}]'
    bodies = ['{"items":%s}' % items, '{"items":[]}', '{"items":{}}', '{"items":[]} x']
    syncs = cart_sync_requests(requests_frame(spark, [(i, "01-30 12:00:00", 2, SYNC, "SESS-2", JSON, body) for i, body in enumerate(bodies)]))
    carts = {r.request_id: r.lines for r in cart_sync_carts(syncs).collect()}
    elements = cart_sync_elements(syncs).where("position IS NOT NULL").orderBy("position").collect()
    assert [(x.product_id, x.qty) for x in carts[0]] == [(r.product_id, r.qty) for r in elements]
    assert [x.shown_price for x in carts[0]] == [None] * 5 + [1, None]
    assert carts[1] == [] and carts[2] is None and carts[3] is None


def test_whole_numbers_are_read_by_schema_and_as_all_others_are(spark, capsys):
    # Made up for the test: whole numbers in every spelling, near misses, and a very long cart.
    line = '{"product_id":%s,"qty":%s,"unit_price":400}'
    values = ["0", "-0", "-7", "007", '"007"', '"-0"', "1.0", '"1.0"', "1e2", '" 1"', '""', "9" * 18, "9" * 19, "9" * 25, f'"{"9" * 19}"', "true", "null"]
    bodies = ['{"items":[%s]}' % (line % (value, 2)) for value in values]
    bodies += ['{"items":[{}]}', '{"items":[{"qty":1,"qty":"2"}]}', '\t{ "items" :\n[ {"qty" : 1} , {"product_id":3 } ] } ', '{"items":[{"qty":\f1}]}', '{"items":[{"qty":1},]}']
    bodies.append('{"items":[%s]}' % ",".join(line % (i, f'"{i}"') for i in range(20_000)))
    syncs = cart_sync_requests(requests_frame(spark, [(i, "01-30 12:00:00", 2, SYNC, "SESS-2", JSON, body) for i, body in enumerate(bodies)]))
    carts = cart_sync_carts(syncs)
    got = {r.request_id: [(x.product_id, x.qty) for x in r.lines or []] for r in carts.collect()}
    wanted = defaultdict(list)
    for r in cart_sync_elements(syncs).where("position IS NOT NULL").orderBy("request_id", "position").collect():
        wanted[r.request_id].append((r.product_id, r.qty))
    assert got == {i: wanted[i] for i in range(len(bodies))}
    assert len(got[len(bodies) - 1]) == 20_000
    carts.explain()
    assert "from_json" in capsys.readouterr().out


def test_requests_without_repeats_are_not_shuffled_to_find_some(spark, capsys):
    carts = cart_sync_carts(cart_sync_requests(requests_frame(spark, PAID), repeats=False))
    assert carts.count() == 3
    carts.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_mispriced_lines_come_with_the_outcomes(spark):
    """The log isn't read again to find what the phone showed."""
    outcomes, _, _ = replay_session_log(build_store(spark), requests_frame(spark, PAID))
    assert [tuple(r)[:7] for r in price_mismatches(outcomes).collect()] == [(4, "SESS-2", 1, 2, 400, 410, 20)]
