"""Every rejection reason on the tiny store, first failing rule first."""

from __future__ import annotations

from decimal import Decimal

from scanlane.operators import changes, validation

from .tiny import FORM, JSON, build_store, requests_frame

SYNC = "PUT /api/sessions/:id/items"
CHECKOUT = "POST /api/sessions/:id/checkout"
REGISTER = "POST /api/auth/register"
CREATE = "POST /api/products"
UPDATE = "PUT /api/products/:id"


def reasons(df):
    return {r["request_id"]: r["reason"] for r in df.collect()}


def test_cart_sync_reasons(spark):
    store = build_store(spark)
    reqs = requests_frame(spark, [
        (1, "01-30 12:00:00", 3, SYNC, "SESS-4", JSON, '{"items":[{"product_id":2,"qty":5}]}'),
        (2, "01-30 12:00:01", 2, SYNC, "SESS-2", JSON, '{"items":null}'),
        (3, "01-30 12:00:02", 2, SYNC, "SESS-9", JSON, '{"items":[]}'),
        (4, "01-30 12:00:03", 1, SYNC, "SESS-2", JSON, '{"items":[]}'),
        (5, "01-30 12:00:04", 3, SYNC, "SESS-3", JSON, '{"items":[]}'),
        (6, "01-30 12:00:05", 2, SYNC, "SESS-2", JSON, '{"items":[{"product_id":99,"qty":1}]}'),
        (7, "01-30 12:00:06", 2, SYNC, "SESS-2", JSON, '{"items":[{"product_id":1,"qty":1},{"product_id":1,"qty":2}]}'),
        (8, "01-30 12:00:07", 2, SYNC, "SESS-2", JSON, '{"items":[{"product_id":1,"qty":-1}]}'),
        (9, "01-30 12:00:08", None, SYNC, "SESS-2", JSON, '{"items":[]}'),
        (10, "01-30 12:00:09", 3, SYNC, "sess-4 ", JSON, '{"items":[{"product_id":"12","qty":1},{"product_id":4,"qty":0}]}'),
        (11, "01-30 12:00:10", 2, SYNC, "SESS-2", JSON, '{"items":[{"product_id":1,"qty":1}]} junk'),
        (11, "01-30 12:00:10", 2, SYNC, "SESS-2", JSON, '{"items":[{"product_id":1,"qty":1}]} junk'),
    ])
    got = reasons(validation.validate_cart_syncs(reqs, store.shop_sessions, store.products))
    assert got == {
        1: None, 2: "items_required", 3: "not_found", 4: "forbidden", 5: "not_active",
        6: "bad_line", 7: "bad_line", 8: "bad_line", 9: "unauthenticated", 10: None, 11: "items_required",
    }


def test_checkout_reasons_and_payments(spark):
    store = build_store(spark)
    reqs = requests_frame(spark, [
        (1, "01-30 12:00:00", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":"cash"}'),
        (2, "01-30 12:00:01", 2, CHECKOUT, "SESS-1", FORM, "payment_method=MOMO&payment_phone=%2B250700000002"),
        (3, "01-30 12:00:02", 3, CHECKOUT, "SESS-4", JSON, '{"payment_method":"momo"}'),
        (4, "01-30 12:00:03", 2, CHECKOUT, "SESS-2", JSON, '{"payment_phone":"1"}'),
        (5, "01-30 12:00:04", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":"card"}'),
        (6, "01-30 12:00:05", 2, CHECKOUT, "SESS-9", JSON, '{"payment_method":"cash"}'),
        (7, "01-30 12:00:06", 3, CHECKOUT, "SESS-2", JSON, '{"payment_method":"cash"}'),
        (8, "01-30 12:00:07", None, CHECKOUT, "SESS-2", JSON, '{"payment_method":"cash"}'),
        (9, "01-30 12:00:08", 2, CHECKOUT, "SESS-2", JSON, '{"payment_method":" cash"}'),
    ])
    judged = validation.judge_checkouts(reqs, store.shop_sessions, store.cart_lines, store.products)
    assert reasons(judged) == {
        1: None, 2: None, 3: "empty_cart", 4: "method_required", 5: "bad_method",
        6: "not_found", 7: "forbidden", 8: "unauthenticated", 9: "bad_method",
    }
    pays = {r["request_id"]: r for r in changes.checkout_transactions(judged).collect()}
    assert pays[1]["total_amount"] == 5100 and pays[1]["total_weight"] == Decimal("5.000")
    assert pays[2]["total_amount"] == 2900 and pays[2]["payment_method"] == "momo"
    assert pays[2]["payment_phone"] == "+250700000002" and pays[2]["id"].startswith("TXN-")
    trips = {r["id"]: r for r in changes.complete_sessions(judged, store.shop_sessions).collect()}
    # A later 'bad_method' checkout is the trip's last event: it stays 'paying',
    # with ended_at from the accepted checkout.
    assert trips["SESS-2"]["status"] == "paying"
    assert trips["SESS-2"]["ended_at"].second == 0 and trips["SESS-2"]["ended_at"].hour == 12
    assert trips["SESS-1"]["status"] == "completed" and trips["SESS-1"]["ended_at"].second == 1
    assert trips["SESS-4"]["status"] == "active"


def test_registrations_in_order(spark):
    store = build_store(spark)
    reqs = requests_frame(spark, [
        (1, "01-30 12:00:00", None, REGISTER, None, JSON, '{"full_name":"New","phone":"+250711111111","password":"secret1"}'),
        (2, "01-30 12:00:01", None, REGISTER, None, JSON, '{"full_name":"Twin","phone":"+250711111111 ","password":"secret1"}'),
        (3, "01-30 12:00:02", None, REGISTER, None, JSON, '{"full_name":"Short","phone":"+250722222222","password":"12345"}'),
        (4, "01-30 12:00:03", None, REGISTER, None, JSON, '{"full_name":"","phone":"+250733333333","password":"secret1"}'),
        (5, "01-30 12:00:04", None, REGISTER, None, JSON, '{"full_name":"Old","phone":"+250700000003","password":"secret1"}'),
        (6, "01-30 12:00:05", None, REGISTER, None, JSON, '{"full_name":"' + "x" * 101 + '","phone":"+250744444444","password":"secret1"}'),
        (7, "01-30 12:00:06", None, REGISTER, None, JSON, '{"full_name":"Later","phone":"+250744444444","password":"secret1"}'),
    ])
    judged = validation.judge_registrations(reqs, store.accounts)
    assert reasons(judged) == {
        1: None, 2: "phone_taken", 3: "short_password", 4: "missing_field", 5: "phone_taken", 6: "bad_value", 7: None,
    }
    new = {r["request_id"]: r["id"] for r in changes.register_users(judged, store.accounts).collect()}
    assert new == {1: 4, 7: 5}


def test_product_creates_and_edits(spark):
    store = build_store(spark)
    body = '{{"code":"{c}","barcode":"{b}","name":"N","price":{p}}}'
    reqs = requests_frame(spark, [
        (1, "01-30 12:00:00", 1, CREATE, None, JSON, body.format(c="A", b="1", p=100)),
        (2, "01-30 12:00:01", 1, CREATE, None, JSON, body.format(c="A", b="2", p=100)),
        (3, "01-30 12:00:02", 1, CREATE, None, JSON, body.format(c="B", b="2", p=100)),
        (4, "01-30 12:00:03", 1, CREATE, None, JSON, body.format(c="t-01", b="9", p=100)),
        (5, "01-30 12:00:04", 1, CREATE, None, JSON, body.format(c="C", b="3", p=0)),
        (6, "01-30 12:00:05", 2, CREATE, None, JSON, body.format(c="D", b="4", p=100)),
        (7, "01-30 12:00:06", 1, CREATE, None, JSON, body.format(c="E", b="5", p='"12x"')),
        (8, "01-30 12:00:07", 1, CREATE, None, JSON, '{"code":"F","barcode":"6","name":"N","price":"0","weight_kg":"","age_restricted":"false"}'),
        (20, "01-30 13:00:00", 1, UPDATE, "2", JSON, '{"name":"Milk 2L","price":900,"weight_kg":2,"emoji":"🥛"}'),
        (21, "01-30 13:00:01", 1, UPDATE, "99", JSON, '{"name":"Ghost","price":1,"weight_kg":1}'),
        (22, "01-30 13:00:02", 2, UPDATE, "3", JSON, '{"name":"Hack","price":1,"weight_kg":1}'),
        (23, "01-30 13:00:03", 1, UPDATE, "5", JSON, '{"name":"Cassava crackers","price":950,"weight_kg":0.4,"category":"Snacks","in_stock":true}'),
    ])
    judged = validation.judge_product_creates(reqs, store.accounts, store.products)
    assert reasons(judged) == {
        1: None, 2: "duplicate_key", 3: None, 4: "duplicate_key", 5: "missing_field",
        6: "forbidden", 7: "bad_value", 8: None,
    }
    created = {r["request_id"]: r for r in changes.create_products(judged, store.products).collect()}
    assert [created[k]["id"] for k in (1, 3, 8)] == [13, 14, 15]
    assert created[8]["age_restricted"] is True and created[8]["weight_kg"] == Decimal("0.000")
    assert created[8]["emoji"] == "🛒" and created[8]["category"] == "General" and created[8]["price"] == 0
    updated = {r["id"]: r for r in changes.update_products(reqs, store.accounts, store.products).collect()}
    assert updated[2]["name"] == "Milk 2L" and updated[2]["in_stock"] is False and updated[2]["category"] is None
    assert updated[2]["updated_at"].hour == 13
    assert updated[3]["name"] == "Hibiscus cordial"
    assert updated[5]["updated_at"].hour == 0  # values unchanged, so updated_at stays
    assert len(updated) == 12


def test_replace_carts_and_weight_alerts(spark):
    store = build_store(spark)
    reqs = requests_frame(spark, [
        (1, "01-30 12:00:00", 3, SYNC, "SESS-4", JSON, '{"items":[{"product_id":2,"qty":5},{"product_id":11,"qty":1}]}'),
        (2, "01-30 12:00:01", 3, SYNC, "SESS-4", JSON, '{"items":[{"product_id":2,"qty":5},{"product_id":11,"qty":1}]}'),
        (3, "01-30 12:00:02", 2, SYNC, "SESS-2", JSON, '{"items":[]}'),
        (4, "01-30 12:00:03", 2, SYNC, "SESS-2", JSON, '{"items":[{"product_id":2,"qty":5}]}'),
    ])
    judged, lines = validation.judge_cart_syncs(reqs, store.shop_sessions, store.products)
    carts, _ = changes.replace_carts(judged, lines, store.cart_lines, store.products)
    by_trip = {}
    for r in carts.collect():
        by_trip.setdefault(r["session_id"], []).append((r["product_id"], r["qty"], r["unit_price"]))
    assert sorted(by_trip["SESS-4"]) == [(2, 5, 870), (11, 1, 500)]
    assert sorted(by_trip["SESS-2"]) == [(2, 5, 870)]
    assert sorted(by_trip["SESS-1"]) == [(1, 4, 350), (2, 2, 750)]
    ids = [r["id"] for r in carts.collect()]
    assert len(ids) == len(set(ids))
    alerts = changes.weight_alerts(changes.sync_weights(judged, lines, store.products), store.alerts).collect()
    assert sorted(a["request_id"] for a in alerts) == [1, 2]
    assert {a["detail"] for a in alerts} == {"Cart weight 5.00kg exceeds 5kg — security check required"}
    assert all(a["id"] > 3 for a in alerts) and len({a["id"] for a in alerts}) == 2
    weights = {r["request_id"]: r["total_weight"] for r in changes.sync_weights(judged, lines, store.products).collect()}
    assert weights[4] == Decimal("5.000")


def test_seed_catalog_load_skips_collisions(spark):
    store = build_store(spark)
    body = '{{"code":"{c}","barcode":"{b}","name":"N","price":{p}}}'
    reqs = requests_frame(spark, [
        (1, "01-30 12:00:00", 2, CREATE, None, JSON, body.format(c="A", b="1", p=0)),
        (2, "01-30 12:00:01", None, CREATE, None, JSON, body.format(c="a ", b="2", p=5)),
        (3, "01-30 12:00:02", 2, CREATE, None, JSON, body.format(c="B", b="2", p='"7"')),
        (4, "01-30 12:00:03", 2, CREATE, None, JSON, body.format(c="t-01 ", b="9", p=5)),
        (5, "01-30 12:00:04", 2, CREATE, None, JSON, '{"code":"C","barcode":"3","name":"","price":5}'),
        (6, "01-30 12:00:05", 2, CREATE, None, JSON, body.format(c="D", b="2900000000010", p=5)),
        (7, "01-30 12:00:06", 2, CREATE, None, JSON, body.format(c="E", b="4", p=-1)),
        (8, "01-30 12:00:07", 2, CREATE, None, JSON, "not json"),
    ])
    got = {r["request_id"]: (r["id"], r["price"]) for r in changes.seed_catalog_load(reqs, store.products).collect()}
    assert got == {1: (13, 0), 3: (14, 7)}
