"""The store run one request at a time in plain Python, to check the set-based jobs against.

It reads raw rows and shares no code with the library.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal
from urllib.parse import parse_qsl

import pyarrow.parquet as pq

TABLES = ("accounts", "products", "shop_sessions", "cart_lines")


def rows_of(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def key(text):
    return None if text is None else text.rstrip(" ").lower()


def json_object(body):
    try:
        value = json.loads(body or "", parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def whole(value):
    """A JSON integer or a string of only an integer."""
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        value = int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) and abs(value) < 2**63 else None


def number(value):
    if isinstance(value, str) and re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", value.strip(" ")):
        value = Decimal(value.strip(" "))
    return Decimal(value) if isinstance(value, (int, Decimal)) and not isinstance(value, bool) else None


def text(value):
    return str(value) if isinstance(value, (str, int, Decimal)) else None


class PlainStore:
    """``tables`` maps a name to rows as dicts; ``replies`` maps an open's request_id to the trip it opened."""

    def __init__(self, tables, replies, every_write=True):
        self.every_write = every_write
        self.replies = replies
        self.accounts = {r["id"]: r["role"] for r in tables["accounts"]}
        self.phones = {key(r["phone"]) for r in tables["accounts"]}
        self.products = {r["id"]: [r["price"], r["weight_kg"] or 0] for r in tables["products"]}
        self.codes = {key(r["code"]) for r in tables["products"]}
        self.barcodes = {key(r["barcode"]) for r in tables["products"]}
        self.trips = {key(r["id"]): {"id": r["id"], "user": r["user_id"], "status": r["status"]} for r in tables["shop_sessions"]}
        self.carts = defaultdict(list)
        for r in tables["cart_lines"]:
            self.carts[r["session_id"]].append((r["product_id"], r["qty"], r["unit_price"]))
        self.prices = {i: [(None, price)] for i, (price, _) in self.products.items()}
        self.shown, self.mismatches = {}, []
        self.payments, self.alerts, self.outcomes, self.days, self.opened = [], [], {}, {}, {}

    def run(self, requests):
        steps = {
            "POST /api/auth/register": self.register,
            "POST /api/products": self.create,
            "PUT /api/products/:id": self.edit,
            "PATCH /api/admin/alerts/:id/resolve": lambda r: None,
            "POST /api/sessions": self.open,
            "PUT /api/sessions/:id/items": self.sync,
            "POST /api/sessions/:id/checkout": self.checkout,
        }
        if not self.every_write:
            steps = {route: step for route, step in steps.items() if "sessions" in route}
        distinct = {r["request_id"]: r for r in requests if r["route"] in steps}
        day = None
        for r in sorted(distinct.values(), key=lambda r: (r["ts"], r["request_id"])):
            if day and r["ts"].date() != day:
                self.close(day)
            day = r["ts"].date()
            self.outcomes[r["request_id"]] = (r["route"], steps[r["route"]](r), r)
        if day:
            self.close(day)
        return self

    def close(self, day):
        live = [t["id"] for t in self.trips.values() if t["status"] in ("active", "paying")]
        done = [route for route, reason, r in self.outcomes.values() if reason is None and r["ts"].date() == day]
        paid = [amount for ts, _, amount, _ in self.payments if ts.date() == day]
        self.days[day] = (
            done.count("POST /api/auth/register"), done.count("POST /api/products"), done.count("POST /api/sessions"), len(paid), sum(paid),
            sum(ts.date() == day for ts, _ in self.alerts), len(live), sum(q * p for trip in live for _, q, p in self.carts[trip]),
        )

    def register(self, r):
        body = json_object(r["body"])
        name, phone, password = ((body or {}).get(k) for k in ("full_name", "phone", "password"))
        if not all(isinstance(x, str) and x for x in (name, phone, password)):
            return "missing_field"
        if len(password) < 6:
            return "short_password"
        if key(phone) in self.phones:
            return "phone_taken"
        if len(name) > 100 or len(phone) > 20:
            return "bad_value"
        self.phones.add(key(phone))
        self.accounts[max(self.accounts) + 1] = "shopper"

    def create(self, r):
        if self.accounts.get(r["caller_id"]) != "admin":
            return "forbidden"
        body = json_object(r["body"]) or {}
        if any(body.get(k) in (None, "") for k in ("code", "barcode", "name", "price")) or (body["price"] == 0 and not isinstance(body["price"], str)):
            return "missing_field"
        price, weight = whole(body["price"]), body.get("weight_kg")
        kilos = Decimal(0) if weight in (None, "") else number(weight)
        code, barcode, name = (text(body[k]) for k in ("code", "barcode", "name"))
        if price is None or price < 0 or kilos is None or not 0 <= kilos <= Decimal("999.999") or len(code) > 30 or len(barcode) > 50 or len(name) > 150:
            return "bad_value"
        if key(code) in self.codes or key(barcode) in self.barcodes:
            return "duplicate_key"
        self.codes.add(key(code))
        self.barcodes.add(key(barcode))
        new = max(self.products) + 1
        self.products[new] = [price, round(kilos, 3)]
        self.prices[new] = [(r["ts"], price)]

    def edit(self, r):
        if self.accounts.get(r["caller_id"]) != "admin":
            return "forbidden"
        body, target = json_object(r["body"]) or {}, whole(r["path_param"])
        price, kilos = whole(body.get("price")), number(body.get("weight_kg"))
        if target is None or text(body.get("name")) is None or price is None or price < 0 or kilos is None or not 0 <= kilos <= Decimal("999.999"):
            return "bad_value"
        if target not in self.products:
            return "not_found"
        self.products[target] = [price, round(kilos, 3)]
        self.prices[target].append((r["ts"], price))

    def open(self, r):
        if r["caller_id"] is None:
            return "unauthenticated"
        if r["caller_id"] not in self.accounts:
            return "unknown_account"
        trip = self.replies.get(r["request_id"])
        if trip is None:
            return "failed"
        self.trips[key(trip)] = {"id": trip, "user": r["caller_id"], "status": "active"}
        self.opened[trip] = {"ts": r["ts"], "filled": False, "tried": False, "paid": None, "revenue": 0}

    def trip_of(self, r, rule):
        trip = self.trips.get(key(r["path_param"]))
        if r["caller_id"] is None:
            return trip, "unauthenticated"
        if trip and trip["user"] == r["caller_id"] and r["route"].endswith("checkout") and trip["id"] in self.opened:
            self.opened[trip["id"]]["tried"] = True
        return trip, rule or ("not_found" if not trip else "forbidden" if trip["user"] != r["caller_id"] else None)

    def sync(self, r):
        items = (json_object(r["body"]) or {}).get("items")
        trip, reason = self.trip_of(r, None if isinstance(items, list) else "items_required")
        if reason:
            return reason
        if trip["status"] != "active":
            return "not_active"
        lines, self.carts[trip["id"]], self.shown[trip["id"]] = [], [], []
        for item in items:
            product, qty = (whole(item.get(k)) if isinstance(item, dict) else None for k in ("product_id", "qty"))
            if product not in self.products or qty is None or qty < 0 or product in [line[0] for line in lines]:
                return "bad_line"
            lines.append((product, qty, self.products[product][0]))
        self.carts[trip["id"]] = lines
        self.shown[trip["id"]] = [whole(item.get("unit_price")) for item in items]
        if sum(qty * self.products[product][1] for product, qty, _ in lines) > 5:
            self.alerts.append((r["ts"], trip["id"]))
        if trip["id"] in self.opened and lines:
            self.opened[trip["id"]]["filled"] = True

    def checkout(self, r):
        if (r["content_type"] or "").startswith("application/x-www-form-urlencoded"):
            body = dict(reversed(parse_qsl(r["body"] or "", keep_blank_values=True)))
        else:
            body = json_object(r["body"]) or {}
        method = body.get("payment_method")
        trip, reason = self.trip_of(r, "method_required" if method in (None, "") else None)
        if reason:
            return reason
        lines = [line for line in self.carts[trip["id"]] if line[0] in self.products]
        if not lines:
            return "empty_cart"
        trip["status"] = "paying"
        if key(text(method)) not in ("momo", "airtel", "cash"):
            return "bad_method"
        trip["status"] = "completed"
        amount, weight = sum(q * p for _, q, p in lines), sum(q * self.products[i][1] for i, q, _ in lines)
        self.payments.append((r["ts"], trip["id"], amount, weight))
        for (product, qty, price), shown in zip(lines, self.shown.get(trip["id"], []), strict=False):
            if qty and shown is not None and shown != price:
                self.mismatches.append((r["request_id"], trip["id"], product, qty, shown, price, qty * (price - shown)))
        if own := self.opened.get(trip["id"]):
            own["revenue"] += amount
            own["paid"] = own["paid"] or r["ts"]

    def funnel(self):
        days = defaultdict(list)
        for trip in self.opened.values():
            days[trip["ts"].date()].append(trip)
        rows = {}
        for day, trips in days.items():
            waits = [(t["paid"] - t["ts"]).total_seconds() for t in trips if t["paid"]]
            steps = [sum(t[step] for t in trips) for step in ("filled", "tried")]
            rows[day] = (len(trips), *steps, len(waits), sum(t["revenue"] for t in trips), sum(waits) / len(waits) if waits else None)
        return rows

    def price_periods(self):
        rows = set()
        for product, changes in self.prices.items():
            # The last change of an instant is the one that shows.
            last = list(dict(changes).items())
            kept = [x for i, x in enumerate(last) if i == 0 or x[1] != last[i - 1][1]]
            ends = [ts for ts, _ in kept[1:]] + [None]
            rows |= {(product, n, price, ts, end) for n, ((ts, price), end) in enumerate(zip(kept, ends, strict=True), 1)}
        return rows
