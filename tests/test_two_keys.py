"""Acceptance under two unique keys equals one-by-one insertion."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from scanlane.operators.validation import first_on_two_keys


def one_by_one(rows):
    codes, barcodes, accepted = set(), set(), set()
    for rid, code, barcode in rows:
        if code in codes or barcode in barcodes:
            continue
        accepted.add(rid)
        codes.add(code)
        barcodes.add(barcode)
    return accepted


def test_matches_sequential_insertion(spark):
    rng = random.Random(11)
    rows, expected = [], set()
    rid = itertools.count(1)
    for batch in range(300):
        size = rng.randint(1, 7)
        batch_rows = [(next(rid), f"{batch}-c{rng.randint(0, 2)}", f"{batch}-b{rng.randint(0, 2)}") for _ in range(size)]
        rows += batch_rows
        expected |= one_by_one(batch_rows)
    # The worked example: (A, 1), (A, 2), (B, 2) accepts the first and the third.
    rows += [(10_001, "x-A", "x-1"), (10_002, "x-A", "x-2"), (10_003, "x-B", "x-2")]
    expected |= {10_001, 10_003}
    df = spark.createDataFrame(rows, "request_id bigint, code string, barcode string").withColumn(
        "_ord", F.struct(F.col("request_id"))
    )
    got = {r["request_id"] for r in first_on_two_keys(df, "code", "barcode").collect()}
    assert got == expected


def test_insert_ignoring_duplicates_any_number_of_keys(spark):
    from scanlane.operators.changes import insert_ignoring_duplicates

    rng = random.Random(5)
    existing = spark.createDataFrame([("a0", "b0", "c0")], "k1 string, k2 string, k3 string")
    rows = []
    for rid in range(1, 400):
        pick = lambda p: None if rng.random() < 0.1 else f"{p}{rng.randint(0, 12)}"
        rows.append((rid, rid * 10, pick("A"), pick("b"), pick("c")))
    df = spark.createDataFrame(rows, "request_id bigint, ts bigint, k1 string, k2 string, k3 string")

    def model(keys):
        seen = {k: {"a0" if k == "k1" else ("b0" if k == "k2" else "c0")} for k in keys}
        kept = set()
        for rid, _, *vals in rows:
            v = dict(zip(["k1", "k2", "k3"], vals))
            forms = {k: (v[k].lower() if v[k] is not None else None) for k in keys}
            if any(forms[k] is not None and forms[k] in seen[k] for k in keys):
                continue
            kept.add(rid)
            for k in keys:
                if forms[k] is not None:
                    seen[k].add(forms[k])
        return kept

    for keys in (["k1"], ["k1", "k2", "k3"]):
        got = {r["request_id"] for r in insert_ignoring_duplicates(existing, df, keys, ["ts", "request_id"]).collect()}
        assert got == model(keys), keys


def test_table_defaults(spark):
    import datetime as dt

    from scanlane.operators.quality import apply_table_defaults

    now = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "Made-up Name", "+250700000009")], "id bigint, full_name string, phone string")
    r = apply_table_defaults(df, "accounts", now).first()
    assert r["role"] == "shopper" and r["created_at"] == now and r["updated_at"] == now
    alerts = spark.createDataFrame([(7, None)], "id bigint, type string")
    a = apply_table_defaults(alerts, "alerts", now).first()
    assert (a["type"], a["icon"], a["detail"], a["resolved"]) == ("system", "⚠️", "", False)
