"""Expression helpers on small rows built here, odd ones included."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from scanlane.functions import json as J
from scanlane.functions.weights import weight_two_places


def test_json_object_accepts_exactly_one_object(spark):
    bodies = [
        ('{"a":1}', True),
        ('  {"a": [1, 2]}\n', True),
        ('{\n  "items": []\n}', True),
        ('{"a":1} x', False),
        ('{"a":1} {"b":2}', False),
        ('{"a":1}]', False),
        ('{"a":1}]{{}', False),
        ('{"a":1},0]', False),
        ('{"a":1', False),
        ("[1]", False),
        ('"s"', False),
        ("", False),
        (None, False),
        ("payment_method=momo", False),
    ]
    df = spark.createDataFrame(bodies, "body string, expected boolean")
    got = df.select("body", "expected", J.is_json_object("body").alias("got")).collect()
    for r in got:
        assert r["got"] == r["expected"], r["body"]


def test_integers_truthiness_and_text(spark):
    body = (
        '{"i": 2, "s": "2", "neg": "-1", "f": 2.5, "t": "x2", "n": null, "b": true,'
        ' "zero": 0, "empty": "", "false_text": "false", "obj": {}}'
    )
    df = spark.createDataFrame([(body,)], "body string").select(J.json_object("body").alias("v"))
    r = df.select(
        J.json_integer(F.col("v"), "i").alias("i"),
        J.json_integer(F.col("v"), "s").alias("s"),
        J.json_integer(F.col("v"), "neg").alias("neg"),
        J.json_integer(F.col("v"), "f").alias("f"),
        J.json_integer(F.col("v"), "t").alias("t"),
        J.json_integer(F.col("v"), "n").alias("n"),
        J.json_integer(F.col("v"), "missing").alias("missing"),
        J.json_truthy(F.col("v"), "b").alias("tb"),
        J.json_truthy(F.col("v"), "zero").alias("tzero"),
        J.json_truthy(F.col("v"), "empty").alias("tempty"),
        J.json_truthy(F.col("v"), "false_text").alias("tfalse_text"),
        J.json_truthy(F.col("v"), "obj").alias("tobj"),
        J.json_truthy(F.col("v"), "missing").alias("tmissing"),
        J.json_string(F.col("v"), "i").alias("string_of_number"),
        J.json_text(F.col("v"), "i").alias("text_of_number"),
        J.is_present(F.col("v"), "empty").alias("present_empty"),
    ).first()
    assert (r["i"], r["s"], r["neg"], r["f"], r["t"], r["n"], r["missing"]) == (2, 2, -1, None, None, None, None)
    assert (r["tb"], r["tzero"], r["tempty"], r["tfalse_text"], r["tobj"], r["tmissing"]) == (
        True, False, False, True, False, False,
    )
    assert r["string_of_number"] is None and r["text_of_number"] == "2"
    assert r["present_empty"] is False


def test_form_values_are_percent_decoded(spark):
    df = spark.createDataFrame(
        [("payment_method=momo&payment_phone=%2B250+7",), ("payment_phone=1",), (None,)], "body string"
    )
    got = df.select(J.form_value("body", "payment_method").alias("m"), J.form_value("body", "payment_phone").alias("p"))
    assert [tuple(r) for r in got.collect()] == [("momo", "+250 7"), (None, "1"), (None, None)]


def reference_two_places(w: Decimal) -> str:
    exact = Decimal(float(w))
    return str(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_weight_text_follows_the_binary_double(spark):
    rng = random.Random(7)
    values = [Decimal("5.005"), Decimal("6.125"), Decimal("5.001"), Decimal("0.005"), Decimal("12.345")]
    values += [Decimal(rng.randint(0, 200000)) / 1000 for _ in range(3000)]
    tie_values = [Decimal(n * 10 + 5) / 1000 for n in range(0, 20000, 7)]
    values += tie_values
    df = spark.createDataFrame([(v,) for v in values], "w decimal(38,3)")
    got = {r["w"]: r["t"] for r in df.select("w", weight_two_places(F.col("w")).alias("t")).collect()}
    assert got[Decimal("5.005")] == "5.00"
    assert got[Decimal("6.125")] == "6.13"
    for v in values:
        assert got[v] == reference_two_places(v), v
