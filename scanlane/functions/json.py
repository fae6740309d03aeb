"""Request-body parsing with Spark's VARIANT functions.

Bodies are untyped JSON (or form-encoded text) written by clients.  These
helpers read fields the way the API reads them: numbers sent as strings are
coerced, and a body counts as JSON only when it is exactly one object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(body: Column | str) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null.

    Spark's JSON parsers stop after the first value and ignore what follows,
    so ``{"a":1} x`` would pass a plain ``try_parse_json``.  So the body is
    parsed as the first element of an array whose second is the body's own
    hash: only a body that is one complete value followed by nothing but white
    space gives these two elements, since a body that closes the array early
    would have to contain its own hash.  The value is an object when the body
    starts (after white space) with ``{``.  Surrounding white space and
    pretty-printing are allowed.
    """
    b = _col(body)
    own = F.xxhash64(b)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit(","), own.cast("string"), F.lit("]"))), "$", "array<variant>")

    def single(parsed: Column) -> Column:
        whole = (F.array_size(parsed) == 2) & (F.try_variant_get(F.try_element_at(parsed, F.lit(2)), "$", "bigint") == own)
        return F.when(b.rlike(r"^\s*\{") & whole, F.try_element_at(parsed, F.lit(1)))

    # As the argument of a lambda the body is parsed once, however often the result is named.
    return F.element_at(F.transform(F.array(pair), single), 1)


def is_json_object(body: Column | str) -> Column:
    return F.coalesce(json_object(body).isNotNull(), F.lit(False))


def field(v: Column, name: str) -> Column:
    """Raw VARIANT value of a top-level field (SQL null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    """Type name of a field: BIGINT, STRING, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(field(v, name))


def json_string(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def json_text(v: Column, name: str) -> Column:
    """A scalar field as text (numbers and booleans as written), else null."""
    t = field_type(v, name)
    scalar = (t == "STRING") | (t == "BOOLEAN") | t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE")
    return F.when(scalar, F.try_variant_get(v, f"$.{name}", "string"))


def integer_value(value: Column) -> Column:
    """A VARIANT holding a JSON integer, or a string of only an integer, as bigint.

    Anything else (missing, null, fractions, other text, objects) gives null.
    """
    t = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint")).when(
        (t == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint")
    )


def json_integer(v: Column, name: str) -> Column:
    return integer_value(field(v, name))


def json_number(v: Column, name: str) -> Column:
    """A JSON number, or a string holding only a number, as decimal(38,10)."""
    raw = field(v, name)
    t = F.schema_of_variant(raw)
    as_text = F.trim(F.try_variant_get(raw, "$", "string"))
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return F.when(numeric, F.try_variant_get(raw, "$", "decimal(38,10)")).when(
        (t == "STRING") & as_text.rlike(_NUMBER_TEXT), as_text.try_cast("decimal(38,10)")
    )


def json_truthy(v: Column, name: str) -> Column:
    """Whether a field sets a flag: true, a non-zero number or a non-empty string
    do, so the string 'false' does too.  Missing, null, false, 0, '', objects
    and arrays don't."""
    raw = field(v, name)
    t = F.schema_of_variant(raw)
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return (
        F.when(raw.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
        .when(numeric, F.try_variant_get(raw, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(raw, "$", "string")) > 0)
        .otherwise(F.lit(False))
    )


def is_present(v: Column, name: str) -> Column:
    """False when the field is missing, JSON null or the empty string."""
    raw = field(v, name)
    t = F.schema_of_variant(raw)
    empty = (t == "STRING") & (F.try_variant_get(raw, "$", "string") == "")
    return raw.isNotNull() & (t != "VOID") & ~empty


def form_value(body: Column | str, name: str) -> Column:
    """First value of ``name`` in a form-encoded body, percent-decoded ('+' is a space)."""
    pairs = F.split(_col(body), "&")
    hits = F.filter(pairs, lambda p: F.split_part(p, F.lit("="), F.lit(1)) == F.lit(name))
    raw = F.try_element_at(hits, F.lit(1))
    value = F.when(raw.isNotNull(), F.regexp_extract(raw, r"^[^=]*=(.*)$", 1))
    return F.try_url_decode(value)
