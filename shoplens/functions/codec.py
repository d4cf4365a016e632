"""Strict JSON codec for shop-event payloads, as column expressions.

A payload is valid when it is non-null UTF-8 text that, ignoring surrounding
white space, is exactly one JSON object whose names are all event fields:

* text fields take a JSON string unchanged, a JSON number as text, a JSON
  boolean as text, or null; an object or array is invalid;
* ``amount`` takes an integer, a string holding an integer (surrounding white
  space allowed, empty meaning null), or a number whose fraction is truncated
  toward zero, and must fit a signed 32-bit integer;
* missing names are null, so ``{}`` is valid.

Nearly all payloads are *plain*: a flat object of event fields that hold text,
null or a short integer amount, none of them twice.  One pattern shows that, and
their fields are read at once.  Any other payload is parsed into a ``VARIANT``
(``try_parse_json``, which is strict: double-quoted names only) and checked field
by field.  These checks sit in a lambda function, so they cost nothing for plain
payloads.  Decoding stays on the JVM without Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.sources.tables import PAYLOAD_FIELDS, PAYLOAD_SCHEMA

TEXT_FIELDS = tuple(f for f in PAYLOAD_FIELDS if f != "amount")

# Labels given to invalid payloads, checked in this order.
REASON_NULL = "null value"
REASON_NOT_UTF8 = "not utf-8"
REASON_MALFORMED = "malformed json"
REASON_NOT_OBJECT = "not an object"
REASON_UNKNOWN_FIELD = "unknown field"
REASON_WRONG_TYPE = "wrong type"
REASON_AMOUNT_RANGE = "amount out of range"

# A flat object, then anything but white space.
_MORE_TEXT = r'^\s*+\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\[\s\S])*+")*+\}\s*+\S'
_INT_TEXT = r"^-?[0-9]+$"
# Control characters are listed one by one, as Java looks up single characters in a table.  Bytes that
# aren't UTF-8 turn into U+FFFD, so a text that holds one isn't plain.
_PLAIN_TEXT = r'"[^"\\\uFFFD' + "".join(rf"\x{code:02X}" for code in range(0x20)) + ']*"'
# An empty group after each name marks it as seen, and a name is only taken while its group is unset.
_AMOUNT, *_TEXTS = (rf'{name}"(?!\{group})()' for group, name in enumerate(("amount", *TEXT_FIELDS), 1))
# The shape of a plain payload; whatever has it is JSON.
_PLAIN = (
    r'^_*\{(?:_*"(?:AMOUNT:_*(?:-?(?:0|[1-9][0-9]{0,8})|null)|(?:TEXTS):_*(?:TEXT|null))_*(?:,(?!_*+\})|(?=\})))++\}_*\z'
).replace("_*", r"[ \t\r\n]*").replace("AMOUNT", _AMOUNT).replace("TEXTS", "|".join(_TEXTS)).replace("TEXT", _PLAIN_TEXT)
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _field(parsed: Column, name: str) -> Column:
    return F.variant_get(parsed, f"$.{name}", "variant")


def field_kind(parsed: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for null, or SQL NULL when the name is absent."""
    return F.schema_of_variant(_field(parsed, name))


def _is_number(kind: Column) -> Column:
    return kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE")


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def _text_ok(kind: Column) -> Column:
    return _absent(kind) | (kind == "STRING") | (kind == "BOOLEAN") | _is_number(kind)


def payload_text(value: Column) -> Column:
    """The payload bytes as text (only meaningful when they are valid UTF-8)."""
    return value.cast("string")


def is_plain(value: Column) -> Column:
    """Whether a payload is a flat object of event fields with usual values, none of them twice."""
    return F.coalesce((F.octet_length(value) < 100_000) & payload_text(value).rlike(_PLAIN), F.lit(False))


def plain_event(value: Column) -> Column:
    """The event fields of a plain payload as a struct."""
    return F.from_json(payload_text(value), PAYLOAD_SCHEMA)


def parse_payload(value: Column) -> Column:
    """Strict JSON parse of a binary payload into a VARIANT; null when malformed.

    The parser stops after the first value, so text after a flat object is
    looked for separately; other values are invalid anyway.
    """
    text = payload_text(value)
    return F.when(F.is_valid_utf8(value) & ~text.rlike(_MORE_TEXT), F.try_parse_json(text))


def _with(facts: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct that is computed once, however often it is read."""
    return F.get(F.transform(F.array(facts), use), F.lit(0))


def checked_payload(value: Column, parsed: Column) -> Column:
    """``reason`` and ``event`` of any payload: a label of the first failed check or null, and the event fields.

    ``parsed`` is :func:`parse_payload` of ``value``.
    """
    keys = F.map_keys(F.try_variant_get(parsed, "$", "map<string,variant>"))
    allowed = F.array(*[F.lit(f) for f in PAYLOAD_FIELDS])
    facts = F.struct(
        value.alias("value"),
        parsed.alias("parsed"),
        F.schema_of_variant(parsed).alias("root_kind"),
        (F.size(F.array_except(keys, allowed)) > 0).alias("unknown_key"),
        F.trim(F.try_variant_get(parsed, "$.amount", "string"), F.lit(" \t\r\n")).alias("amount_text"),
        F.try_variant_get(parsed, "$.amount", "int").alias("amount_number"),
        *[field_kind(parsed, name).alias(name) for name in PAYLOAD_FIELDS],
    )
    return _with(facts, lambda f: F.struct(_invalid_reason(f).alias("reason"), _event(f).alias("event")))


def _amount_binding(facts: Column) -> tuple[Column, Column, Column]:
    """(type_ok, empty, value) of ``amount`` from the payload facts."""
    kind, text = facts["amount"], facts["amount_text"]
    as_int_text = text.rlike(_INT_TEXT)
    empty = (kind == "STRING") & ((text == "") | (text == "null"))
    significant = F.regexp_replace(text, "^-?0*", "")
    as_long = F.when(as_int_text & (F.length(significant) <= 10), text.cast("bigint"))
    from_text = F.when(as_long.between(_INT_MIN, _INT_MAX), as_long.cast("int"))
    type_ok = _absent(kind) | _is_number(kind) | ((kind == "STRING") & (empty | as_int_text))
    value = F.when(kind == "STRING", from_text).when(_is_number(kind), facts["amount_number"])
    return type_ok, empty, value


def _invalid_reason(facts: Column) -> Column:
    text_ok = F.lit(True)
    for name in TEXT_FIELDS:
        text_ok = text_ok & _text_ok(facts[name])
    amount_type_ok, amount_empty, amount = _amount_binding(facts)
    return (
        F.when(facts["value"].isNull(), F.lit(REASON_NULL))
        .when(~F.is_valid_utf8(facts["value"]), F.lit(REASON_NOT_UTF8))
        .when(facts["parsed"].isNull(), F.lit(REASON_MALFORMED))
        .when(~facts["root_kind"].startswith("OBJECT<"), F.lit(REASON_NOT_OBJECT))
        .when(facts["unknown_key"], F.lit(REASON_UNKNOWN_FIELD))
        .when(~text_ok | ~amount_type_ok, F.lit(REASON_WRONG_TYPE))
        .when(amount.isNull() & ~_absent(facts["amount"]) & ~amount_empty, F.lit(REASON_AMOUNT_RANGE))
    )


def _written_number(facts: Column, name: str) -> Column:
    """The literal text of a top-level number field, as written in the payload.

    Inside a JSON string every quote is escaped, so ``"name"`` followed by a
    colon can only be an object key, and a valid payload has no nested
    objects: the match is the field's own key and literal.
    """
    pattern = f'"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'
    written = F.regexp_extract(payload_text(facts["value"]), pattern, 1)
    # A name written with escapes isn't found; the parsed value then has to do.
    return F.coalesce(F.nullif(written, F.lit("")), F.try_variant_get(facts["parsed"], f"$.{name}", "string"))


def _event(facts: Column) -> Column:
    """The six typed event fields.  Text fields keep a JSON number as written (``1.50`` stays ``1.50``)."""
    _, _, amount = _amount_binding(facts)
    cols = [
        F.when(_is_number(facts[name]), _written_number(facts, name))
        .otherwise(F.try_variant_get(facts["parsed"], f"$.{name}", "string"))
        .alias(name)
        for name in TEXT_FIELDS
    ]
    return F.struct(*cols, amount.alias("amount"))


def encode_payload(*fields: Column) -> Column:
    """Compact snake_case JSON of the six event fields, null fields kept.

    With no arguments the columns are taken by name.  Keys appear in schema
    order; strings are JSON-escaped and other characters are written as
    themselves.
    """
    cols = list(fields) or [F.col(f) for f in PAYLOAD_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
