"""Encoding and decoding of JSON message payloads.

Payloads are parsed with ``from_json`` against a declared schema, in Spark's
permissive mode: a field whose JSON type the declared type cannot take becomes
null without nulling the others, and an empty, truncated or non-object payload
gives a row of nulls, as does one with text after the object.  A bare ``NaN`` is
accepted as a number, a quoted one is text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.schemas import READING_FIELDS, READING_NUMBER_FIELDS, READING_PAYLOAD

# Options for writing payloads: JSON nulls are written, not dropped.
WRITE_NULLS = {"ignoreNullFields": "false"}


def payload_text(value: Column) -> Column:
    """A message value (bytes) as UTF-8 text."""
    return value.cast("string")


def parse_payload(text: Column, ddl: str) -> Column:
    """Parse JSON text into a struct of the declared fields (null when not one object)."""
    return F.when(is_one_object(text), F.from_json(_quoted_specials_as_null(text, ddl), ddl))


def is_one_object(text: Column) -> Column:
    """False for text after a JSON object, which the parser itself would ignore.

    Payloads are flat, so only one with a ``}`` before its end is looked at again.
    """
    plain = F.octet_length(F.substring_index(text, "}", 1)) >= F.octet_length(text) - 1
    numbers = F.regexp_replace(text, r":\s*[+-]?(NaN|Infinity)\b", ":0")  # which strict JSON lacks
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), numbers, F.lit("]"))) == 1, F.lit(False))
    return plain | (alone & text.rlike(r"\}\s*$"))


def _quoted_specials_as_null(text: Column, ddl: str) -> Column:
    """A quoted "NaN" or "Infinity" is text, though the parser takes it for a number."""
    doubles = "|".join(re.findall(r"(\w+) DOUBLE", ddl))
    quoted = rf'("(?:{doubles})"\s*:\s*)"[+-]?(?:NaN|INF|Infinity)"'
    special = text.contains('NaN"') | text.contains('INF"') | text.contains('nfinity"')
    return F.when(special, F.regexp_replace(text, quoted, "$1null")).otherwise(text)


def parse_payload_map(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level keys to their text.

    Null when the text is not one JSON object.  String values map to their
    content, other values to their JSON text, JSON null to null.
    """
    return F.when(is_one_object(text), F.from_json(text, "MAP<STRING, STRING>"))


def encode_payload(fields: dict[str, Column]) -> Column:
    """A JSON object of the given fields, in order, with nulls written as null."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), WRITE_NULLS)


def encode_reading(cols: dict[str, Column] | None = None) -> Column:
    """JSON text of a reading with exactly the eight reading fields."""
    cols = cols or {}
    return encode_payload({name: cols.get(name, F.col(name)) for name in READING_FIELDS})


def reading_decode_problem(text: Column, decoded: Column) -> Column:
    """Why a reading payload cannot be fully decoded, or null when it can.

    ``decoded`` is the payload parsed with the reading schema.  The first that
    applies: 'unparsable' (not one complete JSON object), 'wrong_type' (a field
    present and non-null whose JSON type its declared type cannot take), or
    'missing_field' (one of the eight keys absent).
    """
    # A payload whose eight typed fields are all present needs no second look:
    # only the others are parsed again as a key map.
    complete = F.lit(True)
    for name in READING_FIELDS:
        complete = complete & decoded.getField(name).isNotNull()
    raw = parse_payload_map(text)
    wrong_type = F.lit(False)
    for name in READING_NUMBER_FIELDS:
        wrong_type = wrong_type | (raw.getItem(name).isNotNull() & decoded.getField(name).isNull())
    missing = F.lit(False)
    for name in READING_FIELDS:
        missing = missing | ~F.map_contains_key(raw, F.lit(name))
    return (
        F.when(complete, F.lit(None).cast("string"))
        .when(raw.isNull(), F.lit("unparsable"))
        .when(wrong_type, F.lit("wrong_type"))
        .when(missing, F.lit("missing_field"))
    )


__all__ = [
    "READING_PAYLOAD",
    "encode_payload",
    "encode_reading",
    "parse_payload",
    "parse_payload_map",
    "payload_text",
    "reading_decode_problem",
]
