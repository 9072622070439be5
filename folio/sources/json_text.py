"""Recognising and unpacking JSON text held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object, surrounding white space allowed.

    ``json_object_keys`` is NULL for invalid JSON and for any value that is
    not an object, but reads only the first value; as the element of an array
    the text must hold exactly one.
    """
    braces = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return F.coalesce(braces & F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def json_field_text(doc: Column, field: str) -> Column:
    """A top-level field of a JSON object as text (raw JSON for nested values)."""
    return F.from_json(doc, f"`{field}` string").getField(field)


def json_array_elements(array_text: Column) -> Column:
    """Elements of a JSON array text as an array of raw JSON texts; NULL if not an array."""
    trimmed = F.regexp_replace(array_text, r"^\s+", "")
    return F.when(trimmed.startswith("["), F.from_json(array_text, "array<string>"))


def digits_to_bigint(text: Column) -> Column:
    """An integer read from JSON text or a JSON string of digits; otherwise NULL."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def text_to_boolean(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
