"""Strict reading of JSON text and of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def json_object(text: Column) -> Column:
    """``text`` as a VARIANT if it is one JSON object from end to end, else null.

    Parsers stop behind the first value.  So the text is read as the first element of an
    array, and its own hash as the second: whatever else follows the object keeps the hash
    from standing there.
    """
    mark = F.hex(F.xxhash64(text))
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    value = F.try_variant_get(marked, "$[0]", "variant")
    alone = F.try_variant_get(marked, "$[1]", "string") == mark
    return F.when(alone & F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False)), value)


def number(text: Column) -> Column:
    """A double from decimal digits; null for other text, such as ``12D`` or ``Infinity``, and beyond a double's range."""
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(text: Column, kind: str) -> Column:
    """An integer of type ``kind``, exact at any size; null for fractions and other text."""
    value = F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,10)"))
    return F.when(value == F.floor(value), value.try_cast(kind))
