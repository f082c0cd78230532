"""Parse JSON bodies that may be truncated, have an unexpected schema, or not be JSON at all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName, as_column

_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
_FRACTION_HINT_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"


def parse_json_object(
    body: ColumnOrName, extract: Callable[[Column], Column]
) -> Column:
    """Parse the body once and apply `extract` to the result.

    `extract` receives a variant, which is null unless the body is exactly one JSON object. Spark's parsers ignore
    anything after the first value, so the body is wrapped as the first element of a two-element array. Trailing
    content then invalidates the array.
    """
    body = as_column(body)
    wrapped = F.concat(F.lit("["), _quote_numbers(body), F.lit(",0]"))
    elements = F.try_variant_get(
        F.try_parse_json(F.when(body.rlike(r"\A\s*\{"), wrapped)), "$", "array<variant>"
    )
    parsed = F.transform(
        F.array(elements), lambda pair: F.when(F.size(pair) == 2, F.get(pair, 0))
    )
    return F.transform(parsed, extract)[0]


def _quote_numbers(body: Column) -> Column:
    """Quote all numbers if any has a fraction or exponent, because parsing would turn 200.0 into 200."""
    quoted = F.regexp_replace(body, _UP_TO_NEXT_NUMBER + _NUMBER, '$1"$2"')
    return F.when(body.rlike(_FRACTION_HINT_PATTERN), quoted).otherwise(body)


def get_compact_json(body: ColumnOrName, path: str) -> Column:
    """Return the minified JSON at `path`, preserving key order and number formatting.

    Spark would turn 1.50 into 1.5, so numbers are temporarily quoted as strings. They are tagged with the body's own
    MD5 digest, which cannot appear in any string in the body.
    """
    prefix = F.concat(F.lit('"<'), F.md5(body))
    suffix = F.concat(F.md5(body), F.lit('>"'))
    replacement = F.concat(F.lit("$1"), prefix, F.lit("$2 "), suffix)
    compact = F.get_json_object(
        F.regexp_replace(body, F.lit(_UP_TO_NEXT_NUMBER + _NUMBER), replacement), path
    )
    return F.replace(F.replace(compact, prefix), F.concat(F.lit(" "), suffix))


def has_key(document: Column, path: str) -> Column:
    """Check whether `path` exists, even if its value is null."""
    return F.try_variant_get(document, path, "variant").isNotNull()


def has_object(document: Column, path: str) -> Column:
    """Check whether the value at `path` is a JSON object."""
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def get_json_text(document: Column, path: str) -> Column:
    """Return the value at `path` as a string, preserving number formatting; null if it is null or missing."""
    return F.try_variant_get(document, path, "string")


def get_json_array(document: Column, path: str) -> Column:
    """Return the array at `path`; null if the value is missing or not an array."""
    return F.try_variant_get(document, path, "array<variant>")
