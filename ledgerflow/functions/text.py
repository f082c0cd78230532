"""String expressions that handle all Unicode whitespace, unlike Spark's `trim`."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_ASCII = "".join(map(chr, range(0xFF01, 0xFF5F)))


def non_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; never null."""
    return F.isnotnull(text) & F.rlike(text, F.lit(r"\P{IsWhite_Space}"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace; never null."""
    return ~non_blank(text)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def isin_ignore_case(text: ColumnOrName, values: Sequence[str]) -> Column:
    """Check whether the text equals one of `values`, ignoring case but not whitespace; never null."""
    if not values:
        return F.lit(False)
    choices = "|".join(map(re.escape, values))
    return F.isnotnull(text) & F.rlike(text, F.lit(rf"(?iu)\A(?:{choices})\z"))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name for matching: convert full-width characters to ASCII, lowercase A-Z and remove whitespace."""
    return F.translate(
        name,
        _FULL_WIDTH_ASCII + string.ascii_uppercase + WHITE_SPACE,
        _ASCII.lower() + string.ascii_lowercase,
    )


def extract_terms(text: ColumnOrName) -> Column:
    """Extract distinct tokens of two or more Unicode letters; null input gives an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(empty_if_null(text), F.lit(r"\p{L}{2,}"), 0)
    )


def encode_form_field(name: str, value: ColumnOrName) -> Column:
    """Build a URL-encoded form body with a single field."""
    return F.concat(F.lit(f"{name}="), F.url_encode(value))
