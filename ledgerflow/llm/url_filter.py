"""Allow or block pages using host and path rules and a URL blocklist of any size.

Almost no pages are on the blocklist, so a Bloom filter rules most of them out map-side. Only candidate matches
are shuffled into an exact hash join, which removes the filter's false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bloom import MAX_BLOCKS, BloomFilter
from ledgerflow.llm.frames import with_struct_fields
from ledgerflow.operators import unique_column_name
from ledgerflow.operators.joins import salted_lookup
from ledgerflow.sources.files import materialize

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule matching a lowercase host, including its subdomains, and the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, "www.", default port, trailing slash, tracking parameters and fragment.
    Lowercases the host and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        _extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?\z", ""
    )
    path = F.rtrim(_part(url, 2), F.lit("/"))
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.concat(F.lit("?"), F.array_join(F.sort_array(parameters), "&"))
    return F.when(host != "", F.concat(host, path, F.rtrim(query, F.lit("?"))))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, and a `verdict`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, the page is
    blocked when its canonical URL matches that of a `url` in `blocklist`, and allowed otherwise. A URL that is
    null or has no "://" gets an empty host and path and is allowed. Such URLs are ignored in the blocklist, as
    are duplicates. Long URLs are compared without truncation.
    """
    blocked_urls = (
        blocklist.select(canonicalize_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    blocked_urls = materialize(blocked_urls)
    parsed = pages.withColumns(
        {"host": _extract_host(F.col("url")), "path": _part(F.col("url"), 2)}
    )
    with_rules = with_struct_fields(parsed, _longest_matching_rule(rules))

    canonical_col, hit_col, match_col = (
        unique_column_name(name, with_rules) for name in ("canonical", "hit", "found")
    )
    probed = with_rules.withColumn(canonical_col, canonicalize_url(F.col("url")))
    probed = BloomFilter.of(blocked_urls, max_filter_blocks).mark(
        probed, F.col(canonical_col), hit_col
    )
    is_candidate = F.col(hit_col) & F.isnull("rule") & F.isnotnull(canonical_col)
    exact_lookup = blocked_urls.toDF(canonical_col).withColumn(
        match_col, F.lit("block")
    )
    verified = salted_lookup(
        materialize(probed.filter(is_candidate)),
        exact_lookup,
        canonical_col,
        shuffle=True,
    )
    classified = (
        probed.filter(~is_candidate).withColumn(match_col, F.lit(None)).union(verified)
    )
    return classified.withColumn(
        "verdict", F.coalesce("verdict", match_col, F.lit("allow"))
    ).drop(canonical_col, hit_col, match_col)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    domain = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            domain.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_host(url: Column) -> Column:
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group_index)
