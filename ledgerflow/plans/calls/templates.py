"""Group failed calls by reply template to detect new failure types.

Ids, timestamps and numbers are masked first. Replies that are still rare usually differ in a name or other
free text, so their infrequent words are masked too, provided that several replies then share a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import start_of_day
from ledgerflow.functions.rules import first_match
from ledgerflow.functions.text import is_blank, trim_whitespace
from ledgerflow.operators.joins import semi_join, lookup
from ledgerflow.plans.calls.history import document_key
from ledgerflow.plans.calls.replies import accepted
from ledgerflow.plans.codes import COLLECTION, WORKFLOW
from ledgerflow.sources.files import materialize

# Regexes for the variable parts of a reply, mapped to their template placeholders. Order matters.
_MASK_PATTERNS = {
    r"(?s)<!--.*?(?:-->|\z)": "",
    r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b": "<id>",
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?Z?)?": "<time>",
    r"\b(?=[a-fA-F]*+\d)\p{XDigit}{8,}+\b": "<n>",
    # Preserve HTML heading levels and short numeric JSON values, which are error codes.
    r'(?<!\d|<h|</h)(?!(?<=":|":")\d{1,3}\b)\d++(?:\.\d++)*+': "<n>",
    r"\p{IsWhite_Space}++": " ",
}
_WORD_BOUNDARY = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"
# Minimum number of occurrences for a template, word or word pattern to count as frequent.
MIN_RECURRENCES = 3


def mask_reply(response_col: str) -> Column:
    """Strip markup comments from a reply and replace its ids, timestamps and numbers with placeholders."""
    masked = trim_whitespace(response_col)
    for pattern, placeholder in _MASK_PATTERNS.items():
        masked = F.regexp_replace(masked, pattern, placeholder)
    return first_match(
        (F.isnull(response_col), "<no reply>"),
        (is_blank(response_col), "<empty reply>"),
        default=masked,
    )


def extract_failure_templates(
    log: DataFrame, settings: Settings, new_within_days: int = 7
) -> DataFrame:
    """Return each channel's failure templates with counts, first and last timestamps, and an example call.

    `is_new` flags a template first seen within `new_within_days` of the run; `share` is its fraction of the
    channel's failures.
    """
    failures = materialize(
        log.filter(
            F.col("channel").isin(COLLECTION, WORKFLOW)
            & ~accepted(COLLECTION, WORKFLOW)
        )
        .withColumn("masked", mask_reply("response"))
        .select(
            "log_id", "channel", document_key(), "created_ts", "http_status", "masked"
        )
        .distinct()
    )
    rare_replies = (
        failures.groupBy("masked")
        .count()
        .filter(F.col("count") < MIN_RECURRENCES)
        .select("masked")
    )
    templates = (
        lookup(failures, _find_shared_templates(materialize(rare_replies)), "masked")
        .groupBy("channel", F.coalesce("skeleton", "masked").alias("template"))
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("log_key").alias("documents"),
            F.min("created_ts").alias("first_seen_ts"),
            F.max("created_ts").alias("last_seen_ts"),
            F.min("log_id").alias("example_log_id"),
            F.min_by("http_status", "log_id").alias("example_http_status"),
        )
    )
    cutoff_ts = start_of_day(settings.days_ago(new_within_days))
    return (
        lookup(templates, failures.groupBy("channel").count(), "channel")
        .withColumns(
            {
                "share": F.col("calls") / F.col("count"),
                "is_new": F.col("first_seen_ts") >= cutoff_ts,
            }
        )
        .drop("count")
    )


def _find_shared_templates(rare_replies: DataFrame) -> DataFrame:
    """Mask infrequent words in rare `masked` replies and return those that then share a `skeleton` with several others."""
    tokenized = rare_replies.select(
        "masked",
        F.sha1("masked").alias("text_id"),
        F.split("masked", _WORD_BOUNDARY).alias("pieces"),
    )
    words = tokenized.select(
        "text_id", F.explode(F.array_distinct("pieces")).alias("word")
    ).filter(_is_word("word"))
    frequent_words = (
        words.groupBy("word").count().filter(F.col("count") >= MIN_RECURRENCES)
    )
    frequent_by_text = semi_join(words, frequent_words, "word", unique=True).groupBy(
        "text_id"
    )
    masked_tokens = F.transform(
        "pieces",
        lambda token: F.when(
            _is_word(token) & ~F.array_contains("kept", token), "<*>"
        ).otherwise(token),
    )
    templates = tokenized.join(
        frequent_by_text.agg(F.collect_list("word").alias("kept")), "text_id"
    ).select(
        "masked",
        F.regexp_replace(
            F.array_join(masked_tokens, ""), r"<\*>(?: <\*>)++", "<*>"
        ).alias("skeleton"),
    )
    shared_templates = (
        templates.groupBy("skeleton").count().filter(F.col("count") >= MIN_RECURRENCES)
    )
    return semi_join(templates, shared_templates, "skeleton", unique=True)


def _is_word(token: Column | str) -> Column:
    return F.rlike(token, F.lit(r"\A\p{L}"))
