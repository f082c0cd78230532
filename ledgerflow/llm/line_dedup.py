"""Drop lines whose template recurs across documents, such as menus, footers, bylines and licence notices.

Lines are parsed with a fixed-depth tree, as in Drain (He, Zhu, Zheng and Lyu, ICWS 2017): first by token count, then
by leading tokens. Drain builds each leaf's templates incrementally. Here they are derived from token frequencies, so
they are independent of line order and no leaf has to fit in a single task:

- Short tokens containing a digit are masked as variable fields up front, unless they make up most of the line.
- Any other token is constant if, within the leaf, it is about as frequent at its position as most of the line's tokens.
- A line with enough constant text uses its constant tokens as its template. Other lines require an exact match.

In scripts without spaces a single token can be a whole paragraph, so lines and fields are measured by both token
count and size. Templates are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.rules import any_of
from ledgerflow.llm.bloom import BloomFilter
from ledgerflow.llm.frames import WORD_PATTERN, text_key, with_lookup_struct
from ledgerflow.operators import unique_column_name
from ledgerflow.operators.joins import drop_matching, salted_lookup
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.sources.files import materialize

FIELD_PLACEHOLDER = "<*>"
# Enough for a SHA-256 digest in hex.
MAX_FIELD_CHARS = 64
TOKEN_WITH_DIGIT = rf"(?<![^ ])(?=[^ 0-9]*+[0-9])[^ ]{{1,{MAX_FIELD_CHARS}}}+(?![^ ])"
# If masking would remove a larger fraction of a line's tokens or letters, it is treated as data and left unmasked.
MAX_NUMERIC_SHARE = 0.6
MAX_MASKED_LETTERS = 0.5


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings and thresholds for recurring templates."""

    min_docs: int = 5
    """Minimum number of distinct texts that must contain a short line's template."""
    leading_tokens: int = 3
    """Tree depth below the token count level. Lines that differ in a leading word never share a template."""
    similarity: float = 0.7
    """Minimum fraction of a line's unmasked tokens, and of their characters, that must be constant in its template."""
    min_constant_chars: int = 20
    """Minimum constant characters in a template with learned fields, since prose shares a few short words by chance."""
    max_short_words: int = 50
    """Lines with more words count as long. Texts do not share passages of that length by chance."""
    max_short_bytes: int = 600
    """Lines with more UTF-8 bytes also count as long, such as a line of over 200 Chinese characters."""
    min_docs_long: int = 2
    """Minimum number of distinct texts that must contain a long line's template. `min_docs` is always sufficient."""

    def recurs(self, text_count: Column, is_long: Column) -> Column:
        """Return whether the distinct text count meets the threshold for a short or long line."""
        return (text_count >= self.min_docs) | (
            is_long & (text_count >= self.min_docs_long)
        )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Remove lines matching recurring templates from `text`, and add `n_lines` and `n_dropped_lines`.

    Text is split on line feeds, and blank lines are kept. Identical texts count as one document, so exact duplicates
    are left to document deduplication, and repetition within one text does not count as recurring. With `keep_first`,
    each template is kept in the document with the lowest `doc_id` (nulls last), so the corpus loses only the variable
    fields of its other occurrences. A null text stays null and has no lines; a text with all lines removed becomes
    empty. Texts and lines are never truncated for parsing.

    Removing lines can hide duplicates from later deduplication. To prevent this, pass the duplicate groups as
    `groups`, with each text's `text_key`, its `first_id`, and the group's minimum id as `component_id`. A group is
    then either left unchanged, or all its texts but the first are emptied. An exact duplicate is also emptied if it
    would lose a line that its original keeps.
    """
    lines_df = _find_candidate_lines(
        repartition_if_small(docs.select("doc_id", "text")), tree
    )
    parsed_df = salted_lookup(
        lines_df.drop("leaf", "masked"), _learn_templates(lines_df, tree), "shape"
    )
    parsed_df = materialize(
        parsed_df.withColumn("template", F.coalesce("template", "shape")).drop("shape")
    )
    removals_df = _find_recurring_lines(parsed_df, tree)
    if groups is not None:
        duplicates_df = _find_group_duplicates(removals_df, groups)
        removals_df = _find_recurring_lines(
            drop_matching(parsed_df, duplicates_df, "text_key", unique=True), tree
        )
        removals_df = removals_df.unionByName(duplicates_df, allowMissingColumns=True)
    return _remove_lines(
        docs, materialize(removals_df), keep_first, empty_copies=groups is not None
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines whose leaf occurs in enough texts, once per distinct text. No other line can recur.

    The few Bloom filter false positives are eliminated by the later count thresholds.
    """
    lines_df = (
        docs.select("doc_id", "text", text_key().alias("text_key"))
        .select(
            "doc_id",
            "text_key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("line", _normalize_whitespace(F.col("line")))
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    lines_df = lines_df.withColumn(
        "leaf",
        F.xxhash64(
            n_spaces, _mask_fields(F.substring_index("line", " ", tree.leading_tokens))
        ),
    )
    is_long = (n_spaces + 1 > tree.max_short_words) | (
        F.octet_length("line") > tree.max_short_bytes
    )
    lines_df = lines_df.withColumn("is_long", is_long)
    leaf_counts_df = lines_df.groupBy("leaf", "is_long").agg(
        F.count_distinct(F.xxhash64("text_key")).alias("texts")
    )
    frequent_leaf_filter = BloomFilter.of(
        materialize(
            leaf_counts_df.filter(tree.recurs(F.col("texts"), F.col("is_long"))).select(
                "leaf"
            )
        )
    )

    lines_df = frequent_leaf_filter.possible_hits(lines_df, F.col("leaf")).withColumn(
        "masked", _mask_fields(F.col("line"))
    )
    tokens = F.split("masked", " ")
    too_few_tokens = F.size(F.array_remove(tokens, FIELD_PLACEHOLDER)) < (
        1 - MAX_NUMERIC_SHARE
    ) * F.size(tokens)
    too_few_letters = _letters("masked") < (1 - MAX_MASKED_LETTERS) * _letters("line")
    is_data = (F.col("masked") != F.col("line")) & (too_few_tokens | too_few_letters)
    masked = F.when(is_data, F.col("line")).otherwise(F.col("masked"))
    grouped = lines_df.groupBy(
        "text_key", "line_no", "leaf", "is_long", masked.alias("masked")
    )
    return materialize(
        grouped.agg(F.min("doc_id").alias("first_id")).withColumn(
            "shape", F.xxhash64("masked")
        )
    )


def _learn_templates(lines_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the `template` for each `shape` (distinct masked line) that has enough constant tokens."""
    shapes_df = lines_df.groupBy("shape", "leaf", "masked").agg(
        F.count_distinct("text_key").alias("texts")
    )
    shapes_df = materialize(shapes_df).withColumn("tokens", F.split("masked", " "))
    unmasked_tokens = F.array_remove("tokens", FIELD_PLACEHOLDER)
    size_exprs = {
        "needed": F.size(unmasked_tokens),
        "needed_chars": F.length(F.array_join(unmasked_tokens, "")),
    }
    tokens_df = (
        shapes_df.withColumns(
            {
                name: F.ceil(size * tree.similarity).cast("int")
                for name, size in size_exprs.items()
            }
        )
        .select(
            "shape",
            "leaf",
            "texts",
            *size_exprs,
            F.posexplode("tokens").alias("position", "token"),
        )
        .filter(F.col("token") != FIELD_PLACEHOLDER)
        .withColumns(
            {
                "slot": F.xxhash64("leaf", "position", "token"),
                "chars": F.length("token"),
            }
        )
    )
    frequent_slots_df = (
        tokens_df.groupBy("slot")
        .agg(F.sum("texts").alias("support"))
        .filter(F.col("support") >= tree.min_docs)
    )
    ranked_df = (
        salted_lookup(
            tokens_df.select("shape", *size_exprs, "slot", "chars"),
            frequent_slots_df,
            "slot",
            "inner",
        )
        .groupBy("shape", *size_exprs)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "slot", "chars")), asc=False
            ).alias("slots")
        )
    )
    reference_support = F.get("slots", F.col("needed") - 1)["support"]
    constants_df = ranked_df.withColumn(
        "constants",
        F.filter("slots", lambda slot: 2 * slot["support"] > reference_support),
    )
    constant_chars = F.aggregate(
        "constants.chars", F.lit(0), lambda acc, chars: acc + chars
    )
    has_enough_chars = constant_chars >= F.greatest(
        "needed_chars", F.lit(max(tree.min_constant_chars, 1))
    )
    return constants_df.filter(has_enough_chars).select(
        "shape", F.xxhash64(F.sort_array("constants.slot")).alias("template")
    )


def _find_group_duplicates(removals_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `text_key` of every text but the first in each group that has a member in `removals_df`."""
    groups = materialize(groups.select("text_key", "first_id", "component_id"))
    affected_groups_df = (
        groups.join(removals_df, "text_key", "left_semi")
        .select("component_id")
        .distinct()
    )
    duplicates_df = groups.filter("NOT first_id <=> component_id")
    return materialize(
        salted_lookup(
            duplicates_df, affected_groups_df, "component_id", "left_semi"
        ).select("text_key")
    )


def _text_sort_key() -> Column:
    """Return a sort key that orders texts by their lowest `doc_id`, nulls last."""
    return F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "text_key")


def _find_recurring_lines(parsed_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each text's `recurring` line numbers and, as `first`, those whose template first occurs in that text."""
    first_text = F.min(_text_sort_key()).alias("holder")
    templates_df = parsed_df.groupBy("template", "is_long").agg(
        F.count_distinct("text_key").alias("texts"), first_text
    )
    recurring_df = templates_df.filter(
        tree.recurs(F.col("texts"), F.col("is_long"))
    ).drop("texts")
    return (
        salted_lookup(parsed_df, recurring_df, ["template", "is_long"], "inner")
        .groupBy("text_key", "first_id")
        .agg(
            F.collect_list("line_no").alias("recurring"),
            F.collect_list(
                F.when(F.col("holder.text_key") == F.col("text_key"), F.col("line_no"))
            ).alias("first"),
        )
    )


def _remove_lines(
    docs: DataFrame, removals_df: DataFrame, keep_first: bool, empty_copies: bool
) -> DataFrame:
    """Remove the lines listed in `removals_df`. An entry with a null `recurring` list removes every line.

    A Bloom filter limits the join to texts that may have an entry.
    """
    removal_col, lines_col, dropped_col, hit_col = (
        unique_column_name(name, docs) for name in ("found", "lines", "dropped", "hit")
    )
    probed_df = BloomFilter.of(removals_df.select("text_key")).mark(
        docs, text_key(), hit_col
    )
    joined_df = with_lookup_struct(
        probed_df.filter(F.col(hit_col)), text_key(), removals_df, removal_col
    )
    annotated_df = joined_df.union(
        probed_df.filter(~F.col(hit_col)).withColumn(removal_col, F.lit(None))
    ).drop(hit_col)

    removal = F.col(removal_col)
    is_first = F.lit(keep_first) & F.col("doc_id").eqNullSafe(removal["first_id"])
    drop_idx = F.when(
        is_first, F.array_except(removal["recurring"], removal["first"])
    ).otherwise(removal["recurring"])
    is_duplicate = removal.isNotNull() & removal["recurring"].isNull()
    differs_from_original = (
        F.lit(empty_copies and keep_first) & ~is_first & (F.size(removal["first"]) > 0)
    )
    all_idx = F.sequence(F.lit(0), F.size(lines_col) - 1)
    annotated_df = annotated_df.withColumn(lines_col, F.split("text", "\n"))
    annotated_df = annotated_df.withColumn(
        dropped_col,
        F.when(is_duplicate | differs_from_original, all_idx).otherwise(drop_idx),
    )
    keep_idx = F.array_except(all_idx, dropped_col)
    cleaned_text = F.array_join(
        F.transform(keep_idx, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    columns = {
        "text": F.when(F.size(dropped_col) > 0, cleaned_text).otherwise(F.col("text")),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("bigint"),
        "n_dropped_lines": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
            "bigint"
        ),
    }
    return annotated_df.withColumns(columns).drop(removal_col, lines_col, dropped_col)


def _normalize_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace to single spaces. Most lines need no collapsing and skip the regex."""
    needs_normalizing = any_of(
        [line.contains(whitespace) for whitespace in ("  ", "\t", "\v", "\f", "\r")]
    )
    return F.trim(
        F.when(
            needs_normalizing, F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")
        ).otherwise(line)
    )


def _mask_fields(text: Column) -> Column:
    return F.regexp_replace(text, TOKEN_WITH_DIGIT, FIELD_PLACEHOLDER)


def _letters(line_col: str) -> Column:
    return F.length(F.regexp_replace(line_col, r"\P{L}+", ""))
