"""Match texts against a user-maintained table of keywords without a nested-loop join.

A small table is compiled into a single expression evaluated during the scan. A large one is indexed by one
n-gram per keyword and joined to the n-grams of each text; candidates are then checked against the full pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.rules import any_of, holds

MAX_COMPILED_KEYWORDS = 256
ANCHOR_LENGTH = 3


class KeywordMatcher:
    """Matches text against keywords loaded once from a table with the columns `rule_id` and `keyword`.

    With `wildcards`, % matches any sequence of characters and _ any single character. Everything else is literal
    and case-sensitive. A null keyword or text never matches; an empty keyword matches any non-null text.
    """

    def __init__(
        self,
        rules: DataFrame,
        *,
        wildcards: bool,
        max_compiled: int = MAX_COMPILED_KEYWORDS,
    ) -> None:
        keyword = F.col("keyword")
        escaped = F.regexp_replace(keyword, r"\\" if wildcards else r"[\\%_]", r"\\$0")
        literal_part = _longest_text(F.split(keyword, "[%_]")) if wildcards else keyword
        self._rules = rules.filter(keyword.isNotNull()).select(
            F.col("rule_id").alias("_rule_id"),
            F.concat(F.lit("%"), escaped, F.lit("%")).alias("_pattern"),
            F.right(literal_part, F.lit(ANCHOR_LENGTH)).alias("_anchor"),
        )
        collected_rules = self._rules.select("_rule_id", "_pattern").take(
            max_compiled + 1
        )
        self._compiled = (
            dict(collected_rules) if len(collected_rules) <= max_compiled else None
        )
        self.is_empty = not collected_rules
        self.is_compiled = self._compiled is not None

    def flag(
        self, df: DataFrame, id_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Add a boolean `output_col` indicating whether the text contains any keyword."""
        if self._compiled is None:
            return self.matching_rules(df, id_col, text_col, output_col).withColumn(
                output_col, F.size(output_col) > 0
            )
        text = F.col(text_col)
        conditions = [
            text.like(pattern) for pattern in sorted(set(self._compiled.values()))
        ]
        return df.withColumn(output_col, holds(any_of(conditions)))

    def matching_rules(
        self, df: DataFrame, id_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Add an array `output_col` with the ids of all rules whose keyword occurs in the text."""
        if self._compiled is None:
            matches = (
                self._matches(df, id_col, text_col)
                .groupBy(id_col)
                .agg(F.collect_list("_rule_id").alias(output_col))
            )
            return df.join(matches, id_col, "left").withColumn(
                output_col, F.coalesce(output_col, F.array())
            )
        text = F.col(text_col)
        match_exprs = [
            F.when(text.like(pattern), rule_id)
            for rule_id, pattern in self._compiled.items()
        ]
        return df.withColumn(
            output_col, F.array_compact(F.array(*match_exprs).cast("array<bigint>"))
        )

    def _matches(self, df: DataFrame, id_col: str, text_col: str) -> DataFrame:
        texts = df.select(id_col, text_col).dropna()
        ngrams = [
            F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in range(1, ANCHOR_LENGTH + 1)
        ]
        anchors = F.explode(F.array_distinct(F.concat(F.array(F.lit("")), *ngrams)))
        candidates = texts.select(id_col, anchors.alias("_anchor")).join(
            self._rules, "_anchor"
        )
        return candidates.join(texts, id_col).filter(F.like(text_col, "_pattern"))


def _longest_text(texts: Column) -> Column:
    return F.array_max(
        F.transform(texts, lambda text: F.struct(F.length(text), text.alias("text")))
    )["text"]
