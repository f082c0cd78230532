"""Tests of operators against Python reference implementations, with low size limits to exercise scale-out paths."""

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from functools import partial
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.changes import replace_children, update_by_key, upsert_by_key
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.ids import with_new_ids, with_new_ids_for_copies
from ledgerflow.operators.joins import (
    drop_matching,
    is_unique_key,
    semi_join,
    lookup,
    with_match_flag,
)
from ledgerflow.operators.keywords import MAX_COMPILED_KEYWORDS, KeywordMatcher
from ledgerflow.operators.medians import lower_median
from ledgerflow.operators.ranking import number_within_group
from ledgerflow.operators.similarity import candidate_pairs, nearest_texts
from ledgerflow.operators.versions import build_version_history
from tests.brute_force import edit_distance, groups_by_token
from tests.odd_tables import KEYWORDS, MEMOS
from tests.support import index_by_key


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (2, ""), (3, None), (4, "z")], "id int, key string"
    )
    right_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("", 2), (None, 3)], "key string, value int"
    )
    assert index_by_key(
        with_match_flag(left_df, right_df, "key", "hit"), "id", "hit"
    ) == {1: True, 2: True, 3: False, 4: False}
    assert index_by_key(semi_join(left_df, right_df, "key"), "id", "key") == {
        1: "a",
        2: "",
    }
    assert index_by_key(drop_matching(left_df, right_df, "key"), "id", "key") == {
        3: None,
        4: "z",
    }
    assert index_by_key(
        lookup(left_df, right_df.distinct(), "key", null_safe=True), "id", "value"
    ) == {1: 1, 2: 2, 3: 3, 4: None}


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([], True), ([1, 2], True), ([1, 2, 1], False), ([1, None], False)],
)
def test_is_unique_key_rejects_nulls_and_duplicates(spark, ids, expected):
    assert (
        is_unique_key(
            spark.createDataFrame([(value,) for value in ids], "id int"), "id"
        )
        is expected
    )


def test_update_and_upsert_write_nulls_and_preserve_other_values(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", None)], "id int, value string, other string"
    )
    updates_df = spark.createDataFrame([(2, None), (3, "c")], "id int, value string")
    expected = Counter([(1, "a", "x"), (2, None, None)])
    assert collect_row_counts(update_by_key(target_df, updates_df, "id")) == expected
    assert collect_row_counts(
        upsert_by_key(target_df, updates_df, "id", {"other": F.lit("new")})
    ) == expected + Counter([(3, "c", "new")])


def test_replace_children_supports_empty_replacement(spark):
    children_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "parent int, value string"
    )
    replacements_df = spark.createDataFrame([(1, "n")], children_df.schema)
    parents_df = spark.createDataFrame([(1,), (2,)], "parent int")
    assert index_by_key(
        replace_children(children_df, replacements_df, parents_df, "parent"),
        "parent",
        "value",
    ) == {1: "n", 3: "c"}


@pytest.mark.parametrize(
    ("assign", "value"),
    [
        (partial(with_new_ids, key="value"), "id"),
        (with_new_ids_for_copies, "least(id, 9000)"),
    ],
)
def test_new_ids_are_unique_and_do_not_depend_on_partitioning(spark, assign, value):
    df = spark.range(30_000).selectExpr(f"{value} AS value")
    row_counts = collect_row_counts(assign(df, "id", above=500))
    ids = {new_id for _, new_id in row_counts}
    assert len(ids) == 30_000 and min(ids) > 500
    assert collect_row_counts(assign(df.repartition(3), "id", above=500)) == row_counts


def test_rows_are_numbered_without_gaps_in_each_group(spark):
    df = spark.range(3_000).selectExpr("id", "nullif(least(id % 7, 3), 0) AS team")
    numbers_by_group = defaultdict(list)
    for row in number_within_group(df, "team", "id", "number", slices=16).collect():
        numbers_by_group[row.team, row.group_rows].append(row.number)
    assert len(numbers_by_group) == 4
    assert all(
        sorted(row_numbers) == list(range(size))
        for (_, size), row_numbers in numbers_by_group.items()
    )


@pytest.mark.parametrize("wildcards", [False, True])
@pytest.mark.parametrize("max_compiled", [256, 2])
def test_compiled_and_join_based_keyword_matching_agree(spark, wildcards, max_compiled):
    keywords = dict(enumerate([*KEYWORDS, "%", "_", "__%_", "📦2", "\\", None]))
    memos = dict(enumerate([*MEMOS, "100%", "[x]", None]))

    def contains(memo, keyword):
        wildcard_patterns = {"%": ".*", "_": "."} if wildcards else {}
        return re.search(
            "".join(wildcard_patterns.get(char, re.escape(char)) for char in keyword),
            memo,
            re.DOTALL,
        )

    expected = {
        memo_id: {
            rule_id
            for rule_id, keyword in keywords.items()
            if None not in (memo, keyword) and contains(memo, keyword)
        }
        for memo_id, memo in memos.items()
    }
    rules_df = spark.createDataFrame(keywords.items(), "rule_id bigint, keyword string")
    memos_df = spark.createDataFrame(memos.items(), "id int, memo string")
    matcher = KeywordMatcher(rules_df, wildcards=wildcards, max_compiled=max_compiled)
    matches = index_by_key(
        matcher.matching_rules(memos_df, "id", "memo", "rules"), "id", "rules"
    )
    assert {memo_id: sorted(rule_ids) for memo_id, rule_ids in matches.items()} == {
        n: sorted(e) for n, e in expected.items()
    }
    assert index_by_key(matcher.flag(memos_df, "id", "memo", "hit"), "id", "hit") == {
        n: bool(e) for n, e in expected.items()
    }


@pytest.mark.parametrize("count", [MAX_COMPILED_KEYWORDS, MAX_COMPILED_KEYWORDS + 1])
def test_large_keyword_set_matches_at_end_of_long_memos(spark, count):
    rules_df = spark.range(count).selectExpr(
        "id AS rule_id", "concat('order_', id, '.') AS keyword"
    )
    memos_df = spark.range(250, 260).selectExpr(
        "id", "concat(repeat('货款 ', 2000), 'order ', id, '.') AS memo"
    )
    matches_df = KeywordMatcher(rules_df, wildcards=True).matching_rules(
        memos_df, "id", "memo", "rules"
    )
    assert index_by_key(matches_df, "id", "rules") == {
        n: [n] if n < count else [] for n in range(250, 260)
    }


@pytest.mark.parametrize("edges_per_task", [100_000, 300])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1_500)),
        *((2_000, leaf) for leaf in range(2_001, 3_000)),
        (-5, 2**62),
        (7, 7),
    ]
    edges += [
        (rng.randrange(5_000, 5_600), rng.randrange(5_600, 6_000)) for _ in range(500)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    actual = groups_by_token(index_by_key(components_df, "node", "component").items())
    expected = groups_by_token(
        (node, edge_id) for edge_id, edge in enumerate(edges) for node in edge
    )
    assert {node: group[:2] for node, group in actual.items()} == {
        node: group[:2] for node, group in expected.items()
    }


def test_median_is_the_lower_middle_value(spark):
    rng = random.Random(4)
    groups = {
        None: [rng.randrange(10**9) for _ in range(2_000)],
        "narrow": [rng.randrange(10**6, 10**6 + 50) for _ in range(501)],
        "even": [0, 0, 1, 10**17],
        "single": [7],
    }
    rows = [
        (name, Decimal(cents) / 100, 1)
        for name, values in groups.items()
        for cents in values
    ]
    counts_df = spark.createDataFrame(
        rows, "name string, amount decimal(18,2), count bigint"
    )
    assert index_by_key(
        lower_median(counts_df, "name", "amount"), "name", "median", "group_rows"
    ) == {
        name: (Decimal(sorted(values)[(len(values) - 1) // 2]) / 100, len(values))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_version_history_does_not_depend_on_bucket_size(spark, stretch):
    rng = random.Random(5)
    events = [
        (rng.choice("aaab"), n, rng.choice([1, 1, 1, 1, 2, None]), rng.randrange(99))
        for n in range(-50, 300)
    ]
    expected = []
    for key in "ab":
        runs = [
            list(run)
            for _, run in groupby(
                (event for event in events if event[0] == key), lambda event: event[2]
            )
        ]
        end_times = [run[0][3] for run in runs[1:]] + [None]
        expected += [
            (key, n, *run[0][1:], len(run), end)
            for n, (run, end) in enumerate(zip(runs, end_times), 1)
        ]
    events_df = spark.createDataFrame(
        events, "key string, seq bigint, value int, at int"
    )
    assert collect_row_counts(
        build_version_history(events_df, "key", "seq", ["value"], "at", stretch)
    ) == Counter(expected)


@pytest.mark.parametrize("comparisons_per_text", [200, 4])
def test_finds_nearest_match_among_names_with_common_suffix(
    spark, comparisons_per_text
):
    rng = random.Random(6)

    def misspell(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "📦"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    reference_texts = {
        "".join(rng.choices("abc", k=rng.randrange(5)))
        + rng.choice(["", "商贸有限公司"])
        for _ in range(200)
    }
    query_texts = {misspell(name) for name in sorted(reference_texts)}
    assert_nearest(spark, query_texts, reference_texts, comparisons_per_text)


def make_text_dfs(spark, query_texts, reference_texts):
    ranked_texts = [(text, rank) for rank, text in enumerate(reference_texts)]
    return spark.createDataFrame(list(query_texts), "string"), spark.createDataFrame(
        ranked_texts, "text string, rank bigint"
    )


def assert_nearest(spark, query_texts, reference_texts, *args):
    nearest = (
        (a, *min((edit_distance(a, b), rank) for rank, b in enumerate(reference_texts)))
        for a in query_texts
    )
    matches_df = nearest_texts(
        *make_text_dfs(spark, query_texts, reference_texts), *args
    )
    assert collect_row_counts(matches_df) == Counter(
        row for row in nearest if row[1] <= 2
    )


def test_candidate_pairs_stay_bounded_for_similar_short_names(spark):
    rng = random.Random(7)

    def generate_names(count):
        """Generate distinct random names from one of five surnames plus two characters from a pool of 300."""
        given_names = (
            chr(0x4E00 + rng.randrange(300)) + chr(0x4E00 + rng.randrange(300))
            for _ in range(count)
        )
        return sorted({rng.choice("王李张刘陈") + name for name in given_names})

    assert_nearest(spark, generate_names(250), generate_names(250))
    assert (
        candidate_pairs(
            *make_text_dfs(spark, generate_names(2_000), generate_names(2_000))
        ).count()
        < 12 * 2_000
    )


def test_long_texts_are_compared_in_full(spark):
    padding = "holding company " * 200
    reference_texts = [
        f"{padding}{number:03d}{padding}" for number in range(0, 999, 111)
    ]
    query_texts = [
        f"{padding}222{padding}x",
        f"{padding}222{padding}xyz",
        f"{padding}5555{padding}",
    ]
    matches = nearest_texts(
        *make_text_dfs(spark, query_texts, reference_texts), comparisons_per_text=2
    ).collect()
    unpadded_matches = sorted(
        (row.sought.replace(padding, ""), row.rank, row.distance) for row in matches
    )
    assert unpadded_matches == [("222x", 2, 1), ("5555", 5, 1)]
