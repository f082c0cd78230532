"""Test spelling groups against a brute-force search at edit distance 1. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.frames import read_table
from ledgerflow.llm.kd_tree import KdTree
from ledgerflow.llm.spelling import SearchPartitioning, group_spellings, extract_words
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import as_dicts, assert_same_rows, index_by_key, read_table_rows


def runs_of(text):
    return re.findall(
        "[a-zÀ-ÿ]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def brute_force_spelling(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet, rows = ["", *set("".join(counts))], {}
    for word, n in counts.items():
        edits = (
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for char in alphabet
            for skip in (0, 1)
        )
        neighbors = sorted(
            {edit for edit in edits if edit in counts} - {word},
            key=lambda other: (-counts[other], other),
        )
        form = neighbors[0] if neighbors and counts[neighbors[0]] >= 2 * n else None
        rows[word] = {
            "word": word,
            "form": form,
            "root": word,
            "n": n,
            "n_near": len(neighbors),
            "form_n": counts.get(form),
        }
    for row in rows.values():
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return list(rows.values())


@pytest.mark.parametrize(("length", "added"), [(6, 1), (7, 0)])
def test_range_search_returns_exactly_the_words_with_letter_counts_in_range(
    length, added
):
    rng = np.random.default_rng(1)
    indexed_words = rng.integers(0, 9, (500, 6))
    query_words = rng.integers(0, 9, (80, length))
    tree = KdTree.of(indexed_words)
    leaves = tree.leaf_of(indexed_words)
    hits = zip(*tree.leaves_near(query_words, removed=1, added=added))
    matches = {
        (word, other) for word, leaf in hits for other in np.flatnonzero(leaves == leaf)
    }
    counts = [
        (letters[:, :, None] == np.arange(9)).sum(axis=1)
        for letters in (query_words, indexed_words)
    ]
    count_diff = np.minimum(counts[0], counts[1].max(axis=0))[:, None] - counts[1]
    in_range = (np.maximum(count_diff, 0).sum(axis=2) <= 1) & (
        np.maximum(-count_diff, 0).sum(axis=2) <= added
    )
    assert matches == set(zip(*np.nonzero(in_range))) and matches


def test_sample_corpus_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_spelling(
        word
        for row in read_table_rows(data_dir, "documents")
        for word in runs_of(row["text"])
    )
    assert any(row["form"] for row in expected)
    assert_same_rows(
        group_spellings(extract_words(read_table(spark, data_dir, "documents"))),
        expected,
    )


def test_finds_all_neighbors_with_small_cells_many_anagrams_and_large_alphabet(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé😀", k=rng.randint(1, 7))) for _ in range(2_500)]
    words += [
        "".join(rng.choices([chr(0x4E00 + offset) for offset in range(150)], k=2))
        for _ in range(400)
    ]
    words += map("".join, permutations("abcdéf"))
    occurrences = [word for word in words for _ in range(rng.choice([1, 1, 2, 5]))]
    words_df = spark.createDataFrame(pa.table({"word": [*occurrences, None, ""]}))
    grouped_df = group_spellings(
        words_df, min_length=0, min_uses=1, cells=SearchPartitioning(cell_words=100)
    )
    assert_same_rows(grouped_df, brute_force_spelling(occurrences, 1, 1))


def test_handles_chains_ties_long_words_and_edge_case_rows(spark):
    chain = {"x" * i + "y" * (6 - i): 3 * 2**i for i in range(7)}
    counts = chain | {
        "Brand": 3,
        "brÄnd": 6,
        "bränd": 6,
        "plant": 3,
        "plants": 5,
        "q" * 900: 3,
        "q" * 899 + "r": 6,
    }
    rows = [
        *edge_case_documents(),
        *(make_document(1, f"{word}-" * n) for word, n in counts.items()),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "word", "n", "length")
    grouped = as_dicts(
        group_spellings(
            with_conflicting_columns(extract_words(docs_df), "n", "form", "role")
        )
    )
    assert_same_rows(
        grouped,
        brute_force_spelling(word for row in rows for word in runs_of(row["text"])),
    )
    roots = index_by_key(grouped, "word", "root")
    expected = {
        "yyyyyy": "xxxxxx",
        "brand": "brÄnd",
        "plant": "plant",
        "q" * 900: "q" * 899 + "r",
    }
    assert expected.items() <= roots.items()


def test_empty_input_returns_no_groups_and_ratio_allowing_cycles_is_rejected(spark):
    words_df = extract_words(documents(spark, []))
    assert group_spellings(words_df).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(words_df, ratio=1)
