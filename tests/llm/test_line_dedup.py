"""Tests for recurring line removal, using synthetic pages with injected boilerplate templates."""

import math
import random
import re
from collections import Counter, defaultdict

from ledgerflow.llm import queries
from ledgerflow.llm.line_dedup import drop_recurring_lines
from tests.llm.corpus import (
    assert_columns_preserved,
    make_document,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import as_dicts, index_by_key, get_physical_plan, read_table_rows


def make_page(page_id):
    """Return the lines of a synthetic page as (line, should_keep) pairs."""
    return [
        (
            "Home | About | Contact" if page_id % 2 else " Home |  About | Contact\r",
            False,
        ),
        (random_text(page_id, 25), True),
        ("", True),
        (f"Page {page_id} of {page_id + 40}\tin\x0bthis list é😀{page_id}😀", False),
        (
            f"This article was written by {'admin' if page_id < 6 else random_text(page_id, 1)} for the weekly newsletter",
            False,
        ),
        (f"It was a {random_text(-page_id, 9)}", True),
        (f"{page_id} {page_id * 7} {page_id + 0.5} total", True),
        *(
            [("a passage that only four of the pages have", True)]
            if page_id < 4
            else []
        ),
        *([("a line that one page has many times", True)] * 9 if page_id == 1 else []),
    ]


def test_drops_templates_and_keeps_prose_data_duplicates_and_edge_cases(spark):
    pages = {doc_id: make_page(doc_id) for doc_id in range(14)}
    unchanged_rows = [
        *edge_case_documents(),
        *(make_document(100 + i, "whole copies\nof one text") for i in range(9)),
    ]
    rows = [
        make_document(doc_id, "\n".join(line for line, _ in lines))
        for doc_id, lines in pages.items()
    ]
    conflicting_columns = ("found", "lines", "dropped", "text_key", "tokens")
    docs = with_conflicting_columns(
        documents(
            spark,
            [*rows, make_document(None, "Home | About | Contact"), *unchanged_rows],
        ),
        *conflicting_columns,
    )
    result = drop_recurring_lines(
        docs.withColumn("n_lines", docs.lang), keep_first=False
    )
    expected = [
        (
            doc_id,
            "\n".join(line for line, should_keep in lines if should_keep),
            len(lines),
            3,
        )
        for doc_id, lines in pages.items()
    ]
    expected += [(None, "", 1, 1)]
    expected += [
        (
            r["doc_id"],
            r["text"],
            0 if r["text"] is None else r["text"].count("\n") + 1,
            0,
        )
        for r in unchanged_rows
    ]
    columns = ("doc_id", "text", "n_lines", "n_dropped_lines")
    actual = as_dicts(result)
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        expected
    )
    assert_columns_preserved(actual, *conflicting_columns)


def test_query_keeps_recurring_lines_in_first_document_only_and_preserves_other_lines(
    spark, sample_dir
):
    original_texts = index_by_key(
        read_table_rows(sample_dir, "documents"), "doc_id", "text"
    )
    result = queries.texts_without_recurring_lines(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(result))
    doc_ids_before = defaultdict(set)
    doc_ids_after = defaultdict(set)
    for doc_ids_by_line, texts in (
        (doc_ids_before, original_texts),
        (doc_ids_after, index_by_key(result, "doc_id", "text")),
    ):
        for doc_id, text in texts.items():
            for line in filter(words_of, text.split("\n")):
                doc_ids_by_line[line].add(doc_id)
    n_texts = {
        line: len({original_texts[doc_id] for doc_id in ids})
        for line, ids in doc_ids_before.items()
    }
    recurring = {
        line
        for line, count in n_texts.items()
        if count >= (2 if len(words_of(line)) > 50 else 5)
    }
    assert recurring
    assert doc_ids_after == {
        line: {min(ids)} if line in recurring else ids
        for line, ids in doc_ids_before.items()
    }


def test_line_over_fifty_words_is_recurring_when_in_at_least_two_distinct_texts(spark):
    rows, expected = [], {}
    for n_words, n_docs, is_recurring in [
        (51, 2, True),
        (77, 3, True),
        (300, 4, True),
        (50, 4, False),
        (50, 5, True),
    ]:
        passage = random_text(f"{n_words} words in {n_docs} texts", n_words)
        for occurrence in range(n_docs):
            doc_id = len(rows)
            rows.append(make_document(doc_id, f"{random_text(doc_id, 60)}\n{passage}"))
            expected[doc_id] = (
                random_text(doc_id, 60)
                if is_recurring and occurrence
                else rows[-1]["text"]
            )
    duplicate_text = "\n".join([random_text("in equal texts only", 60)] * 2)
    result = drop_recurring_lines(
        documents(
            spark,
            [
                *rows,
                make_document(100, duplicate_text),
                make_document(101, duplicate_text),
            ],
        )
    )
    assert index_by_key(result, "doc_id", "text") == expected | {
        100: duplicate_text,
        101: duplicate_text,
    }


def random_chinese_text(seed, length):
    return "".join(
        chr(code)
        for code in random.Random(seed).choices(range(0x4E00, 0x9FA5), k=length)
    )


def test_text_without_spaces_is_weighted_by_length(spark):
    passage = random_chinese_text("shared", 600)
    label = "Summary of this article in Chinese:"
    unique_texts = {
        doc_id: f"摘要： {random_chinese_text(doc_id, 150)}2024年{random_chinese_text(-doc_id, 150)}"
        for doc_id in range(1, 7)
    }
    unique_texts |= {
        doc_id: f"标题： {random_chinese_text(doc_id, 10)}2024年{random_chinese_text(-doc_id, 10)}"
        for doc_id in range(11, 17)
    }
    unique_texts |= {
        doc_id: f"{label} {random_chinese_text(doc_id, 100)}"
        for doc_id in range(21, 27)
    }
    unique_texts |= {
        doc_id: random_chinese_text(doc_id, 50) for doc_id in range(31, 34)
    }
    rows = [
        make_document(doc_id, f"{text}\n{passage}" if doc_id > 30 else text)
        for doc_id, text in unique_texts.items()
    ]
    assert index_by_key(
        drop_recurring_lines(documents(spark, rows)), "doc_id", "text"
    ) == unique_texts | {31: f"{unique_texts[31]}\n{passage}"}


def brute_force_line_dedup(texts):
    """Reference implementation that removes recurring templates line by line. Assumes distinct texts and short lines."""

    def mask_numeric_tokens(tokens):
        return [None if re.search("[0-9]", token) else token for token in tokens]

    def count_letters(tokens):
        return sum(map(str.isalpha, "".join(filter(None, tokens))))

    def parse_slots(line):
        tokens = line.split()
        leaf_key = (len(tokens), *mask_numeric_tokens(tokens[:3]))
        masked = mask_numeric_tokens(tokens)
        is_data = (
            sum(map(bool, masked)) < 0.4 * len(tokens)
            or count_letters(masked) < count_letters(tokens) / 2
        )
        return [
            (leaf_key, position, token)
            for position, token in enumerate(tokens if is_data else masked)
            if token
        ]

    def extract_template(line):
        slots = parse_slots(line)
        frequent_slots = sorted(
            (slot for slot in slots if support[slot] >= 5),
            key=support.get,
            reverse=True,
        )
        min_slots = math.ceil(0.7 * len(slots))
        baseline_support = (
            support[frequent_slots[min_slots - 1]]
            if len(frequent_slots) >= min_slots
            else math.inf
        )
        constant_slots = [
            slot for slot in frequent_slots if 2 * support[slot] > baseline_support
        ]
        constant_chars, total_chars = (
            sum(len(token) for *_, token in part) for part in (constant_slots, slots)
        )
        return (
            frozenset(constant_slots)
            if constant_chars >= max(20, 0.7 * total_chars)
            else tuple(slots)
        )

    signatures = (
        signature
        for lines in texts.values()
        for signature in {tuple(parse_slots(line)) for line in lines}
    )
    support = Counter(slot for signature in signatures for slot in signature)
    doc_ids_by_template = defaultdict(set)
    for doc_id, lines in texts.items():
        for line in lines:
            doc_ids_by_template[extract_template(line)].add(doc_id)
    retained_ids = {
        key: ids if len(ids) < 5 else {min(ids)}
        for key, ids in doc_ids_by_template.items()
    }
    return {
        n: "\n".join(
            line for line in lines if n in retained_ids[extract_template(line)]
        )
        for n, lines in texts.items()
    }


def test_templates_with_mixed_field_types_match_reference_parser(spark):
    rng = random.Random(6)
    patterns = [random_text(f"pattern {i}", 4 + i % 9).split() for i in range(40)]

    def mutate_token(token, rate):
        fields = [
            random_text(rng.random(), 1),
            str(rng.randrange(99)),
            f"{random_text(rng.random(), 1)}7",
            "usual",
        ]
        return rng.choice(fields) if rng.random() < rate else token

    def generate_line():
        rate = rng.choice([0, 0.1, 0.3, 0.7])
        return " ".join(
            mutate_token(token, rate) for token in patterns[int(40 * rng.random() ** 2)]
        )

    texts = {
        doc_id: [random_text(doc_id, 5), *(generate_line() for _ in range(8))]
        for doc_id in range(120)
    }
    rows = [make_document(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
    expected = brute_force_line_dedup(texts)
    assert 200 < sum(text.count("\n") for text in expected.values()) < 800
    assert (
        index_by_key(drop_recurring_lines(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
