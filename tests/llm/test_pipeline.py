"""Integration tests for the pipeline stages, using the sample corpus plus synthetic and edge-case rows."""

import re
from collections import Counter

import corpus_pipeline
from ledgerflow.llm.frames import read_table
from ledgerflow.llm.queries import PACKING_VOCABULARY
from ledgerflow.sources.files import materialize
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_minhash_dedup import brute_force_text_dedup
from tests.llm.test_token_counts import reference_encoder
from tests.support import as_dicts, index_by_key, read_table_rows, written_plans

FOOTER = "Subscribe to our newsletter, issue {}"


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = [
        row | {"text": f"{row['text']}\n{FOOTER.format(row['doc_id'])}"}
        for row in read_table_rows(data_dir, "documents")
    ]
    good_rows = [
        row
        for row in rows
        if labels.get(row["doc_id"]) == 1 and len(words_of(row["text"])) > 100
    ]
    rows += [
        good_rows[-1],
        good_rows[-1] | {"doc_id": 900},
        make_document(901, f"Reposted: {good_rows[-2]['text']}"),
        *edge_case_documents(),
    ]
    docs, results = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "kept", "n_dropped_lines", "size"),
                data_dir,
            )
        )
        results[name] = as_dicts(docs)
        assert (
            name == "packing"
            or docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        )
    ids = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert all(row["doc_id"] in ids["quality"] for row in good_rows)
    assert not any(labels.get(doc_id) == 0 for doc_id in ids["quality"])
    assert sum("Subscribe" in row["text"] for row in results["line_dedup"]) == 1
    assert all(
        row["n_chars"] == len(row["text"])
        for name in ("line_dedup", "mixing")
        for row in results[name]
    )
    assert set(ids["near_dedup"]) == {
        row["doc_id"]
        for row in brute_force_text_dedup(results["line_dedup"], 5)
        if row["kept"]
    }
    assert set(ids["near_dedup"]) <= {
        row["doc_id"]
        for row in brute_force_text_dedup(results["quality"], 5)
        if row["kept"]
    }
    assert not {900, 901} & set(ids["near_dedup"])
    assert (
        set(ids["mixing"]) < set(ids["near_dedup"]) and max(ids["mixing"].values()) > 1
    )
    encode = reference_encoder(PACKING_VOCABULARY)
    n_tokens = sum(len(encode(row["text"])) + 1 for row in results["mixing"])
    assert sum(row["length"] for row in results["packing"]) == n_tokens


def test_deduplicates_near_duplicate_documents_and_shared_passages(spark):
    a, b, c, d, e, f, g = (random_text(seed, 80) for seed in range(7))
    texts = {
        1: [a, b, c],
        2: [a, f"Edited: {b}", c],
        3: [d, a, e],
        4: [f"Edited: {d.upper()}", a, f"Edited: {e}"],
        5: [f, c, g],
        6: [a, b, c],
    }
    docs = documents(
        spark,
        [make_document(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()],
    )
    for name in ("line_dedup", "near_dedup"):
        docs = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert index_by_key(docs, "doc_id", "text") == {
        1: f"{a}\n{b}\n{c}",
        3: f"{d}\n{e}",
        5: f"{f}\n{g}",
    }


def test_keeps_one_document_per_raw_text_group_and_edge_cases_pass_downstream_stages(
    spark,
):
    shared_passage = random_text("shared", 300)
    lines = [random_text(i, 30) for i in range(12)]
    base_text = random_text("plain", 45)
    texts = [
        f"{shared_passage}\n{random_text(f'own {i}', 400 if i < 3 else 20)}"
        for i in range(5)
    ]
    texts += [
        "\n".join(
            line + " added" * (position == n) for position, line in enumerate(lines)
        )
        for n in range(8)
    ]
    texts += [base_text, f"Reposted: {base_text}"]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    edge_cases = [
        row for row in edge_case_documents() if len(words_of(row["text"])) != 30
    ]
    docs = documents(spark, rows + edge_cases)
    results = {}
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, ""))
        results[name] = as_dicts(docs)

    assert {13, 14} <= {
        row["doc_id"] for row in results["line_dedup"]
    }, "copies that lose no line are left whole"
    deduplicated = index_by_key(results["near_dedup"], "doc_id", "text")
    assert set(deduplicated) == {
        row["doc_id"]
        for row in brute_force_text_dedup(rows + edge_cases, 5)
        if row["kept"]
    }
    assert (
        set(deduplicated) & set(range(15)) == {0, 1, 2, 3, 5, 13}
        and deduplicated[5] == texts[5]
    )
    assert all(deduplicated[row["doc_id"]] == row["text"] for row in edge_cases)
    assert set(index_by_key(results["mixing"], "doc_id", "text")) == {
        doc_id for doc_id in deduplicated if words_of(deduplicated[doc_id])
    }
    packed_blank_docs = corpus_pipeline.pack_into_sequences(
        spark, documents(spark, [make_document(1, None), make_document(None, "")]), ""
    )
    assert index_by_key(packed_blank_docs, "doc_id", "length") == {1: 1, None: 1}


def test_empty_corpus_returns_no_sequences(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, str(data_root / "sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_dedup_uses_no_python_udfs(spark):
    lines = [random_text(seed, 80) for seed in range(3)]
    texts = [
        "\n".join(lines),
        "\n".join([*lines, "Edited"]),
        f"{lines[0]}\n{random_text('own', 200)}",
    ]
    docs = materialize(
        documents(
            spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
        )
    )
    with written_plans() as plans:
        stripped = materialize(corpus_pipeline.strip_recurring_lines(spark, docs, ""))
    assert index_by_key(stripped, "doc_id", "text") == {
        0: texts[0],
        2: random_text("own", 200),
    }
    assert plans and not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
