"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import xxhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro sa se si so ta te ti to".split()
# Synthetic texts covering edge cases in tokenization, casing and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    " two  Words ",
    "ÉTÉ été ΟΔΟΣ İstanbul J\u030c e\u0301 \u0301a ﬁ ① 😀",
    "no\u00a0break\u2003wide\u3000space\x1cand\x85more\u2028here",
    "中文没有空格，但是有标点。",
    "<s> x</s> <unk> <|endoftext|>a <|ENDOFTEXT|> b<|startoftext|>. ▁marker▁▁ ",
    "it's we'll 'tis 3.14, a.b.c ,,. \x00 nul\r\nnext line \n",
]


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def spark_hash(*values):
    """Compute Spark's xxhash64 of bytes and NumPy integers, seeding each value's hash with the previous one."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value if isinstance(value, bytes) else value.tobytes(), state
        )
    return state - (state >> 63 << 64)


def make_document(doc_id, text, lang=None, source=None):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(rows, SCHEMA).coalesce(partitions)


def edge_case_documents(first_id=1_000):
    """Return rows with the edge-case texts, a very long text and word, a duplicate row, a duplicate ID and a null ID."""
    texts = [*EDGE_CASE_TEXTS, random_text("long", 150_000), "z" * 3_000]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]
    duplicate = make_document(first_id + 100, random_text("repeated", 30))
    return [
        *rows,
        duplicate,
        duplicate,
        make_document(first_id + 100, random_text("same id", 30)),
        make_document(None, random_text("no id", 30)),
    ]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def assert_columns_preserved(rows, *names):
    assert all(row[name] == "mine" for row in rows for name in (*names, "a.b"))


def query_documents(data_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
            "documents"
        )
        return conn.sql(query).to_arrow_table().to_pylist()
