"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but the last return the
`documents` schema and recompute `n_chars` if they modify the text. Extra columns are dropped, empty input gives empty
output, and very long texts are not truncated. See the underlying operators for how null ids, ties and duplicate rows
are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.frames import WORD_PATTERN, read_table
from ledgerflow.llm.line_dedup import drop_recurring_lines
from ledgerflow.llm.minhash_dedup import drop_near_duplicates, group_texts
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import score_quality, train_quality_model
from ledgerflow.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, cyclic_weights
from ledgerflow.llm.vocabulary import tokenizer_path
from ledgerflow.sources.files import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts, and those that fail the base rules or a quality classifier trained on `labels`."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs.select(DOCUMENT_COLUMNS), model)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring boilerplate lines, dropping a document only if the removal leaves it with no words.

    Near duplicates are detected on the input texts. A group that would lose a line is reduced to its first document,
    because the next stage would no longer recognise the rest as duplicates. Null and empty texts pass through
    unchanged. This stage runs no Python on the executors.
    """
    stripped = drop_recurring_lines(
        docs.select(DOCUMENT_COLUMNS), groups=group_texts(docs, native=True)
    )
    return _to_document_schema(
        stripped.filter(
            (F.col("n_dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates using five-word shingles, keeping the document with the lowest id in each group.

    Null and empty texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights, with one row per contiguous word span sampled in an epoch.

    Rows keep their document's id. Null and empty texts have no words and are dropped. A null source counts as a
    separate source.
    """
    return _to_document_schema(
        mix_sources(docs.select(DOCUMENT_COLUMNS), cyclic_weights).documents()
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into training sequence segments and add a checksum to each segment.

    A null or empty text yields only the end-of-document token.
    """
    segments = pack_documents(docs, tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", strip_recurring_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
