"""Queries that run each corpus operator with its production settings, given a Spark session and a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.best_fit import pack_best_fit
from ledgerflow.llm.frames import read_table, text_or_empty
from ledgerflow.llm.language_id import identify_languages, train_language_model
from ledgerflow.llm.line_dedup import drop_recurring_lines
from ledgerflow.llm.minhash_dedup import group_near_duplicates
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import score_quality, train_quality_model
from ledgerflow.llm.sharding import assign_shards, shard_of
from ledgerflow.llm.token_counts import with_token_counts
from ledgerflow.llm.url_filter import Rule, classify_urls
from ledgerflow.llm.vector_dedup import group_similar_vectors
from ledgerflow.llm.vocabulary import tokenizer_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = 24
RECORD_HEADER_BYTES = 8
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1.0 + index % 3 for index in range(len(sources))]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = with_token_counts(
        _texts(spark, data_dir), tokenizer_path(COUNTING_VOCABULARY)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return group_similar_vectors(vectors_df).drop("embedding")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its probability of being good and whether it is kept."""
    docs = _texts(spark, data_dir)
    scored_df = score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "p_good", "tier"
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify pages using `URL_RULES` and a URL blocklist, which is not available as a corpus table."""
    return classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES).drop(
        "url"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    pieces_df = pack_documents(
        _texts(spark, data_dir), tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document positions after best-fit packing, splitting only documents that exceed the context length."""
    vocabulary_path = tokenizer_path(PACKING_VOCABULARY)
    return pack_best_fit(
        _texts(spark, data_dir),
        vocabulary_path,
        END_OF_DOCUMENT,
        CONTEXT_TOKENS,
        with_ids=False,
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its assignment after adding one more shard."""
    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES
    records_df = _texts(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(
        records_df, [1] * SHARDS, tie_break=["size", "text_crc32"]
    ).select(
        *records_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template and return each text with its original and removed line counts."""
    return drop_recurring_lines(_texts(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles."""
    return group_near_duplicates(_texts(spark, data_dir), shingle_words=4).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a data mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, cyclic_weights).usage()


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
