"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import unique_column_name
from ledgerflow.operators.joins import salted_lookup
from ledgerflow.sources.files import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_key() -> Column:
    """Return a 128-bit digest of `text` for use as a join key. Null is hashed as the empty string."""
    return F.unhex(F.md5(text_or_empty()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    struct_col = unique_column_name("fields", df)
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def with_lookup_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df`, matching `key` to its first column, and add its other columns (null if unmatched)."""
    struct_col = unique_column_name("fields", df, lookup_df)
    return _flatten_struct(
        with_lookup_struct(df, key, lookup_df, struct_col), struct_col
    )


def with_lookup_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Like `with_lookup_columns`, but nest the lookup columns in the struct `output_col`, which must not exist yet."""
    key_col = unique_column_name(f"{output_col}_key", df)
    nested_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(output_col),
    )
    return salted_lookup(df.withColumn(key_col, key), nested_df, key_col).drop(key_col)


def with_component_ids(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add `component_id`: the minimum `first_id` in the node's component, or its own if the node is isolated."""
    members_df = materialize(
        nodes_df.select("node", "first_id").join(components_df, "node")
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    mapping_df = salted_lookup(members_df, min_ids_df, "component").select(
        "node", "component_id"
    )
    return nodes_df.join(mapping_df, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def with_kept_flag(df: DataFrame, id_col: str) -> DataFrame:
    """Fill a null `component_id` with the row's own id and flag each component's representative as `kept`."""
    component_id = F.coalesce("component_id", id_col)
    return df.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col(id_col))}
    )


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int, balanced_by: str | None = None
) -> DataFrame:
    """Return a deterministic pseudorandom sample of distinct rows with at most `max_bytes` of untruncated `text`.

    `balanced_by` stratifies the sample round-robin over that column, so rare values are represented. Texts larger
    than a quarter of `max_bytes` are skipped. Only hashes and sizes are shuffled to select the rows.
    """
    ranked_df = df.withColumn("rank", F.xxhash64(*df.columns))
    sizes_df = ranked_df.select(
        "rank", F.octet_length("text").alias("size"), *filter(None, [balanced_by])
    )
    sizes_df = (
        sizes_df.filter(F.col("size") <= max_bytes // 4)
        .distinct()
        .withColumn("turn", F.lit(1))
    )
    if balanced_by:
        for n_buckets in (256, 1):
            window = Window.partitionBy(
                balanced_by, F.pmod("rank", F.lit(n_buckets))
            ).orderBy("rank")
            sizes_df = sizes_df.withColumn("turn", F.row_number().over(window)).filter(
                F.col("turn") <= max_rows
            )
    candidates = sizes_df.orderBy("turn", "rank").limit(max_rows).collect()
    cumulative_bytes = accumulate(row.size for row in candidates)
    rank_literals = [
        f"{row.rank}L"
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        ranked_df.filter(f"rank IN ({', '.join(rank_literals) or 'NULL'})")
        .drop("rank")
        .distinct()
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
