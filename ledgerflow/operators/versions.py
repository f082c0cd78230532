"""Build an SCD Type 2 version history with validity intervals from a feed of save events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAVES_PER_CHUNK = 65_536


def build_version_history(
    events: DataFrame,
    key: str,
    sequence_col: str,
    tracked_cols: Sequence[str],
    timestamp_col: str,
    chunk_size: int = SAVES_PER_CHUNK,
) -> DataFrame:
    """Collapse consecutive save events with the same `key` and unchanged `tracked_cols` into one row per version.

    `sequence_col` must be an integer that is unique per event. Each row has the columns of the version's first event,
    a 1-based `version`, the event count as `saves`, and `valid_to`: the `timestamp_col` of the next version, if any.

    To avoid sorting a document's full history in one task, events are chunked by ranges of `sequence_col`. Versions
    are detected within each chunk, and a one-row summary per chunk provides the offsets for the final numbering.
    """
    columns = events.columns
    chunk_window = Window.partitionBy(key, "_stretch").orderBy(sequence_col)
    state = F.col("_state")
    events = (
        events.withColumns(
            {
                "_stretch": F.expr(f"`{sequence_col}` DIV {chunk_size}"),
                "_state": F.struct(*tracked_cols),
            }
        )
        .withColumn("_starts", ~state.eqNullSafe(F.lag(state).over(chunk_window)))
        .withColumn(
            "_local",
            F.count_if("_starts").over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    key_window = Window.partitionBy(key).orderBy("_stretch")
    continues_previous = (
        F.col("_head").eqNullSafe(F.lag("_tail").over(key_window)).cast("int")
    )
    offsets = (
        events.groupBy(key, "_stretch")
        .agg(
            F.min_by(state, sequence_col).alias("_head"),
            F.max_by(state, sequence_col).alias("_tail"),
            F.max("_local").alias("_found"),
        )
        .withColumn("_new", F.col("_found") - continues_previous)
        .select(
            key,
            "_stretch",
            (F.sum("_new").over(key_window) - F.col("_found")).alias("_offset"),
        )
    )

    # An event that may start a version is also emitted for the previous version, to set its `valid_to`.
    event_version = F.col("_offset") + F.col("_local")
    versions = F.when(
        F.col("_starts") & (event_version > 1),
        F.array(event_version, event_version - 1),
    ).otherwise(F.array(event_version))
    in_version = F.col("version") == event_version
    return (
        events.join(offsets, [key, "_stretch"])
        .withColumn("version", F.explode(versions.cast("array<int>")))
        .groupBy(key, "version")
        .agg(
            *(
                F.min_by(name, F.when(in_version, F.col(sequence_col))).alias(name)
                for name in columns
                if name != key
            ),
            F.count_if(in_version).alias("saves"),
            F.min_by(timestamp_col, F.when(~in_version, F.col(sequence_col))).alias(
                "valid_to"
            ),
        )
    )
