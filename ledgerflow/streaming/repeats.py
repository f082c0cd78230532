"""Deduplicate a stream, regardless of how far apart the duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate `stream` on the integer column `id_col`. Only the IDs are kept in the state store.

    Streaming `dropDuplicates` does no map-side combine before its shuffle, so a row that a faulty producer repeats
    endlessly would overload one task. Each task therefore deduplicates its own Arrow batches first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )
