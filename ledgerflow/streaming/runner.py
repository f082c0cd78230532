"""Write a stream to a ledger, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.ledger import Dataset, Ledger

# State never expires, so keep it off the JVM heap in RocksDB. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Changes:
    """The changes to commit for one micro-batch. Fields mirror the arguments of `Ledger.commit`."""

    replaced: Mapping[str, Dataset] = field(default_factory=dict)
    added: Mapping[str, Dataset] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)


def run_available_now(
    stream: DataFrame,
    ledger: Ledger,
    name: str,
    process_batch: Callable[[Dataset], Changes] | None = None,
    *,
    key: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Resume the stream called `name` from its checkpoint, process all available data, and stop.

    Each micro-batch is written out and passed to `process_batch`; by default it is added to the table `name`,
    upserting on `key` if given. Reading it back gives `process_batch` size statistics and adaptive query
    execution, which the streaming session lacks. The batch ID is committed with its changes, so a batch
    that Spark replays after a restart is not applied twice.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        micro_batch = ledger.write(name, batch_df, partition_by, key)
        changes = (
            process_batch(micro_batch)
            if process_batch
            else Changes(added={name: micro_batch})
        )
        ledger.commit(
            replaced=changes.replaced,
            added=changes.added,
            marks={**changes.marks, batch_id_key: batch_id},
        )

    def commit_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > ledger.marks.get(batch_id_key, -1):
            commit_batch(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()

    with _session_defaults(ledger.spark, STATE_STORE_DEFAULTS):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_if_new)
            .option("checkpointLocation", f"{ledger.work_dir}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if batch_id_key not in ledger.marks:
        # No data has arrived yet; commit an empty batch so that the job's tables exist for readers.
        commit_batch(ledger.spark.createDataFrame([], stream.schema), -1)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset config keys. A query copies the config at startup, so this is sufficient."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
