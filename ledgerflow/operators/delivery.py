"""Send one request per row from the executors and persist every response.

Spark may run a task twice, so delivery is at-least-once. Each request therefore carries an idempotency key
that is stable across attempts, which lets the receiver deduplicate.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.rules import holds
from ledgerflow.operators.joins import drop_matching
from ledgerflow.sources.ledger import Dataset, Ledger

logger = logging.getLogger(__name__)

DELIVERY_LOG = "delivery_log"
# Delivery log entries that have not yet been copied to the shared call log.
UNPUBLISHED_CALLS = "unpublished_call"
REQUEST_COLUMNS = ["outbox_key", "channel", "log_key", "request", "doc_type", "doc_id"]
_CALL_SCHEMA = (
    "outbox_key string, channel string, log_key string, request string, doc_type string, doc_id bigint, "
    "attempt bigint, http_status int, response string, created_ts timestamp_ntz, sync_ts timestamp_ntz"
)
_TIMESTAMP_FIELDS = dict.fromkeys(["created_ts", "sync_ts"], pa.timestamp("us"))
_RESPONSE_TYPE = pa.struct(
    {
        "attempt": pa.int64(),
        "http_status": pa.int32(),
        "response": pa.string(),
        **_TIMESTAMP_FIELDS,
    }
)


class Request(NamedTuple):
    """The input to a `Sender`. `content` is a JSON body on the collection channel and an address otherwise."""

    key: str
    channel: str
    log_key: str | None
    content: str | None


# Sends one request and returns the response's HTTP status and body, or raises.
Sender = Callable[[Request], tuple[int, str]]
# Given a response's channel, HTTP status and body, returns True if the request needs no retry.
AcceptancePredicate = Callable[[str, int | None, str | None], bool]


@dataclass(frozen=True)
class Gateway:
    """Connection settings for the workflow system.

    Attributes:
        sender: sends a single request.
        connections: maximum number of concurrent calls; defaults to one per cluster core.
        requests_per_task: approximate number of calls per connection in each batch. Responses are persisted
            between batches, so a task retry resends only its own calls, and an application restart only one batch.
    """

    sender: Sender
    connections: int | None = None
    requests_per_task: int = 2_000


def deliver(
    requests: DataFrame,
    sender: Sender,
    connections: int,
    until: AcceptancePredicate | None = None,
) -> DataFrame:
    """Send each request for attempts `first_attempt` to `end_attempt` (exclusive), stopping once one is accepted.

    Returns one row per call with its response and timestamps. An exception is captured as that row's response.
    Every evaluation of the result resends the requests, so write it once and read it back, as `Outbox` does.
    """

    def send_with_retries(
        request: Request, first_attempt: int, end_attempt: int
    ) -> Iterator[tuple]:
        for attempt in range(first_attempt, end_attempt):
            started_at = datetime.now()
            try:
                status, response = sender(request)
            except Exception as error:
                status, response = None, f"Exception: {error}"
            yield attempt, status, response, started_at, datetime.now()
            if until and until(request.channel, status, response):
                return

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (
                column.to_pylist() for column in batch.columns[: len(Request._fields)]
            )
            attempt_bounds = (
                batch[name].to_pylist() for name in ("first_attempt", "end_attempt")
            )
            results = map(send_with_retries, map(Request, *fields), *attempt_bounds)
            row_indices, responses = zip(
                *(
                    (index, response)
                    for index, attempts in enumerate(results)
                    for response in attempts
                )
            )
            columns = (
                batch.select(REQUEST_COLUMNS).take(list(row_indices)).columns
                + pa.array(responses, _RESPONSE_TYPE).flatten()
            )
            yield pa.record_batch(columns, names=REQUEST_COLUMNS + _RESPONSE_TYPE.names)

    partitioned = requests.select(
        *REQUEST_COLUMNS, "first_attempt", "end_attempt"
    ).repartition(connections, "outbox_key")
    return partitioned.mapInArrow(send_partition, _CALL_SCHEMA)


class Outbox:
    """A restartable outbox for the workflow system: persist the requests, send them, record the results.

    Responses are stored as unrecorded until `record` commits the resulting status changes. If the job is
    interrupted in between, the next run recovers them and does not resend those requests.
    """

    def __init__(self, ledger: Ledger, name: str) -> None:
        self._ledger = ledger
        self._name = name
        self._requests = f"{name}_outbox"
        self._replies = f"{name}_unrecorded_replies"

    def send(
        self,
        requests: DataFrame,
        gateway: Gateway,
        success: Column,
        until: AcceptancePredicate | None = None,
    ) -> DataFrame:
        """Make and log the calls that have no stored response yet, then return all unrecorded responses.

        By default each request is sent once. With `until`, it is tried up to `attempts` times until accepted.
        """
        ledger = self._ledger
        requests_per_task = gateway.requests_per_task
        connections = (
            gateway.connections or ledger.spark.sparkContext.defaultParallelism
        )
        requests = requests if until else requests.withColumn("attempts", F.lit(1))
        has_more_attempts, log_part = True, None
        while has_more_attempts:
            ledger.store(
                **{
                    self._requests: self._due(
                        requests.select(*REQUEST_COLUMNS, "attempts"), requests_per_task
                    )
                }
            )
            requests = ledger[self._requests]
            totals = requests.selectExpr(
                "sum(end_attempt - first_attempt)", "bool_or(end_attempt < attempts)"
            )
            num_calls, has_more_attempts = totals.first()
            for batch in self._waves(
                requests,
                math.ceil((num_calls or 1) / (connections * requests_per_task)),
            ):
                responses = deliver(
                    batch, gateway.sender, connections, until
                ).withColumn("success", success)
                log_part = ledger.write_part(DELIVERY_LOG, responses, log_part)
                ledger.commit(
                    added=dict.fromkeys(
                        [DELIVERY_LOG, UNPUBLISHED_CALLS, self._replies], log_part
                    )
                )
        return ledger[self._replies]

    def record(self, changes: Mapping[str, Dataset]) -> None:
        """Commit the changes derived from the responses, and clear the stored requests and unrecorded responses."""
        self._ledger.commit(added=changes, dropped=[self._requests, self._replies])

    def unrecorded(self) -> DataFrame | None:
        """Return the unrecorded responses left by an interrupted job, if any."""
        return self._ledger[self._replies] if self._replies in self._ledger else None

    def write_forgetting(self, doc_ids: DataFrame) -> dict[str, Dataset]:
        """Stage the datasets to commit as `replaced` so these documents are resent. Their calls stay in the log."""
        if (responses := self.unrecorded()) is None:
            return {}
        return {
            self._replies: self._ledger.write(
                self._replies, drop_matching(responses, doc_ids, "doc_id")
            )
        }

    def _due(self, requests: DataFrame, attempts_per_round: int) -> DataFrame:
        """Return unaccepted requests with attempts remaining, each with its next `attempts_per_round` attempts."""
        if self._replies in self._ledger:
            history = self._ledger[self._replies].groupBy("outbox_key", "doc_id")
            history = history.agg(
                F.count("*").alias("made"), F.bool_or("success").alias("accepted")
            )
            requests = requests.join(history, ["outbox_key", "doc_id"], "left").filter(
                ~holds("accepted")
            )
        first_attempt = zero_if_null("made") if "made" in requests.columns else F.lit(0)
        attempt_bounds = {
            "first_attempt": first_attempt,
            "end_attempt": F.least("attempts", first_attempt + attempts_per_round),
        }
        return (
            requests.filter(first_attempt < F.col("attempts"))
            .withColumns(attempt_bounds)
            .drop("made", "accepted")
        )

    def _waves(self, requests: DataFrame, num_batches: int) -> Iterator[DataFrame]:
        """Split requests into batches. Multiple batches are partitioned on disk so each reads only its own rows."""
        if num_batches == 1:
            return iter([requests])
        bucketed = requests.withColumn(
            "wave", F.pmod(F.xxhash64("outbox_key"), F.lit(num_batches))
        )
        partitioned = self._ledger.read(
            self._ledger.write(self._requests, bucketed, partition_by=["wave"])
        )
        return (
            partitioned.filter(F.col("wave") == batch_id)
            for batch_id in range(num_batches)
        )


def last_calls(responses: DataFrame) -> DataFrame:
    """Return the latest attempt for each request, which determines its document's status."""
    return (
        responses.groupBy("outbox_key")
        .agg(F.max_by(F.struct("*"), "attempt").alias("last"))
        .select("last.*")
    )


def report_outcomes(job: str, outcomes: DataFrame) -> dict[str, int]:
    """Log and return a run's row counts by `outcome`, always including "sent" and "failed"."""
    counts = {
        "sent": 0,
        "failed": 0,
        **dict(outcomes.groupBy("outcome").count().collect()),
    }
    logger.info(
        "%s: %s",
        job,
        ", ".join(f"{count} {outcome}" for outcome, count in counts.items()),
    )
    return counts
