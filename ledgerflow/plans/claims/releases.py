"""Release batches in the order in which their claims were saved.

After each run of saves, every affected batch is checked and released if its total matches its deposit. Order
therefore matters: claims of 60, 40, 60 and 40 against 100 give two releases if saved one by one, and none if saved
together. A re-saved claim is removed from its previous batch, unless that batch has already released it.

Processing is sequential only within a *case*: a connected component of batches linked by re-saved claims. Cases are
computed once and replayed in parallel. Four optimisations keep the work linear and stop a skewed case from
overloading its task:

* A batch affected by only one run needs no replay: its sum determines the result.
* Claims that are saved only once are pre-aggregated per batch and run.
* A large case is replayed in chunks (*waves*), earliest runs first. Each wave reads its own steps and the state from
  the previous wave: a total per batch, plus individual rows only for claims that will be saved again.
* Replay stops early once no batch with later saves can still balance. High-volume batches tend to reach that state
  quickly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial, reduce
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.config import Settings
from ledgerflow.functions.money import TOTAL_TYPE, total, is_within_tolerance
from ledgerflow.functions.rules import holds
from ledgerflow.functions.text import non_blank
from ledgerflow.operators.changes import union_tagged
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.joins import drop_matching, lookup, salted_lookup
from ledgerflow.operators.ranking import last_values
from ledgerflow.plans.claims.batches import (
    BATCH_KEY,
    LINE_KEY,
    batch_token,
    has_batch_key,
    with_early_flag,
)
from ledgerflow.plans.events import claim_saves
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.files import materialize
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

SAVES_PER_TASK = 500_000
_BEFORE_ALL_RUNS = -(2**63)
_CLAIM = ["claim_id", *BATCH_KEY, "claimed_amount"]
# An entry is a save or an open claim carried over from earlier runs, tagged with its batch token.
_ENTRY = [*_CLAIM, "batch", "run_id", "opens"]
_STEP_KEY = ["batch", "run_id", "mover"]
# Sentinel wave number for single-step cases, which need no replay.
_ALONE = -1
_STEP = pa.schema(
    {
        **dict.fromkeys(["kind", "batch"], pa.string()),
        **dict.fromkeys(
            ["case", "run_id", "mover", "lowest_claim_id", "unknown", "since"],
            pa.int64(),
        ),
        **dict.fromkeys(["deposit", "amount"], pa.decimal128(28, 2)),
        **dict.fromkeys(["is_latest", "ends_case"], pa.bool_()),
    }
)


class ReleaseResult(NamedTuple):
    """Released claims, each with its `run_id`, `lead_claim_id` and `batch_total`, and the remaining open claims."""

    released: DataFrame
    open_claims: DataFrame


def screen_saves(events: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Return deduplicated saves of unconverted claims, with the batch key and an `opens` eligibility flag."""
    first_line = F.get("saved_lines", 0)
    is_valid = (
        has_batch_key()
        & ~F.col("refused_step").eqNullSafe("submit")
        & non_blank(first_line["bank_seq_no"])
    )
    exploded_saves = (
        claim_saves(events)
        .withColumns({name: first_line[name] for name in LINE_KEY})
        .withColumn("acceptable", is_valid)
        .withColumn("bank_seq_no", F.explode_outer("saved_lines.bank_seq_no"))
    )
    saves = (
        with_early_flag(exploded_saves, tables, settings)
        .groupBy("event_id", "run_id", *_CLAIM)
        .agg(F.bool_and(F.col("acceptable") & ~F.col("early")).alias("opens"))
    )
    return drop_matching(saves, get_claim_lineage(tables["receipt_line"]), "claim_id")


def get_latest_saves_per_run(saves: DataFrame) -> DataFrame:
    """Return the last committed save for each claim and run."""
    return saves.groupBy("claim_id", "run_id").agg(
        *last_values("event_id", *BATCH_KEY, "claimed_amount", "opens")
    )


def apply_saves(
    saves: DataFrame,
    tolerance: Decimal,
    open_claims: DataFrame | None = None,
    saves_per_task: int = SAVES_PER_TASK,
) -> ReleaseResult:
    """Apply saves, at most one per claim and run, to the open claims from earlier runs."""
    input_entries = saves.withColumn("batch", batch_token()).select(_ENTRY)
    if open_claims is not None:
        input_entries = input_entries.union(
            _open_claims_as_entries(open_claims.withColumn("batch", batch_token()))
        )
    entries = _with_resaved_claims(input_entries)
    steps = _stage_steps_by_wave(_with_cases(entries), saves_per_task)
    results = reduce(DataFrame.union, _replay_waves(steps, tolerance))
    release_exprs = [
        "run_id AS release_run_id",
        "lowest_claim_id AS lead_claim_id",
        "amount AS batch_total",
    ]
    releases = results.filter("kind = 'release'").selectExpr(
        "batch", "since", *release_exprs
    )
    members = results.filter("kind = 'member'").select(*_STEP_KEY, "since")
    is_balanced = F.expr(
        "unknown = 0 AND lowest_claim_id IS NOT NULL"
    ) & is_within_tolerance("amount", "deposit", tolerance)
    single_step_releases = steps.filter(
        (F.col("wave") == _ALONE) & (F.col("run_id") != _BEFORE_ALL_RUNS) & is_balanced
    )
    released_steps = lookup(members, releases, ["batch", "since"], "inner").drop(
        "since"
    )
    released_steps = released_steps.union(
        single_step_releases.selectExpr(*_STEP_KEY, *release_exprs)
    )
    released = lookup(
        entries.filter("opens"), released_steps, _STEP_KEY, "inner", null_safe=True
    )
    released = materialize(
        released.selectExpr(
            *_CLAIM, "release_run_id AS run_id", "lead_claim_id", "batch_total"
        )
    )
    still_open = entries.filter("opens AND is_latest").join(
        released, "claim_id", "left_anti"
    )
    return ReleaseResult(released, still_open.select(_CLAIM))


def replay(ledger: Ledger, settings: Settings) -> DataFrame:
    """Replay the full save history and summarise every batch.

    Open claims are written to `replayed_open_claim`. This matches the streaming job's `open_claim` table after the
    same saves, so the two can be reconciled.
    """
    saves = materialize(
        get_latest_saves_per_run(screen_saves(ledger["doc_event"], ledger, settings))
    )
    released, open_claims = apply_saves(saves, settings.tolerance)
    ledger.store(replayed_open_claim=open_claims)
    release_runs = released.selectExpr("claim_id", "run_id AS release_run_id")
    applied = lookup(saves.filter("opens"), release_runs, "claim_id").filter(
        ~holds(F.expr("run_id > release_run_id"))
    )
    is_open = F.col("stage") == "open"
    is_released = F.col("stage") == "released"
    stages = {
        "opened": applied.select(BATCH_KEY),
        "released": released,
        "open": ledger["replayed_open_claim"],
    }
    return (
        union_tagged("stage", stages)
        .groupBy(BATCH_KEY)
        .agg(
            F.count_if(F.col("claim_id") == F.col("lead_claim_id")).alias("releases"),
            F.count_if(is_released).alias("released_claims"),
            F.max("run_id").alias("last_release_run_id"),
            F.sort_array(F.collect_list(F.when(is_open, F.col("claim_id")))).alias(
                "open_claim_ids"
            ),
            total(F.when(is_open, F.col("claimed_amount"))).alias("open_total"),
        )
    )


def _open_claims_as_entries(open_claims: DataFrame) -> DataFrame:
    """Convert open claims to entries that sort before all runs and do not trigger a balance check."""
    return open_claims.withColumns(
        {"run_id": F.lit(_BEFORE_ALL_RUNS), "opens": F.lit(True)}
    ).select(_ENTRY)


def _with_resaved_claims(entries: DataFrame) -> DataFrame:
    """Add `mover` (the claim ID, if the claim has multiple entries) and `is_latest` (true for its last entry)."""
    resaved_claims = (
        entries.groupBy("claim_id")
        .agg(F.count("*").alias("entries"), F.max("run_id").alias("last_run_id"))
        .filter("entries > 1")
        .selectExpr("claim_id", "claim_id AS mover", "last_run_id")
    )
    is_latest = "mover IS NULL OR run_id = last_run_id AS is_latest"
    return materialize(
        lookup(entries, resaved_claims, "claim_id").selectExpr(
            *_ENTRY, "mover", is_latest
        )
    )


def _with_cases(entries: DataFrame) -> DataFrame:
    """Add the connected component ID as `case`, which is null if the entry cannot affect a release."""
    # Hash collisions are harmless: the colliding batches are just replayed by the same task.
    entries = entries.withColumn(
        "node", F.when(F.isnotnull("batch"), F.xxhash64("batch"))
    )
    claim_nodes = entries.filter(F.isnotnull("mover")).select("claim_id", "node")
    min_nodes = claim_nodes.groupBy("claim_id").agg(F.min("node").alias("home"))
    components = connected_components(
        materialize(lookup(claim_nodes, min_nodes, "claim_id").select("node", "home"))
    )
    keyed_entries = lookup(entries, min_nodes, "claim_id").withColumn(
        "node", F.coalesce("home", "node")
    )
    return salted_lookup(keyed_entries, components, "node").withColumn(
        "case", F.coalesce("component", "node")
    )


def _stage_steps_by_wave(case_entries: DataFrame, steps_per_task: int) -> DataFrame:
    """Aggregate entries into steps and materialize them partitioned by `wave`, never splitting a run within a case."""
    opens = F.col("opens")
    amount = F.col("claimed_amount")
    steps = (
        case_entries.filter(F.isnotnull("case"))
        .groupBy(
            "case",
            *_STEP_KEY,
            "is_latest",
            F.col("received_amount").cast(TOTAL_TYPE).alias("deposit"),
        )
        .agg(
            F.min(F.when(opens, F.col("claim_id"))).alias("lowest_claim_id"),
            total(F.when(opens, amount)).alias("amount"),
            F.count_if(opens & amount.isNull()).alias("unknown"),
        )
        .selectExpr(
            "*",
            f"run_id DIV {max(1, steps_per_task // 256)} AS span",
            "'save' AS kind",
            "0L AS since",
        )
    )
    case_window = Window.partitionBy("case")
    preceding_steps = F.sum("count").over(case_window.orderBy("span")) - F.col("count")
    wave = F.when(F.sum("count").over(case_window) == 1, _ALONE).otherwise(
        F.floor(preceding_steps / steps_per_task)
    )
    spans = steps.groupBy("case", "span").count().withColumn("wave", wave).drop("count")
    spans = spans.withColumn(
        "ends_case", F.col("wave") == F.max("wave").over(case_window)
    )
    return materialize(
        lookup(steps, spans, ["case", "span"], "inner"), partition_by=["wave"]
    )


def _replay_waves(steps: DataFrame, tolerance: Decimal) -> Iterator[DataFrame]:
    """Yield each wave's result, stopping once no further release is possible."""
    replay_cases = partial(_replay_cases, tolerance=tolerance)
    batch_stats = None
    state = steps.limit(0).select(_STEP.names)
    wave = 0
    last_wave = 0
    if not steps.filter("wave > 0").isEmpty():
        batches = steps.filter("wave >= 0 AND batch IS NOT NULL").groupBy("batch")
        batch_stats = batches.agg(
            F.max("wave").alias("last_wave"),
            total(F.least("amount", F.lit(0))).alias("refunds"),
        )
        batch_stats = materialize(batch_stats.filter("last_wave > 0"))
    while wave <= last_wave:
        wave_steps = (
            steps.filter(F.col("wave") == wave).select(_STEP.names).union(state)
        )
        sorted_steps = wave_steps.repartition("case").sortWithinPartitions(
            "case", "run_id"
        )
        result = materialize(
            sorted_steps.mapInArrow(replay_cases, from_arrow_schema(_STEP))
        )
        yield result
        state = result.filter("kind IN ('open', 'spent')")
        wave = wave + 1
        if batch_stats is not None:
            cannot_balance = (F.col("unknown") > 0) | (
                F.col("amount") + F.col("refunds") > F.col("deposit") + tolerance
            )
            candidates = batch_stats.join(
                state.filter(F.isnull("mover")), "batch", "left"
            ).filter(~holds(cannot_balance))
            last_wave = candidates.agg(F.max("last_wave")).first()[0] or 0


class _Step(NamedTuple):
    """One run's change to one batch, from either a single re-saved claim or all other claims aggregated.

    Input steps have `kind` "save". State passed between waves uses "open" for unreleased claims and "spent" for
    released claims whose later saves must be ignored. Output uses "release" for each release and "member" for each
    step that belongs to the release with the same `batch` and `since`, if there is one.
    """

    kind: str
    batch: str | None
    case: int
    run_id: int
    mover: int | None
    lowest_claim_id: int | None
    unknown: int
    since: int
    deposit: Decimal | None
    amount: Decimal
    is_latest: bool
    ends_case: bool


@dataclass
class _BatchState:
    """Totals of the claims opened in a batch since its last release. Only those with later saves are kept by ID."""

    since: int
    deposit: Decimal
    total: Decimal = Decimal(0)
    unknown: int = 0
    lowest_staying: int | None = None
    movers: dict[int, _Step] = field(default_factory=dict)

    def add(self, step: _Step) -> None:
        self.total += step.amount
        self.unknown += step.unknown
        if not step.is_latest:
            self.movers[step.mover] = step
        elif self.lowest_staying is None or step.lowest_claim_id < self.lowest_staying:
            self.lowest_staying = step.lowest_claim_id

    def withdraw(self, mover: int) -> _Step:
        step = self.movers.pop(mover)
        self.total -= step.amount
        self.unknown -= step.unknown
        return step

    def lead_if_covered(self, tolerance: Decimal) -> int | None:
        if self.unknown or abs(self.total - self.deposit) > tolerance:
            return None
        return min({*self.movers, self.lowest_staying} - {None}, default=None)


def _replay_cases(
    batches: Iterator[pa.RecordBatch], tolerance: Decimal
) -> Iterator[pa.RecordBatch]:
    steps = chain.from_iterable(
        map(_Step, *batch.to_pydict().values()) for batch in batches
    )
    results = chain.from_iterable(
        _replay_case(case, tolerance) for _, case in groupby(steps, attrgetter("case"))
    )
    while rows := list(islice(results, 10_000)):
        yield pa.record_batch(list(zip(*rows)), _STEP)


def _replay_case(steps: Iterable[_Step], tolerance: Decimal) -> Iterator[_Step]:
    batches: dict[str, _BatchState] = {}
    batch_by_claim: dict[int, str] = {}
    released_claims: dict[int, _Step] = {}
    for run_id, run_steps in groupby(steps, attrgetter("run_id")):
        affected_batches = set()
        for step in run_steps:
            if step.kind == "spent" or released_claims.pop(step.mover, None):
                if not step.is_latest:
                    released_claims[step.mover] = step._replace(kind="spent")
                continue
            if step.mover in batch_by_claim:
                batches[batch_by_claim.pop(step.mover)].withdraw(step.mover)
            if step.batch is None:
                continue
            batch = batches.setdefault(step.batch, _BatchState(run_id, step.deposit))
            if step.kind == "save" and run_id != _BEFORE_ALL_RUNS:
                affected_batches.add(step.batch)
            if step.lowest_claim_id is None:
                continue
            batch.add(step)
            if not step.is_latest:
                batch_by_claim[step.mover] = step.batch
            elif step.kind == "save":
                yield step._replace(kind="member", since=batch.since)
        for key in affected_batches:
            if (lead_claim_id := batches[key].lead_if_covered(tolerance)) is not None:
                batch = batches.pop(key)
                release = {
                    "batch": key,
                    "since": batch.since,
                    "lowest_claim_id": lead_claim_id,
                    "amount": batch.total,
                }
                yield step._replace(kind="release", **release)
                for claim_id, opening_step in batch.movers.items():
                    del batch_by_claim[claim_id]
                    released_claims[claim_id] = opening_step._replace(kind="spent")
                    yield opening_step._replace(kind="member", since=batch.since)
    if not step.ends_case:
        yield from released_claims.values()
        yield from chain.from_iterable(
            _emit_open_steps(step.case, key, batch) for key, batch in batches.items()
        )


def _emit_open_steps(case_id: int, key: str, batch: _BatchState) -> Iterator[_Step]:
    yield from (
        batch.withdraw(claim_id)._replace(kind="open")
        for claim_id in list(batch.movers)
    )
    totals = {
        "lowest_claim_id": batch.lowest_staying,
        "unknown": batch.unknown,
        "amount": batch.total,
    }
    flags = {"is_latest": True, "ends_case": False}
    yield _Step(
        "open",
        key,
        case_id,
        batch.since,
        mover=None,
        since=batch.since,
        deposit=batch.deposit,
        **totals,
        **flags,
    )
