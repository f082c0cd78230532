"""The command line: run a job against a ledger, query a ledger with SQL, or run a named query on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder, build_session
from ledgerflow.catalog import discover_queries
from ledgerflow.operators import senders
from ledgerflow.operators.delivery import Gateway, Sender
from ledgerflow.plans import dispatch, events, intake
from ledgerflow.plans.bank import audit, feed, records, statements
from ledgerflow.plans.bills import notices, workflows
from ledgerflow.plans.calls import history, reconcile
from ledgerflow.plans.claims import bank_info, documents, releases, saves
from ledgerflow.plans.host import changed_claims, daily, writeback
from ledgerflow.plans.models.classifiers import CLAIM_LIKELIHOOD, DELIVERY_FAILURE
from ledgerflow.plans.models.payer_suggestion import train_payer_model
from ledgerflow.plans.models.queries import EVALUATION_DAYS
from ledgerflow.plans.orders.installments import rebuild_plans
from ledgerflow.plans.receipts import bank_fields, conversion
from ledgerflow.sources.database import Database
from ledgerflow.sources.files import write_parquet
from ledgerflow.sources.overlay import MUTABLE_TABLES
from ledgerflow.streaming import (
    bank_feed,
    calls,
    claim_batches,
    deposit_claims,
    installments,
)


@dataclass(frozen=True)
class JobContext:
    """A job's runtime context, built from the CLI arguments and the configuration file."""

    ledger: Ledger
    settings: Settings
    args: argparse.Namespace
    config: dict

    def gateway(self, stub_sender: Sender) -> Gateway:
        """Return the configured gateway, or an offline stub with --rehearse. A ledger cannot mix the two modes."""
        mode, gateway = (
            ("rehearsed", Gateway(stub_sender))
            if self.args.rehearse
            else ("real", self._http_gateway())
        )
        if self.ledger.marks.get("calls", mode) != mode:
            raise SystemExit(
                f"{self.args.work} holds {self.ledger.marks['calls']} calls; use another --work folder"
            )
        self.ledger.commit(marks={"calls": mode})
        return gateway

    def on_actions(
        self,
        selection_handler: Callable[..., DataFrame],
        event_handler: Callable[..., DataFrame],
        *gateways: Gateway,
    ) -> DataFrame:
        """Process the documents in the --selection table if given, otherwise the unprocessed user actions."""
        if self.args.selection:
            return selection_handler(
                self.ledger,
                self.ledger.spark.read.parquet(self.args.selection),
                *gateways,
                self.settings,
            )
        return event_handler(
            self.ledger, self.ledger["doc_event"], *gateways, self.settings
        )

    def on_saves(
        self,
        func: Callable[[DataFrame], DataFrame],
        prepare: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `func` to the --selection table if given, otherwise to this job's new save events after `prepare`."""
        if self.args.selection:
            return func(self.ledger.spark.read.parquet(self.args.selection))
        job = self.args.job.replace("-", "_")
        return dispatch.process_new_saves(
            self.ledger, self.ledger["doc_event"], job, lambda df: func(prepare(df))
        )

    def take_in(self) -> DataFrame:
        """Ingest orders, claims and receipts from the --load directory."""
        if not self.args.load:
            raise SystemExit("take-in needs a --load folder")
        incoming_tables = TableFolder(self.ledger.spark, self.args.load)
        intake.take_in(
            self.ledger, incoming_tables, self.args.load_number, self.settings
        )
        return intake.build_intake_report(self.ledger)

    def reset_failed(self) -> DataFrame:
        """Reset the failed transactions listed in the --selection table."""
        if not self.args.selection:
            raise SystemExit(
                "bank-reset needs a --selection table with the txn_id of each transaction"
            )
        return feed.reset_failed(
            self.ledger,
            self.ledger.spark.read.parquet(self.args.selection),
            self.settings,
        )

    def reconcile_claims(self) -> DataFrame:
        """Reprocess saved claims that the host system has changed, and return the booked claims it withdrew."""
        saved_claims = events.latest_refusals(self.ledger["doc_event"])
        changed_claims.reconcile_claims(self.ledger, {}, saved_claims, self.settings)
        return self.ledger[changed_claims.WITHDRAWN_TABLE]

    def with_both_gateways(
        self, job: Callable[..., DataFrame | None]
    ) -> DataFrame | None:
        """Run a job that processes user actions and needs both the deposit and notice gateways."""
        gateways = map(
            self.gateway, (senders.rehearse_collection, senders.rehearse_notice)
        )
        return job(self.ledger, self.ledger["doc_event"], *gateways, self.settings)

    def stream(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.ledger.sources.stream(table, self.args.files_per_batch)

    def import_workflows(self) -> DataFrame:
        """Import the configured view from the workflow system's database."""
        options = dict(self._section("database"))
        view = options.pop("view")
        return workflows.import_workflows(self.ledger, Database(**options), view)

    def _http_gateway(self) -> Gateway:
        options = dict(self._section("gateway"))
        limits = {
            name: options.pop(name)
            for name in ("connections", "requests_per_task")
            if name in options
        }
        return Gateway(senders.HttpSender(**options), **limits)

    def _section(self, name: str) -> dict:
        if name not in self.config:
            raise SystemExit(
                f"{self.args.job} needs a [{name}] section in the --config file"
            )
        return self.config[name]


JOBS: dict[str, Callable[[JobContext], DataFrame | None]] = {
    "bank-sweep": lambda ctx: feed.sweep(
        ctx.ledger, ctx.gateway(senders.rehearse_collection), ctx.settings
    ),
    "bank-push": lambda ctx: ctx.on_actions(
        feed.manual_push,
        dispatch.handle_pushes,
        ctx.gateway(senders.rehearse_collection),
    ),
    "bank-reset": JobContext.reset_failed,
    "bank-recover": lambda ctx: feed.recover_statuses(ctx.ledger),
    "bank-outbox": lambda ctx: records.fill_outbox(ctx.ledger, ctx.settings),
    "load-statements": lambda ctx: statements.load_statements(ctx.ledger),
    "bill-sweep": lambda ctx: notices.sweep(
        ctx.ledger, ctx.gateway(senders.rehearse_notice), ctx.settings
    ),
    "bill-notice": lambda ctx: ctx.on_actions(
        notices.manual_notice,
        dispatch.handle_notices,
        ctx.gateway(senders.rehearse_notice),
    ),
    "bill-recover": lambda ctx: notices.recover(ctx.ledger, ctx.settings),
    "import-workflows": JobContext.import_workflows,
    "resend": lambda ctx: reconcile.resend_unaccepted(
        ctx.ledger, ctx.gateway(senders.rehearse_resend)
    ),
    "archive-calls": lambda ctx: history.compact_log(ctx.ledger),
    "apply-claim-saves": lambda ctx: ctx.on_saves(
        partial(saves.apply_saves, ctx.ledger), events.claim_saves
    ),
    "sync-claim-details": lambda ctx: bank_info.sync_details(ctx.ledger),
    "export-claims": lambda ctx: documents.export_documents(ctx.ledger),
    "replay-claim-batches": lambda ctx: releases.replay(ctx.ledger, ctx.settings),
    "convert-saved-claims": lambda ctx: ctx.on_saves(
        partial(conversion.process_saved_claims, ctx.ledger, settings=ctx.settings),
        events.latest_refusals,
    ),
    "convert-backlog": lambda ctx: conversion.convert_backlog(ctx.ledger, ctx.settings),
    "fill-receipts": lambda ctx: bank_fields.fill_bank_fields(ctx.ledger),
    "rebuild-plans": lambda ctx: ctx.on_actions(
        rebuild_plans, dispatch.handle_submissions
    ),
    "dispatch": lambda ctx: ctx.with_both_gateways(dispatch.dispatch),
    "day": lambda ctx: ctx.with_both_gateways(daily.run_day),
    "export-changes": lambda ctx: writeback.export_changes(ctx.ledger),
    "retire-changes": lambda ctx: ctx.ledger.retire_changes(*MUTABLE_TABLES),
    "reconcile-claims": JobContext.reconcile_claims,
    "take-in": JobContext.take_in,
    "train-claim-model": lambda ctx: CLAIM_LIKELIHOOD.train(
        ctx.ledger, ctx.settings.days_ago(EVALUATION_DAYS)
    ),
    "train-delivery-model": lambda ctx: DELIVERY_FAILURE.train(
        ctx.ledger, ctx.settings.days_ago(EVALUATION_DAYS)
    ),
    "train-payer-model": lambda ctx: train_payer_model(
        ctx.ledger, ctx.settings.days_ago(EVALUATION_DAYS)
    ),
    "stream-bank-feed": lambda ctx: bank_feed.route_bank_feed(
        ctx.ledger, ctx.stream("bank_txn"), ctx.settings
    ),
    "send-routed": lambda ctx: bank_feed.send_routed(
        ctx.ledger, ctx.gateway(senders.rehearse_collection), ctx.settings
    ),
    "stream-notice-status": lambda ctx: calls.track_notice_status(
        ctx.ledger, ctx.stream("sync_log")
    ),
    "stream-delivery-health": lambda ctx: calls.track_delivery_health(
        ctx.ledger, ctx.stream("sync_log")
    ),
    "stream-claim-batches": lambda ctx: claim_batches.release_claim_batches(
        ctx.ledger, ctx.stream("doc_event"), ctx.settings
    ),
    "convert-releases": lambda ctx: claim_batches.convert_releases(
        ctx.ledger, ctx.settings
    ),
    "stream-deposit-claims": lambda ctx: deposit_claims.pair_deposits_with_claims(
        ctx.ledger, ctx.stream("bank_txn"), ctx.stream("doc_event")
    ),
    "stream-plans": lambda ctx: installments.rebuild_submitted_plans(
        ctx.ledger, ctx.stream("doc_event"), ctx.settings
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the CLI arguments and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    config = (
        tomllib.loads(args.config.read_text(), parse_float=Decimal)
        if args.config
        else {}
    )
    settings = (
        Settings(**config.get("settings", {})) if args.config else SAMPLE_SETTINGS
    )
    if args.start_date is not None:
        settings = replace(settings, start_date=args.start_date)
    result = _run_command(args, settings, config)
    if result is not None and args.output:
        write_parquet(result, args.output)
    elif result is not None:
        result.show(args.rows, truncate=40)


def _run_command(
    args: argparse.Namespace, settings: Settings, config: dict
) -> DataFrame | None:
    spark = build_session()
    if args.command == "query":
        query = discover_queries()[args.name]
        options = (
            {"settings": settings}
            if "settings" in inspect.signature(query).parameters
            else {}
        )
        return query(spark, args.data, **options)
    ledger = Ledger(spark, args.data, args.work)
    if args.command == "compact":
        return ledger.compact(args.table)
    if args.command == "sql":
        for name in ledger.table_names():
            ledger[name].createOrReplaceTempView(name)
        audit.publish_audit_all(ledger, settings)
        audit.publish_audit_in_scope(ledger, settings)
        return spark.sql(args.statement)
    result = JOBS[args.job](JobContext(ledger, settings, args, config))
    history.publish_calls(ledger)
    return result


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--data", required=True, help="folder with the source tables"
    )
    common_args.add_argument(
        "--config", type=Path, help="TOML file; without one, the sample settings apply"
    )
    common_args.add_argument(
        "--start-date", help="first day for the sweeps; blank means no bound"
    )
    common_args.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    common_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    ledger_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    ledger_args.add_argument(
        "--work", required=True, help="folder that holds the changes and checkpoints"
    )

    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")
    query = commands.add_parser(
        "query",
        parents=[common_args],
        help="run a named query; nothing is sent or kept",
    )
    query.add_argument("name", choices=list(discover_queries()), metavar="name")
    sql = commands.add_parser(
        "sql", parents=[ledger_args], help="query a ledger's tables and audit views"
    )
    sql.add_argument("statement")
    compact = commands.add_parser(
        "compact", parents=[ledger_args], help="rewrite a table of many small additions"
    )
    compact.add_argument("table")
    run = commands.add_parser(
        "run", parents=[ledger_args], help="run a job and commit its changes"
    )
    run.add_argument("job", choices=list(JOBS))
    run.add_argument(
        "--selection",
        help="Parquet table with the ids to work on, in place of new user actions",
    )
    run.add_argument(
        "--load", help="folder with newly arrived orders, claims and receipt lines"
    )
    run.add_argument(
        "--load-number",
        type=int,
        default=1,
        help="number under which that load is reported",
    )
    run.add_argument(
        "--rehearse",
        action="store_true",
        help="answer calls offline; use a throwaway --work folder",
    )
    run.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch of a stream"
    )
    return parser
