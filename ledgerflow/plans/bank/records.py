"""Bank transaction payloads for the workflow system: records, request envelopes and the outbox."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import Settings
from ledgerflow.functions.clock import format_timestamp
from ledgerflow.functions.rules import decode, first_match
from ledgerflow.functions.text import encode_form_field, is_blank, empty_if_null
from ledgerflow.operators.joins import salted_lookup
from ledgerflow.operators.senders import FORM_FIELD
from ledgerflow.operators.sizing import repartition_if_small
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.plans.codes import COLLECTION, SYNCED
from ledgerflow.plans.master import local_name, with_master
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.tables import Tables

# The receiver's validation rules: required fields and maximum field lengths.
REQUIRED_FIELDS = (
    "org_name",
    "account_no",
    "txn_ts",
    "debit_amount",
    "bank_seq_no",
    "payer_code",
    "payer_name",
)
LENGTH_LIMITS = {
    "currency": 50,
    "payer_code": 100,
    "account_no": 200,
    "account_name": 200,
    "cp_name": 200,
    "cp_account": 200,
    "cp_bank": 200,
    "bank_seq_no": 200,
    "memo": 500,
    "org_name": 1000,
    "payer_name": 1000,
}


def collection_records(
    txns: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return a record of 24 string fields for each transaction whose organisation exists."""
    return (
        _with_parties(txns, tables, settings)
        .filter("org_exists")
        .select("txn_id", *_record_fields(settings))
    )


def find_missing_org_failures(txns: DataFrame, tables: Tables) -> DataFrame:
    """Return a failure row for each transaction that cannot be exported because its organisation is missing."""
    unmatched_txns = with_master(txns, tables, "org", org_exists=F.lit(True)).filter(
        F.isnull("org_exists")
    )
    return unmatched_txns.select(
        "txn_id", "bill_no", "org_id", F.lit("org_missing").alias("failure")
    )


def build_signed_requests(
    txns: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Build an outbox row with a signed JSON request for each transaction whose organisation exists."""
    return (
        _with_parties(txns, tables, settings)
        .filter("org_exists")
        .select(
            F.concat(F.lit(f"{COLLECTION}-"), "txn_id").alias("outbox_key"),
            F.lit(COLLECTION).alias("channel"),
            F.col("bill_no").alias("log_key"),
            _envelope(F.struct(*_record_fields(settings)), settings).alias("request"),
            F.lit("bank_txn").alias("doc_type"),
            F.col("txn_id").alias("doc_id"),
        )
    )


def signature(settings: Settings) -> str:
    """Compute the run's MD5 signature.

    It does not cover the request body, so it is computed on the driver, keeping the secret out of query plans.
    """
    string_to_sign = (
        f"{settings.system_id}{settings.secret}{settings.run_time:%Y%m%d%H%M%S}"
    )
    return hashlib.md5(string_to_sign.encode()).hexdigest()


def export_records(ledger: Ledger, settings: Settings) -> DataFrame:
    """Return all collection records, and write transactions with a missing organisation to `collection_failures`."""
    txns = ledger["bank_txn"]
    ledger.store(collection_failures=find_missing_org_failures(txns, ledger))
    return collection_records(txns, ledger, settings)


def fill_outbox(ledger: Ledger, settings: Settings) -> DataFrame:
    """Append form-encoded requests for unsent deposits not yet in `collection_outbox`, and return the full outbox."""
    unsent_txns = deposits(ledger).filter(~F.col("sync_status").eqNullSafe(SYNCED))
    if "collection_outbox" in ledger:
        unsent_txns = unsent_txns.join(
            ledger["collection_outbox"], "txn_id", "left_anti"
        )
    requests = build_signed_requests(
        repartition_if_small(unsent_txns), ledger, settings
    ).select(
        F.col("doc_id").alias("txn_id"),
        "outbox_key",
        "log_key",
        F.lit(signature(settings)).alias("signature"),
        "request",
        encode_form_field(FORM_FIELD, "request").alias("form_body"),
    )
    ledger.commit(
        added={"collection_outbox": ledger.write("collection_outbox", requests)}
    )
    return ledger["collection_outbox"]


def find_validation_errors(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row for each deposit field that the receiver would reject as missing or too long."""
    checks = []
    for name in dict.fromkeys([*REQUIRED_FIELDS, *LENGTH_LIMITS]):
        rules = []
        if name in REQUIRED_FIELDS:
            is_missing = is_blank(name) if name in LENGTH_LIMITS else F.isnull(name)
            rules.append((is_missing, _fault(name, "missing", F.lit(None).cast("int"))))
        if name in LENGTH_LIMITS:
            rules.append(
                (
                    F.length(name) > LENGTH_LIMITS[name],
                    _fault(name, "too_long", F.length(name)),
                )
            )
        checks.append(first_match(*rules))
    enriched_txns = _with_parties(deposits(tables), tables, settings)
    return enriched_txns.select("txn_id", F.inline(F.array(*checks))).filter(
        F.isnotnull("field")
    )


def _fault(field: str, error_type: str, length: Column) -> Column:
    return _build_struct(field=field, problem=error_type, length=length)


def _with_parties(txns: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    txns_with_org = with_master(
        txns,
        tables,
        "org",
        org_exists=F.lit(True),
        org_code=F.col("code"),
        org_name=local_name(settings.locale_id),
    )
    return salted_lookup(txns_with_org, tables["payer"], "payer_id")


def _record_fields(settings: Settings) -> list[Column]:
    # Field names and order must match the receiver's schema.
    fields = {
        "frzt": "org_name",
        "zh": "account_no",
        "zhmc": "account_name",
        "jysj": format_timestamp("txn_ts"),
        "jffsezq": F.col("debit_amount").cast("string"),
        "dffsesr": F.col("credit_amount").cast("string"),
        "bz": "currency",
        "dfhm": "cp_name",
        "dfzh": "cp_account",
        "dfkhjg": "cp_bank",
        "jzrq": F.col("posting_date").cast("string"),
        "zy": "memo",
        "remark": "memo",
        "jylsh": "bank_seq_no",
        "wrkje": F.lit("0"),
        "rkzt": F.lit("0"),
        "wwcwhdbs": F.lit("0"),
        "wwcwhdsj": F.lit(f"{settings.run_time:%Y-%m-%d %H:%M:%S}"),
        "sybm": "payer_code",
        "symc": "payer_name",
        "zh01": F.lit(""),
        "zhmc02": F.lit(""),
        "zhmc01": decode("org_code", settings.org_account_codes, ""),
        "khdasfcz": F.lit("0"),
    }
    return [empty_if_null(value).alias(name) for name, value in fields.items()]


def _envelope(record: Column, settings: Settings) -> Column:
    now = settings.run_time
    entry = _build_struct(
        operationinfo=_build_struct(
            operationDate=f"{now:%Y-%m-%d}",
            operator=settings.operator_id,
            operationTime=f"{now:%H:%M:%S}",
        ),
        mainTable=record,
        detail1=F.array(
            _build_struct(
                operate=_build_struct(action="SaveOrUpdate"), data=_build_struct()
            )
        ),
    )
    header = _build_struct(
        systemid=settings.system_id,
        currentDateTime=f"{now:%Y%m%d%H%M%S}",
        Md5=signature(settings),
    )
    return F.to_json(_build_struct(data=F.array(entry), header=header))


def _build_struct(**fields: Column | str) -> Column:
    """Build a struct from columns and string literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
