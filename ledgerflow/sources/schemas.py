"""Declared schemas for the source tables and the claim export."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DECIMAL = DecimalType(18, 2)
DAY = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array_type(**fields: DataType) -> ArrayType:
    return ArrayType(_struct_type(**fields))


_COUNTERPARTY_FIELDS = {"cp_account": TEXT, "cp_bank": TEXT, "cp_name": TEXT}
_DETAILS_TYPE = _struct_array_type(
    detail_id=ID, settle_type_id=ID, account_id=ID, **_COUNTERPARTY_FIELDS
)
_BANK_LINES_TYPE = _struct_array_type(
    line_id=ID,
    bank_seq_no=TEXT,
    account_id=ID,
    settle_type_id=ID,
    **_COUNTERPARTY_FIELDS,
)

SCHEMAS = {
    "bank_txn": _struct_type(
        txn_id=ID,
        bill_no=TEXT,
        org_id=ID,
        bank_seq_no=TEXT,
        txn_ts=TIMESTAMP,
        posting_date=DAY,
        credit_amount=DECIMAL,
        debit_amount=DECIMAL,
        currency=TEXT,
        account_no=TEXT,
        account_name=TEXT,
        cp_name=TEXT,
        cp_account=TEXT,
        cp_bank=TEXT,
        payer_id=ID,
        memo=TEXT,
        doc_status=TEXT,
        sync_status=INT,
        legacy_status=INT,
    ),
    "master_data": _struct_type(
        master_id=ID,
        kind=TEXT,
        code=TEXT,
        local_names=_struct_array_type(locale_id=INT, name=TEXT),
        doc_status=TEXT,
        forbid_status=TEXT,
    ),
    "payer": _struct_type(payer_id=ID, payer_code=TEXT, payer_name=TEXT),
    "claim": _struct_type(
        claim_id=ID,
        bill_no=TEXT,
        created_ts=TIMESTAMP,
        received_amount=DECIMAL,
        claimed_amount=DECIMAL,
        payer_id=ID,
        org_id=ID,
        doc_status=TEXT,
        details=_DETAILS_TYPE,
    ),
    "claim_line": _struct_type(
        line_id=ID,
        claim_id=ID,
        bank_seq_no=TEXT,
        account_id=ID,
        settle_type_id=ID,
        **_COUNTERPARTY_FIELDS,
    ),
    "receipt_line": _struct_type(
        line_id=ID,
        receipt_id=ID,
        receipt_date=DAY,
        section=TEXT,
        src_type=TEXT,
        src_id=ID,
        alt_src_id=TEXT,
        amount=DECIMAL,
        account_id=ID,
        **_COUNTERPARTY_FIELDS,
    ),
    "pay_bill": _struct_type(
        bill_id=ID,
        bill_type=TEXT,
        bill_no=TEXT,
        bill_date=DAY,
        org_id=ID,
        user_id=ID,
        amount=DECIMAL,
        workflow_id=TEXT,
        workflow_no=TEXT,
        notify_status=INT,
        bank_lines=_struct_array_type(line_id=ID, bank_status=TEXT),
    ),
    "workflow_ref": _struct_type(request_id=ID, workflow_no=TEXT),
    "purchase_order": _struct_type(
        po_id=ID,
        bill_no=TEXT,
        order_date=DAY,
        org_id=ID,
        order_lines=_struct_array_type(
            line_id=ID,
            seq=INT,
            material_id=ID,
            base_unit_id=ID,
            price_unit_id=ID,
            qty=DECIMAL,
            amount=DECIMAL,
        ),
        installments=_struct_array_type(
            installment_id=ID,
            seq=INT,
            ratio=DECIMAL,
            amount=DECIMAL,
            is_prepayment=INT,
            remarks=TEXT,
        ),
    ),
    "plan_staging": _struct_type(
        po_id=ID,
        seq=INT,
        ratio=DECIMAL,
        amount=DECIMAL,
        is_prepayment=INT,
        remarks=TEXT,
        material_id=ID,
        material_seq=INT,
        qty=DECIMAL,
        price=DECIMAL,
    ),
    "doc_event": _struct_type(
        event_id=ID,
        run_id=ID,
        event_ts=TIMESTAMP,
        operation=TEXT,
        user_id=ID,
        txn_id=ID,
        bill_type=TEXT,
        bill_id=ID,
        po_id=ID,
        claim_id=ID,
        bill_no=TEXT,
        received_amount=DECIMAL,
        claimed_amount=DECIMAL,
        payer_id=ID,
        org_id=ID,
        saved_lines=_BANK_LINES_TYPE,
        refused_step=TEXT,
        result_messages=ArrayType(TEXT),
        validation_errors=ArrayType(TEXT),
    ),
    "sync_log": _struct_type(
        log_id=ID,
        channel=TEXT,
        log_key=TEXT,
        request=TEXT,
        http_status=INT,
        response=TEXT,
        created_ts=TIMESTAMP,
        sync_ts=TIMESTAMP,
    ),
}

# Schema contract for consumers of the claim export.
CLAIM_DOCUMENT_SCHEMA = _struct_type(
    claim_id=ID,
    bill_no=TEXT,
    doc_status=TEXT,
    received_amount=DECIMAL,
    claimed_amount=DECIMAL,
    bank_lines=_BANK_LINES_TYPE,
    details=_DETAILS_TYPE,
    receipt_ids=ArrayType(ID),
)


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatch` unless the stored table has every declared column with its declared type.

    Extra columns are allowed, and structs within arrays may omit fields.
    """
    errors = []
    for column in SCHEMAS[table]:
        if column.name not in actual_schema.names:
            errors.append(f"{column.name} is missing")
        elif not _is_compatible_type(
            actual_schema[column.name].dataType, column.dataType
        ):
            actual = actual_schema[column.name].dataType.simpleString()
            expected = column.dataType.simpleString()
            errors.append(f"{column.name} is {actual} instead of {expected}")
    if errors:
        raise SchemaMismatch(f"table {table}: " + "; ".join(errors))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        common_fields = set(actual.names) & set(expected.names)
        return all(
            _is_compatible_type(actual[name].dataType, expected[name].dataType)
            for name in common_fields
        )
    return actual == expected
