"""Tests for reading source tables and committing to a ledger."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerflow import Ledger, TableFolder
from ledgerflow.plans.bank.statements import load_statements
from ledgerflow.sources.files import checkpoint_root, scratch_folder
from ledgerflow.sources.ledger import MAX_KEYED_FOLDERS
from ledgerflow.sources.schemas import SchemaMismatch
from tests.support import add_file, assert_same_rows, index_by_key, reopen_ledger


def test_missing_table_raises(spark, tmp_path):
    tables = TableFolder(spark, tmp_path)
    for read in (tables.__getitem__, tables.stream):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read("bank_txn")


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda table: table.drop_columns("memo"), "memo is missing"),
        (
            lambda table: table.set_column(
                0, "txn_id", table["txn_id"].cast(pa.string())
            ),
            "txn_id is string",
        ),
    ],
)
def test_job_raises_on_schema_mismatch(spark, sample_dir, tmp_path, damage, complaint):
    pq.write_table(
        damage(pq.read_table(Path(sample_dir) / "bank_txn.parquet")),
        tmp_path / "bank_txn.parquet",
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        load_statements(Ledger.trial(spark, tmp_path))


def test_written_rows_are_invisible_until_committed(spark, ledger_of):
    ledger = ledger_of(claim=[{"claim_id": 1}])
    staged = ledger.write_loaded("claim", spark.range(1, 3).toDF("claim_id"))
    assert reopen_ledger(ledger)["claim"].count() == 1
    ledger.commit(added=staged, marks={"loads": 1})
    assert (reopen_ledger(ledger)["claim"].count(), reopen_ledger(ledger).marks) == (
        2,
        {"loads": 1},
    )
    assert ledger.sources["claim"].count() == 1


def test_stored_table_cannot_shadow_source_table(ledger_of):
    ledger = ledger_of()
    with pytest.raises(ValueError, match="would hide"):
        ledger.store(payer=ledger["payer"])


def test_commit_from_stale_snapshot_fails(ledger_of):
    first_writer = ledger_of()
    second_writer = reopen_ledger(first_writer)
    first_writer.commit(marks={"winner": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit(marks={"winner": 2})
    assert reopen_ledger(first_writer).marks == {"winner": 1}


def test_keyed_upsert_replaces_all_earlier_rows_with_same_key(spark, ledger_of):
    ledger = ledger_of()
    last_value = MAX_KEYED_FOLDERS + 1
    for i in range(last_value + 1):
        df = spark.sql(f"VALUES (0, {i}), (0, {i}), ({i + 1}, {i}) AS (key, value)")
        ledger.commit(
            added={"keyed": ledger.write("keyed", df.coalesce(1), key=["key"])}
        )
    expected = [{"key": 0, "value": last_value}] * 2 + [
        {"key": i + 1, "value": i} for i in range(last_value + 1)
    ]
    assert_same_rows(reopen_ledger(ledger)["keyed"], expected)
    ledger.compact("keyed")
    assert_same_rows(ledger["keyed"], expected)


def test_update_writes_only_changed_rows_and_preserves_prior_updates_and_new_source_rows(
    spark, ledger_of
):
    ledger = ledger_of(
        claim=[{"claim_id": i, "bill_no": "old", "doc_status": "A"} for i in range(3)]
    )
    for change in (
        "0L claim_id, 'C' doc_status",
        "0L claim_id, string(NULL) bill_no",
        "1L claim_id, 'new' bill_no",
    ):
        staged = ledger.write_update("claim", spark.sql(f"SELECT {change}"))
        ledger.commit(added=staged)
        assert ledger.read(*staged.values()).count() == 1
    add_file(ledger.sources.data_dir, "claim", [{"claim_id": 3, "bill_no": "late"}])
    actual = index_by_key(
        reopen_ledger(ledger)["claim"], "claim_id", "bill_no", "doc_status"
    )
    assert actual == {
        0: (None, "C"),
        1: ("new", "A"),
        2: ("old", "A"),
        3: ("late", None),
    }


def test_scratch_folder_is_under_checkpoint_root(spark):
    assert scratch_folder(spark).startswith(checkpoint_root(spark))


def test_multipart_folder_reads_only_committed_parts_without_duplicates(
    spark, ledger_of
):
    ledger, staged = ledger_of(), None
    ledger.store(calls=spark.range(2))
    for start in (2, 4):
        staged = ledger.write_part("calls", spark.range(start, start + 2), staged)
        ledger.commit(added={"calls": staged})
    ledger.write_part("calls", spark.range(100, 102), staged)

    restarted = Ledger(spark, ledger.sources.data_dir, ledger.work_dir)
    restarted.commit(added={"calls": restarted.write_part("calls", spark.range(6, 8))})
    assert sorted(row.id for row in restarted["calls"].collect()) == list(range(8))
    restarted.compact("calls")
    assert sorted(row.id for row in restarted["calls"].collect()) == list(range(8))
