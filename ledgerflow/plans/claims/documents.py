"""Build nested claim documents and cluster related claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import non_blank
from ledgerflow.operators.changes import nest_children
from ledgerflow.operators.components import group_by_shared_tokens
from ledgerflow.plans.claims.bank_info import COUNTERPARTY_COLUMNS
from ledgerflow.plans.receipts.lineage import get_claim_lineage
from ledgerflow.sources.ledger import Ledger
from ledgerflow.sources.schemas import CLAIM_DOCUMENT_SCHEMA
from ledgerflow.sources.tables import Tables


def build_claim_documents(tables: Tables) -> DataFrame:
    """Build one nested document per claim with its bank lines, allocation rows and linked receipt ids."""
    line = F.struct(
        "line_id", "bank_seq_no", "account_id", "settle_type_id", *COUNTERPARTY_COLUMNS
    )
    claims = nest_children(
        tables["claim"], tables["claim_line"], "claim_id", "bank_lines", line
    )
    claims = nest_children(
        claims,
        get_claim_lineage(tables["receipt_line"]),
        "claim_id",
        "receipt_ids",
        F.col("receipt_id"),
        distinct=True,
    )
    return claims.withColumn("details", F.coalesce("details", F.array())).to(
        CLAIM_DOCUMENT_SCHEMA
    )


def export_documents(ledger: Ledger) -> DataFrame:
    """Write all claim documents to `claim_document` and read them back with the declared schema."""
    ledger.store(claim_document=build_claim_documents(ledger))
    return ledger["claim_document"]


def cluster_claims_by_serial(lines: DataFrame) -> DataFrame:
    """Assign each claim to a cluster: the connected component of claims linked by shared bank serials."""
    claim_serials = lines.select(
        "claim_id",
        F.when(non_blank("bank_seq_no"), F.col("bank_seq_no")).alias("serial"),
    )
    clusters = group_by_shared_tokens(claim_serials, "claim_id", "serial")
    return clusters.selectExpr(
        "claim_id", "group_id AS cluster_id", "members AS claims", "tokens AS serials"
    )
