"""DuckDB reference SQL for the daily writeback export, composed from the individual job queries."""

from ledgerflow.plans.bank.sql import BANK_FEED_SWEEP
from ledgerflow.plans.bills.sql import PAID_BILL_SWEEP
from ledgerflow.plans.claims.sql import CLAIM_DETAIL_SYNC, CLAIM_STATUS_ADVANCE
from ledgerflow.plans.orders.sql import INSTALLMENTS_AFTER_REBUILD
from ledgerflow.plans.receipts.sql import RECEIPTS_OF_SAVED_CLAIMS
from ledgerflow.plans.sql_terms import over

_APPROVED_CLAIMS = """
SELECT c.* REPLACE (if(a.claim_id IS NULL, doc_status, new_status) AS doc_status)
FROM claim c LEFT JOIN advanced a ON a.claim_id = c.claim_id
"""

HOST_WRITEBACK_EXPORT = f"""
WITH advanced AS ({CLAIM_STATUS_ADVANCE}), approved AS ({_APPROVED_CLAIMS}), swept AS (
    {over(BANK_FEED_SWEEP, claim="approved")}
), statuses(doc_type, doc_id, field, old_value, new_value) AS (
    SELECT 'claim', claim_id, 'doc_status', old_status, new_status FROM advanced
    UNION ALL
    SELECT 'bank_txn', txn_id, 'sync_status', t.sync_status::VARCHAR, s.sync_status::VARCHAR
    FROM swept s JOIN bank_txn t USING (txn_id)
    UNION ALL
    SELECT 'bank_txn', txn_id, 'legacy_status', t.legacy_status::VARCHAR, s.legacy_status::VARCHAR
    FROM swept s JOIN bank_txn t USING (txn_id)
    UNION ALL
    SELECT bill_type, bill_id, 'notify_status', old_status::VARCHAR, notify_status::VARCHAR FROM ({PAID_BILL_SWEEP})
)
SELECT *, NULL::BIGINT AS entries FROM statuses WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT 'claim', claim_id, 'details', NULL, NULL, count(*) FROM ({CLAIM_DETAIL_SYNC}) SEMI JOIN advanced USING (claim_id)
WHERE changed GROUP BY claim_id
UNION ALL
SELECT 'claim', unnest(claim_ids), 'receipt', NULL, NULL, 1 FROM ({RECEIPTS_OF_SAVED_CLAIMS})
UNION ALL
SELECT 'order', po_id, 'installments', NULL, NULL, count(*) FROM ({INSTALLMENTS_AFTER_REBUILD})
WHERE is_new GROUP BY po_id
"""
