"""DuckDB reference SQL for the counterparty check."""

from ledgerflow.plans.sql_terms import non_blank_sql, trim_sql

COUNTERPARTY_MASTER_CHECK = f"""
SELECT txn_id, count(p.payer_id) AS namesakes, min(p.payer_id) AS name_payer_id,
       CASE WHEN NOT {non_blank_sql("cp_name")} THEN 'no_name' WHEN count(p.payer_id) = 0 THEN 'not_in_master'
            WHEN bool_or(p.payer_id = t.payer_id) THEN 'confirmed'
            WHEN t.payer_id IN (SELECT payer_id FROM payer) THEN 'other_payer' ELSE 'payer_missing' END AS finding
FROM bank_txn t LEFT JOIN payer p ON nullif({trim_sql("payer_name")}, '') = {trim_sql("cp_name")}
WHERE credit_amount > 0
GROUP BY txn_id, cp_name, t.payer_id
"""
