"""DuckDB reference queries for the deposit reports, with exact values for the two approximate reports."""

from ledgerflow.plans.sql_terms import (
    IS_CLAIMED,
    DEPOSIT_CALLS,
    FIRST_LINES,
    LINEAGE,
    ORGS,
    non_blank_sql,
)

_FIRST_IMPORTS = f"""
SELECT *, count(*) OVER (PARTITION BY bank_seq_no) AS imports
FROM bank_txn
WHERE credit_amount > 0 AND {non_blank_sql("bank_seq_no")}
QUALIFY txn_id = min(txn_id) OVER (PARTITION BY bank_seq_no)
"""
_CITING_CLAIMS = f"""
SELECT c.*, bank_seq_no FROM claim c JOIN ({FIRST_LINES}) USING (claim_id) WHERE {non_blank_sql("bank_seq_no")}
"""
_UNCLAIMED = f"SELECT * FROM bank_txn t WHERE credit_amount > 0 AND doc_status = 'C' AND NOT {IS_CLAIMED}"
_FIRST_ACCEPTED = f"(SELECT min(created_ts) FROM ({DEPOSIT_CALLS}) WHERE accepted AND log_key = t.bill_no)"

DEPOSIT_CLAIM_COVERAGE = f"""
SELECT bank_seq_no, txn_id, imports, credit_amount, count(claim_id) AS claims,
       coalesce(sum(claimed_amount), 0)::DECIMAL(28, 2) AS claimed_total,
       (credit_amount - claimed_total)::DECIMAL(28, 2) AS open_amount,
       CASE WHEN claims = 0 THEN 'unclaimed' WHEN open_amount > 0.01 THEN 'partly' WHEN open_amount < -0.01 THEN 'over'
            ELSE 'covered' END AS state
FROM ({_FIRST_IMPORTS}) LEFT JOIN ({_CITING_CLAIMS} AND doc_status IN ('B', 'C')) USING (bank_seq_no)
GROUP BY bank_seq_no, txn_id, imports, credit_amount
"""

CLAIM_DEPOSIT_MISMATCHES = f"""
WITH pairs AS (
    SELECT claim_id, txn_id, received_amount, credit_amount, c.org_id AS claim_org, d.org_id AS deposit_org,
           c.payer_id AS claim_payer, d.payer_id AS deposit_payer
    FROM ({_CITING_CLAIMS}) c LEFT JOIN ({_FIRST_IMPORTS}) d USING (bank_seq_no)
)
SELECT claim_id, 'unknown_serial' AS problem, txn_id FROM pairs WHERE txn_id IS NULL
UNION ALL
SELECT claim_id, 'amount', txn_id FROM pairs
WHERE txn_id IS NOT NULL AND (received_amount IS NULL OR abs(received_amount - credit_amount) > 0.01)
UNION ALL
SELECT claim_id, 'org', txn_id FROM pairs WHERE claim_org > 0 AND deposit_org > 0 AND claim_org <> deposit_org
UNION ALL
SELECT claim_id, 'payer', txn_id FROM pairs WHERE claim_payer > 0 AND deposit_payer > 0 AND claim_payer <> deposit_payer
"""

UNCLAIMED_DEPOSIT_AGING = f"""
SELECT *, amount::DOUBLE / (sum(amount) OVER (PARTITION BY org_id, currency))::DOUBLE AS share
FROM (
    SELECT org_id, currency,
           CASE WHEN age > 180 THEN 'over_180' WHEN age > 90 THEN '91-180' WHEN age > 60 THEN '61-90'
                WHEN age > 30 THEN '31-60' WHEN age IS NULL THEN 'unknown' ELSE '0-30' END AS bucket,
           count(*) AS deposits, sum(credit_amount)::DECIMAL(28, 2) AS amount, min(txn_ts) AS oldest_ts
    FROM (SELECT *, DATE '2027-01-01' - txn_ts::DATE AS age FROM ({_UNCLAIMED}))
    GROUP BY ALL
)
"""

TOP_UNCLAIMED_DEPOSITS = f"""
SELECT org_id, currency,
       (row_number() OVER (PARTITION BY org_id, currency ORDER BY credit_amount DESC, txn_id))::INT AS position,
       txn_id, credit_amount, txn_ts, cp_name
FROM ({_UNCLAIMED})
WHERE org_id IN (SELECT master_id FROM ({ORGS} AND doc_status = 'C' AND forbid_status = 'A'))
QUALIFY position <= 5
"""

DEPOSIT_TO_RECEIPT_TRACE = f"""
WITH progress AS (
    SELECT bank_seq_no, count(DISTINCT claim_id) AS claims, min(created_ts) AS first_claim_ts,
           count(DISTINCT receipt_id) AS receipts, min(receipt_date) AS first_receipt_date
    FROM claim JOIN claim_line USING (claim_id) LEFT JOIN ({LINEAGE}) ON src_id = claim_id
    WHERE {non_blank_sql("bank_seq_no")}
    GROUP BY bank_seq_no
)
SELECT txn_id,
       CASE WHEN p.receipts > 0 THEN 'receipted' WHEN p.claims > 0 THEN 'claimed' WHEN sent_ts IS NOT NULL THEN 'sent'
            ELSE 'new' END AS stage,
       sent_ts, coalesce(p.claims, 0) AS claims, first_claim_ts, coalesce(p.receipts, 0) AS receipts,
       first_receipt_date, (first_receipt_date - txn_ts::DATE)::INT AS days_to_receipt
FROM (SELECT *, {_FIRST_ACCEPTED} AS sent_ts FROM bank_txn t WHERE credit_amount > 0)
LEFT JOIN progress p USING (bank_seq_no)
"""

DELIVERY_DELAYS = f"""
SELECT org_id, floor(date_diff('microsecond', txn_ts, accepted_ts) / 1e6)::BIGINT AS seconds
FROM (SELECT *, {_FIRST_ACCEPTED} AS accepted_ts FROM bank_txn t WHERE credit_amount > 0)
WHERE seconds IS NOT NULL
"""

EXACT_DISTINCT_COUNTERPARTIES = f"""
SELECT CASE WHEN org_id IS NULL THEN 'all' WHEN month IS NULL THEN 'org' ELSE 'org_month' END AS level,
       org_id, month, count(*) AS deposits, count(DISTINCT cp_account) AS counterparties
FROM (
    SELECT *, date_trunc('month', txn_ts)::DATE AS month FROM bank_txn
    WHERE credit_amount > 0 AND org_id > 0 AND txn_ts IS NOT NULL AND {non_blank_sql("cp_account")}
)
GROUP BY ROLLUP (org_id, month)
HAVING count(*) > 0
"""

DEPOSIT_AUDIT_SAMPLE = """
SELECT txn_id, org_id, sync_status,
       (row_number() OVER (PARTITION BY org_id, sync_status ORDER BY md5('audit-' || txn_id), txn_id))::INT AS position,
       count(*) OVER (PARTITION BY org_id, sync_status) AS stratum_rows, credit_amount
FROM bank_txn
WHERE credit_amount > 0
QUALIFY position <= 10
"""

UNUSUAL_DEPOSITS = """
WITH centred AS (
    SELECT *, quantile_disc(credit_amount, 0.5) OVER (PARTITION BY payer_id, currency) AS median_amount,
           count(*) OVER (PARTITION BY payer_id, currency) AS deposits
    FROM bank_txn
    WHERE credit_amount > 0 AND payer_id > 0
)
SELECT txn_id, payer_id, credit_amount, median_amount,
       (quantile_disc(abs(credit_amount - median_amount), 0.5) OVER (PARTITION BY payer_id, currency))::DECIMAL(18, 2)
           AS deviation,
       deposits
FROM centred
WHERE deposits >= 20
QUALIFY deviation > 0 AND credit_amount - median_amount > 10 * deviation
"""

MONTHLY_BANK_TO_BOOK = f"""
WITH counted AS (
    SELECT * FROM bank_txn WHERE credit_amount > 0
    QUALIFY NOT {non_blank_sql("bank_seq_no")} OR txn_id = min(txn_id) OVER (PARTITION BY bank_seq_no)
), moves AS (
    SELECT org_id, currency, date_trunc('month', txn_ts)::DATE AS month, credit_amount AS deposited FROM counted
    UNION ALL BY NAME
    SELECT d.org_id, d.currency, date_trunc('month', receipt_date)::DATE AS month,
           if(d.txn_id IS NULL, 0, r.amount) AS booked, if(d.txn_id IS NULL, r.amount, 0) AS unmatched
    FROM ({LINEAGE}) r
    LEFT JOIN ({FIRST_LINES}) l ON l.claim_id = r.src_id
    LEFT JOIN (SELECT * FROM counted WHERE {non_blank_sql("bank_seq_no")}) d ON d.bank_seq_no = l.bank_seq_no
), months AS (
    SELECT org_id, currency, month, count(deposited) AS deposits, coalesce(sum(deposited), 0) AS deposited,
           coalesce(sum(booked), 0) AS booked, coalesce(sum(unmatched), 0) AS unmatched
    FROM moves GROUP BY ALL
)
SELECT *, closing - deposited + booked AS opening
FROM (
    SELECT *, sum(deposited - booked) OVER (PARTITION BY org_id, currency ORDER BY month NULLS FIRST) AS closing
    FROM months
)
"""
