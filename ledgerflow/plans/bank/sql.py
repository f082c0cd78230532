"""DuckDB SQL reference implementations of the bank transaction queries."""

from ledgerflow.plans.sql_terms import (
    ACTIVE_KEYWORDS,
    CANDIDATES,
    IS_CLAIMED,
    DEPOSIT_CALLS,
    HAS_LITERAL_KEYWORD,
    IS_LATEST_CALL,
    NAMED_MASTER,
    OPEN_DEPOSITS,
    ORGS,
    non_blank_sql,
    trim_sql,
)

_MATCHING_PATTERNS = (
    f"SELECT 1 FROM ({ACTIVE_KEYWORDS}) k WHERE t.memo LIKE '%' || k.code || '%'"
)

_GATED = f"""
SELECT t.*, o.code AS org_code, coalesce(t.sync_status, 0) AS s,
       o.doc_status <> 'C' OR o.forbid_status <> 'A' AS org_inactive,
       CASE t.doc_status WHEN 'A' THEN 'draft' WHEN 'B' THEN 'in_review' WHEN 'C' THEN 'approved'
            WHEN 'D' THEN 're_review' ELSE t.doc_status END AS doc_label,
       CASE s WHEN 0 THEN 'not_synced' WHEN 1 THEN 'synced' WHEN 2 THEN 'failed' WHEN 3 THEN 'excluded'
            ELSE s::VARCHAR END AS sync_label,
       if(o.code IN ('102', '104', '108') AND o.doc_status = 'C' AND o.forbid_status = 'A', 1, 0) AS g1,
       if(t.credit_amount > 0, 1, 0) AS g2,
       if(t.doc_status = 'C', 1, 0) AS g3,
       if({IS_CLAIMED}, 0, 1) AS g4,
       if(t.cp_name = 'Affiliate Co', 0, 1) AS g5,
       if(EXISTS ({_MATCHING_PATTERNS} AND k.code <> ''), 1, 0) AS g6,
       if(EXISTS ({_MATCHING_PATTERNS}), 1, 0) AS any_pattern
FROM bank_txn t LEFT JOIN ({ORGS}) o ON o.master_id = t.org_id
"""

_AUDIT_COLUMNS = """
txn_id, bill_no, txn_ts, memo, cp_name, bank_seq_no, credit_amount, debit_amount, org_code, doc_label,
g1, g2, g3, g4, g5
"""
_STATUS_REASON = "CASE s WHEN 1 THEN 'already_synced' WHEN 2 THEN 'last_failed' WHEN 3 THEN 'excluded' ELSE '' END"

BANK_AUDIT_ALL = f"""
SELECT {_AUDIT_COLUMNS}, g6, sync_status, sync_label, if(s = 1, 1, 0) AS is_synced,
       (SELECT max(sync_ts) FROM sync_log WHERE log_key = bill_no) AS last_sync_ts,
       if(s = 0, g1 * g2 * g3 * g4 * g5 * g6, 0) AS auto_ok,
       if(s <> 1, g1 * g2 * g4, 0) AS manual_ok,
       CASE WHEN org_code IS NULL THEN 'org_missing'
            WHEN org_code NOT IN ('102', '104', '108') THEN 'org_not_allowed(' || org_code || ')'
            WHEN org_inactive THEN 'org_inactive'
            WHEN g2 = 0 THEN 'no_credit'
            WHEN g4 = 0 THEN 'claimed'
            ELSE {_STATUS_REASON} END AS block_reason
FROM ({_GATED})
"""

BANK_AUDIT_IN_SCOPE = f"""
SELECT {_AUDIT_COLUMNS}, any_pattern AS g6, if(EXISTS ({ACTIVE_KEYWORDS}), 1, 0) AS rules_configured,
       sync_status, sync_label, if(s = 1, 1, 0) AS is_synced, NULL::TIMESTAMP AS last_sync_ts,
       if(s = 0, g2 * g3 * g4 * g5 * any_pattern, 0) AS auto_ok,
       if(s <> 1, g2 * g4, 0) AS manual_ok,
       CASE WHEN g2 = 0 THEN 'no_credit' WHEN doc_status <> 'C' THEN 'not_approved' WHEN g4 = 0 THEN 'claimed'
            WHEN g5 = 0 THEN 'counterparty_excluded' WHEN any_pattern = 0 THEN 'no_keyword'
            ELSE {_STATUS_REASON} END AS auto_reason,
       CASE WHEN g2 = 0 THEN 'no_credit' WHEN g4 = 0 THEN 'claimed' WHEN s = 1 THEN 'already_synced'
            ELSE '' END AS manual_reason
FROM ({_GATED})
WHERE g1 = 1
ORDER BY txn_ts DESC NULLS LAST, txn_id
"""

BANK_MISSING_KEYWORD = f"""
SELECT txn_id, bill_no, org_code, txn_ts, credit_amount, cp_name, memo, sync_status
FROM ({_GATED})
WHERE g1 * g2 * g3 * g4 * g5 = 1 AND g6 = 0 AND s <> 1
"""

BANK_STUCK_TRANSACTIONS = f"""
SELECT txn_id, bill_no, org_code, txn_ts, credit_amount, sync_status,
       (DATE '2027-01-01' - txn_ts::DATE)::INT AS waiting_days
FROM ({BANK_AUDIT_ALL})
WHERE auto_ok = 1
"""

BANK_FAILED_TRANSACTIONS = f"""
SELECT txn_id, bill_no, o.code AS org_code, credit_amount, coalesce(c.calls, 0) AS calls,
       c.created_ts AS last_call_ts, c.http_status AS last_http_status, c.response AS last_response
FROM bank_txn t
LEFT JOIN ({ORGS}) o ON o.master_id = t.org_id
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY log_key) AS calls FROM ({DEPOSIT_CALLS}) QUALIFY {IS_LATEST_CALL}
) c ON c.log_key = t.bill_no
WHERE sync_status = 2
"""

BLOCK_REASON_COUNTS = f"""
SELECT block_reason, count(*) AS txns, (row_number() OVER (ORDER BY count(*) DESC, block_reason))::INT AS position
FROM ({BANK_AUDIT_ALL})
WHERE block_reason <> ''
GROUP BY block_reason
"""

BANK_GATE_FUNNEL = f"""
SELECT org_id, date_trunc('month', txn_ts)::DATE AS month, count(*) AS txns,
       sum(g1)::BIGINT AS org_allowed,
       sum(g1 * g2)::BIGINT AS with_credit,
       sum(g1 * g2 * g3)::BIGINT AS approved,
       sum(g1 * g2 * g3 * g4)::BIGINT AS unclaimed,
       sum(g1 * g2 * g3 * g4 * g5)::BIGINT AS not_excluded,
       sum(g1 * g2 * g3 * g4 * g5 * g6)::BIGINT AS with_keyword,
       sum(g1 * g2 * g3 * g4 * g5 * g6 * if(s = 1, 1, 0))::BIGINT AS synced
FROM ({_GATED})
GROUP BY ALL
"""

KEYWORD_HIT_COUNTS = f"""
SELECT k.code AS keyword, count(*) AS hits, (row_number() OVER (ORDER BY count(*) DESC, k.code))::INT AS position
FROM bank_txn t JOIN ({ACTIVE_KEYWORDS}) k ON t.memo LIKE '%' || k.code || '%'
WHERE t.doc_status = 'C' AND credit_amount > 0 AND sync_status = 0 AND cp_name IS DISTINCT FROM 'Affiliate Co'
GROUP BY k.code
"""

KEYWORD_RULE_IMPACT = f"""
WITH rules AS (
    SELECT master_id AS rule_id, code, {trim_sql("code")} AS text,
           coalesce(doc_status = 'C' AND forbid_status = 'A', false) AS active
    FROM master_data WHERE kind = 'keyword'
), hits AS (
    SELECT txn_id, rule_id, active
    FROM ({CANDIDATES}) JOIN rules ON text <> '' AND contains(memo, text)
    WHERE lower(cp_name) IS DISTINCT FROM 'affiliate co'
)
SELECT rule_id, code AS keyword, active,
       (SELECT count(*) FROM hits h WHERE h.rule_id = r.rule_id) AS matches,
       (SELECT count(*) FROM hits h WHERE h.rule_id = r.rule_id AND NOT EXISTS (
           SELECT 1 FROM hits rival WHERE rival.txn_id = h.txn_id AND rival.active AND rival.rule_id <> h.rule_id
       )) AS decisive
FROM rules r
"""

SWEEP_AUDIT_DISAGREEMENTS = f"""
SELECT txn_id, job_status AND job_name AND job_keyword AS job_sends, view_name AND view_keyword AS view_allows,
       NOT job_status AS status_differs, job_name <> view_name AS name_differs,
       job_keyword <> view_keyword AS keyword_differs
FROM (
    SELECT txn_id, sync_status IS NOT NULL AS job_status,
           lower(cp_name) IS DISTINCT FROM 'affiliate co' AS job_name,
           cp_name IS DISTINCT FROM 'Affiliate Co' AS view_name,
           {HAS_LITERAL_KEYWORD} AS job_keyword, EXISTS ({_MATCHING_PATTERNS}) AS view_keyword
    FROM ({OPEN_DEPOSITS}) t
    WHERE coalesce(sync_status, 0) = 0
)
WHERE job_sends <> view_allows
"""

FREQUENT_HELD_MEMO_TERMS = rf"""
WITH waiting AS (
    SELECT txn_id, memo, count(*) OVER () AS held
    FROM ({CANDIDATES}) t
    WHERE lower(cp_name) IS DISTINCT FROM 'affiliate co' AND NOT {HAS_LITERAL_KEYWORD}
)
SELECT term, count(DISTINCT txn_id) AS estimate, held
FROM (SELECT txn_id, held, unnest(regexp_split_to_array(memo, '\PL+')) AS term FROM waiting)
WHERE length(term) >= 2
GROUP BY term, held
HAVING estimate * 50 >= held
"""

_STATUSES_AFTERWARDS = """
CASE outcome WHEN 'sent' THEN 1 WHEN 'failed' THEN 2 WHEN 'excluded' THEN 3 ELSE sync_status END AS sync_status,
CASE outcome WHEN 'sent' THEN 1 WHEN 'failed' THEN 2 WHEN 'excluded' THEN 2 ELSE legacy_status END AS legacy_status
"""

BANK_FEED_SWEEP = f"""
SELECT txn_id, bill_no, outcome, {_STATUSES_AFTERWARDS}
FROM (
    SELECT *, CASE WHEN lower(cp_name) = 'affiliate co' THEN 'excluded' WHEN NOT {HAS_LITERAL_KEYWORD} THEN 'held'
                   WHEN {non_blank_sql("bank_seq_no")} THEN 'sent' ELSE 'failed' END AS outcome
    FROM ({CANDIDATES}) t
    WHERE txn_ts >= TIMESTAMP '2026-04-01' AND EXISTS ({ACTIVE_KEYWORDS} AND {non_blank_sql("code")})
)
"""

BANK_SWEEP_PREVIEW = f"""
SELECT txn_id, t.bill_no, org_code, credit_amount, cp_name, memo,
       CASE outcome WHEN 'excluded' THEN 'exclude' WHEN 'held' THEN 'hold' ELSE 'send' END AS route
FROM ({CANDIDATES}) t JOIN ({BANK_FEED_SWEEP}) USING (txn_id)
"""

_PUSHES = "SELECT * FROM doc_event WHERE operation = 'bank_push' AND txn_id IS NOT NULL"

BANK_MANUAL_PUSH = f"""
SELECT txn_id, outcome, {_STATUSES_AFTERWARDS}
FROM (
    SELECT *, CASE WHEN g1 IS NULL THEN 'not_found' WHEN g1 = 0 THEN 'org_not_allowed' WHEN g2 = 0 THEN 'no_credit'
                   WHEN g4 = 0 AND {non_blank_sql("bank_seq_no")} THEN 'claimed' WHEN s = 1 THEN 'already_synced'
                   WHEN {non_blank_sql("bank_seq_no")} THEN 'sent' ELSE 'failed' END AS outcome
    FROM (SELECT DISTINCT txn_id FROM ({_PUSHES})) LEFT JOIN ({_GATED}) USING (txn_id)
)
"""

MANUAL_PUSH_RUN_SUMMARY = f"""
SELECT run_id, min(event_ts) AS started_ts, count(DISTINCT txn_id) AS selected,
       count(DISTINCT txn_id) FILTER (outcome IN ('sent', 'failed')) AS passed,
       count(DISTINCT txn_id) FILTER (outcome NOT IN ('sent', 'failed')) AS rejected,
       first(txn_id ORDER BY event_id) FILTER (outcome NOT IN ('sent', 'failed')) AS first_rejected_txn_id
FROM ({_PUSHES}) JOIN ({BANK_MANUAL_PUSH}) USING (txn_id)
GROUP BY run_id
"""

BANK_FEED_RECOVERY = f"""
SELECT txn_id, t.sync_status AS old_status, if(bool_or(accepted), 1, 2) AS sync_status,
       if(bool_or(accepted), 1, 2) AS legacy_status, count(*) AS calls, max(created_ts) AS last_call_ts
FROM bank_txn t JOIN ({DEPOSIT_CALLS}) ON log_key = bill_no
GROUP BY txn_id, t.sync_status
HAVING coalesce(t.sync_status, 0) = 0 OR (t.sync_status = 2 AND bool_or(accepted))
"""

BANK_STATEMENT_LOAD = f"""
WITH checked AS (
    SELECT *, coalesce(credit_amount, 0) AS credit, coalesce(debit_amount, 0) AS debit,
           CASE WHEN txn_ts IS NULL THEN 'no_time'
                WHEN NOT EXISTS ({ORGS} AND master_id = org_id) THEN 'unknown_org'
                WHEN NOT {non_blank_sql("bank_seq_no")} THEN 'no_serial'
                WHEN credit = 0 AND debit = 0 OR credit <> 0 AND debit <> 0 THEN 'bad_amount' END AS fault
    FROM bank_txn
), grouped AS (
    SELECT *, min(txn_id) FILTER (fault IS NULL) OVER (PARTITION BY org_id, bank_seq_no, txn_ts, credit, debit) AS kept
    FROM checked
)
SELECT txn_id, coalesce(fault, if(kept = txn_id, 'loaded', 'duplicate')) AS verdict, kept AS kept_txn_id,
       date_trunc('month', txn_ts)::DATE AS month
FROM grouped
"""

_WITH_PARTIES = f"""
SELECT t.*, o.master_id, o.code AS org_code, o.name AS org_name, p.payer_code, p.payer_name
FROM bank_txn t
LEFT JOIN ({NAMED_MASTER} WHERE kind = 'org') o ON o.master_id = t.org_id
LEFT JOIN payer p ON p.payer_id = t.payer_id
"""

COLLECTION_RECORDS = f"""
SELECT txn_id, coalesce(COLUMNS(* EXCLUDE (txn_id)), '')
FROM (
    SELECT txn_id, org_name AS frzt, account_no AS zh, account_name AS zhmc,
           strftime(txn_ts, '%Y-%m-%d %H:%M:%S') AS jysj,
           debit_amount::VARCHAR AS jffsezq, credit_amount::VARCHAR AS dffsesr, currency AS bz,
           cp_name AS dfhm, cp_account AS dfzh, cp_bank AS dfkhjg, strftime(posting_date, '%Y-%m-%d') AS jzrq,
           memo AS zy, memo AS remark, bank_seq_no AS jylsh, '0' AS wrkje, '0' AS rkzt, '0' AS wwcwhdbs,
           '2027-01-01 08:30:05' AS wwcwhdsj, payer_code AS sybm, payer_name AS symc, '' AS zh01, '' AS zhmc02,
           CASE org_code WHEN '108' THEN '1' WHEN '102' THEN '2' WHEN '104' THEN '3' END AS zhmc01, '0' AS khdasfcz
    FROM ({_WITH_PARTIES})
    WHERE master_id IS NOT NULL
)
"""

COLLECTION_RECORD_VALIDATION = f"""
WITH demands(field, required, longest) AS (
    VALUES ('org_name', true, 1000), ('account_no', true, 200), ('txn_ts', true, NULL), ('debit_amount', true, NULL),
           ('bank_seq_no', true, 200), ('payer_code', true, 100), ('payer_name', true, 1000), ('currency', false, 50),
           ('account_name', false, 200), ('cp_name', false, 200), ('cp_account', false, 200),
           ('cp_bank', false, 200), ('memo', false, 500)
), texts AS (
    SELECT * REPLACE (txn_ts::VARCHAR AS txn_ts, debit_amount::VARCHAR AS debit_amount)
    FROM ({_WITH_PARTIES})
    WHERE credit_amount > 0
), fields AS (
    SELECT txn_id, field, text
    FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (
        org_name, account_no, txn_ts, debit_amount, bank_seq_no, payer_code, payer_name, currency, account_name,
        cp_name, cp_account, cp_bank, memo
    ))
)
SELECT txn_id, field,
       CASE WHEN required AND NOT {non_blank_sql("text")} THEN 'missing'
            WHEN length(text) > longest THEN 'too_long' END AS problem,
       CASE WHEN problem = 'too_long' THEN length(text)::INT END AS length
FROM fields JOIN demands USING (field)
WHERE problem IS NOT NULL
"""
