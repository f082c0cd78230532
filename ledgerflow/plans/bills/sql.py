"""DuckDB SQL equivalents of the bill queries."""

from ledgerflow.plans.sql_terms import IS_LATEST_CALL, NOTICE_CALLS, non_blank_sql

_DUE = f"""
SELECT * FROM pay_bill
WHERE coalesce(notify_status, 0) IN (0, 2) AND {non_blank_sql("workflow_id")}
  AND len(list_filter(bank_lines, lambda line:
      bill_type = 'payment' AND line.bank_status = 'F' OR bill_type = 'refund' AND line.bank_status IN ('F', 'C'))) > 0
"""

PAID_BILL_SWEEP = f"""
SELECT bill_type, bill_id, '/notice/' || bill_type || '?requestId=' || workflow_id AS url, notify_status AS old_status,
       if(regexp_full_match(workflow_id, '[0-9]+'), 1, 2) AS notify_status, true AS logged_success
FROM ({_DUE})
WHERE bill_date >= DATE '2026-04-01'
"""

BILL_NOTICE_AUDIT = f"""
SELECT bill_type, bill_id, bill_date, amount, workflow_id,
       CASE WHEN url IS NOT NULL THEN 'due' WHEN b.notify_status = 1 THEN 'already_sent'
            WHEN b.notify_status NOT IN (0, 2) THEN 'unknown_status'
            WHEN NOT EXISTS (
                SELECT 1 FROM (SELECT unnest(bank_lines) AS line)
                WHERE line.bank_status = 'F' OR line.bank_status = 'C' AND bill_type = 'refund'
            ) THEN 'not_paid'
            WHEN NOT {non_blank_sql("workflow_id")} THEN 'no_workflow' ELSE 'before_start' END AS state
FROM pay_bill b LEFT JOIN ({PAID_BILL_SWEEP}) USING (bill_type, bill_id)
WHERE bill_type IN ('payment', 'refund')
"""

PAID_BILL_MANUAL_NOTICE = f"""
SELECT e.bill_type, e.bill_id,
       CASE WHEN b.bill_id IS NULL THEN 'not_found'
            WHEN b.bill_type = 'refund' AND coalesce(bank_lines[1].bank_status, '') NOT IN ('F', 'C') THEN 'not_paid'
            WHEN b.notify_status = 1 THEN 'already_sent'
            WHEN NOT {non_blank_sql("workflow_id")} THEN 'no_workflow'
            WHEN regexp_full_match(workflow_id, '[0-9]+') THEN 'sent' ELSE 'failed' END AS outcome,
       CASE outcome WHEN 'sent' THEN 1 WHEN 'failed' THEN 2 ELSE b.notify_status END AS notify_status
FROM (
    SELECT DISTINCT bill_type, bill_id FROM doc_event
    WHERE operation = 'bill_notice' AND bill_type IN ('payment', 'refund') AND bill_id IS NOT NULL
) e
LEFT JOIN pay_bill b ON b.bill_type = e.bill_type AND b.bill_id = e.bill_id
"""

PAID_BILL_RECOVERY = f"""
SELECT bill_type, bill_id, b.notify_status AS old_status,
       CASE WHEN bool_or(accepted) THEN 1 WHEN count(log_id) > 0 THEN 2 ELSE b.notify_status END AS notify_status,
       count(*) FILTER (accepted) = 0 AS still_due, count(log_id) AS calls
FROM ({_DUE}) b LEFT JOIN ({NOTICE_CALLS}) ON log_key = workflow_id
GROUP BY bill_type, bill_id, b.notify_status
"""

NOTICE_RETRY_BACKLOG = f"""
WITH streak AS (
    SELECT * FROM ({NOTICE_CALLS})
    QUALIFY NOT bool_or(accepted) OVER (PARTITION BY log_key ORDER BY created_ts DESC, log_id DESC)
), last_calls AS (
    SELECT *, count(*) OVER (PARTITION BY log_key) AS failures,
           min(created_ts) OVER (PARTITION BY log_key) AS first_failure_ts
    FROM streak
    QUALIFY {IS_LATEST_CALL}
)
SELECT bill_type, bill_id, workflow_id, failures, first_failure_ts, created_ts AS last_failure_ts,
       http_status AS last_http_status, response AS last_response
FROM pay_bill JOIN last_calls ON log_key = workflow_id
WHERE bill_type IN ('payment', 'refund') AND notify_status = 2 AND failures >= 5
"""

PAYMENT_REQUEST_LINKS = """
SELECT bill_id, workflow_no,
       CASE WHEN coalesce(workflow_no, '') = '' THEN 'no_number' WHEN found IS NULL THEN 'unmatched'
            ELSE 'linked' END AS outcome,
       CASE outcome WHEN 'linked' THEN found WHEN 'unmatched' THEN 0 END AS request_id,
       u.master_id IS NOT NULL AS user_known, coalesce(u.code, '') AS user_account
FROM (
    SELECT *, (SELECT max(request_id) FROM workflow_ref w WHERE w.workflow_no = b.workflow_no) AS found
    FROM pay_bill b WHERE bill_type = 'request'
)
LEFT JOIN master_data u ON u.kind = 'user' AND u.master_id = user_id
"""
