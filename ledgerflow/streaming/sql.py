"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from ledgerflow.plans.sql_terms import (
    CALLS,
    NOTICE_CALLS,
    STAGED_WITH_LINES,
    STORED_PLANS,
    non_blank_sql,
)

STREAM_NOTICE_STATUS = f"""
SELECT log_key AS workflow_id, if(bool_or(accepted), 1, 2) AS notify_status, count(*) AS calls,
       min(created_ts) FILTER (accepted) AS accepted_ts, max(created_ts) AS last_call_ts
FROM ({NOTICE_CALLS})
GROUP BY log_key
"""

STREAM_DELIVERY_HEALTH = f"""
SELECT channel, date_trunc('hour', created_ts) AS hour_ts, count(*) AS calls, count(*) FILTER (NOT accepted) AS failed,
       count(*) - count(http_status) AS unanswered, failed / calls AS failure_rate
FROM ({CALLS})
WHERE channel IN ('collection', 'workflow')
GROUP BY channel, hour_ts
"""

STREAM_DEPOSIT_CLAIM_MATCH = f"""
SELECT DISTINCT t.txn_id, event_id, claim_id, credit_amount, claimed_amount,
       date_diff('microsecond', txn_ts, event_ts) // 1000000 AS delay_seconds
FROM (SELECT *, unnest(saved_lines) AS line FROM doc_event WHERE operation = 'claim_save') e
JOIN bank_txn t ON t.bank_seq_no = e.line.bank_seq_no
WHERE credit_amount > 0 AND {non_blank_sql("t.bank_seq_no")} AND event_ts BETWEEN txn_ts AND txn_ts + INTERVAL 30 DAY
"""

STREAM_INSTALLMENT_REBUILD = f"""
WITH submitted AS (
    SELECT po_id, count(DISTINCT event_id) AS submissions, max(event_id) AS last_event_id,
           po_id IN (SELECT po_id FROM plan_staging) AS rebuilt
    FROM doc_event SEMI JOIN purchase_order USING (po_id)
    WHERE operation = 'order_submit'
    GROUP BY po_id
), plans AS (
    SELECT po_id, ratio, amount FROM ({STAGED_WITH_LINES})
    UNION ALL
    SELECT po_id, ratio, amount FROM ({STORED_PLANS}) ANTI JOIN plan_staging USING (po_id)
)
SELECT s.*, count(p.po_id) AS installments, coalesce(sum(ratio), 0)::DECIMAL(28, 2) AS ratio_total,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM submitted s LEFT JOIN plans p ON p.po_id = s.po_id
GROUP BY ALL
"""
