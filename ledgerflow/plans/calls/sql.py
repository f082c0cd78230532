"""DuckDB SQL equivalents of the call log queries."""

from ledgerflow.plans.sql_terms import (
    CALLS,
    DEPOSIT_CALLS,
    IS_LATEST_CALL,
    json_object_sql,
    non_blank_sql,
)

CLASSIFY_COLLECTION_REPLIES = f"""
SELECT log_id, log_key,
       CASE WHEN body IS NULL THEN 'bad_json' WHEN list_contains(json_keys(body), 'code') THEN 'code'
            WHEN list_contains(json_keys(body), 'status') THEN 'status' ELSE 'no_key' END AS decided_by,
       accepted
FROM ({CALLS})
WHERE channel = 'collection'
"""

CLASSIFY_WORKFLOW_REPLIES = f"""
SELECT log_id, log_key,
       CASE WHEN http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'http_error'
            WHEN body IS NULL THEN 'bad_json' WHEN NOT list_contains(json_keys(body), 'code') THEN 'missing_code'
            WHEN accepted THEN 'ok' ELSE 'business_error' END AS verdict,
       accepted AS ok, verdict IN ('missing_code', 'business_error', 'ok') AS logged_success
FROM ({CALLS})
WHERE channel = 'workflow'
"""

_STEP_CALLS = f"""
SELECT *,
       CASE WHEN body IS NULL THEN 'bad_json' WHEN json_type(s) IS DISTINCT FROM 'OBJECT' THEN 'no_status'
            WHEN (s ->> '$.IsSuccess') IS DISTINCT FROM 'true' THEN 'refused'
            WHEN coalesce(json_array_length(s, '$.SuccessEntitys'), 0) = 0 THEN 'no_entity' ELSE 'ok' END AS verdict,
       if(verdict = 'ok', coalesce(TRY_CAST(s ->> '$.SuccessEntitys[0].Id' AS BIGINT), 0), 0) AS doc_id,
       if(verdict = 'ok', s ->> '$.SuccessEntitys[0].Number', NULL) AS doc_no
FROM (SELECT *, json_extract(body, '$.Result.ResponseStatus') AS s FROM ({CALLS}))
WHERE channel IN ('save', 'submit', 'approve')
"""

PARSE_STEP_RESULTS = f"""
SELECT log_id, channel, verdict, doc_id, doc_no, coalesce((s ->> '$.MsgCode') = '1', false) AS session_lost,
       CASE WHEN verdict = 'refused' THEN coalesce(
           list_aggregate(json_extract_string(s, '$.Errors[*].Message'), 'string_agg', '; '),
           s ->> '$.Message',
           s::VARCHAR
       ) END AS error_text
FROM ({_STEP_CALLS})
"""

CLAIM_API_CHAIN_OUTCOMES = f"""
WITH chains AS (
    SELECT log_key, count(*) AS calls,
           max(verdict) FILTER (latest AND channel = 'save') AS saved,
           max(verdict) FILTER (latest AND channel = 'submit') AS submitted,
           max(verdict) FILTER (latest AND channel = 'approve') AS approved,
           max(doc_id) FILTER (latest AND channel = 'save' AND verdict = 'ok') AS saved_id,
           max(doc_no) FILTER (latest AND channel = 'save') AS saved_no
    FROM (SELECT *, {IS_LATEST_CALL} AS latest FROM ({_STEP_CALLS}))
    WHERE log_key IS NOT NULL
    GROUP BY log_key
)
SELECT log_key,
       CASE WHEN saved IS NULL THEN 'incomplete' WHEN saved <> 'ok' THEN 'failed'
            WHEN submitted IS NULL THEN 'incomplete' WHEN submitted <> 'ok' THEN 'failed'
            WHEN approved IS NULL THEN 'incomplete' WHEN approved <> 'ok' THEN 'failed' ELSE 'approved' END AS outcome,
       CASE WHEN saved IS DISTINCT FROM 'ok' THEN 'save' WHEN submitted IS DISTINCT FROM 'ok' THEN 'submit'
            WHEN approved IS DISTINCT FROM 'ok' THEN 'approve' END AS stopped_at,
       saved_id, saved_no, calls
FROM chains
"""

_GATEWAY_CALLS = f"""
SELECT *, if({non_blank_sql("log_key")}, log_key, NULL) AS document, date_trunc('hour', created_ts) AS hour,
       row_number() OVER (PARTITION BY channel, log_key ORDER BY created_ts, log_id) AS attempt
FROM ({CALLS})
WHERE channel IN ('collection', 'workflow')
"""

DAILY_DELIVERY_SUMMARY = f"""
WITH days AS (
    SELECT channel, created_ts::DATE AS day, count(*) AS calls, count(*) FILTER (c.accepted) AS accepted,
           count(*) FILTER (NOT c.accepted) AS failed, count(DISTINCT document) AS log_keys,
           count(document) FILTER (attempt > 1) AS retries
    FROM ({_GATEWAY_CALLS}) c
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(failed) / sum(calls) FROM days w WHERE w.channel = d.channel AND w.day BETWEEN d.day - 6 AND d.day
) AS failure_rate_7d
FROM days d
"""

GATEWAY_OUTAGE_WINDOWS = f"""
WITH logged AS ({_GATEWAY_CALLS}), bad AS (
    SELECT channel, hour, hour - to_hours(row_number() OVER (PARTITION BY channel ORDER BY hour)) AS series
    FROM logged
    GROUP BY channel, hour
    HAVING count(*) >= 3 AND count(*) FILTER (NOT accepted) * 10 >= count(*) * 9
), outages AS (
    SELECT channel, min(hour) AS start_ts, max(hour) + INTERVAL 1 HOUR AS end_ts FROM bad GROUP BY channel, series
), inside AS (
    SELECT o.*, c.accepted, c.document, EXISTS (
        SELECT 1 FROM logged later
        WHERE later.channel = o.channel AND later.document = c.document AND later.accepted
          AND later.created_ts >= o.end_ts
    ) AS came_back
    FROM outages o JOIN logged c ON c.channel = o.channel AND c.created_ts >= start_ts AND c.created_ts < end_ts
)
SELECT channel, start_ts, end_ts, count(*) AS calls, count(*) FILTER (NOT accepted) AS failed,
       count(DISTINCT document) FILTER (NOT accepted) AS documents,
       count(DISTINCT document) FILTER (NOT accepted AND came_back) AS recovered
FROM inside
GROUP BY ALL
"""

SYNC_LOG_COMPACTION = f"""
SELECT channel, log_key, count(*) OVER document AS calls, min(created_ts) OVER document AS first_call_ts,
       log_id, created_ts, http_status, response
FROM (SELECT DISTINCT * FROM sync_log WHERE log_key IS NOT NULL)
WINDOW document AS (PARTITION BY channel, log_key)
QUALIFY {IS_LATEST_CALL}
"""

STATUS_LOG_MISMATCHES = f"""
WITH docs AS (
    SELECT 'bank_txn' AS doc_type, txn_id AS doc_id, sync_status AS status, 'collection' AS channel, bill_no AS log_key,
           coalesce(legacy_status, 0) <> if(sync_status = 3, 2, coalesce(sync_status, 0)) AS legacy_differs
    FROM bank_txn
    UNION ALL
    SELECT bill_type, bill_id, notify_status, 'workflow', workflow_id, false
    FROM pay_bill WHERE bill_type IN ('payment', 'refund')
), counted AS (
    SELECT doc_type, doc_id, status, legacy_differs, count(log_id) AS calls, count(*) FILTER (accepted) AS proofs
    FROM docs LEFT JOIN (SELECT * FROM ({CALLS}) WHERE {non_blank_sql("log_key")}) USING (channel, log_key)
    GROUP BY ALL
)
SELECT doc_type, doc_id, problem, status, calls
FROM (
    SELECT *, 'marked_without_proof' AS problem FROM counted WHERE status = 1 AND proofs = 0
    UNION ALL SELECT *, 'accepted_not_marked' FROM counted WHERE status IS DISTINCT FROM 1 AND proofs > 0
    UNION ALL SELECT *, 'failed_without_call' FROM counted WHERE status = 2 AND calls = 0
    UNION ALL SELECT *, 'legacy_differs' FROM counted WHERE legacy_differs
)
"""

DUPLICATE_DELIVERIES = f"""
SELECT bank_seq_no, count(*) AS deliveries, list_sort(list(DISTINCT log_key)) AS bill_nos,
       min(created_ts) AS first_ts, max(created_ts) AS last_ts,
       if(count(DISTINCT log_key) = 1, 'resent', 'reimported') AS cause
FROM (SELECT DISTINCT bank_seq_no, bill_no FROM bank_txn WHERE credit_amount > 0 AND {non_blank_sql("bank_seq_no")})
JOIN ({DEPOSIT_CALLS} AND accepted) ON log_key = bill_no
GROUP BY bank_seq_no
HAVING count(*) >= 2
"""

LOGGED_REQUEST_AUDIT = f"""
WITH parts AS (
    SELECT log_id, log_key, json_extract(body, '$.header') AS head, json_extract(body, '$.data[0].mainTable') AS main,
           coalesce(json_type(head) = 'OBJECT' AND json_type(main) = 'OBJECT', false) AS readable
    FROM (SELECT DISTINCT log_id, log_key, {json_object_sql("request")} AS body FROM sync_log WHERE channel = 'collection')
), first_txns AS (
    SELECT * FROM bank_txn WHERE {non_blank_sql("bill_no")} QUALIFY txn_id = min(txn_id) OVER (PARTITION BY bill_no)
)
SELECT log_id, txn_id, readable,
       CASE WHEN readable THEN coalesce(head ->> 'Md5', '')
           = md5(concat(head ->> 'systemid', 'not-a-secret', head ->> 'currentDateTime')) END AS signature_ok,
       CASE WHEN readable AND txn_id IS NOT NULL
            THEN coalesce(main ->> 'dffsesr', '') <> coalesce(credit_amount::VARCHAR, '') END AS amount_changed,
       CASE WHEN readable AND txn_id IS NOT NULL
            THEN coalesce(main ->> 'jylsh', '') <> coalesce(bank_seq_no, '') END AS serial_changed,
       CASE WHEN readable AND txn_id IS NOT NULL
            THEN coalesce(main ->> 'zy', '') <> coalesce(memo, '') END AS memo_changed
FROM parts LEFT JOIN first_txns ON bill_no = log_key
"""

RESEND_UNACCEPTED_REQUESTS = f"""
SELECT log_key, log_id, answer AS http_status,
       CASE answer WHEN 200 THEN '{{"status":"1"}}' WHEN 400 THEN '{{"status":"0"}}'
            ELSE 'Exception: empty request' END AS response,
       coalesce(answer = 200, false) AS success
FROM (
    SELECT *, CASE WHEN ends_with(request, '}}}}') THEN 200 WHEN {non_blank_sql("request")} THEN 400 END AS answer
    FROM ({DEPOSIT_CALLS})
    QUALIFY {IS_LATEST_CALL} AND NOT bool_or(accepted) OVER (PARTITION BY log_key)
)
"""
