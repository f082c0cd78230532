"""DuckDB SQL reference implementations of the claim queries."""

from ledgerflow.plans.sql_terms import (
    IS_BALANCED,
    BATCH_KEY,
    CLAIM_FACTS,
    CLAIM_SAVES,
    ELIGIBLE_CLAIMS,
    FIRST_LINES,
    LATEST_SAVES,
    LINEAGE,
    NAMED_MASTER,
    non_blank_sql,
)

CLAIM_BANK_INFO = f"""
SELECT claim_id, line_id, coalesce(settle_type_id, 0) AS settle_type_id, coalesce(l.account_id, 0) AS account_id,
       coalesce(a.code, '') AS account_no, coalesce(a.name, '') AS account_name,
       coalesce(cp_account, '') AS cp_account, coalesce(cp_bank, '') AS cp_bank, coalesce(cp_name, '') AS cp_name
FROM ({FIRST_LINES}) l LEFT JOIN ({NAMED_MASTER} WHERE kind = 'account') a ON a.master_id = l.account_id
"""

INNER_ACCOUNT_MATCH = f"""
SELECT claim_id, account_id,
       CASE WHEN account_id <= 0 THEN 'no_account' WHEN found IS NULL THEN 'unmatched' ELSE 'matched' END AS outcome,
       if(account_id <= 0, 0, found) AS inner_id
FROM (
    SELECT *, (
        SELECT min(master_id) FROM ({NAMED_MASTER})
        WHERE kind = 'inner_account' AND doc_status = 'C' AND forbid_status = 'A'
          AND (code = account_no OR name = account_name OR master_id = account_id)
    ) AS found
    FROM ({CLAIM_BANK_INFO})
)
"""

CLAIM_DETAIL_SYNC = f"""
WITH synced AS (
    SELECT c.claim_id, position::INT AS position, d, d.detail_id AS detail_id,
           if(l.settle_type_id > 0, l.settle_type_id, d.settle_type_id) AS settle_type_id,
           if(line_id IS NULL, d.account_id, coalesce(l.account_id, 0)) AS account_id,
           CASE WHEN line_id IS NULL THEN d.cp_account WHEN l.cp_account <> '' THEN l.cp_account
                WHEN d.cp_account IS NOT NULL THEN '' END AS cp_account,
           CASE WHEN line_id IS NULL THEN d.cp_bank WHEN l.cp_bank <> '' THEN l.cp_bank
                WHEN d.cp_bank IS NOT NULL THEN '' END AS cp_bank,
           CASE WHEN line_id IS NULL THEN d.cp_name WHEN l.cp_name <> '' THEN l.cp_name
                WHEN d.cp_name IS NOT NULL THEN '' END AS cp_name
    FROM (SELECT claim_id, unnest(details) AS d, generate_subscripts(details, 1) AS position FROM claim) c
    LEFT JOIN ({FIRST_LINES}) l ON l.claim_id = c.claim_id
)
SELECT * EXCLUDE (d),
       settle_type_id IS DISTINCT FROM d.settle_type_id OR account_id IS DISTINCT FROM d.account_id
           OR cp_account IS DISTINCT FROM d.cp_account OR cp_bank IS DISTINCT FROM d.cp_bank
           OR cp_name IS DISTINCT FROM d.cp_name AS changed
FROM synced
"""

CLAIM_STATUS_ADVANCE = f"""
SELECT claim_id, doc_status AS old_status,
       CASE upper(doc_status) WHEN 'C' THEN 'none' WHEN 'B' THEN 'approve' ELSE 'submit_approve' END AS steps_needed,
       CASE WHEN refused_step IN ('submit', 'approve') AND contains(steps_needed, refused_step)
            THEN refused_step END AS stopped_at,
       CASE stopped_at WHEN 'submit' THEN doc_status WHEN 'approve' THEN 'B' ELSE 'C' END AS new_status
FROM claim JOIN ({LATEST_SAVES}) USING (claim_id)
"""

MERGE_REFUSAL_MESSAGES = f"""
WITH refused AS (
    SELECT DISTINCT event_id, claim_id, refused_step, list_concat(result_messages, validation_errors) AS texts
    FROM doc_event WHERE operation = 'claim_save' AND refused_step IN ('submit', 'approve')
), kept AS (
    SELECT event_id, text, min(place) AS place
    FROM (SELECT event_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM refused)
    WHERE {non_blank_sql("text")}
    GROUP BY event_id, text
)
SELECT event_id, claim_id, refused_step, count(text)::INT AS messages,
       coalesce(string_agg(text, '；' ORDER BY place), refused_step || ' failed') AS message
FROM refused LEFT JOIN kept USING (event_id)
GROUP BY event_id, claim_id, refused_step
"""

CLAIM_VERSION_HISTORY = f"""
WITH marked AS (
    SELECT *, if(state IS DISTINCT FROM lag(state) OVER (PARTITION BY claim_id ORDER BY event_id), 1, 0) AS starts
    FROM (SELECT *, [received_amount, claimed_amount, payer_id, org_id]::VARCHAR AS state FROM ({CLAIM_SAVES}))
), numbered AS (
    SELECT *, (sum(starts) OVER (PARTITION BY claim_id ORDER BY event_id))::INT AS version FROM marked
)
SELECT claim_id, version, event_id, user_id, received_amount, claimed_amount, payer_id, org_id,
       event_ts AS valid_from_ts, lead(event_ts) OVER (PARTITION BY claim_id ORDER BY version) AS valid_to_ts, saves
FROM (SELECT *, count(*) OVER (PARTITION BY claim_id, version) AS saves FROM numbered)
WHERE starts = 1
"""

CLAIM_SAVE_UPSERT = f"""
WITH saves AS ({LATEST_SAVES}), headers AS (
    SELECT s.claim_id, if(c.claim_id IS NULL, 'inserted', 'updated') AS change, s.bill_no, s.received_amount,
           s.claimed_amount, s.payer_id, s.org_id, if(c.claim_id IS NULL, 'A', c.doc_status) AS doc_status
    FROM saves s LEFT JOIN claim c ON c.claim_id = s.claim_id
    UNION ALL
    SELECT claim_id, 'kept', bill_no, received_amount, claimed_amount, payer_id, org_id, doc_status
    FROM claim ANTI JOIN saves USING (claim_id)
), lines AS (
    SELECT claim_id, line.bank_seq_no AS serial FROM (SELECT claim_id, unnest(saved_lines) AS line FROM saves)
    UNION ALL
    SELECT claim_id, bank_seq_no FROM claim_line ANTI JOIN saves USING (claim_id)
)
SELECT *, (SELECT count(*) FROM lines l WHERE l.claim_id = h.claim_id) AS line_count,
       coalesce((SELECT list_sort(list_distinct(list(serial))) FROM lines l WHERE l.claim_id = h.claim_id), [])
           AS serials
FROM headers h
"""

CLAIM_DOCUMENT_EXPORT = f"""
SELECT claim_id, bill_no, doc_status, received_amount, claimed_amount,
       coalesce((
           SELECT list(
               struct_pack(line_id, bank_seq_no, account_id, settle_type_id, cp_account, cp_bank, cp_name)
               ORDER BY line_id
           )
           FROM claim_line l WHERE l.claim_id = c.claim_id
       ), []) AS bank_lines,
       coalesce(details, []) AS details,
       coalesce((SELECT list_sort(list(DISTINCT receipt_id)) FROM ({LINEAGE}) WHERE src_id = claim_id), [])
           AS receipt_ids
FROM claim c
"""

CLAIM_ELIGIBILITY = f"""
SELECT claim_id,
       CASE WHEN line_id IS NULL THEN 'no_lines' WHEN NOT has_key THEN 'null_key'
            WHEN coalesce(doc_status, '') NOT IN ('B', 'C') THEN 'wrong_status' WHEN converted THEN 'converted'
            WHEN NOT {non_blank_sql("bank_seq_no")} THEN 'blank_serial' WHEN early THEN 'before_cutoff'
            ELSE 'eligible' END AS verdict,
       rtrim(rtrim(received_amount::VARCHAR, '0'), '.')
           || '|' || payer_id || '|' || org_id || '|' || account_id || '|' || settle_type_id AS batch_token
FROM ({CLAIM_FACTS})
"""

CLAIM_BATCH_BALANCE = f"""
SELECT *, (claimed_total - received_amount)::DECIMAL(28, 2) AS difference,
       CASE WHEN claimed_total IS NULL THEN 'invalid' WHEN difference < -0.01 THEN 'short'
            WHEN difference > 0.01 THEN 'over' ELSE 'balanced' END AS state
FROM (
    SELECT {BATCH_KEY}, count(*) AS claims,
           if(count(claimed_amount) = count(*), sum(claimed_amount), NULL)::DECIMAL(28, 2) AS claimed_total
    FROM ({ELIGIBLE_CLAIMS})
    GROUP BY {BATCH_KEY}
)
"""

BATCH_KEY_COLLISIONS = f"""
WITH eligible AS ({ELIGIBLE_CLAIMS}), per_serial AS (
    SELECT {BATCH_KEY}, bank_seq_no, {IS_BALANCED} AS alone FROM eligible GROUP BY {BATCH_KEY}, bank_seq_no
)
SELECT {BATCH_KEY}, count(*) AS claims, count(DISTINCT bank_seq_no) AS serials, {IS_BALANCED} AS balanced,
       count(DISTINCT bank_seq_no) FILTER (alone) AS balanced_serials
FROM eligible JOIN per_serial USING ({BATCH_KEY}, bank_seq_no)
GROUP BY {BATCH_KEY}
HAVING serials >= 2
"""

BATCH_BLOCKING_CLAIMS = f"""
WITH tested AS (
    SELECT *, min(claim_id) OVER batch AS lead_claim_id,
           count(claimed_amount) OVER batch = count(*) OVER batch
               AND abs(sum(claimed_amount) OVER batch - received_amount) <= 0.01 AS with_it,
           count(claimed_amount) OVER rest = count(*) OVER rest
               AND abs(sum(claimed_amount) OVER rest - received_amount) <= 0.01 AS without_it
    FROM ({ELIGIBLE_CLAIMS})
    WINDOW batch AS (PARTITION BY {BATCH_KEY}),
           rest AS (PARTITION BY {BATCH_KEY} ORDER BY claim_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT claim_id, claimed_amount, received_amount, lead_claim_id,
       count(*) OVER (PARTITION BY lead_claim_id) AS alternatives
FROM tested
WHERE without_it AND NOT with_it
"""
