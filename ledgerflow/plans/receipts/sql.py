"""DuckDB reference SQL for the receipt queries. Generated IDs of new receipts are omitted from the results."""

from ledgerflow.plans.sql_terms import (
    IS_BALANCED,
    BATCH_KEY,
    BATCHABLE_CLAIMS,
    CLAIM_FACTS,
    ELIGIBLE_CLAIMS,
    FIRST_LINES,
    LATEST_SAVES,
    LINEAGE,
    trim_sql,
)

RECEIPTS_OF_SAVED_CLAIMS = f"""
WITH saves AS ({LATEST_SAVES}), touched AS (
    SELECT {BATCH_KEY} FROM ({CLAIM_FACTS}) WHERE claim_id IN (SELECT claim_id FROM saves)
), members AS (
    SELECT * FROM ({BATCHABLE_CLAIMS})
    WHERE doc_status IN ('B', 'C')
       OR doc_status IN ('b', 'c') AND claim_id IN (SELECT claim_id FROM saves)
       OR claim_id IN (SELECT claim_id FROM saves WHERE refused_step IS DISTINCT FROM 'submit')
)
SELECT {BATCH_KEY}, list(claim_id ORDER BY claim_id) AS claim_ids, sum(claimed_amount)::DECIMAL(28, 2) AS amount,
       'C' AS doc_status
FROM members SEMI JOIN touched USING ({BATCH_KEY})
GROUP BY {BATCH_KEY}
HAVING {IS_BALANCED}
"""

CONVERTED_BACKLOG = f"""
WITH eligible AS ({ELIGIBLE_CLAIMS}), receipts AS (
    SELECT {BATCH_KEY}, min(claim_id) AS lead_claim_id, sum(claimed_amount)::DECIMAL(28, 2) AS receipt_amount
    FROM eligible GROUP BY {BATCH_KEY} HAVING {IS_BALANCED}
)
SELECT claim_id, lead_claim_id, claimed_amount AS amount, receipt_amount, greatest(account_id, 0) AS account_id,
       coalesce(cp_account, '') AS cp_account, coalesce(cp_bank, '') AS cp_bank, coalesce(cp_name, '') AS cp_name
FROM eligible JOIN receipts USING ({BATCH_KEY})
"""

_MEMBER_AND_LINK_CTES = f"""
sources AS (
    SELECT DISTINCT receipt_id, src_id AS claim_id FROM ({LINEAGE}) WHERE src_id > 0
), members AS (
    SELECT * FROM sources JOIN ({FIRST_LINES}) USING (claim_id)
), linked AS (
    SELECT *, CASE WHEN src_id > 0 THEN src_id
                   WHEN regexp_full_match({trim_sql("alt_src_id")}, '[+-]?[0-9]+')
                   THEN TRY_CAST({trim_sql("alt_src_id")} AS BIGINT) END AS link
    FROM receipt_line
), lines AS (
    SELECT *,
           (SELECT min(claim_id) FROM members m WHERE m.receipt_id = r.receipt_id AND m.claim_id = r.link) AS direct,
           (SELECT min(claim_id) FROM members m WHERE m.receipt_id = r.receipt_id AND m.account_id > 0) AS fallback
    FROM linked r
)
"""

RECEIPT_BANK_INFO_FILL = f"""
WITH {_MEMBER_AND_LINK_CTES}
SELECT r.line_id, receipt_id,
       CASE WHEN direct IS NOT NULL THEN 'direct' WHEN fallback IS NOT NULL THEN 'fallback'
            ELSE 'none' END AS matched_by,
       claim_id, if(f.account_id > 0, f.account_id, r.account_id) AS account_id,
       if(claim_id IS NULL, r.cp_account, coalesce(f.cp_account, '')) AS cp_account,
       if(claim_id IS NULL, r.cp_bank, coalesce(f.cp_bank, '')) AS cp_bank,
       if(claim_id IS NULL, r.cp_name, coalesce(f.cp_name, '')) AS cp_name
FROM lines r LEFT JOIN ({FIRST_LINES}) f ON f.claim_id = coalesce(direct, fallback)
"""

RECEIPT_BANK_INFO_EXCEPTIONS = f"""
WITH {_MEMBER_AND_LINK_CTES}
SELECT receipt_id, 'no_bank_info' AS finding, claim_id AS ref_id FROM sources ANTI JOIN claim_line USING (claim_id)
UNION ALL
SELECT receipt_id, 'no_account', claim_id FROM members WHERE coalesce(account_id, 0) <= 0
UNION ALL
SELECT receipt_id, if(fallback IS NULL, 'line_unmatched', 'fallback_used'), line_id
FROM lines SEMI JOIN sources USING (receipt_id)
WHERE direct IS NULL
"""

CLAIMS_CONVERTED_TWICE = f"""
SELECT src_id AS claim_id, list_sort(list(DISTINCT receipt_id)) AS receipt_ids, first_receipt_id,
       coalesce(sum(amount) FILTER (receipt_id > first_receipt_id), 0)::DECIMAL(28, 2) AS excess_amount
FROM (SELECT *, min(receipt_id) OVER (PARTITION BY src_id) AS first_receipt_id FROM ({LINEAGE}) WHERE src_id > 0)
GROUP BY src_id, first_receipt_id
HAVING count(DISTINCT receipt_id) >= 2
"""

RECEIPT_AMOUNT_CHECK = f"""
WITH booked AS (
    SELECT receipt_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS booked_total FROM ({LINEAGE}) GROUP BY receipt_id
)
SELECT receipt_id, count(*) AS sources, booked_total, coalesce(sum(claimed_amount), 0)::DECIMAL(28, 2) AS claimed_total,
       CASE WHEN bool_or(claim_id IS NULL) THEN 'missing_claim'
            WHEN bool_or(received_amount IS NULL) OR count(DISTINCT received_amount) > 1 THEN 'mixed_deposits'
            WHEN abs(booked_total - claimed_total) > 0.01 THEN 'amount_differs'
            WHEN abs(claimed_total - any_value(received_amount)) > 0.01 THEN 'unbalanced' ELSE 'ok' END AS finding
FROM (SELECT DISTINCT receipt_id, src_id FROM ({LINEAGE}))
JOIN booked USING (receipt_id)
LEFT JOIN claim ON claim_id = src_id
GROUP BY receipt_id, booked_total
"""
