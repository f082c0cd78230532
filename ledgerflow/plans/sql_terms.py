"""SQL fragments shared by the DuckDB reference queries that the tests compare the Spark jobs against.

The reference queries favor readability: they use correlated subqueries and window functions where the jobs use
joins and aggregations, and they hardcode the values of `SAMPLE_SETTINGS`. They share no code with the jobs.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
BATCH_KEY = "received_amount, payer_id, org_id, account_id, settle_type_id"


def trim_sql(expr: str) -> str:
    """Return a SQL expression that strips leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def non_blank_sql(expr: str) -> str:
    """Return a SQL predicate that is true unless `expr` is null, empty or only whitespace."""
    return f"(NOT regexp_full_match(coalesce({expr}, ''), '{WHITESPACE_PATTERN}*'))"


def json_object_sql(expr: str) -> str:
    """Return a SQL expression that evaluates to `expr` if it is a single valid JSON object, otherwise null."""
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END)"


def over(query: str, **table_overrides: str) -> str:
    """Wrap `query` in CTEs that replace each named table with its override."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {replacement})"
        for name, replacement in table_overrides.items()
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


ORGS = "SELECT * FROM master_data WHERE kind = 'org'"
NAMED_MASTER = "SELECT *, list_filter(local_names, lambda n: n.locale_id = 2052)[1].name AS name FROM master_data"
ACTIVE_KEYWORDS = "SELECT * FROM master_data WHERE kind = 'keyword' AND doc_status = 'C' AND forbid_status = 'A'"

# Predicates on a bank transaction aliased as `t`.
IS_CLAIMED = """EXISTS (
    SELECT 1 FROM claim_line l JOIN claim c USING (claim_id) WHERE c.doc_status = 'C' AND l.bank_seq_no = t.bank_seq_no
)"""
HAS_LITERAL_KEYWORD = f"""EXISTS (
    SELECT 1 FROM ({ACTIVE_KEYWORDS}) k WHERE {non_blank_sql("k.code")} AND contains(t.memo, {trim_sql("k.code")})
)"""

OPEN_DEPOSITS = f"""
SELECT t.*, o.code AS org_code
FROM bank_txn t JOIN ({ORGS}) o ON o.master_id = t.org_id
WHERE o.code IN ('102', '104', '108') AND o.doc_status = 'C' AND o.forbid_status = 'A'
  AND t.credit_amount > 0 AND t.doc_status = 'C' AND NOT {IS_CLAIMED}
"""
CANDIDATES = f"SELECT * FROM ({OPEN_DEPOSITS}) WHERE sync_status = 0"

FIRST_LINES = "SELECT * FROM claim_line QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY line_id) = 1"
LINEAGE = "SELECT * FROM receipt_line WHERE section = 'source' AND src_type = 'CLAIM' AND src_id IS NOT NULL"
CLAIM_SAVES = "SELECT DISTINCT * FROM doc_event WHERE operation = 'claim_save' AND claim_id IS NOT NULL"
LATEST_SAVES = f"SELECT * FROM ({CLAIM_SAVES}) QUALIFY event_id = max(event_id) OVER (PARTITION BY claim_id)"

# Each claim joined to its first line, with the flags that determine batch eligibility.
CLAIM_FACTS = f"""
SELECT c.* EXCLUDE (details), f.* EXCLUDE (claim_id),
       received_amount IS NOT NULL AND payer_id IS NOT NULL AND org_id IS NOT NULL
           AND account_id IS NOT NULL AND settle_type_id IS NOT NULL AS has_key,
       EXISTS (SELECT 1 FROM ({LINEAGE}) r WHERE r.src_id = c.claim_id) AS converted,
       EXISTS (
           SELECT 1 FROM claim_line l JOIN bank_txn t USING (bank_seq_no)
           WHERE l.claim_id = c.claim_id AND t.txn_ts < TIMESTAMP '2026-06-15'
       ) AS early
FROM claim c LEFT JOIN ({FIRST_LINES}) f ON f.claim_id = c.claim_id
"""
BATCHABLE_CLAIMS = f"SELECT * FROM ({CLAIM_FACTS}) WHERE has_key AND NOT converted AND NOT early AND {non_blank_sql('bank_seq_no')}"
ELIGIBLE_CLAIMS = f"SELECT * FROM ({BATCHABLE_CLAIMS}) WHERE doc_status IN ('B', 'C')"
# Aggregate predicate over a group of claims.
IS_BALANCED = "coalesce(count(claimed_amount) = count(*) AND abs(sum(claimed_amount) - received_amount) <= 0.01, false)"

# Deduplicated calls, with an `accepted` flag and the response as `body` if it is a JSON object.
CALLS = f"""
SELECT *, coalesce(CASE
    WHEN channel = 'workflow' THEN http_status BETWEEN 200 AND 299 AND (body ->> '$.code') = '200'
    WHEN channel <> 'collection' THEN false
    WHEN json_exists(body, '$.code') THEN lower(body ->> '$.code') IN ('200', 'success')
    ELSE lower(body ->> '$.status') IN ('1', 'success')
END, false) AS accepted
FROM (SELECT DISTINCT *, {json_object_sql("response")} AS body FROM sync_log)
"""
DEPOSIT_CALLS = f"SELECT * FROM ({CALLS}) WHERE channel = 'collection' AND {non_blank_sql('log_key')}"
NOTICE_CALLS = (
    f"SELECT * FROM ({CALLS}) WHERE channel = 'workflow' AND {non_blank_sql('log_key')}"
)
IS_LATEST_CALL = "row_number() OVER (PARTITION BY channel, log_key ORDER BY created_ts DESC, log_id DESC) = 1"

ORDER_LINES = "SELECT po_id, unnest(line) FROM (SELECT po_id, unnest(order_lines) AS line FROM purchase_order)"
STORED_PLANS = "SELECT po_id, unnest(entry) FROM (SELECT po_id, unnest(installments) AS entry FROM purchase_order)"
STAGED_WITH_LINES = f"""
SELECT s.*, l.line_id, l.price_unit_id, l.base_unit_id
FROM plan_staging s
LEFT JOIN ({ORDER_LINES}) l ON l.po_id = s.po_id AND l.material_id = s.material_id AND l.seq = s.material_seq
"""
