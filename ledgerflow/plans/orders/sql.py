"""DuckDB reference SQL for the payment plan queries. Generated ids of new instalments are omitted."""

from ledgerflow.plans.sql_terms import (
    NAMED_MASTER,
    ORDER_LINES,
    STAGED_WITH_LINES,
    STORED_PLANS,
)

STAGED_PLAN_ENRICHMENT = f"""
SELECT po_id, coalesce(seq, 0) AS seq, coalesce(ratio, 0) AS ratio, coalesce(amount, 0) AS amount,
       coalesce(is_prepayment, 0) AS is_prepayment, coalesce(material_seq, 0) AS material_seq,
       coalesce(line_id, 0) AS order_line_id, coalesce(s.material_id, 0) AS material_id, coalesce(s.qty, 0) AS qty,
       coalesce(price, 0) AS price, coalesce(s.qty, 0) AS base_qty, coalesce(price_unit_id, 0) AS price_unit_id,
       coalesce(base_unit_id, 0) AS base_unit_id, coalesce(remarks, '') AS remarks,
       coalesce(m.name, '') AS material_name, coalesce(bill_no, '') AS po_no
FROM ({STAGED_WITH_LINES}) s
JOIN purchase_order USING (po_id)
LEFT JOIN ({NAMED_MASTER} WHERE kind = 'material') m ON m.master_id = s.material_id
"""

INSTALLMENTS_AFTER_REBUILD = f"""
WITH rebuilt AS (
    SELECT *, true AS is_new FROM ({STAGED_PLAN_ENRICHMENT})
    WHERE po_id IN (SELECT po_id FROM doc_event WHERE operation = 'order_submit')
)
SELECT * FROM rebuilt
UNION ALL BY NAME
SELECT *, false AS is_new FROM ({STORED_PLANS}) ANTI JOIN rebuilt USING (po_id)
"""

STAGED_PLAN_CHECKS = f"""
WITH lines AS ({ORDER_LINES}), staged AS (
    SELECT *, (
        SELECT count(*) FROM lines l
        WHERE l.po_id = s.po_id AND l.material_id = s.material_id AND l.seq = s.material_seq
    ) AS matching
    FROM plan_staging s
), orders AS (
    SELECT po_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS order_total
    FROM purchase_order LEFT JOIN lines USING (po_id) GROUP BY po_id
)
SELECT *, order_exists AND abs(ratio_total - 100) <= 0.01 AND abs(amount_total - order_total) <= 0.01
          AND unmatched_rows + ambiguous_rows = 0 AND NOT bad_seq AS ok
FROM (
    SELECT po_id, order_total IS NOT NULL AS order_exists, count(*) AS staged_rows,
           sum(coalesce(ratio, 0))::DECIMAL(28, 2) AS ratio_total,
           sum(coalesce(amount, 0))::DECIMAL(28, 2) AS amount_total, order_total,
           count(*) FILTER (matching = 0) AS unmatched_rows, count(*) FILTER (matching > 1) AS ambiguous_rows,
           bool_or(seq IS NULL) OR count(seq) > count(DISTINCT seq) AS bad_seq
    FROM staged LEFT JOIN orders USING (po_id)
    GROUP BY po_id, order_total
)
"""

_PER_SEQ_AGGREGATES = """
po_id, coalesce(seq, 0) AS seq, sum(coalesce(ratio, 0))::DECIMAL(28, 2) AS ratio,
sum(coalesce(amount, 0))::DECIMAL(28, 2) AS amount
"""

INSTALLMENT_PLAN_CHANGES = f"""
SELECT po_id, seq,
       CASE WHEN o.ratio IS NULL THEN 'added' WHEN n.ratio IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.ratio AS old_ratio, o.amount AS old_amount, n.ratio AS new_ratio, n.amount AS new_amount
FROM (SELECT {_PER_SEQ_AGGREGATES} FROM ({STORED_PLANS}) SEMI JOIN plan_staging USING (po_id) GROUP BY 1, 2) o
FULL JOIN (SELECT {_PER_SEQ_AGGREGATES} FROM plan_staging SEMI JOIN purchase_order USING (po_id) GROUP BY 1, 2) n
    USING (po_id, seq)
WHERE o.ratio IS DISTINCT FROM n.ratio OR o.amount IS DISTINCT FROM n.amount
"""
