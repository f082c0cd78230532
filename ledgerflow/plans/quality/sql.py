"""DuckDB reference SQL for the dangling reference report."""


def _reference_check_sql(
    table: str, column: str, target_ids_sql: str, condition: str = "true"
) -> str:
    return f"""
    SELECT '{table}.{column}' AS reference, count(*) AS checked, count(*) FILTER (coalesce(id, 0) <= 0) AS unset,
           count(*) FILTER (dangles) AS dangling, count(DISTINCT id) FILTER (dangles) AS dangling_values
    FROM (SELECT {column} AS id, {column} > 0 AND {column} NOT IN ({target_ids_sql}) AS dangles FROM {table} WHERE {condition})
    """


def _master_ids_sql(kind: str) -> str:
    return f"SELECT master_id FROM master_data WHERE kind = '{kind}'"


DANGLING_REFERENCE_REPORT = "UNION ALL".join(
    [
        _reference_check_sql("bank_txn", "org_id", _master_ids_sql("org")),
        _reference_check_sql("claim", "org_id", _master_ids_sql("org")),
        _reference_check_sql("bank_txn", "payer_id", "SELECT payer_id FROM payer"),
        _reference_check_sql("claim", "payer_id", "SELECT payer_id FROM payer"),
        _reference_check_sql("claim_line", "claim_id", "SELECT claim_id FROM claim"),
        _reference_check_sql("claim_line", "account_id", _master_ids_sql("account")),
        _reference_check_sql(
            "receipt_line",
            "src_id",
            "SELECT claim_id FROM claim",
            "section = 'source' AND src_type = 'CLAIM'",
        ),
        _reference_check_sql("pay_bill", "user_id", _master_ids_sql("user")),
        _reference_check_sql(
            "plan_staging", "po_id", "SELECT po_id FROM purchase_order"
        ),
        _reference_check_sql(
            "plan_staging", "material_id", _master_ids_sql("material")
        ),
    ]
)
