"""DuckDB reference query for the foreign key audit. Tests compare the Spark result against this query."""


def _lookup_ids_sql(list_name: str) -> str:
    return f"SELECT id FROM lookups WHERE list_name = '{list_name}'"


_FOREIGN_KEY_TARGETS = {
    ("student", "id_level"): _lookup_ids_sql("level_of_education"),
    ("student", "id_direction"): _lookup_ids_sql("direction"),
    ("student", "id_type"): _lookup_ids_sql("types_of_training"),
    ("products", "id_category"): _lookup_ids_sql("categories"),
    ("receipts", "id_cashier"): _lookup_ids_sql("employees"),
    ("survey_employees", "dept_id"): _lookup_ids_sql("departments"),
    ("questions", "test_id"): _lookup_ids_sql("test_list"),
    ("test_logs", "test_id"): _lookup_ids_sql("test_list"),
    ("sale_items", "id_check"): "SELECT id_check FROM receipts",
    ("sale_items", "id_product"): "SELECT id_product FROM products",
    ("test_logs", "emp_id"): "SELECT id_emp FROM survey_employees",
    ("answers", "log_id"): "SELECT id_log FROM test_logs",
}

ORPHAN_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS link, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
        FROM (SELECT {column}, CASE WHEN {column} NOT IN ({target}) THEN {column} END AS orphan FROM {table})"""
    for (table, column), target in _FOREIGN_KEY_TARGETS.items()
)
