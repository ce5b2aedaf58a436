"""Declared schemas of the raw loads.

Schemas are fixed, never inferred, so a file with a drifted type fails at read
time instead of silently changing the meaning of a comparison.
"""

# Declared column types of each raw table, as Spark DDL.
RAW_SCHEMAS: dict[str, str] = {
    "table_s": (
        "load_seq bigint, sno string, sname string, status int, city string"
    ),
    "table_p": (
        "load_seq bigint, pno string, pname string, color string, weight int"
    ),
    "table_j": ("load_seq bigint, jno string, jname string, city string"),
    "table_spj": (
        "load_seq bigint, id bigint, sno string, pno string, jno string, qty bigint, "
        "recorded_at timestamp_ntz"
    ),
    "school_class": (
        "load_seq bigint, classno bigint, cname string, teacher string, monitor string"
    ),
    "student": (
        "load_seq bigint, sno bigint, sname string, age bigint, sex int, address string, "
        "classno bigint"
    ),
    "department": (
        "dno bigint, name string, manager string, address string, tele string"
    ),
    "employee": (
        "eno bigint, name string, age bigint, job string, salary decimal(12,2), dno bigint"
    ),
    "grant_log": (
        "entry_id bigint, stmt_seq bigint, issued_at timestamp_ntz, act string, "
        "grantee string, obj string, priv string, col string, grantable boolean"
    ),
    "role_grants": (
        "entry_id bigint, stmt_seq bigint, issued_at timestamp_ntz, act string, rol string, "
        "member string, admin boolean"
    ),
}
