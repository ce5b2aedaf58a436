import decimal

import duckdb

RAW_TABLES = [
    "table_s", "table_p", "table_j", "table_spj", "school_class", "student",
    "department", "employee", "grant_log", "role_grants",
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(base_dir):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def write_tables(spark, folder, tables):
    """Write hand-built tables as ``<folder>/<name>.parquet`` with the declared schemas."""
    from relkit.sources.schemas import RAW_SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
