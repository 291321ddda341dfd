"""Compare a Spark result with a DuckDB result as multisets of rows, with a float tolerance."""

import datetime
import math

import duckdb

RAW_VIEWS = ("customer_records", "order_records", "products", "api_records", "upload_lines")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if hasattr(v, "is_finite"):  # Decimal
        return ("f", round(float(v), 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Return '' when equal, else a short description of the first differences."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    a, b = normalize(got), normalize(expected)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:limit]
    only_sql = [r for r in b if r not in sa][:limit]
    return f"rows spark={len(a)} sql={len(b)}; only spark: {only_spark}; only sql: {only_sql}"
