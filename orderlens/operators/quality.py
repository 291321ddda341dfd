"""Data-quality reports: row counts before and after cleaning, nulls and missing-value tokens per column.

Each report is a single aggregate pass per table (every column's count in one ``agg``), then
unpivoted to one row per column.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.text import MISSING_TOKENS


def _unpivot(wide: DataFrame, ids, columns, metrics) -> DataFrame:
    """Turn ``{metric}__{column}`` columns of a one-row frame into one row per column."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}__{c}").alias(m) for m in metrics])
                for c in columns
            ]
        )
    ).alias("_r")
    return wide.select(*ids, rows).select(*ids, "_r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column of ``df``, from one aggregate."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_count__{c}") for c in df.columns])
    return _unpivot(wide, [], df.columns, ["null_count"])


def raw_null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: total rows, true nulls and values exactly equal to a missing-value token."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_count__{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.isin(*MISSING_TOKENS)).alias(f"token_count__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"token_count__{f.name}"))
    wide = df.agg(*aggs).withColumn("table_name", F.lit(table_name))
    out = _unpivot(wide, ["table_name", "total_rows"], df.columns, ["null_count", "token_count"])
    return out.select("table_name", "column_name", "total_rows", "null_count", "token_count")


def cleaning_report(tables) -> DataFrame:
    """Stack per-table reports: ``tables`` is a list of ``(table_name, raw_df, cleaned_df)``.

    One row per cleaned column with rows before, rows after and the null count.
    """
    parts = []
    for name, raw, cleaned in tables:
        before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
        aggs = [F.count(F.lit(1)).alias("rows_after")] + [
            F.count_if(F.col(c).isNull()).alias(f"null_count__{c}") for c in cleaned.columns
        ]
        wide = cleaned.agg(*aggs).withColumn("table_name", F.lit(name)).withColumn(
            "rows_before", before.scalar()
        )
        parts.append(
            _unpivot(wide, ["table_name", "rows_before", "rows_after"], cleaned.columns, ["null_count"]).select(
                "table_name", "column_name", "rows_before", "rows_after", "null_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)
