"""Intermediate tables in the shared folder, so that later steps never depend on lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from orderlens.plans.warehouse import shared_root


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the table read back.

    The written rows are fixed: keys made by ``monotonically_increasing_id`` keep their values,
    and a lost executor costs a read of the file instead of a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/orderlens/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
