"""Read the raw input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``.

    Raw tables are read with their declared schema, so a file with other types fails at read
    time instead of leaking wrong types into the reports. Column pruning and filter pushdown
    still reach the Parquet scan.
    """
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
