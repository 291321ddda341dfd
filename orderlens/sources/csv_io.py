"""Headed CSV folders: reading with missing-value tokens, checked reading, and overwriting writes."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from orderlens.functions.text import MISSING_TOKENS

# Options shared by reader and writer so that values survive a round trip unchanged:
# quotes are escaped by doubling, outer spaces are kept, null is an empty field, and an
# empty string is written quoted ("") so it stays distinguishable from null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class CsvFileMissing(FileNotFoundError):
    """The CSV path does not exist."""


class CsvFileEmpty(ValueError):
    """The CSV path exists but holds no header line."""


def infer_text_types(df: DataFrame) -> dict:
    """A Spark type name per string column of ``df``.

    A column takes the first type (bigint, double, date, boolean) whose pattern every value matches
    and that holds every value, else string. So whole numbers too long for bigint stay text, as do
    dates that don't exist. One aggregate counts the misfits of all columns.
    """
    from orderlens.sources.uploads import INFER_ORDER, WHOLE_NUMBER

    def misfit(c, name, pattern):
        fits = c.rlike(pattern) & _cast(c, _TYPES[name]).isNotNull()
        if name == "double":
            fits &= ~c.rlike(WHOLE_NUMBER) | _cast(c, LongType()).isNotNull()
        return c.isNotNull() & ~fits

    aggs = [F.count(F.col(c)).alias(f"{i}_n") for i, c in enumerate(df.columns)]
    for i, c in enumerate(df.columns):
        for name, pattern in INFER_ORDER:
            aggs.append(F.count_if(misfit(F.col(c), name, pattern)).alias(f"{i}_{name}"))
    stats = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        fits = [name for name, _ in INFER_ORDER if stats[f"{i}_n"] > 0 and stats[f"{i}_{name}"] == 0]
        types[c] = fits[0] if fits else "string"
    return types


def _cast(c, data_type):
    """``c`` as ``data_type``, null where it doesn't fit. Whole numbers may have a zero fraction (12.0)."""
    if data_type.typeName() in ("long", "integer", "short", "byte"):
        c = c.try_cast("decimal(38,10)")
    return c.try_cast(data_type)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             na_values=MISSING_TOKENS, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV folder or file.

    Every field is first read as text and fields equal to a missing-value token become null.
    With a schema, each column is then cast with ``try_cast`` to its type (bad text becomes
    null). Without one, each column's type is inferred from its remaining values with
    :func:`infer_text_types` (one extra pass over the file) and applied the same way.

    Large files are split between tasks. ``multi_line`` reads quoted fields that contain line breaks,
    and then one task reads each whole file.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false")
    tokens = list(na_values)
    if schema is None:
        raw = reader.csv(path)
        text = raw.select(*[(F.when(~F.col(c).isin(*tokens), F.col(c)) if tokens else F.col(c)).alias(c)
                            for c in raw.columns])
        types = infer_text_types(text)
        schema = StructType([StructField(c, _parse_type(types[c]), True) for c in raw.columns])
        source = text
    else:
        text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
        source = reader.schema(text_schema).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if tokens:
            c = F.when(~c.isin(*tokens), c)
        if not isinstance(field.dataType, StringType):
            c = _cast(c, field.dataType)
        cols.append(c.alias(field.name))
    return source.select(*cols)


_TYPES = {"bigint": LongType(), "double": DoubleType(), "date": DateType(), "boolean": BooleanType(),
          "string": StringType()}


def _parse_type(name: str):
    return _TYPES[name]


def scan_csv_checked(spark: SparkSession, path: str, schema: StructType | None = None,
                     na_values=MISSING_TOKENS, multi_line: bool = False) -> DataFrame:
    """:func:`scan_csv` with distinct errors, naming the path, for a missing and for an empty input.

    A file holding only a header is valid and gives zero rows.
    """
    try:
        probe = spark.read.options(**_CSV_OPTIONS).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise CsvFileMissing(f"File not found: {path}") from exc
        raise
    if not probe.columns:
        raise CsvFileEmpty(f"CSV is empty: {path}")
    return scan_csv(spark, path, schema, na_values, multi_line)


# Stands for a quoted empty field while reading, so '' and null stay apart after a round trip.
_EMPTY_MARK = "\u0001empty\u0001"

# Files with line breaks inside quotes can't be split between tasks, so written files are kept small.
ROWS_PER_FILE = 200_000


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder at a new ``path`` (fails if it exists).

    Null is written as an empty field and the empty string as ``""``; outer spaces, quotes,
    commas and non-ASCII text are kept. No file has more than ``ROWS_PER_FILE`` rows, so a large table
    is read back by many tasks.
    """
    (
        df.write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder` back with its schema (no token removal)."""
    df = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV report at ``path``: write a new version folder and make it current.

    Versions live in ``{path}/v={id}``; a manifest records the current one. Readers of
    :func:`read_csv` always see one whole version, and nothing already written is deleted.
    Returns the version folder.
    """
    from orderlens.plans.warehouse import Warehouse, new_run_id

    wh = Warehouse(df.sparkSession, path)
    run_id = new_run_id()
    folder = f"{path.rstrip('/')}/v={run_id}"
    write_csv_folder(df, folder)
    wh.commit(run_id, {"csv": folder})
    return folder


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current version written by :func:`write_csv`."""
    from orderlens.plans.warehouse import OutputMissing, Warehouse

    entry = Warehouse(spark, path).current().get("csv")
    if entry is None:
        raise OutputMissing(f"File not found: {path}")
    return read_csv_folder(spark, entry[1], schema)
