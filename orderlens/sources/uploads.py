"""Uploaded CSV files stored as raw lines: parse them into typed rows, check and profile them.

``upload_lines`` holds one row per physical line: ``(file_name, line_no, line)``. Each file's
kind comes from its name prefix (customers_, orders_, products_) and line 1 is its header.
Parsing is one pass of column expressions: a regular expression splits a line into fields
(a field wholly in double quotes may hold commas, and ``""`` inside it is one quote), then
fields are picked by header name. The only join is data lines to their file's header line,
one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import parse_strict_number
from orderlens.functions.text import MISSING_TOKENS

# Expected leading header columns per file kind.
EXPECTED_COLUMNS = {
    "customers": ("customer_id", "name", "email", "region", "signup_date"),
    "orders": ("order_id", "customer_id", "product", "amount", "order_date", "status"),
    "products": ("product_id", "product_name", "category", "unit_price"),
}
ID_COLUMNS = {"customer_id", "order_id", "product_id"}
DECIMAL_COLUMNS = {"unit_price"}

# One field per match on the line with a comma put in front: every match starts at a comma and
# takes a wholly quoted field (followed by a comma or the end) or plain text. Possessive repeats
# keep the match from recursing per character, so a field may be of any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?$"


class UploadFileMissing(FileNotFoundError):
    """A requested upload file has no lines at all."""


class UploadHeaderMissing(ValueError):
    """An upload file has lines but no header line (line 1)."""


def strip_carriage_return(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(c) -> Column:
    """Array of a line's fields, quotes removed and doubled quotes undone."""
    c = F.col(c) if isinstance(c, str) else c
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def file_kind(c) -> Column:
    """Text before the first '_' of the file name."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, "_", 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without its trailing CR), ``blank`` and ``fields``."""
    text = strip_carriage_return("line")
    return lines.select(
        "file_name", "line_no", text.alias("text"),
        text.rlike(r"^\s*$").alias("blank"),
        split_fields(text).alias("fields"),
    )


def _headers(split: DataFrame) -> DataFrame:
    return split.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), F.col("fields").alias("header")
    )


def classify_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Data lines (after line 1, not blank) with their header and an ``accepted`` flag.

    A line is rejected when its field count differs from its header's, or its file has no header.
    """
    if prefix is not None:
        lines = lines.where(F.col("file_name").startswith(prefix))
    split = split_lines(lines)
    data = split.where((F.col("line_no") > 1) & ~F.col("blank"))
    joined = data.join(_headers(split), F.col("file_name") == F.col("_h_file"), "left")
    return joined.withColumn("accepted", F.coalesce(F.size("fields") == F.size("header"), F.lit(False))).drop("_h_file")


def _field(name: str) -> Column:
    """The field under header column ``name`` (null when the header lacks it), token-checked."""
    pos = F.array_position(F.col("header"), F.lit(name))
    value = F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
    return F.when(~value.isin(*MISSING_TOKENS), value)


def _typed(name: str) -> Column:
    value = _field(name)
    if name in ID_COLUMNS:
        return F.when(value.rlike(WHOLE_NUMBER), value.try_cast("decimal(38,10)").try_cast("long")).alias(name)
    if name in DECIMAL_COLUMNS:
        return parse_strict_number(value).alias(name)
    return value.alias(name)


def scan_uploads(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one kind's files and the rejected lines ``(file_name, line_no, text)``."""
    classified = classify_lines(lines, f"{kind}_")
    accepted = classified.where("accepted").select(
        "file_name", "line_no", *[_typed(c) for c in EXPECTED_COLUMNS[kind]]
    )
    rejected = classified.where(~F.col("accepted")).select("file_name", "line_no", "text")
    return accepted, rejected


def as_order_records(accepted: DataFrame) -> DataFrame:
    """Accepted order upload rows in the raw order table's layout, so the order cleaning reads them.

    The file name becomes ``source_file``; upload lines carry no arrival time, so ``ingested_at``
    is null.
    """
    return accepted.select(
        "order_id", "customer_id", "product", "amount", "order_date", "status",
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.col("file_name").alias("source_file"),
    )


def as_customer_records(accepted: DataFrame) -> DataFrame:
    """Accepted customer upload rows in the raw customer table's layout; they carry no source and no load time."""
    return accepted.select(
        "customer_id", "name", "email", "region", "signup_date",
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def replace_products(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """The product list after uploaded product rows replaced those of the same id or were added.

    Of several rows for one id the last line of the last file counts, file names compared by code point.
    Rows without an id are left out.
    """
    values = F.struct("product_name", "category", "unit_price")
    latest = accepted.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max_by(values, F.struct("file_name", "line_no")).alias("p")
    ).select("product_id", "p.*")
    return products.join(latest, "product_id", "left_anti").select(*latest.columns).unionByName(latest)


def check_upload_files(lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """One row per file: kind, whether the header starts with the expected columns, and line counts.

    With ``files``, only those are checked, and a requested file with no lines raises
    :class:`UploadFileMissing`. A file whose lines lack line 1 raises :class:`UploadHeaderMissing`
    (checked with one small aggregate, returning at most a few names).
    """
    if files is not None:
        lines = lines.where(F.col("file_name").isin(*files))
        present = {r.file_name for r in lines.select("file_name").distinct().collect()}
        missing = [f for f in files if f not in present]
        if missing:
            raise UploadFileMissing(f"Upload file not found: {', '.join(missing)}")
    headerless = (
        lines.groupBy("file_name").agg(F.min("line_no").alias("first"))
        .where(F.col("first") != 1).select("file_name").limit(5).collect()
    )
    if headerless:
        raise UploadHeaderMissing("Upload file has no header line: " + ", ".join(r.file_name for r in headerless))
    split = split_lines(lines)
    per_file = split.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("fields"))).alias("header"),
        F.count_if((F.col("line_no") > 1) & ~F.col("blank")).alias("data_lines"),
    )
    counts = classify_lines(lines).groupBy(F.col("file_name").alias("_c_file")).agg(
        F.count_if(~F.col("accepted")).alias("rejected")
    )
    kind = file_kind("file_name")
    expected = F.coalesce(
        *[F.when(kind == F.lit(k), F.array(*[F.lit(c) for c in cols])) for k, cols in EXPECTED_COLUMNS.items()]
    )
    out = per_file.join(counts, F.col("file_name") == F.col("_c_file"), "left").select(
        "file_name",
        kind.alias("kind"),
        F.coalesce(F.slice("header", 1, F.size(expected)) == expected, F.lit(False)).alias("header_ok"),
        F.col("data_lines").cast("long").alias("data_lines"),
        (F.col("data_lines") - F.coalesce(F.col("rejected"), F.lit(0))).cast("long").alias("accepted"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )
    return out


# Types tried in order when inferring a column's type from text, with the pattern every value must match.
INFER_ORDER = (
    ("bigint", WHOLE_NUMBER),
    ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
    ("date", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("boolean", r"^(?i)(true|false)$"),
)


def infer_upload_schemas(lines: DataFrame) -> DataFrame:
    """Infer a type per (kind, column) over all accepted lines of that kind's files.

    Missing-value tokens count as null and do not vote. A column is bigint when every non-null
    value is a whole number (a zero fraction allowed), double when every value is a plain
    decimal, date when every value is a year-month-day, boolean for true/false, else string;
    a column with no values is string. One row per (kind, column_name) with the number of
    non-null values, in header order (``position``).
    """
    classified = classify_lines(lines).where("accepted").withColumn("kind", file_kind("file_name"))
    cells = classified.select(
        "kind",
        F.posexplode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value"))),
    ).select("kind", (F.col("pos") + 1).alias("position"), "col.column_name", "col.value")
    cells = cells.withColumn("value", F.when(~F.col("value").isin(*MISSING_TOKENS), F.col("value")))
    aggs = [F.count("value").alias("non_null"), F.min("position").alias("position")]
    for name, pattern in INFER_ORDER:
        aggs.append(F.count_if(F.col("value").isNotNull() & ~F.col("value").rlike(pattern)).alias(f"_not_{name}"))
    stats = cells.groupBy("kind", "column_name").agg(*aggs)
    inferred = F.lit("string")
    for name, _ in reversed(INFER_ORDER):
        inferred = F.when((F.col("non_null") > 0) & (F.col(f"_not_{name}") == 0), F.lit(name)).otherwise(inferred)
    return stats.select("kind", "position", "column_name", inferred.alias("inferred_type"),
                        F.col("non_null").cast("long").alias("non_null_count"))
