"""Report rows as JSON records whose values are all strings, as the dashboard receives them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType


def plain_decimal_text(c: Column) -> Column:
    """A double as decimal text with at least one fractional digit (900.0, 14896334.79, 0.0001).

    Spark prints large and small doubles in scientific notation (1.489633479E7); the digits are
    kept and the decimal point is moved instead, so the text still reads back as the same double.
    """
    s = c.cast("string")
    sci = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0) != F.lit("")
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    lead = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    frac = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 3)
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 4).try_cast("int")
    digits = F.concat(lead, F.when(frac == F.lit("0"), F.lit("")).otherwise(frac))
    n = F.length(digits)
    point = exp + F.lit(1)  # digits before the decimal point
    big = F.when(
        point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    plain = F.concat(sign, F.when(point > 0, big).otherwise(small))
    return F.when(c.isNull(), F.lit(None)).when(sci, plain).otherwise(s)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: doubles as :func:`plain_decimal_text`, booleans true/false, null as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            text = plain_decimal_text(c.cast("double"))
        elif isinstance(f.dataType, BooleanType):
            text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        elif isinstance(f.dataType, StringType):
            text = c
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)


def json_records(df: DataFrame, as_strings: bool = True) -> DataFrame:
    """One ``row_json`` text column: a JSON object per row, keys being the column names."""
    body = as_text(df) if as_strings else df
    return body.select(F.to_json(F.struct(*body.columns), {"ignoreNullFields": "false"}).alias("row_json"))


def write_json_records(df: DataFrame, path: str, as_strings: bool = True) -> None:
    """Write the records of :func:`json_records` as a JSON-lines folder at a new ``path``."""
    json_records(df, as_strings).write.mode("errorifexists").text(path)
