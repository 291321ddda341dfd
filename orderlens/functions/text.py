"""Text clean-up expressions: missing-value tokens, Unicode white space, e-mail checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Values that stand for "missing" in the raw files, compared exactly (case and spaces as given).
# These are the default missing-value markers of the common CSV readers.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters with the Unicode White_Space property (tabs, no-break spaces and the
# typographic spaces included), as a regex class usable by Java and RE2.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c) -> Column:
    """Null when the text is exactly one of ``MISSING_TOKENS``; other values pass unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def tokens_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Apply :func:`null_if_token` to every string column (or the given ones), keeping column order."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(
        *[null_if_token(F.col(name)).alias(name) if name in targets else F.col(name) for name in df.columns]
    )


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = _col(c)
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def fill_blank(c, default: str = "Unknown") -> Column:
    """Replace an empty or null text with ``default``."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def is_valid_email(c) -> Column:
    """True when the text contains both '@' and '.', anywhere; null gives false."""
    c = _col(c)
    return F.coalesce(c.contains("@") & c.contains("."), F.lit(False))
