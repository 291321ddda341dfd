"""Number parsing, exact money sums and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import WHITE_SPACE_CLASS

# A plain decimal with optional sign and optional exponent ('1e3', '-25.00', '.5', '5.') inside
# optional outer Unicode white space; group 1 is the number.
STRICT_NUMBER_IN_SPACE = (
    f"^{WHITE_SPACE_CLASS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITE_SPACE_CLASS}*$"
)
# An amount as people type it, inside optional white space: '$1,234.50', '-$5', '$-5', '1234.5'.
TYPED_AMOUNT_IN_SPACE = (
    f"^{WHITE_SPACE_CLASS}*(?:-?\\$?|\\$-)(?:[0-9]+|[0-9]{{1,3}}(?:,[0-9]{{3}})+)(?:\\.[0-9]+)?{WHITE_SPACE_CLASS}*$"
)
# What the lenient reader accepts once everything but digits, '.' and '-' is removed.
LOOSE_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Money is summed as an exact decimal so totals do not depend on partitioning. Amounts too large
# for AMOUNT_TYPE, ten thousand million of which fit into a total, are summed as doubles beside it.
MONEY_TYPE = "decimal(38,10)"
AMOUNT_TYPE = "decimal(28,10)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_strict_number(c) -> Column:
    """Parse plain decimal text (outer white space aside); anything else, NaN and infinity included, is null.

    One anchored regular expression both checks the text and captures the number, so each row
    is scanned once; text that does not match yields '' and casts to null. The pattern admits no
    NaN or infinity spelling, so only an overflowing exponent ('1e999') can give an infinity, and
    ``nullif`` evaluates its argument once.
    """
    value = F.regexp_extract(_col(c), STRICT_NUMBER_IN_SPACE, 1).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_typed_amount(c) -> Column:
    """Parse an amount that may carry a dollar sign and commas between all groups of three digits.

    '$1,234.50' -> 1234.5, '-$5' -> -5; '1,23', '12d' and numbers too large for a double are null.
    """
    return parse_strict_number(F.when(_col(c).rlike(TYPED_AMOUNT_IN_SPACE), F.regexp_replace(_col(c), "[$,]", "")))


def parse_loose_number(c) -> Column:
    """The dashboard's lenient reading: keep digits, '.' and '-', then parse; failure or null is 0.

    '$12,345.67' -> 12345.67, '(5)' -> 5, '1.2.3' -> 0, '1e3' -> 13.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    value = F.when(kept.rlike(LOOSE_NUMBER), kept.try_cast("double"))
    return F.coalesce(value, F.lit(0.0)) + F.lit(0.0)


def money_partial(c) -> Column:
    """Sums of the non-null values, for summing again with :func:`money_total`.

    ``exact`` is the decimal sum of ordinary amounts and ``huge`` the double sum of those beyond them.
    Reports that pre-aggregate per customer keep these partials, so the result equals one direct
    sum over the order lines.
    """
    exact = _col(c).try_cast(AMOUNT_TYPE)
    return F.struct(F.sum(exact).alias("exact"), F.sum(F.when(exact.isNull(), _col(c))).alias("huge"))


def money_total(partial) -> Column:
    """Sum of the partials that :func:`money_partial` made, as double; 0 when there are none."""
    part = _col(partial)
    exact = F.coalesce(F.sum(part["exact"]), F.lit(0)).cast("double")
    return exact + F.coalesce(F.sum(part["huge"]), F.lit(0.0))


def money_sum(c) -> Column:
    """Sum of the non-null values, exact for ordinary amounts, returned as double; 0 when there are none."""
    parts = money_partial(c)
    return F.coalesce(parts["exact"], F.lit(0)).cast("double") + F.coalesce(parts["huge"], F.lit(0.0))


def round_half_even(c, scale: int = 2) -> Column:
    """Round a double to ``scale`` places by scaling and rounding half to even (1.015 -> 1.01)."""
    factor = float(10 ** scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)
