"""Date parsing expressions.

Each layout is guarded by a regular expression on the whole text (four-digit year, one- or
two-digit month and day) before ``try_to_date``, which rejects impossible days such as
2025-02-31.  Nothing here reads the clock or depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_FIRST_SLASHES = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_FIRST_DASHES = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# Order-date layouts in the order they are tried: year-month-day with dashes,
# day/month/year with slashes, month-day-year with dashes.
ORDER_DATE_LAYOUTS = (
    (ISO_DAY, "yyyy-M-d"),
    (DAY_FIRST_SLASHES, "d/M/yyyy"),
    (MONTH_FIRST_DASHES, "M-d-yyyy"),
)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_of(c, layouts) -> Column:
    """The first layout whose pattern matches the whole text and names a real day, else null."""
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(pattern), F.try_to_date(c, fmt)) for pattern, fmt in layouts])


def parse_iso_day(c) -> Column:
    """A date when the whole text is year-month-day with dashes naming a real day, else null."""
    return parse_day_first_of(c, ORDER_DATE_LAYOUTS[:1])


def parse_order_day(c) -> Column:
    """Try the three order-date layouts in order; else null."""
    return parse_day_first_of(c, ORDER_DATE_LAYOUTS)


def utc_day(c) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def year_month(c) -> Column:
    """A date as ``yyyy-MM``; null stays null."""
    return F.date_format(_col(c), "yyyy-MM")


def month_label_day(c) -> Column:
    """Read a dashboard month label as a day.

    ``yyyy-MM`` (month 01..12) gives the first of that month; an exact ``yyyy-MM-dd`` naming a
    real day gives that day; anything else (outer spaces, one-digit months, names) is null.
    """
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")),
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")),
    )
