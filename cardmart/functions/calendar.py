"""Date and time helpers that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_name(month: Column) -> Column:
    """Return the English name of a month numbered 1 to 12."""
    return F.element_at(F.lit(list(MONTH_NAMES)), month)


def day_name(day_of_week: Column) -> Column:
    """Return the English name of a day numbered 1 (Monday) to 7 (Sunday)."""
    return F.element_at(F.lit(list(DAY_NAMES)), day_of_week)


def month_start(ts: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(ts.cast("date"), "month")


def month_index(ts: Column) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def months_spanned(first: Column, last: Column) -> Column:
    """Return an array of start dates for the months of ``first`` through ``last``, inclusive."""
    offsets = F.sequence(F.lit(0), month_index(last) - month_index(first))
    return F.transform(offsets, lambda offset: F.add_months(month_start(first), offset))


def month_label(day: Column) -> Column:
    """Format a date as ``MM/YYYY``."""
    return F.concat(
        F.lpad(F.month(day).cast("string"), 2, "0"), F.lit("/"), F.year(day)
    )


def parse_month_year(text: Column) -> Column:
    """Parse ``MM/YYYY`` to the first day of that month; null for any other format."""
    iso_date = F.concat_ws(
        "-", F.right(text, F.lit(4)), F.left(text, F.lit(2)), F.lit("01")
    )
    return F.when(F.substring(text, 3, 1) == "/", iso_date.try_cast("date"))


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, unaffected by daylight saving time."""
    return (ts - F.expr(_EPOCH)).cast("bigint")


def floor_to_interval(epoch_seconds: Column, interval_seconds: int | Column) -> Column:
    """Round ``epoch_seconds`` down to a multiple of ``interval_seconds``."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
