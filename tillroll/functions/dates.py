"""Date expressions for order lines, whose `order_date` is a possibly malformed string.

An `order_date` is valid if its first ten characters form a real yyyy-MM-dd date; any time component
is ignored. An invalid date yields a null day and month, and matches no date range.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_day() -> Column:
    """Parse `order_date` as a date, returning null if it is invalid."""
    date_str = F.substring("order_date", 1, 10)
    # A cast alone would also accept "2017", "2017-3-5", "2017-03-5 " and the year 0000. These four
    # checks reject all such formats and are much cheaper than a regular expression.
    is_iso_format = (
        (date_str.substr(5, 1) == "-")
        & (date_str.substr(8, 1) == "-")
        & date_str.substr(10, 1).between("0", "9")
        & (date_str >= "0001")
    )
    return F.when(is_iso_format, date_str.try_cast("date"))


def order_month() -> Column:
    """Return the order month as a yyyy-MM string, or null if the date is invalid."""
    return F.when(order_day().isNotNull(), F.substring("order_date", 1, 7))


def order_date_between(start: date = date.min, end: date = date.max) -> Column:
    """Check whether `order_date` is a valid date from `start` to `end`, both days inclusive.

    ISO strings sort chronologically, and a string range filter can be pushed down to the scan,
    unlike a filter on the parsed date.
    """
    date_str = F.col("order_date").cast("string")
    end_exclusive = f"{end.year:04d}-{end.month:02d}-{end.day + 1:02d}"
    return (
        (date_str >= start.isoformat())
        & (date_str < end_exclusive)
        & order_day().isNotNull()
    )


def month_index(month: Column | str) -> Column:
    """Convert a yyyy-MM string to months since January of year 0, for month arithmetic."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 6, 2).cast("int")
        - 1
    )
