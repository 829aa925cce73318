"""Date helpers and the week index, which counts backwards from an anchor date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr

WEEKS_PER_YEAR = 52


def parse_compact_date(column: str) -> Column:
    """Parse a `yyyyMMdd` integer, returning null unless it is a valid eight-digit date.

    Integer arithmetic is about ten times faster than formatting the number and parsing the string.
    """
    year = f"{column} div 10000"
    month = f"{column} div 100 % 100"
    day = f"{column} % 100"
    return expr(f"""CASE
            WHEN {column} NOT BETWEEN 10000101 AND 99991231 THEN NULL
            WHEN {month} NOT BETWEEN 1 AND 12 OR {day} = 0 THEN NULL
            WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
                THEN make_date({year}, {month}, {day})
        END""")


def to_compact_date(day: date) -> int:
    """Convert a date to the `yyyyMMdd` integer format used by the exports."""
    return day.year * 10000 + day.month * 100 + day.day


def week_index(date_col: str, anchor: date) -> Column:
    """Return 0 for the seven days ending on `anchor`, 1 for the week before, -1 for the next."""
    return expr(f"CAST(floor(datediff(DATE '{anchor}', {date_col}) / 7) AS INT)")


def listing_date(
    date_col: str = "data_date", days_listed_col: str = "onsale_days"
) -> Column:
    """Derive the listing date from an activity row's date and days on sale."""
    return date_sub(date_col, days_listed_col)


def listing_age(listing_date_col: str, as_of: date) -> Column:
    """Return the days from the listing date to `as_of`; negative for a product listed later."""
    return expr(f"datediff(DATE '{as_of}', {listing_date_col})")
