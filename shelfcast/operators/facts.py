"""Row-level parsing and filtering of the two fact tables, for both batch and streaming input."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull

from shelfcast.functions.dates import to_compact_date, parse_compact_date, week_index
from shelfcast.functions.prices import is_valid_price, parse_price
from shelfcast.schemas import PRICES


def tag_weeks(facts: DataFrame, anchor: date) -> DataFrame:
    """Parse `data_date` as a date and add `own_week`; both are null for an invalid date.

    If the input date is a `yyyyMMdd` number, it is preserved as `raw_date`.
    """
    if dict(facts.dtypes)["data_date"] != "date":
        facts = facts.withColumnRenamed("data_date", "raw_date")
        facts = facts.withColumn("data_date", parse_compact_date("raw_date"))
    return facts.withColumn("own_week", week_index("data_date", anchor))


def parse_prices(sales: DataFrame) -> DataFrame:
    """Parse string price columns as exact decimals; malformed values become null."""
    string_cols = [
        name for name, dtype in sales.dtypes if name in PRICES and dtype == "string"
    ]
    return sales.withColumns({name: parse_price(name) for name in string_cols})


def date_error_counts() -> dict[str, Column]:
    """Return per-row counts of missing and invalid dates, for raw rows after `tag_weeks`."""
    return {
        "missing_dates": expr("INT(raw_date IS NULL)"),
        "invalid_dates": expr("INT(raw_date IS NOT NULL AND data_date IS NULL)"),
    }


def price_error_counts() -> dict[str, Column]:
    """Return per-row counts of missing and malformed values in the two string price columns."""
    malformed_flags = (isnotnull(price) & ~is_valid_price(price) for price in PRICES)
    return {
        "missing_prices": sum(isnull(price).cast("int") for price in PRICES),
        "unreadable_prices": sum(flag.cast("int") for flag in malformed_flags),
    }


def filter_valid_facts(facts: DataFrame, *id_cols: str) -> DataFrame:
    """Keep rows with a valid date and no nulls in `id_cols`."""
    return facts.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*id_cols, "data_date"))
    )


def dated_between(facts: DataFrame, first: date, last: date) -> DataFrame:
    """Keep rows from `first` to `last` inclusive. The `raw_date` predicate enables pushdown."""
    if "raw_date" in facts.columns:
        facts = facts.filter(
            f"raw_date BETWEEN {to_compact_date(first)} AND {to_compact_date(last)}"
        )
    return facts.filter(f"data_date BETWEEN DATE '{first}' AND DATE '{last}'")
