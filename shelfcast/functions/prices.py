"""Exact decimal price parsing, and means that do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"

_PRICE_PATTERN = r"\A *-?[0-9]{1,14}(?:\.[0-9]{1,4})? *\z"
_TICKS_PER_UNIT = 10_000


def is_valid_price(column: str) -> Column:
    """Check for a plain number that fits `PRICE_TYPE`, ignoring commas and surrounding spaces."""
    return expr(f"coalesce(replace({column}, ',') RLIKE r'{_PRICE_PATTERN}', false)")


def parse_price(column: str) -> Column:
    """Parse a price string as an exact decimal, e.g. '1,299.50' as 1299.5; null if invalid."""
    price = expr(f"try_cast(replace({column}, ',') AS {PRICE_TYPE})")
    return when(is_valid_price(column), price)


def price_to_ticks(price: str) -> Column:
    """Convert a price to integer ticks (ten-thousandths). Every price fits in a long."""
    return expr(f"BIGINT(CAST({price} AS {PRICE_TYPE}) * {_TICKS_PER_UNIT})")


def ticks_to_money_sql(ticks: str) -> str:
    """Return SQL that converts ticks (ten-thousandths) to an exact decimal amount."""
    return f"(({ticks}) * {1 / _TICKS_PER_UNIT}BD)"


def mean_price(total: str, row_count: str) -> Column:
    """Divide a decimal total by its row count, returning null if there are no rows.

    A single division of integer ticks gives identical doubles for equal means, regardless of count.
    """
    ticks = f"CAST(({total}) * {_TICKS_PER_UNIT} AS DOUBLE)"
    return expr(f"try_divide({ticks}, CAST({row_count} AS DOUBLE) * {_TICKS_PER_UNIT})")


def price_discount(
    list_total: str, list_count: str, sale_total: str, sale_count: str
) -> Column:
    """Return mean list price minus mean selling price, subtracting exactly before dividing."""
    return mean_price(
        f"{list_total} * {sale_count} - {sale_total} * {list_count}",
        f"CAST({list_count} AS DOUBLE) * {sale_count}",
    )


def sum_money(amount: str) -> Column:
    """Aggregate a decimal amount into an exact sum, or 0 if every value is null."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE})")
