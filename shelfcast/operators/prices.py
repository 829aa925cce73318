"""Mean prices per SKU."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from shelfcast.functions.aggregates import alias_columns
from shelfcast.functions.prices import (
    mean_price,
    ticks_to_money_sql,
    price_discount,
    price_to_ticks,
)
from shelfcast.schemas import LIST_PRICE, PRICES, SELLING_PRICE

# Prices below 100,000 all fall in band 0. The band and the tick remainder have at most nine digits
# each, so summing nine billion rows of one SKU cannot overflow a long, regardless of price.
_TICKS_PER_BAND = 10**9


def price_subtotals(
    sales: DataFrame, keys: Sequence[Column | str], *others: Column
) -> DataFrame:
    """Aggregate `<price>_ticks`, `<price>_rows` and `others` by `keys` and `<price>_band`.

    Summing integer ticks is as exact as summing high-precision decimals, and much cheaper.
    """
    ticks_df = sales.withColumns({price: price_to_ticks(price) for price in PRICES})
    bands = [
        expr(f"nvl({price} div {_TICKS_PER_BAND}, 0) AS {price}_band")
        for price in PRICES
    ]
    templates = "sum({0} % {1}) AS {0}_ticks", "count({0}) AS {0}_rows"
    aggs = [
        expr(sql.format(price, _TICKS_PER_BAND))
        for price in PRICES
        for sql in templates
    ]
    return ticks_df.groupBy(*keys, *bands).agg(*others, *aggs)


def price_totals(condition: str = "true") -> Column:
    """Aggregate the `price_subtotals` rows matching `condition` into a struct of sums."""
    templates = {
        "bands": "{0}_band * {0}_rows",
        "ticks": "{0}_ticks",
        "rows": "{0}_rows",
    }
    sums = (
        f"sum({sql.format(price)}) FILTER (WHERE {condition}) AS {price}_{suffix}"
        for price in PRICES
        for suffix, sql in templates.items()
    )
    return struct(*map(expr, sums))


def prices_from_totals(totals_col: str) -> dict[str, Column]:
    """Compute the same values as `price_aggregates` from a `price_totals` column."""

    def sum_and_count_sql(price: str) -> tuple[str, str]:
        ticks = f"{totals_col}.{price}_bands * {_TICKS_PER_BAND}BD + {totals_col}.{price}_ticks"
        return ticks_to_money_sql(ticks), f"{totals_col}.{price}_rows"

    return _means_and_discount(
        sum_and_count_sql(LIST_PRICE), sum_and_count_sql(SELLING_PRICE)
    )


def price_aggregates(condition: str = "true") -> dict[str, Column]:
    """Return aggregates for both mean prices and the discount over sales matching `condition`.

    The means are unweighted: each row with a valid price counts once, regardless of units sold.
    """

    def sum_and_count_sql(price: str) -> tuple[str, str]:
        return (
            f"sum({price}) FILTER (WHERE {condition})",
            f"count({price}) FILTER (WHERE {condition})",
        )

    return _means_and_discount(
        sum_and_count_sql(LIST_PRICE), sum_and_count_sql(SELLING_PRICE)
    )


def mean_prices(sales: DataFrame) -> DataFrame:
    """Return each SKU's mean list price, mean selling price and their difference, over all rows."""
    return (
        sales.filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(*alias_columns(price_aggregates()))
    )


def _means_and_discount(
    list_totals: tuple[str, str], selling_totals: tuple[str, str]
) -> dict[str, Column]:
    return {
        LIST_PRICE: mean_price(*list_totals),
        SELLING_PRICE: mean_price(*selling_totals),
        "discount": price_discount(*list_totals, *selling_totals),
    }
