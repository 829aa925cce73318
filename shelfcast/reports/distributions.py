"""Distributions within top-level categories, which are few and very large.

A sale's category is looked up by SKU, so the rows have to be aggregated per SKU anyway. The
resulting bitmaps and value counts are small enough that no approximate sketch is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from shelfcast.functions.aggregates import total
from shelfcast.operators.bitmaps import (
    explode_bitmaps,
    selling_bitmaps,
    with_window_bits,
)
from shelfcast.operators.facts import filter_valid_facts, parse_prices
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.ranks import weighted_percentiles, with_average_rank
from shelfcast.schemas import LIST_PRICE, PRICES, SELLING_PRICE
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize


def selling_skus(shop: Shop, window_weeks: int = 8) -> DataFrame:
    """Count distinct SKUs sold per top-level category, weekly and over a trailing window."""
    bitmaps = _with_top_category(selling_bitmaps(shop.sales, "own_week"), shop)
    return (
        explode_bitmaps(with_window_bits(bitmaps, window_weeks), "window_bits")
        .groupBy("cat_level1_id", col("period").alias("own_week"))
        .agg(total("getbit(bits, bit)", "week_skus"), count("*").alias("window_skus"))
        .filter("week_skus > 0")
    )


def price_quantiles(
    shop: Shop, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute selling price and discount percentiles over each top-level category's sale rows."""
    per_sku = shop.raw_sales.groupBy("sku_id", *PRICES).agg(
        count("*").alias("sale_rows")
    )
    price_counts = (
        _with_top_category(per_sku, shop)
        .groupBy("cat_level1_id", *PRICES)
        .agg(total("sale_rows"))
    )
    amounts = (
        parse_prices(price_counts)
        .withColumn("discount", expr(f"{LIST_PRICE} - {SELLING_PRICE}"))
        .unpivot(
            ["cat_level1_id", "sale_rows"],
            [SELLING_PRICE, "discount"],
            "measure",
            "amount",
        )
    )
    group_cols = ["cat_level1_id", "measure"]
    return weighted_percentiles(
        amounts, group_cols, "amount", "sale_rows", percentiles
    ).selectExpr(
        *group_cols,
        "pct",
        "total_weight AS value_rows",
        "CAST(amount AS DOUBLE) AS amount",
    )


def category_percentile(shop: Shop) -> DataFrame:
    """Compute each sold SKU's mid-rank (0 to 1) by recent units within its top-level category."""
    weeks = shop.config.score.weeks
    units = (
        filter_valid_facts(shop.sales, "sku_id")
        .groupBy("sku_id")
        .agg(
            total(
                "goods_num",
                "units",
                where=f"own_week BETWEEN {weeks[0]} AND {weeks[-1]}",
            )
        )
    )
    skus = materialize(
        _with_top_category(units, shop).filter("cat_level1_id IS NOT NULL"), "units"
    )
    return with_average_rank(skus, ["cat_level1_id"], "units").selectExpr(
        "sku_id", "cat_level1_id", "units", "(rank - 0.5D) / ranked_rows AS percentile"
    )


def _with_top_category(per_sku: DataFrame, shop: Shop) -> DataFrame:
    return join_reduced(
        per_sku, shop.catalog.select("sku_id", "cat_level1_id"), "sku_id"
    )
