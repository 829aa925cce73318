"""Descriptive reports on the sales history.

Sales are always aggregated per SKU and period before the catalog join. This limits skew, as a hot
SKU has at most one row per period, and turns distinct SKU counts into plain counts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    count,
    date_add,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
)

from shelfcast.functions.aggregates import total
from shelfcast.functions.prices import sum_money
from shelfcast.functions.products import category_path
from shelfcast.operators.facts import filter_valid_facts, dated_between
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.operators.listing import listing_dates
from shelfcast.operators.weekly import daily_totals, weekly_sales
from shelfcast.schemas import ACTIVITY_COUNTS, CATEGORY_LEVELS
from shelfcast.shop import Shop


def daily_sales_trend(shop: Shop, days: int = 365) -> DataFrame:
    """Return daily units, revenue, SKUs sold and seven-day mean units for the last `days` days."""
    end_date = shop.config.anchor
    start_date = end_date - timedelta(days=days - 1)
    sales = dated_between(shop.sales, start_date - timedelta(days=6), end_date)
    per_day = (
        sales.groupBy("sku_id", "data_date")
        .agg(
            total("goods_num", "units"),
            sum_money("goods_num * goods_price").alias("revenue"),
            expr("bool_or(goods_num > 0) AS sold"),
        )
        .groupBy("data_date")
        .agg(
            total("units"),
            sum_money("revenue").alias("revenue"),
            expr("count(sku_id) FILTER (WHERE sold) AS selling_skus"),
        )
    )
    calendar = shop.spark.range(days, numPartitions=1).selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS INT)) AS data_date"
    )
    # Each day contributes to its own row and to the moving averages of the next six days.
    return (
        per_day.unionByName(calendar, allowMissingColumns=True)
        .selectExpr("*", "explode(sequence(0, 6)) AS ahead")
        .groupBy(date_add("data_date", "ahead").alias("data_date"))
        .agg(
            total("units", where="ahead = 0"),
            sum_money("IF(ahead = 0, revenue, NULL)").alias("revenue"),
            total("selling_skus", where="ahead = 0"),
            expr("coalesce(sum(units), 0) / 7 AS units_7d_mean"),
        )
        .transform(dated_between, start_date, end_date)
    )


def category_sales_rollup(shop: Shop) -> DataFrame:
    """Roll up weekly units, revenue and SKU counts to every category node, including the root."""
    per_sku = (
        filter_valid_facts(shop.sales)
        .groupBy("sku_id", "own_week")
        .agg(
            total("goods_num", "units"),
            sum_money("goods_num * goods_price").alias("revenue"),
        )
    )
    sums = [total("units"), sum_money("revenue").alias("revenue")]
    per_path = (
        join_reduced(per_sku, shop.catalog, "sku_id", "left")
        .groupBy(*CATEGORY_LEVELS, "own_week")
        .agg(*sums, count("sku_id").alias("skus"))
    )
    depths = range(1, len(CATEGORY_LEVELS) + 1)
    nodes = array(
        lit("all"), *(category_path(CATEGORY_LEVELS[:depth]) for depth in depths)
    )
    return (
        per_path.select("*", posexplode(nodes).alias("depth", "node"))
        .groupBy("depth", "node", "own_week")
        .agg(*sums, total("skus"))
    )


def product_weekly_funnel(shop: Shop) -> DataFrame:
    """Return clicks, carts, favourites, buyers, units and conversion rates per product and week."""
    mapped_skus = shop.relation.filter("goods_id IS NOT NULL")
    weekly_units = join_reduced(weekly_sales(shop.sales), mapped_skus, "sku_id")
    return (
        filter_valid_facts(shop.activity, "goods_id")
        .unionByName(weekly_units, allowMissingColumns=True)
        .groupBy("goods_id", "own_week")
        .agg(*map(total, ACTIVITY_COUNTS), total("goods_num", "units"))
        .selectExpr(
            "*",
            "try_divide(cart_click, goods_click) AS cart_rate",
            "try_divide(sales_uv, goods_click) AS buy_rate",
            "try_divide(units, sales_uv) AS units_per_buyer",
        )
    )


def top_skus_per_category(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the `top_n` SKUs by units per category path over the scoring frame's weeks.

    Spark also applies the limit on `place` in every map task, so a large path shuffles only each
    partition's top rows to the task that ranks it.
    """
    config = shop.config
    weeks = shop.config.score.weeks
    sold_skus = (
        dated_between(
            shop.sales, config.week_start(weeks[-1]), config.week_end(weeks[0])
        )
        .groupBy("sku_id")
        .agg(total("goods_num", "units"))
        .filter("units > 0")
        .transform(join_reduced, shop.catalog, "sku_id")
    )
    rank_window = Window.partitionBy("cat_path").orderBy(desc("units"), "sku_id")
    top_skus = sold_skus.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    path_totals = sold_skus.groupBy("cat_path").agg(total("units", "path_units"))
    return top_skus.join(path_totals, "cat_path").selectExpr(
        "cat_path", "place", "sku_id", "units", "units / path_units AS path_share"
    )


def listing_age_curve(shop: Shop) -> DataFrame:
    """Return units and the number of products sold by top-level category and week since listing."""
    anchor = shop.config.anchor
    listings = listing_dates(shop.activity).filter("open_date IS NOT NULL")
    skus = lookup(
        shop.relation,
        join_reduced(listings, shop.info, "goods_id"),
        ["goods_id"],
        "inner",
    )
    age_days = f"datediff(DATE '{anchor}', open_date) - 7 * own_week - weekday"
    return (
        join_reduced(
            daily_totals(shop.sales, "sku_id", "goods_num", anchor), skus, "sku_id"
        )
        .selectExpr("*", "posexplode(days) AS (weekday, units)")
        .filter("units IS NOT NULL")
        .groupBy(
            "cat_level1_id",
            expr(f"INT(floor(({age_days}) / 7)) AS age_week"),
            "goods_id",
        )
        .agg(total("units"))
        .groupBy("cat_level1_id", "age_week")
        .agg(total("units"), count("*").alias("products"))
        .selectExpr("*", "units / products AS units_per_product")
    )
