"""Reports relating model features, shopper activity and prices to demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, log

from shelfcast.functions.aggregates import correlation, population_std, total
from shelfcast.functions.prices import mean_price
from shelfcast.functions.series import elementwise
from shelfcast.operators.facts import filter_valid_facts, dated_between
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.weekly import activity_series, sales_series
from shelfcast.schemas import ACTIVITY_COUNTS
from shelfcast.shop import Shop


def feature_profile(features: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Compute null counts, summary statistics and correlation with `label` per frame and input."""
    return (
        features.unpivot(["frame", "label"], list(input_cols), "feature", "value")
        .groupBy("frame", "feature")
        .agg(
            count("value").alias("filled_rows"),
            expr("count_if(value IS NULL) AS null_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            population_std("value").alias("std_value"),
            correlation("value", "label").alias("label_corr"),
        )
    )


def activity_lead_correlation(shop: Shop) -> DataFrame:
    """Correlate each activity metric with units sold, by lead time and top-level category."""
    config = shop.config
    num_weeks = config.lags
    max_lead = config.lead_weeks
    recent_sales = dated_between(
        shop.sales, config.week_start(num_weeks - 1), config.anchor
    )
    units = (
        sales_series(recent_sales, range(num_weeks))
        .transform(join_reduced, shop.relation, "sku_id")
        .groupBy("goods_id")
        .agg(elementwise("sum(sales[{i}])", num_weeks).alias("sales"))
    )
    pairs = (
        activity_series(shop.activity, range(num_weeks + max_lead))
        .transform(join_reduced, shop.info, "goods_id")
        .transform(join_reduced, units, "goods_id", "left")
        .selectExpr("*", f"explode(sequence(0, {max_lead})) AS lead_weeks")
        .selectExpr("*", f"explode(sequence(0, {num_weeks - 1})) AS week")
        .selectExpr(
            "cat_level1_id",
            "lead_weeks",
            "coalesce(sales[week], 0) AS units",
            *(f"{metric}[week + lead_weeks] AS {metric}" for metric in ACTIVITY_COUNTS),
        )
    )
    return (
        pairs.groupBy("cat_level1_id", "lead_weeks")
        .agg(
            count("*").alias("pairs"),
            *(correlation(metric, "units").alias(metric) for metric in ACTIVITY_COUNTS),
        )
        .unpivot(
            ["cat_level1_id", "lead_weeks", "pairs"], None, "metric", "correlation"
        )
        .select("cat_level1_id", "metric", "lead_weeks", "pairs", "correlation")
    )


def price_elasticity(shop: Shop) -> DataFrame:
    """Regress log weekly units on log price per top-level category, with SKU fixed effects.

    Per-SKU covariance and variance already centre on the SKU's means, so the regression takes only
    three aggregations, each much smaller than the one before.
    """
    # Check the price inside the aggregates: a separate filter would parse the string twice.
    price_filter = "FILTER (WHERE goods_price > 0)"
    price = mean_price(
        f"sum(goods_price) {price_filter}", f"count(goods_price) {price_filter}"
    )
    weekly = (
        filter_valid_facts(shop.sales, "sku_id")
        .filter("goods_num > 0")
        .groupBy("sku_id", "own_week")
        .agg(log(price).alias("x"), expr(f"ln(sum(goods_num) {price_filter}) AS y"))
        .filter("y IS NOT NULL")
    )
    per_sku = weekly.groupBy("sku_id").agg(
        count("*").alias("sku_weeks"),
        expr("IF(min(x) < max(x), regr_sxy(y, x), 0D) AS xy"),
        expr("IF(min(x) < max(x), regr_sxx(y, x), 0D) AS xx"),
    )
    return (
        join_reduced(per_sku, shop.catalog, "sku_id")
        .groupBy("cat_level1_id")
        .agg(
            count("*").alias("skus"),
            total("sku_weeks"),
            expr("try_divide(sum(xy), sum(xx)) AS elasticity"),
        )
    )
