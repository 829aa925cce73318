"""Demand pattern classification and outlier detection for target SKUs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, expr

from shelfcast.functions.series import elementwise, history_median
from shelfcast.functions.smoothing import smooth_week_with_mask
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.weekly import weekly_sales
from shelfcast.plans.base import target_series
from shelfcast.shop import Shop

# The cut-offs of Syntetos, Boylan and Croston, "On the categorization of demand patterns" (2005).
MAX_REGULAR_INTERVAL = 1.32
MAX_STEADY_VARIATION = 0.49
# Weeks on each side of the rolling median, making it robust to that many consecutive outliers.
MEDIAN_WINDOW_RADIUS = 3


def demand_patterns(shop: Shop) -> DataFrame:
    """Classify each target by demand frequency and variability over all weeks up to the anchor.

    `mean_interval` is the number of weeks since the first sale divided by the weeks with sales.
    `size_variation` is the squared coefficient of variation of units in weeks with sales. Both are
    null without sales. A single selling week is too few to estimate either and yields 'sold_once'.
    """
    squared_total = "pow(sum(goods_num), 2)"
    variance_numerator = f"count(*) * sum(pow(goods_num, 2)) - {squared_total}"
    per_sku = (
        weekly_sales(shop.sales)
        .filter("own_week >= 0 AND goods_num > 0")
        .groupBy("sku_id")
        .agg(
            count("*").alias("selling_weeks"),
            expr("(max(own_week) + 1) / count(*) AS mean_interval"),
            expr(f"({variance_numerator}) / {squared_total} AS size_variation"),
        )
    )
    is_regular = f"mean_interval <= {MAX_REGULAR_INTERVAL}D"
    is_steady = f"size_variation <= {MAX_STEADY_VARIATION}D"
    return join_reduced(shop.targets, per_sku, "sku_id", "left").selectExpr(
        "sku_id",
        "coalesce(selling_weeks, 0) AS selling_weeks",
        "mean_interval",
        "size_variation",
        f"""CASE
            WHEN mean_interval IS NULL THEN 'no_demand'
            WHEN selling_weeks = 1 THEN 'sold_once'
            WHEN {is_regular} THEN IF({is_steady}, 'smooth', 'erratic')
            ELSE IF({is_steady}, 'intermittent', 'lumpy')
        END AS pattern""",
    )


def demand_outliers(shop: Shop, residual_threshold: float = 4.5) -> DataFrame:
    """Find weeks in each target's series that deviate strongly from the smoothed estimate.

    Weeks far from the rolling median are masked and compared with an estimate from unmasked weeks
    only, so neither a spike's neighbours nor a lasting level shift are flagged. `surprise` is the
    residual divided by sqrt(expected + 1), roughly the standard deviation of a count of that size.
    """
    num_weeks = shop.config.series_weeks

    def rolling_median(week: int) -> Column:
        window = range(num_weeks)[
            max(week - MEDIAN_WINDOW_RADIUS, 0) : week + MEDIAN_WINDOW_RADIUS + 1
        ]
        return history_median(
            f"slice(sales, {window.start + 1}, {len(window)})", len(window)
        )

    def scaled_residual_sql(units: str, expected: str) -> str:
        return f"({units} - {expected}) / sqrt(abs({expected}) + 1)"

    is_inlier = f"abs({scaled_residual_sql('sales[{i}]', 'usual[{i}]')}) <= {residual_threshold}"
    smoothed = smooth_week_with_mask("sales", "trusted", num_weeks, "own_week")
    return (
        target_series(shop)
        .filter("sales IS NOT NULL")
        .withColumn("usual", array(*map(rolling_median, range(num_weeks))))
        .withColumn("trusted", elementwise(is_inlier, num_weeks))
        .selectExpr(
            "*",
            f"explode(filter(sequence(0, {num_weeks - 1}), w -> NOT trusted[w])) own_week",
        )
        .withColumn("expected_units", coalesce(smoothed, expr("usual[own_week]")))
        .selectExpr(
            *("sku_id", "own_week", "sales[own_week] AS units", "expected_units"),
            f"{scaled_residual_sql('units', 'expected_units')} AS surprise",
        )
        .filter(f"abs(surprise) > {residual_threshold}")
    )
