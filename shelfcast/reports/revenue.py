"""ABC revenue classification and promotion lift reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, median, row_number

from shelfcast.functions.aggregates import total
from shelfcast.functions.prices import sum_money
from shelfcast.operators.facts import filter_valid_facts
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.ranks import with_running_total
from shelfcast.schemas import LIST_PRICE, SELLING_PRICE
from shelfcast.shop import Shop


def abc_classes(shop: Shop, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Return the revenue, revenue rank and ABC class of every sold or target SKU.

    A SKU is 'A' or 'B' if the cumulative revenue share of higher-ranked SKUs is below `a_percent`
    or `b_percent` respectively. Negative revenue counts as 0 in these shares.
    """
    sale_revenue = shop.sales.selectExpr(
        "sku_id", f"goods_num * {SELLING_PRICE} AS revenue"
    )
    skus = (
        sale_revenue.filter("sku_id IS NOT NULL")
        .unionByName(
            shop.targets.selectExpr("sku_id", "1 AS listed"), allowMissingColumns=True
        )
        .groupBy("sku_id")
        .agg(
            expr("count(listed) > 0 AS is_target"),
            sum_money("revenue").alias("revenue"),
        )
    )
    # Limit the precision so Spark keeps all four decimal places in the sums and products below.
    clipped_revenue = "greatest(revenue, 0)::DECIMAL(22, 4)"
    ranked = with_running_total(skus, [desc("revenue"), asc("sku_id")], clipped_revenue)
    percent_before = f"100 * (running_total - {clipped_revenue})"
    return ranked.selectExpr(
        *skus.columns,
        "place",
        "try_divide(DOUBLE(running_total), DOUBLE(grand_total)) AS cumulative_share",
        f"""CASE
            WHEN {percent_before} < {a_percent} * grand_total THEN 'A'
            WHEN {percent_before} < {b_percent} * grand_total THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def promotion_lift(
    shop: Shop, price_threshold: float = 0.85, baseline_weeks: int = 4
) -> DataFrame:
    """Compute the lift of each run of a product's promotion weeks over nearby regular weeks.

    A week's price ratio is its revenue divided by its revenue at list prices. A ratio below
    `price_threshold` times the product's median marks a promotion. Window partitions hold one row
    per week, so their size is bounded by the number of weeks.
    """
    is_priced_sale = f"goods_num > 0 AND {SELLING_PRICE} > 0 AND {LIST_PRICE} > 0"
    sums = [
        total("units"),
        *(sum_money(name).alias(name) for name in ("paid", "listed")),
    ]
    per_sku = (
        filter_valid_facts(shop.sales, "sku_id")
        .filter(is_priced_sale)
        .selectExpr(
            *("sku_id", "own_week", "goods_num AS units"),
            f"goods_num * {SELLING_PRICE} AS paid",
            f"goods_num * {LIST_PRICE} AS listed",
        )
        .groupBy("sku_id", "own_week")
        .agg(*sums)
    )
    product_window = Window.partitionBy("goods_id")
    week_window = product_window.orderBy("own_week")
    regular_units = expr("IF(promoted, NULL, units)")
    window_bounds = {"after": (-baseline_weeks, -1), "before": (1, baseline_weeks)}
    baseline_cols = {
        f"{name}_{side}": aggregate(regular_units).over(
            week_window.rangeBetween(*bounds)
        )
        for side, bounds in window_bounds.items()
        for name, aggregate in {"units": F.sum, "weeks": count}.items()
    }

    def baseline_total_sql(name: str) -> str:
        return f"nvl(min_by({name}_after, own_week), 0) + nvl(max_by({name}_before, own_week), 0)"

    return (
        join_reduced(per_sku, shop.relation.filter("goods_id IS NOT NULL"), "sku_id")
        .groupBy("goods_id", "own_week")
        .agg(*sums)
        .withColumn("ratio", expr("DOUBLE(paid) / DOUBLE(listed)"))
        .withColumn("level", col("ratio") / median("ratio").over(product_window))
        .withColumn("promoted", col("level") < price_threshold)
        .withColumns(baseline_cols)
        .filter("promoted")
        .withColumn("run", col("own_week") - row_number().over(week_window))
        .groupBy("goods_id", "run")
        .agg(
            F.max("own_week").alias("first_week"),
            expr("INT(count(*)) AS weeks"),
            total("units"),
            expr("1 - avg(level) AS price_cut"),
            expr(
                f"try_divide({baseline_total_sql('units')}, {baseline_total_sql('weeks')}) AS base_units"
            ),
        )
        .withColumn("lift", expr("units / (weeks * base_units)"))
        .drop("run")
    )
