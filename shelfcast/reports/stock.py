"""Stock-out detection, lost sales estimates and a backtest of forecast-driven replenishment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from shelfcast.functions.aggregates import total
from shelfcast.functions.smoothing import decay_score_sql
from shelfcast.operators.bitmaps import explode_bitmaps, selling_bitmaps
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.operators.weekly import daily_totals, whole_sales_series
from shelfcast.shop import Shop


def unsold_runs(shop: Shop, min_days: int = 14) -> DataFrame:
    """Return gaps of at least `min_days` between a target SKU's sales, with product clicks."""
    runs = _with_clicks(
        _runs(shop, min_days).filter("NOT ongoing"), _daily_clicks(shop)
    )
    return runs.selectExpr("sku_id", *_run_date_exprs(shop), "goods_click")


def lost_sales_estimate(
    shop: Shop, min_days: int = 14, min_units: int = 10
) -> DataFrame:
    """Estimate lost units per unsold run from its clicks and the SKU's baseline conversion rate.

    Runs that extend to the anchor date are included and flagged as `ongoing`. A run with at least
    `min_units` expected units is treated as a stock-out, and those units are counted as lost.
    """
    clicks = _daily_clicks(shop)
    weekly_clicks = " + ".join(f"nvl(days[{day}], 0)" for day in range(7))
    product_clicks = clicks.groupBy("goods_id").agg(total(weekly_clicks, "all_clicks"))
    runs = _with_clicks(
        _runs(shop, min_days), clicks, "goods_id", "ongoing", "usual_units"
    )
    dtype = "DECIMAL(19, 0)"
    is_stockout = f"usual_units::{dtype} * goods_click::{dtype} >= usual_clicks::{dtype} * {min_units}"
    return lookup(runs, product_clicks, ["goods_id"]).selectExpr(
        *("sku_id", *_run_date_exprs(shop), "ongoing", "goods_click", "usual_units"),
        "nvl(all_clicks, 0) - goods_click AS usual_clicks",
        "IF(usual_clicks > 0, usual_units / usual_clicks, NULL) AS conversion",
        "conversion * goods_click AS expected_units",
        f"usual_clicks > 0 AND {is_stockout} AS likely_stockout",
        "IF(likely_stockout, expected_units, 0) AS lost_units",
    )


def replenishment_backtest(shop: Shop) -> DataFrame:
    """Simulate a weekly order-up-to policy over each target SKU's full sales history.

    The order-up-to level is the week's decay score times the order lead time. Unmet demand is
    lost, not backordered. Each week depends on the previous one, so the simulation folds over one
    array per SKU, whose length is bounded by the number of calendar weeks.
    """
    config = shop.config
    lead_weeks = shop.config.lead_weeks

    def order_up_to_expr(week: str) -> str:
        score = decay_score_sql("sales", config.series_weeks, config.score, week)
        return f"greatest({lead_weeks} * {score}, 0)"

    # The accumulator `s` holds on-hand stock, open orders (oldest first) and running totals.
    available = "s.stock + s.due[0]"
    served = f"least({available}, greatest(sales[w], 0))"
    order_qty = f"greatest(levels[w] - (s.stock + {_on_order_expr('s', lead_weeks)} - {served}), 0)"
    simulation_expr = f"""aggregate(
        slice(sequence(start_week, 0), 2, start_week),
        named_struct(
            'stock', levels[start_week], 'due', array_repeat(0D, {lead_weeks}),
            'ordered', 0D, 'served', 0D, 'missed', 0D, 'held', 0D),
        (s, w) -> named_struct(
            'stock', {available} - {served},
            'due', concat(slice(s.due, 2, {lead_weeks - 1}), array({order_qty})),
            'ordered', s.ordered + {order_qty},
            'served', s.served + {served},
            'missed', s.missed + (greatest(sales[w], 0) - {served}),
            'held', s.held + ({available} - {served})))"""
    series = whole_sales_series(shop.sales, padding=config.series_weeks)
    return (
        join_reduced(series, shop.targets, "sku_id", "semi")
        .selectExpr("sku_id", "sales", "oldest_week AS start_week")
        .filter("start_week >= 0")
        .withColumn(
            "levels",
            expr(f"transform(sequence(0, start_week), w -> {order_up_to_expr('w')})"),
        )
        .withColumn("final", expr(simulation_expr))
        .selectExpr(
            "sku_id",
            "start_week",
            "levels[start_week] AS opening_stock",
            *(
                f"final.{name} AS {name}_units"
                for name in ("ordered", "served", "missed")
            ),
            "try_divide(final.held, start_week) AS mean_stock",
            "final.stock AS closing_stock",
            f"{_on_order_expr('final', lead_weeks)} AS on_order",
        )
    )


def _on_order_expr(state: str, lead_weeks: int) -> str:
    return " + ".join(f"{state}.due[{week}]" for week in range(lead_weeks))


def _runs(shop: Shop, min_days: int) -> DataFrame:
    """Return unsold runs after selling days; `oldest` and `newest` are days before the anchor."""
    targets = join_reduced(shop.targets, shop.relation, "sku_id", "left")
    day = f"datediff(DATE '{shop.config.anchor}', data_date)"
    bitmaps = join_reduced(
        selling_bitmaps(shop.sales, day, total("goods_num")), targets, "sku_id"
    )
    sku_window = Window.partitionBy("sku_id")
    return (
        explode_bitmaps(
            bitmaps.withColumn("usual_units", F.sum("goods_num").over(sku_window))
        )
        .withColumn("next", lag("period").over(sku_window.orderBy("period")))
        .selectExpr(
            *("sku_id", "goods_id", "usual_units"),
            "next IS NULL AS ongoing",
            "nvl(next + 1, 0) AS newest",
            "period - 1 AS oldest",
        )
        .filter(f"oldest - newest + 1 >= {min_days}")
    )


def _daily_clicks(shop: Shop) -> DataFrame:
    return daily_totals(shop.activity, "goods_id", "goods_click", shop.config.anchor)


def _with_clicks(runs: DataFrame, clicks: DataFrame, *extra_columns: str) -> DataFrame:
    """Add each run's total clicks, using an equi-join on the weeks it overlaps instead of days."""
    weeks = "sequence(CAST(floor(newest / 7) AS INT), CAST(floor(oldest / 7) AS INT))"
    clicks_in_run = " + ".join(
        f"IF(7 * own_week + {day} BETWEEN newest AND oldest, nvl(days[{day}], 0), 0)"
        for day in range(7)
    )
    return (
        runs.selectExpr("*", f"explode({weeks}) AS own_week")
        .transform(lookup, clicks, ["goods_id", "own_week"])
        .groupBy("sku_id", "newest", "oldest", *extra_columns)
        .agg(total(clicks_in_run, "goods_click"))
    )


def _run_date_exprs(shop: Shop) -> list[str]:
    return [
        f"date_sub(DATE '{shop.config.anchor}', oldest) AS first_day",
        f"date_sub(DATE '{shop.config.anchor}', newest) AS last_day",
        "oldest - newest + 1 AS days",
    ]
