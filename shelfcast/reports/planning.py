"""Rollup, cold-start and top-down rule forecasts over the product hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, min_by

from shelfcast.functions.aggregates import total
from shelfcast.functions.series import sum_sql
from shelfcast.operators.horizons import rule_forecast, with_decay_score
from shelfcast.operators.joins import lookup
from shelfcast.plans.base import priced_base, sales_base
from shelfcast.schemas import CATEGORY_LEVELS
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize

_COMPLETE_PATH_CONDITION = " AND ".join(
    f"{level} IS NOT NULL" for level in CATEGORY_LEVELS
)

# Maps each hierarchy level to the SQL expression for a SKU's grouping key at that level.
ROLLUP_LEVELS = {
    "goods": "goods_id",
    "brand": "brand_id",
    "cat1": "CAST(cat_level1_id AS STRING)",
    "all": "'all'",
}
COLD_START_FALLBACK_LEVELS = {
    "goods": "goods_id",
    "path": f"IF({_COMPLETE_PATH_CONDITION}, cat_path, NULL)",
    "cat1": "CAST(cat_level1_id AS STRING)",
    "all": "'all'",
}


def forecast_rollup(shop: Shop) -> DataFrame:
    """Roll up rule forecast units and revenue by product, brand, top-level category and overall."""
    horizon_cols = shop.config.horizon_columns
    forecast = rule_forecast(priced_base(shop), shop.config)
    return (
        _explode_levels(forecast, ROLLUP_LEVELS)
        .groupBy("level", "member")
        .agg(
            count("*").alias("skus"),
            count(horizon_cols[0]).alias("forecast_skus"),
            *map(total, horizon_cols),
            total(f"({' + '.join(horizon_cols)}) * goods_price", "revenue"),
        )
    )


def cold_start_forecast(shop: Shop) -> DataFrame:
    """Forecast each unsold target as the mean decay score of its most specific group with sales."""
    scored = with_decay_score(sales_base(shop), shop.config).select(
        "sku_id", "goods_id", "cat_path", *CATEGORY_LEVELS, "decay_score"
    )
    members = _explode_levels(materialize(scored, "scores"), COLD_START_FALLBACK_LEVELS)
    peer_stats = (
        members.filter("decay_score IS NOT NULL")
        .groupBy("level", "member")
        .agg(count("*").alias("peers"), avg("decay_score").alias("weekly_units"))
    )
    fallback = expr(
        "struct(level AS source, coalesce(peers, 0) AS peers, weekly_units)"
    )
    return (
        lookup(members.filter("decay_score IS NULL"), peer_stats, ["level", "member"])
        .filter("peers IS NOT NULL OR level = 'all'")
        .groupBy("sku_id")
        .agg(min_by(fallback, "level_number").alias("nearest"))
        .select("sku_id", "nearest.*")
    )


def top_down_forecast(shop: Shop) -> DataFrame:
    """Allocate each product's total decay score to its sold targets by share of recent units."""
    config = shop.config
    sold_skus = sales_base(shop).filter("goods_id IS NOT NULL AND sales IS NOT NULL")
    recent_units = sum_sql("sales", config.lags, config.score.offset)
    skus = materialize(
        with_decay_score(sold_skus, config).selectExpr(
            "sku_id", "goods_id", "decay_score", f"{recent_units} AS units"
        ),
        "scores",
    )
    products = skus.groupBy("goods_id").agg(
        total("decay_score", "goods_score"),
        total("units", "goods_units"),
        total("1", "skus"),
    )
    return (
        lookup(skus, products, ["goods_id"])
        .withColumn("share", expr("IF(goods_units > 0, units / goods_units, 1 / skus)"))
        .selectExpr(
            "sku_id",
            "goods_id",
            "goods_score",
            "share",
            "goods_score * share AS weekly_units",
        )
    )


def _explode_levels(skus: DataFrame, levels: dict[str, str]) -> DataFrame:
    """Explode to one row per SKU and hierarchy level, with the grouping key in `member`."""
    entries = ", ".join(f"'{level}', {member}" for level, member in levels.items())
    return skus.selectExpr(
        "*", f"posexplode(map({entries})) AS (level_number, level, member)"
    )
