"""Build the base table (one denormalized row per target SKU) and its narrower variants.

Each fact table is scanned once and aggregated to one row per join key before any join. The facts
are not filtered to the series weeks, because rows outside that range still determine the mean
prices, the listing date, and whether an empty series means zero or unknown.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from shelfcast.functions.aggregates import alias_columns, total
from shelfcast.functions.dates import listing_date
from shelfcast.operators.catalog import enrich_targets
from shelfcast.operators.facts import parse_prices, tag_weeks
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.listing import (
    first_row_aggregates,
    first_row_value,
    listing_dates,
    with_listing_ages,
)
from shelfcast.operators.prefilter import bloom_prefilter
from shelfcast.operators.prices import (
    price_aggregates,
    price_subtotals,
    price_totals,
    prices_from_totals,
)
from shelfcast.operators.weekly import activity_series, sales_series, weekly_series
from shelfcast.schemas import (
    ACTIVITY_COUNTS,
    LIST_PRICE,
    PRICES,
    PRODUCT_ATTRIBUTES,
    SELLING_PRICE,
)
from shelfcast.shop import Shop
from shelfcast.sources.scratch import materialize

CATALOG_COLUMNS = ("sku_id", "goods_id", *PRODUCT_ATTRIBUTES, "cat_path")
SERIES_COLUMNS = ("sales", *ACTIVITY_COUNTS)
PRICE_COLUMNS = (LIST_PRICE, SELLING_PRICE, "discount")
LISTING_COLUMNS = ("open_date", "onsale_train", "onsale_test")
MODEL_COLUMNS = ("sales", "open_date", *PRICE_COLUMNS)


def target_series(shop: Shop) -> DataFrame:
    """Return weekly `sales` and `oldest_week` per target SKU. Both are null if it never sold."""
    sales_by_sku = sales_series(shop.sales, range(shop.config.series_weeks))
    return join_reduced(shop.targets.select("sku_id"), sales_by_sku, "sku_id", "left")


def sales_base(shop: Shop, num_weeks: int | None = None) -> DataFrame:
    """Return catalog columns, weekly `sales` and the `oldest_week` with sales per target SKU."""
    sales_by_sku = sales_series(
        shop.sales, range(num_weeks or shop.config.series_weeks)
    )
    return _targets_with(shop, sales_by_sku).select(
        *CATALOG_COLUMNS, "sales", "oldest_week"
    )


def series_base(
    shop: Shop, activity_cols: Sequence[str] = ACTIVITY_COUNTS
) -> DataFrame:
    """Return catalog columns, weekly `sales` and weekly `activity_cols` per target SKU."""
    weeks = range(shop.config.series_weeks)
    activity_by_goods = activity_series(shop.activity, weeks, activity_cols)
    enriched_df = _targets_with(
        shop, sales_series(shop.sales, weeks), activity_by_goods
    )
    return enriched_df.select(*CATALOG_COLUMNS, "sales", *activity_cols)


def priced_base(shop: Shop) -> DataFrame:
    """Return catalog columns, weekly `sales` and mean prices per target SKU."""
    return _targets_with(shop, sku_summary(shop)).select(
        *CATALOG_COLUMNS, "sales", *PRICE_COLUMNS
    )


def model_base(shop: Shop) -> DataFrame:
    """Materialize the base table columns needed to build the demand model's features."""
    enriched_df = _targets_with(shop, sku_summary(shop), listing_dates(shop.activity))
    return materialize(enriched_df.select(*CATALOG_COLUMNS, *MODEL_COLUMNS), "base")


def base_table(shop: Shop, summary_df: DataFrame | None = None) -> DataFrame:
    """Return catalog columns, five weekly series, listing age and mean prices per target SKU.

    Pass `summary_df` to reuse a precomputed `sku_summary` of the shop.
    """
    by_sku = sku_summary(shop) if summary_df is None else summary_df
    enriched_df = _targets_with(shop, by_sku, _activity_and_listing(shop))
    null_series = f"array_repeat(CAST(NULL AS BIGINT), {shop.config.series_weeks})"
    padded_cols = {
        name: expr(f"coalesce({name}, {null_series})") for name in SERIES_COLUMNS
    }
    return with_listing_ages(enriched_df.withColumns(padded_cols), shop.config).select(
        *CATALOG_COLUMNS, *SERIES_COLUMNS, *LISTING_COLUMNS, *PRICE_COLUMNS
    )


def base_snapshots(shop: Shop, weeks_back: Sequence[int | None]) -> list[DataFrame]:
    """Build a point-in-time `model_base` per offset in `weeks_back`, in one pass over the facts.

    A snapshot includes only fact rows dated up to its own anchor, and its week 0 ends on that date.
    `None` is the current snapshot, which includes every row. Each snapshot also has `latest_units`,
    the units sold in the current week 0, which is null if the SKU had no sales as of the snapshot.
    """
    num_weeks = shop.config.series_weeks
    total_weeks = max(offset or 0 for offset in weeks_back) + num_weeks
    # Snapshots overlap in most weeks, so materialize one series and slice it for each snapshot.
    sku_aggs = {
        "units": weekly_series("goods_num", range(total_weeks)),
        "oldest_week": F.max("own_week"),
    }
    goods_aggs = {}
    for i, offset in enumerate(weeks_back):
        as_of_filter = "true" if offset is None else f"own_week >= {offset}"
        sku_aggs[f"prices_{i}"] = price_totals(as_of_filter)
        goods_aggs[f"open_date_{i}"] = first_row_value(listing_date(), as_of_filter)
    sales_df = bloom_prefilter(shop.sales, shop.targets, "sku_id")
    by_sku = (
        _sales_by_period(sales_df, total_weeks)
        .groupBy("sku_id")
        .agg(*alias_columns(sku_aggs))
    )
    by_goods = shop.activity.groupBy("goods_id").agg(*alias_columns(goods_aggs))
    snapshots_df = materialize(_targets_with(shop, by_sku, by_goods), "snapshots")

    def select_snapshot(i: int, offset: int | None) -> DataFrame:
        has_sold = (
            isnotnull("oldest_week") if offset is None else col("oldest_week") >= offset
        )
        return snapshots_df.select(
            *CATALOG_COLUMNS,
            when(has_sold, F.slice("units", (offset or 0) + 1, num_weeks)).alias(
                "sales"
            ),
            col(f"open_date_{i}").alias("open_date"),
            *alias_columns(prices_from_totals(f"prices_{i}")),
            when(has_sold, col("units")[0]).alias("latest_units"),
        )

    return [select_snapshot(i, offset) for i, offset in enumerate(weeks_back)]


def sku_summary(shop: Shop) -> DataFrame:
    """Aggregate weekly `sales` and mean prices by `sku_id`, including the null key.

    Also counts `rows`, `missing_prices` and `unreadable_prices` per SKU.
    """
    null_price_count = " + ".join(f"INT({price} IS NULL)" for price in PRICES)
    return (
        tag_weeks(shop.raw_sales, shop.config.anchor)
        .withColumn("missing_prices", expr(null_price_count))
        .transform(parse_prices)
        .groupBy("sku_id")
        .agg(
            weekly_series("goods_num", range(shop.config.series_weeks)).alias("sales"),
            *alias_columns(price_aggregates()),
            count("*").alias("rows"),
            total("missing_prices"),
            total(f"{null_price_count} - missing_prices", "unreadable_prices"),
        )
    )


def _sales_by_period(sales_df: DataFrame, num_weeks: int) -> DataFrame:
    """Pre-aggregate units and price subtotals by SKU and period.

    Each of the latest `num_weeks` weeks is a period, with one more for all earlier rows and one for
    all later rows. A wide aggregation evaluates every expression for every input row, so its input
    should have few rows per SKU.
    """
    period = expr(
        f"IF(own_week > {num_weeks}, {num_weeks}, IF(own_week < 0, -1, own_week))"
    )
    group_keys = ["sku_id", period.alias("own_week")]
    return price_subtotals(sales_df, group_keys, total("goods_num")).repartition(
        "sku_id"
    )


def _activity_and_listing(shop: Shop) -> DataFrame:
    """Compute the equivalent of `activity_series` joined with `listing_dates` in a single scan."""
    weeks = range(shop.config.series_weeks)
    series_aggs = {name: weekly_series(name, weeks) for name in ACTIVITY_COUNTS}
    return (
        shop.activity.groupBy("goods_id", "own_week")
        .agg(*map(total, ACTIVITY_COUNTS), *first_row_aggregates(listing_date()))
        .repartition("goods_id")
        .groupBy("goods_id")
        .agg(*alias_columns(series_aggs), *first_row_aggregates("open_date"))
    )


def _targets_with(
    shop: Shop, by_sku: DataFrame, by_goods: DataFrame | None = None
) -> DataFrame:
    return enrich_targets(shop.targets, shop.relation, shop.info, by_sku, by_goods)
