"""Smoothing of weekly series whose length varies by SKU."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, struct

from shelfcast.functions.kernels import smooth_histories


def smooth_full_history(weekly_df: DataFrame) -> DataFrame:
    """Return `units` and `smoothed` units per SKU and week, from week 0 to the SKU's oldest week.

    `weekly_df` has one row per SKU and week, so `collect_list` is bounded by the number of weeks.
    """
    smooth_udf = arrow_udf(
        smooth_histories, "units array<bigint>, smoothed array<double>"
    )
    return (
        weekly_df.filter("own_week >= 0")
        .repartition("sku_id")
        .groupBy("sku_id")
        .agg(collect_list(struct("own_week", "goods_num")).alias("sold"))
        .select("sku_id", smooth_udf("sold.own_week", "sold.goods_num").alias("series"))
        .selectExpr("*", "posexplode(series.units) AS (own_week, units)")
        .selectExpr(
            "sku_id", "own_week", "units", "series.smoothed[own_week] AS smoothed"
        )
    )
