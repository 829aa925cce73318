"""Product listing dates, derived from each product's first activity row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from shelfcast.config import ForecastConfig
from shelfcast.functions.dates import listing_age, listing_date


def first_row_value(value: Column | str, condition: str = "true") -> Column:
    """Aggregate to the `value`, even if null, at the lowest `row_seq` matching `condition`.

    Unlike a ranking window, this combines map-side, so a skewed product is not a bottleneck.
    """
    return min_by(value, expr(f"IF({condition}, row_seq, NULL)"))


def first_row_aggregates(open_date: Column | str) -> list[Column]:
    """Return aggregates for the lowest `row_seq` and its `open_date`; both can be re-aggregated."""
    return [
        F.min("row_seq").alias("row_seq"),
        first_row_value(open_date).alias("open_date"),
    ]


def with_listing_ages(df: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add the number of days from `open_date` to the training and scoring as-of dates."""
    return df.withColumns(
        {
            "onsale_train": listing_age("open_date", config.train.as_of),
            "onsale_test": listing_age("open_date", config.score.as_of),
        }
    )


def listing_dates(activity: DataFrame) -> DataFrame:
    """Return each product's lowest `row_seq` and the `open_date` derived from that row."""
    by_product = activity.filter("goods_id IS NOT NULL").groupBy("goods_id")
    return by_product.agg(*first_row_aggregates(listing_date()))
