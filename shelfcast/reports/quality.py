"""Data quality and coverage checks for the input tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, isnotnull, isnull

from shelfcast.functions.aggregates import total
from shelfcast.functions.dates import listing_date
from shelfcast.functions.prices import is_valid_price
from shelfcast.operators.catalog import enrich_targets
from shelfcast.operators.facts import filter_valid_facts, tag_weeks
from shelfcast.operators.joins import join_reduced
from shelfcast.operators.listing import first_row_value
from shelfcast.schemas import (
    ACTIVITY,
    ACTIVITY_COUNTS,
    INFO,
    LIST_PRICE,
    PRODUCT_ATTRIBUTES,
    RELATION,
    SALES,
    SELLING_PRICE,
    TARGETS,
    Table,
)
from shelfcast.shop import Shop


def input_quality_report(shop: Shop) -> DataFrame:
    """Count the rows that fail each check, per table. Each fact table is scanned once."""
    anchor = shop.config.anchor
    bad_price = ~(is_valid_price(SELLING_PRICE) & is_valid_price(LIST_PRICE))
    sales = _count_fact_failures(
        _deduplicate_with_counts(shop.raw_sales, anchor),
        "sku_id",
        shop.relation,
        ["goods_num"],
        bad_price=bad_price,
    )
    activity = _count_fact_failures(
        _deduplicate_with_counts(shop.raw_activity.drop("row_seq"), anchor),
        "goods_id",
        shop.info,
        ACTIVITY_COUNTS,
    )
    per_product = shop.relation.groupBy("goods_id").agg(count("*").alias("total_rows"))
    relation = _flag_known_keys(per_product, shop.info, "goods_id").selectExpr(
        "total_rows", "IF(known, 0, total_rows) AS unknown_id"
    )
    has_null_attribute = " OR ".join(f"{name} IS NULL" for name in PRODUCT_ATTRIBUTES)
    info = shop.info.selectExpr(
        "1 AS total_rows", f"IF({has_null_attribute}, 1, 0) AS null_attribute"
    )
    targets = _flag_known_keys(shop.targets, shop.relation, "sku_id").selectExpr(
        "1 AS total_rows", "IF(known, 0, 1) AS unknown_id"
    )
    summaries = (
        _summarise_failures(SALES, sales),
        _summarise_failures(ACTIVITY, activity),
        _summarise_failures(RELATION, relation),
        _summarise_failures(INFO, info),
        _summarise_failures(TARGETS, targets),
    )
    return reduce(DataFrame.union, summaries)


def target_coverage(shop: Shop) -> DataFrame:
    """Flag which forecast inputs are available for each target."""
    is_recent = f"own_week BETWEEN 0 AND {shop.config.series_weeks - 1}"
    by_sku = (
        tag_weeks(shop.raw_sales, shop.config.anchor)
        .groupBy("sku_id")
        .agg(
            expr("bool_or(own_week IS NOT NULL) AS has_sales"),
            expr(f"bool_or({is_recent}) AS has_recent_sales"),
            bool_or(is_valid_price(SELLING_PRICE)).alias("has_price"),
        )
    )
    by_goods = shop.activity.groupBy("goods_id").agg(
        expr("bool_or(data_date IS NOT NULL) AS has_activity"),
        isnotnull(first_row_value(listing_date())).alias("has_listing_date"),
    )
    flags = [*by_sku.columns[1:], *by_goods.columns[1:]]
    return enrich_targets(
        shop.targets, shop.relation, shop.info, by_sku, by_goods
    ).selectExpr(
        "sku_id",
        "mapped",
        "goods_id IS NOT NULL AS catalogued",
        *(f"coalesce({flag}, false) AS {flag}" for flag in flags),
    )


def repeated_sale_days(shop: Shop) -> DataFrame:
    """Return SKU-days with multiple rows, with totals before and after exact deduplication."""
    return (
        filter_valid_facts(
            _deduplicate_with_counts(shop.raw_sales, shop.config.anchor), "sku_id"
        )
        .groupBy("sku_id", "data_date")
        .agg(
            total("copies", "sale_rows"),
            count("*").alias("distinct_rows"),
            total("goods_num * copies", "units"),
            total("goods_num", "distinct_units"),
        )
        .filter("sale_rows > 1")
    )


def listing_date_conflicts(shop: Shop) -> DataFrame:
    """Return products with conflicting listing dates, with the date used and the most frequent."""
    date_counts = (
        shop.activity.filter("goods_id IS NOT NULL")
        .groupBy("goods_id", listing_date().alias("implied"))
        .agg(count("*").alias("votes"), F.min("row_seq").alias("row_seq"))
    )
    most_frequent_date = (
        "min_by(implied, struct(-votes, implied)) FILTER (WHERE implied IS NOT NULL)"
    )
    return (
        date_counts.groupBy("goods_id")
        .agg(
            count("implied").alias("listing_dates"),
            F.min("implied").alias("earliest_date"),
            F.max("implied").alias("latest_date"),
            first_row_value("implied").alias("used_date"),
            expr(most_frequent_date).alias("usual_date"),
        )
        .filter("listing_dates > 1")
    )


def _deduplicate_with_counts(raw_facts: DataFrame, anchor: date) -> DataFrame:
    """Deduplicate rows, count their occurrences in `copies` and tag each with its week."""
    deduplicated = raw_facts.groupBy(*raw_facts.columns).agg(count("*").alias("copies"))
    return tag_weeks(deduplicated, anchor)


def _flag_known_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    return join_reduced(df, reference_df.selectExpr(key, "true AS known"), key, "left")


def _count_fact_failures(
    deduplicated: DataFrame,
    key: str,
    reference_df: DataFrame,
    count_cols: Sequence[str],
    **extra_checks: Column,
) -> DataFrame:
    """Count failed rows per key, so that only one row per key is joined to `reference_df`."""
    checks: Mapping[str, Column] = {
        "null_id": isnull(key),
        "bad_date": isnull("data_date"),
        "after_anchor": expr("own_week < 0"),
        "null_count": expr(" OR ".join(f"{column} IS NULL" for column in count_cols)),
        "negative_count": expr(" OR ".join(f"{column} < 0" for column in count_cols)),
        **extra_checks,
    }
    per_id = (
        deduplicated.withColumns(checks)
        .groupBy(key)
        .agg(
            total("copies", "total_rows"),
            total("copies - 1", "repeated_row"),
            *(total("copies", name, where=name) for name in checks),
        )
    )
    unmatched_count = expr(f"IF(known OR {key} IS NULL, 0, total_rows)")
    return (
        _flag_known_keys(per_id, reference_df, key)
        .withColumn("unknown_id", unmatched_count)
        .drop(key, "known")
    )


def _summarise_failures(table: Table, failures: DataFrame) -> DataFrame:
    """Sum `total_rows` and each check's failure count, then unpivot to one row per check."""
    return (
        failures.agg(*map(total, failures.columns))
        .unpivot("total_rows", None, "check_name", "failed_rows")
        .selectExpr(
            f"'{table.name}' AS table_name", "check_name", "failed_rows", "total_rows"
        )
    )
