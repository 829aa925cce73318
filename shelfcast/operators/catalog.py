"""Joins along the hierarchy from SKU to product to brand and category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull

from shelfcast.functions.products import category_path
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.schemas import PRODUCT_ATTRIBUTES


def sku_catalog(relation: DataFrame, info: DataFrame) -> DataFrame:
    """Every SKU with its product's attributes. SKUs of an unknown product drop out."""
    products = info.select("goods_id", *PRODUCT_ATTRIBUTES).withColumn(
        "cat_path", category_path()
    )
    return lookup(
        relation.select("sku_id", "goods_id"), products, ["goods_id"], "inner"
    )


def target_goods(targets: DataFrame, relation: DataFrame) -> DataFrame:
    """Return products with at least one target SKU, along with target and total SKU counts."""
    target_flags = targets.selectExpr("sku_id", "true AS is_target")
    return (
        join_reduced(
            relation.filter("goods_id IS NOT NULL"), target_flags, "sku_id", "left"
        )
        .groupBy("goods_id")
        .agg(count("is_target").alias("target_skus"), count("*").alias("all_skus"))
        .filter("target_skus > 0")
    )


def target_activity(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Filter activity rows to the given products."""
    return lookup(activity, products.select("goods_id"), ["goods_id"], "left_semi")


def enrich_targets(
    targets: DataFrame,
    relation: DataFrame,
    info: DataFrame,
    sku_features: DataFrame | None = None,
    product_features: DataFrame | None = None,
) -> DataFrame:
    """Return one row per target with product attributes and optional SKU and product features.

    `goods_id` and all columns joined on it are null if the product is missing from `info`;
    `mapped` indicates whether `relation` maps the SKU to any product. SKU joins run first and
    product columns are added in a single lookup, so a target row is shuffled at most twice.
    """
    skus = join_reduced(targets.select("sku_id"), relation, "sku_id", "left")
    if sku_features is not None:
        skus = join_reduced(skus, sku_features, "sku_id", "left")
    products = info.selectExpr(
        "goods_id", *PRODUCT_ATTRIBUTES, "goods_id AS known_goods_id"
    )
    if product_features is not None:
        products = join_reduced(products, product_features, "goods_id", "left")
    return (
        lookup(skus, products, ["goods_id"])
        .withColumns({"mapped": isnotnull("goods_id"), "cat_path": category_path()})
        .drop("goods_id")
        .withColumnRenamed("known_goods_id", "goods_id")
    )
