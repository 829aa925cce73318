"""Scalability tests for the query plans: data skew, scans, shuffles and generated code size."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfcast import Shop
from shelfcast.config import DEFAULTS
from shelfcast.operators import catalog, groups
from shelfcast.operators.prefilter import bloom_prefilter
from shelfcast.operators.prices import price_subtotals
from shelfcast.operators.ranks import with_average_rank, with_running_total
from shelfcast.plans.base import PRICE_COLUMNS, base_snapshots, base_table, model_base
from shelfcast.plans.features import model_features, sales_windows
from shelfcast.queries import features, history, reports
from shelfcast.sources.scratch import materialize
from tests.support import to_pandas, physical_plan, make_sale_row, session_settings

ROW_COUNT = 60_000
# The JVM does not JIT-compile methods with more than this many bytes of bytecode.
JIT_METHOD_SIZE_LIMIT = 8000
# Simulate production scale: no table can be broadcast, and the hot key exceeds the skew threshold.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Yield skewed SKU rows: a third share the same product, brand, category path and unit count."""
    skewed_key_expr = "IF(id % 3 = 0, 0, id)"
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield spark.range(ROW_COUNT, numPartitions=16).selectExpr(
            "md5(STRING(id)) AS sku_id",
            *(
                f"STRING({skewed_key_expr}) AS {key}"
                for key in groups.LEVEL_KEYS.values()
            ),
            f"{skewed_key_expr} AS units",
            f"array_repeat({skewed_key_expr}, 15) AS sales",
        )


def assert_no_partition_skew(df):
    # Hash all columns so the optimizer cannot eliminate the joins under test.
    partition_ids_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns)
    )
    partition_sizes = partition_ids_df.toArrow().to_pandas().task.value_counts()
    assert partition_sizes.sum() == ROW_COUNT
    assert partition_sizes.max() < ROW_COUNT / 8


@pytest.mark.parametrize("level", groups.LEVEL_KEYS)
def test_group_totals_avoid_skew_on_hot_key(skewed, level):
    windows_df = sales_windows(skewed, [DEFAULTS.score], DEFAULTS)
    totals_df = groups.group_totals(windows_df, [level], DEFAULTS)
    assert_no_partition_skew(totals_df.select("sku_id", f"{level}_sales_win"))


def test_average_rank_avoids_skew_on_single_group_with_many_ties(skewed):
    df = skewed.selectExpr("sku_id", "units", "'all' AS category")
    assert_no_partition_skew(with_average_rank(df, ["category"], "units"))


def test_running_total_avoids_skew_and_accumulates_across_partitions(skewed):
    totals_df = with_running_total(
        skewed.select("units", "sku_id"), ["units", "sku_id"], "units"
    )
    assert_no_partition_skew(totals_df)
    totals = to_pandas(totals_df, "units", "sku_id").reset_index()
    assert list(totals.place) == list(range(1, ROW_COUNT + 1))
    assert list(totals.running_total) == list(totals.units.cumsum())


def test_target_activity_avoids_skew_on_hot_product(skewed):
    relation_df = skewed.select("sku_id", "goods_id")
    goods_df = catalog.target_goods(skewed.select("sku_id"), relation_df)
    assert_no_partition_skew(catalog.target_activity(relation_df, goods_df))


def test_base_table_scans_each_input_once(spark, small_dir):
    plan = physical_plan(base_table(Shop.open(spark, small_dir)))
    assert plan.count("FileScan") == 5


def test_snapshots_use_subtotals_without_dropping_sales(shop_of, monkeypatch):
    monkeypatch.setattr("shelfcast.plans.base.materialize", lambda df, label: df)
    prices = [(-3, 10), (-1, 20), (0, 30), (21, 40), (22, 50), (22, 50), (40, 60)]
    sales = [
        (None, "a", 1, "140", "12"),
        *(make_sale_row("a", week, 1, str(price)) for week, price in prices),
    ]
    shop = shop_of(goods_sale=sales, forecast_targets=[("a",)])
    current_df, past_df = base_snapshots(shop, [None, 7])
    assert current_df.select("sales", "goods_price").first() == ([1] + [0] * 14, 50)
    assert past_df.select("sales", "goods_price").first() == ([0] * 14 + [1], 50)
    *_, raw_sales_aggregate = re.findall(
        r"Aggregate\(keys=\[sku_id.*", physical_plan(past_df)
    )
    assert raw_sales_aggregate.count("partial_") == 5


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the base table DataFrames passed to `materialize` during a test."""
    captured_dfs = []

    def capture_and_materialize(df, label):
        captured_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr("shelfcast.plans.base.materialize", capture_and_materialize)
    return captured_dfs


def get_max_codegen_method_size(df, capsys):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.select("*").explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_snapshots_share_one_array_column_and_avoid_decimal_sums(
    shop_of, stored_plans, capsys
):
    shop = shop_of(goods_sale=[make_sale_row("a", 12)], forecast_targets=[("a",)])
    base_snapshots(shop, [None, 7, 8, 9, 10, 11])
    (captured_df,) = stored_plans
    assert sum(dtype.startswith("array") for _, dtype in captured_df.dtypes) == 1
    # Only decimal sums have an isEmpty flag in their aggregation buffer.
    captured_df.explain("formatted")
    assert "isEmpty" not in capsys.readouterr().out
    assert get_max_codegen_method_size(captured_df, capsys) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_model_features_codegen_stays_under_jit_limit(shop_of, settings, capsys):
    shop = shop_of(goods_sale=[make_sale_row("a", 12)], forecast_targets=[("a",)])
    for base_df in (model_base(shop), *base_snapshots(shop, [1])):
        with session_settings(shop.spark, settings):
            features_df = model_features(base_df, DEFAULTS.frames, DEFAULTS)
            assert (
                get_max_codegen_method_size(features_df, capsys) < JIT_METHOD_SIZE_LIMIT
            )


def test_price_subtotals_stay_exact_when_sum_exceeds_long_range(shop_of):
    max_price = "99999999999999.9999"
    prices = {
        "dear": [("99999999999999.9998", max_price)] * 20,
        "refunded": [(f"-{max_price}", max_price)] * 20,
        "mixed": [
            ("99999.9999", "100000"),
            ("-100000.0001", None),
            ("x", "0.0001"),
            ("7", max_price),
        ],
        "unpriced": [(None, "x")],
    }
    sales = [
        make_sale_row(sku, 1, 1, *pair)
        for sku, pairs in prices.items()
        for pair in pairs
    ]
    shop = shop_of(goods_sale=sales, forecast_targets=[(sku,) for sku in prices])
    expected = model_base(shop).orderBy("sku_id").select(*PRICE_COLUMNS).collect()
    assert expected[0].discount == 0.0001
    for snapshot_df in base_snapshots(shop, [1, None]):
        assert (
            snapshot_df.orderBy("sku_id").select(*PRICE_COLUMNS).collect() == expected
        )


@pytest.mark.parametrize(
    ("max_words", "most_rows"), [(2**20, 2000), (50, 4000), (1, 10_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_rows
):
    monkeypatch.setattr("shelfcast.operators.prefilter.MAX_WORDS", max_words)
    df = spark.range(10_000).selectExpr("id", "nullif(STRING(id), '0') AS sku_id")
    keys_df = df.where("id % 10 = 0")
    filtered = to_pandas(bloom_prefilter(df, keys_df.union(keys_df), "sku_id"), "id")
    assert set(filtered.index) >= set(range(0, 10_000, 10))
    assert len(filtered) <= most_rows


def test_bloom_prefilter_handles_empty_key_set_and_mismatched_key_types(spark):
    df = spark.range(100).selectExpr("STRING(id) AS id")
    assert bloom_prefilter(df, df.limit(0), "id").count() == 0
    assert bloom_prefilter(df, df.selectExpr("INT(id) AS id"), "id").count() == 100


def test_snapshots_prefilter_non_target_sales_before_aggregating(shop_of):
    sales = [make_sale_row(str(sku), 1, sku) for sku in range(1000)]
    shop = shop_of(
        goods_sale=sales, forecast_targets=[(str(sku),) for sku in range(100)]
    )
    with mock.patch(
        "shelfcast.plans.base.price_subtotals", wraps=price_subtotals
    ) as subtotals_spy:
        (snapshot_df,) = base_snapshots(shop, [1])
    assert sorted(row.sales[0] for row in snapshot_df.collect()) == list(range(100))
    assert subtotals_spy.call_args.args[0].count() < 200


def test_only_lookup_tables_are_broadcast(spark, small_dir):
    plan = physical_plan(base_table(Shop.open(spark, small_dir)))
    assert all("lookup_" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_feature_table_limits_shuffles_and_scans(spark, small_dir):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        plan = physical_plan(features.train_feature_table(spark, small_dir))
    assert plan.count("Exchange") <= 10
    assert plan.count("FileScan") <= 5


def test_daily_sales_trend_scans_sales_once(spark, small_dir):
    assert (
        physical_plan(reports.daily_sales_trend(spark, small_dir)).count("FileScan")
        == 1
    )


def test_unused_columns_are_pruned(spark, small_dir):
    plan = physical_plan(history.weekly_sales(spark, small_dir))
    assert "ReadSchema: struct<data_date:int,sku_id:string,goods_num:bigint>" in plan
    assert plan.count("Exchange") == 1


def test_top_skus_pushes_down_filter_and_limits_before_shuffle(spark, small_dir):
    plan = physical_plan(reports.top_skus_per_category(spark, small_dir))
    assert "GreaterThanOrEqual(data_date,20180120)" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)
