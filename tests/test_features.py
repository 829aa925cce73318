"""Feature engineering tests with inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from shelfcast import Frame, Shop
from shelfcast.config import DEFAULTS
from shelfcast.plans import base
from shelfcast.plans.features import model_inputs
from shelfcast.queries import features, forecasts, history
from tests import odd_shop
from tests.support import (
    assert_same_rows,
    day,
    least_squares_smoother,
    make_product_row,
    make_sale_row,
)


def collect_by_sku(df):
    return {row.sku_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def train(spark, odd_dir):
    return collect_by_sku(features.train_feature_table(spark, odd_dir))


@pytest.fixture(scope="module")
def score(spark, odd_dir):
    return collect_by_sku(features.score_feature_table(spark, odd_dir))


def test_scoring_features_for_example_series(score):
    row = score["worked"]
    assert row.sales_win == [5, 8, 8, 16, 18, 18, 18, 22]
    assert (row.mean_sale, row.median_sale) == (2.75, 2.5)
    assert (row.sales_smo[0], row.decay_score) == pytest.approx(
        (4.448518, 3.492114), abs=1e-6
    )


def test_training_features_reweight_sales_but_not_smoothed_sales_or_label(train, score):
    row = train["worked"]
    assert row.sales == [4, 11, 12, 10, 6, 7, 8, 9]
    assert (row.label, row.mean_sale, row.median_sale) == (5, 8.375, 8.5)
    assert (row.sales_smo[7], row.decay_score) == pytest.approx(
        (9.991291, 7.802931), abs=1e-6
    )
    assert row.sales_smo[0] == score["worked"].sales_smo[7]


def test_missing_history_is_null_not_zero(score):
    assert score["long ago"].sales == score["future"].sales == [0] * 8
    assert score["undated"].sales == score["nowhere else"].sales == [None] * 8
    assert score["blank-1"].goods_click == [0] * 8
    assert score["orphan"].goods_click == score["unpriced"].goods_click == [None] * 8


def test_share_is_null_when_total_is_zero(score):
    assert score["sold"].goods_sales_win == [0] * 8
    assert score["sold"].goods_share == [None] * 8


def test_uncatalogued_skus_are_grouped_only_by_category_path(score):
    uncatalogued = score["orphan"]
    uncategorised = score["blank-1"]
    assert uncatalogued.cat_path == uncategorised.cat_path == "nan_nan_nan_nan_nan"
    assert uncatalogued.path_sales_win == uncategorised.path_sales_win
    assert uncatalogued.goods_id is None
    assert (
        uncatalogued.goods_sales_win
        == uncatalogued.cat1_sales_win
        == uncatalogued.brand_sales_win
        == [None] * 8
    )


def test_equal_decimal_amounts_have_same_rank(spark, folder_of):
    # In double precision, 3 * 1.1 differs from 1.2 + 3 * 0.7.
    skus = ["a", "b", "c", "never sold"]
    data_dir = folder_of(
        goods_sale=[
            make_sale_row("a", 8, 3),
            make_sale_row("b", 9, 1),
            make_sale_row("b", 12, 3),
            make_sale_row("c", 8, 3),
        ],
        forecast_targets=[(sku,) for sku in skus],
    )
    rows = collect_by_sku(features.train_feature_table(spark, data_dir))
    assert [rows[sku].path_rank[7] for sku in skus] == [2, 2, 2, None]
    assert [rows[sku].path_deviation[7] for sku in skus] == [0, 0, 0, None]


def test_mean_prices_are_unweighted_and_equal_means_give_zero_discount(
    spark, folder_of
):
    sales = [make_sale_row("a", 0, 1, "10", "30"), make_sale_row("a", 0, 9, "20", "30")]
    sales += [
        make_sale_row("b", 0, 1, *prices)
        for prices in [("0.1", "0.2"), ("0.2", None), ("0.3", "")]
    ]
    rows = collect_by_sku(history.mean_prices(spark, folder_of(goods_sale=sales)))
    assert (rows["a"].goods_price, rows["a"].discount) == (15, 15)
    assert (rows["b"].goods_price, rows["b"].discount) == (0.2, 0)


def test_extreme_prices_do_not_overflow(spark, folder_of):
    sales = [
        make_sale_row("a", 0, 1, "-99999999999999.9999", "99999999999999.9999")
    ] * 5000
    row = history.mean_prices(spark, folder_of(goods_sale=sales)).first()
    assert (row.orginal_shop_price, row.discount) == pytest.approx((1e14, 2e14))


def test_listing_date_uses_first_row_not_earliest_date(spark, folder_of):
    activity = [(2, 20180101, "g", 0, 0, 0, 0, 1), (1, 20180301, "g", 0, 0, 0, 0, 10)]
    row = history.listing_dates(spark, folder_of(goods_daily=activity)).first()
    assert tuple(row) == ("g", 1, date(2018, 2, 19), 25, 77)


def test_rule_forecast_for_winter_product_with_constant_sales(spark, folder_of):
    data_dir = folder_of(
        goods_sale=[make_sale_row("a", week, 100) for week in range(15)],
        goods_sku_relation=[("a", "g")],
        goods_info=[make_product_row("g", season=4)],
        forecast_targets=[("a",)],
    )
    weekly_forecast = forecasts.rule_forecast(spark, data_dir).first()[1:]
    assert weekly_forecast == pytest.approx((50, 65, 85, 111.5625, 37.1875))


def test_cold_start_falls_back_to_most_specific_group(spark, odd_dir, folder_of):
    rows = collect_by_sku(forecasts.cold_start_forecast(spark, odd_dir))
    skus = ["coat-XL", "new shirt-1", "new lamp-1", "pioneer-1", "nowhere else"]
    assert [rows[sku].source for sku in skus] == ["goods", "path", "cat1", "all", "all"]
    single_sku_df = forecasts.cold_start_forecast(
        spark, folder_of(forecast_targets=[("a",)])
    )
    assert tuple(single_sku_df.first()) == ("a", "all", 0, None)


def test_model_inputs_have_fixed_order():
    inputs = model_inputs(DEFAULTS)
    assert len(inputs) == 30
    assert inputs[5:10] == [
        "onsale",
        "sales_win_1",
        "goods_share_1",
        "path_share_1",
        "sales_win_2",
    ]
    assert model_inputs(DEFAULTS, with_activity=True)[:30] == inputs


def test_features_respect_custom_frame_config(spark, odd_dir):
    config = replace(
        DEFAULTS,
        train=Frame(
            "train", 2, date(2018, 3, 1), (1, 0.25, 2), (3, 2, 1), label_week=1
        ),
        score=Frame("score", 0, date(2018, 3, 15), (1, 1, 1), (0.5, 0.5, 0)),
    )
    row = collect_by_sku(features.train_feature_table(spark, odd_dir, config))["worked"]
    smoothed = least_squares_smoother(odd_shop.EXAMPLE_SERIES[:5])
    assert (row.label, row.sales, row.sales_win, row.median_sale) == (
        3,
        [0, 2, 4],
        [0, 2, 6],
        2,
    )
    assert row.decay_score == pytest.approx(smoothed[2:] @ [3, 2, 1] / 6)


@pytest.mark.parametrize("weeks_back", [7, 11])
def test_snapshot_matches_model_base_as_of_cutoff(
    spark, odd_dir, folder_of, weeks_back
):
    def is_valid_as_of_cutoff(date_key):
        return (
            date_key is not None
            and date_key not in odd_shop.BAD_DATES
            and date_key <= day(weeks_back)
        )

    fact_tables = {
        "goods_sale": [
            row
            for row in odd_shop.TABLES["goods_sale"]
            if is_valid_as_of_cutoff(row[0])
        ],
        "goods_daily": [
            row
            for row in odd_shop.TABLES["goods_daily"]
            if is_valid_as_of_cutoff(row[1])
        ],
    }
    cutoff_config = DEFAULTS.moved_to(DEFAULTS.week_end(weeks_back))
    shop = Shop.open(spark, odd_dir)
    cutoff_dir = folder_of(**odd_shop.TABLES | fact_tables)
    historical_df, current_df = base.base_snapshots(shop, [weeks_back, None])
    assert_same_rows(
        historical_df.drop("latest_units"),
        base.model_base(Shop.open(spark, cutoff_dir, cutoff_config)),
    )
    assert_same_rows(current_df.drop("latest_units"), base.model_base(shop))
    assert collect_by_sku(historical_df)["worked"].latest_units == 5
    assert collect_by_sku(historical_df)["sold"].latest_units is None
