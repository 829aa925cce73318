"""End-to-end tests for the staging and forecast jobs, from CSV input to CSV output."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from shelfcast import InputError, InputRules, Shop
from shelfcast.operators.reshape import arrays_to_columns
from shelfcast.plans import forecasting, staging
from shelfcast.plans.base import base_table
from shelfcast.plans.features import model_inputs
from shelfcast.queries import features
from shelfcast.schemas import STAGED_ACTIVITY, STAGED_SALES
from shelfcast.sources.csv_files import CSV_OPTIONS
from shelfcast.sources.staged import read_staged
from tests.odd_shop import BAD_DATES, BAD_PRICES, TABLES, TARGETS
from tests.support import (
    SMALL_MODEL_CONFIG,
    assert_same_rows,
    to_pandas,
    make_sale_row,
    write_csv_tables,
)

STRICT_CONFIG = replace(SMALL_MODEL_CONFIG, inputs=InputRules(strict=True))
DIMENSION_TABLES = {
    name: TABLES[name]
    for name in ("goods_sku_relation", "goods_info", "forecast_targets")
}


def read_folder_contents(folder):
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    return write_csv_tables(tmp_path_factory.mktemp("csv"), **TABLES)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def run(spark, csv_dir, output):
    return forecasting.demand_forecast(
        Shop.open(spark, csv_dir, SMALL_MODEL_CONFIG), str(output)
    )


def test_staged_sales_preserve_all_rows_and_raw_values(spark, run, output):
    staged = read_staged(spark, str(output), STAGED_SALES).collect()
    expected = [
        (sku, units, price or None, list_price or None)
        for _, sku, units, price, list_price in TABLES["goods_sale"]
    ]
    assert Counter(row[1:5] for row in staged) == Counter(expected)


def test_staged_activity_keeps_target_product_rows_without_duplicates(
    spark, run, output
):
    staged = read_staged(spark, str(output), STAGED_ACTIVITY).collect()
    non_target_ids = (None, "COAT", "without skus")
    expected = [row[0] for row in TABLES["goods_daily"] if row[2] not in non_target_ids]
    assert sorted(row.row_seq for row in staged) == sorted(expected)


def test_missing_and_invalid_values_are_counted(run):
    sales = TABLES["goods_sale"]
    assert run.counts["staged_sales"] == {
        "rows": len(sales),
        "missing_dates": 3,
        "invalid_dates": 2 * len(BAD_DATES),
    }
    invalid_count = sum(row[1] in BAD_DATES for row in TABLES["goods_daily"])
    assert run.counts["staged_activity"]["invalid_dates"] == invalid_count
    assert run.counts["base_table"] == {
        "rows": len(sales),
        "missing_prices": sum(not price for row in sales for price in row[3:]),
        "unreadable_prices": 2 * len(BAD_PRICES),
    }


def test_written_base_table_matches_unstaged_result(spark, run, output, odd_dir):
    expected_df = arrays_to_columns(base_table(Shop.open(spark, odd_dir)), range(15))
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(
        expected_df.schema
    )
    assert_same_rows(reader.csv(str(output / "base_table")), expected_df)


def test_every_target_has_finite_five_week_forecast(spark, run, output):
    forecast = to_pandas(run.forecast, "sku_id")
    assert sorted(forecast.index) == sorted(sku for (sku,) in TARGETS)
    assert list(forecast.season_factor[["coat-S", "worked", "nowhere else"]]) == [
        0.5,
        0.9,
        1,
    ]
    demand = forecast.prediction * forecast.season_factor
    expected = np.outer(demand, [1, 1.3, 1.7, 2.23125, 0.74375])
    np.testing.assert_allclose(
        forecast[SMALL_MODEL_CONFIG.horizon_columns], expected, equal_nan=False
    )
    written_df = forecasting.read_forecast(
        spark, str(output / "forecast"), SMALL_MODEL_CONFIG
    )
    assert to_pandas(written_df, "sku_id").equals(
        forecast[SMALL_MODEL_CONFIG.horizon_columns]
    )


def test_restart_requires_only_staged_files_and_dimension_tables(
    spark, run, output, odd_dir, tmp_path
):
    dimensions_only_shop = Shop.open(
        spark,
        write_csv_tables(tmp_path / "lists", **DIMENSION_TABLES),
        SMALL_MODEL_CONFIG,
    )
    (tmp_path / "out/forecast").mkdir(parents=True)
    (tmp_path / "out/forecast/part-left-over.csv").write_text("sku_id,week1\nstale,1\n")
    original_files = read_folder_contents(output)
    rerun = forecasting.forecast_from_staged(
        dimensions_only_shop, str(output), str(tmp_path / "out")
    )
    assert read_folder_contents(output) == original_files
    assert_same_rows(rerun.forecast, run.forecast)
    written_df = forecasting.read_forecast(
        spark, str(tmp_path / "out/forecast"), SMALL_MODEL_CONFIG
    )
    assert written_df.count() == len(TARGETS)
    expected_df = features.model_features(spark, odd_dir).where("frame = 'score'")
    assert_same_rows(rerun.forecast.select(expected_df.columns), expected_df)


def test_stored_model_reproduces_forecast_without_retraining(
    spark, run, output, odd_dir, tmp_path
):
    assert forecasting.load_model(str(output)).inputs == model_inputs(
        SMALL_MODEL_CONFIG
    )
    shop = Shop.open(spark, odd_dir)
    rescored_df = forecasting.forecast_with_stored_model(
        shop, str(output), str(tmp_path)
    )
    assert_same_rows(rescored_df, run.forecast)


def test_task_retries_do_not_change_counts_or_forecast(spark, run, csv_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    shop = Shop.open(spark, csv_dir, SMALL_MODEL_CONFIG)
    flaky_shop = shop.replacing(
        goods_sale=shop.raw_sales.mapInArrow(
            fail_on_first_attempt, shop.raw_sales.schema
        ),
        goods_daily=shop.raw_activity.mapInArrow(
            fail_on_first_attempt, shop.raw_activity.schema
        ),
        goods_info=shop.info.mapInArrow(fail_on_first_attempt, shop.info.schema),
    )
    rerun = forecasting.demand_forecast(flaky_shop, str(tmp_path))
    assert rerun.counts == run.counts
    assert_same_rows(rerun.forecast, run.forecast)


def test_parquet_staging_produces_same_forecast(spark, run, csv_dir, tmp_path):
    shop = Shop.open(
        spark, csv_dir, replace(SMALL_MODEL_CONFIG, staging_format="parquet")
    )
    parquet_run = forecasting.demand_forecast(shop, str(tmp_path))
    assert list((tmp_path / "staged_sales").glob("*.parquet"))
    assert parquet_run.counts == run.counts
    assert_same_rows(parquet_run.forecast, run.forecast)


def test_missing_model_raises_and_stored_model_can_be_overwritten(run, tmp_path):
    with pytest.raises(InputError, match="no completely written model"):
        forecasting.load_model(str(tmp_path))
    for _ in range(2):
        forecasting.store_model(run.model, str(tmp_path))
    assert forecasting.load_model(str(tmp_path)).importances == run.model.importances


def test_restart_without_staged_activity_raises(spark, csv_dir, tmp_path):
    shop = Shop.open(spark, csv_dir, SMALL_MODEL_CONFIG)
    staging.prepare_sales(shop, str(tmp_path))
    with pytest.raises(InputError, match="staged_activity is missing"):
        forecasting.forecast_from_staged(shop, str(tmp_path), str(tmp_path))


def test_staged_tables_from_different_runs_are_rejected(
    spark, shop_of, folder_of, tmp_path
):
    staging.prepare_facts(shop_of(**TABLES), str(tmp_path))
    invalid_activity_shop = Shop.open(
        spark,
        folder_of(**TABLES | {"goods_sale": [make_sale_row("a", 0)]}),
        STRICT_CONFIG,
    )
    with pytest.raises(InputError, match="staged_activity"):
        staging.prepare_facts(invalid_activity_shop, str(tmp_path))
    with pytest.raises(InputError, match="did not finish"):
        staging.with_staged_facts(invalid_activity_shop, str(tmp_path))


def test_missing_dimension_table_fails_job_before_writing(spark, tmp_path):
    tables = {name: rows for name, rows in TABLES.items() if name != "goods_info"}
    shop = Shop.open(spark, write_csv_tables(tmp_path / "in", **tables))
    with pytest.raises(InputError, match="goods_info"):
        forecasting.demand_forecast(shop, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restaging_overwrites_output(spark, shop_of, tmp_path):
    staging.prepare_sales(
        shop_of(goods_sale=[make_sale_row("a", 0)] * 3), str(tmp_path)
    )
    staging.prepare_sales(shop_of(goods_sale=[make_sale_row("b", 1)]), str(tmp_path))
    staged_df = read_staged(spark, str(tmp_path), STAGED_SALES)
    assert [row.sku_id for row in staged_df.collect()] == ["b"]


def test_empty_fact_tables_are_staged_with_zero_counts(spark, shop_of, tmp_path):
    shop = shop_of(forecast_targets=[("a",)])
    counts = staging.prepare_facts(shop, str(tmp_path))
    assert counts["staged_activity"] == {
        "rows": 0,
        "missing_dates": 0,
        "invalid_dates": 0,
    }
    staged_shop = staging.with_staged_facts(shop, str(tmp_path))
    base_df, price_counts = forecasting.store_base_table(staged_shop, str(tmp_path))
    assert base_df.first().sales == [None] * 15
    assert price_counts == {"rows": 0, "missing_prices": 0, "unreadable_prices": 0}


def test_load_staged_sales_parses_prices(spark, run, output, odd_dir, tmp_path):
    typed_df, counts = staging.load_staged_sales(spark, str(output), str(tmp_path))
    assert_same_rows(typed_df, Shop.open(spark, odd_dir).sales.select(typed_df.columns))
    assert counts == run.counts["base_table"]


def test_strict_mode_rejects_malformed_values_without_modifying_output(
    spark, run, output, csv_dir
):
    shop = Shop.open(spark, csv_dir, STRICT_CONFIG)
    folder = str(output)
    original_files = read_folder_contents(output)
    for job in (staging.prepare_sales, staging.prepare_activity):
        with pytest.raises(InputError, match="invalid dates"):
            job(shop, folder)
    with pytest.raises(InputError, match="22 unreadable prices"):
        forecasting.forecast_from_staged(shop, folder, folder)
    with pytest.raises(InputError, match="22 unreadable prices"):
        staging.load_staged_sales(spark, folder, folder, STRICT_CONFIG)
    assert read_folder_contents(output) == original_files


def test_strict_mode_accepts_missing_values(spark, folder_of, tmp_path):
    shop = Shop.open(
        spark, folder_of(goods_sale=[make_sale_row("a", 0), (None,) * 5]), STRICT_CONFIG
    )
    assert staging.prepare_sales(shop, str(tmp_path))["missing_dates"] == 1
    _, counts = staging.load_staged_sales(
        spark, str(tmp_path), str(tmp_path), STRICT_CONFIG
    )
    assert counts["missing_prices"] == 2
