"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from shelfcast.cli import main
from shelfcast.schemas import SALES
from shelfcast.sources.upsert import read_upsert_table
from tests.odd_shop import TABLES, TARGETS
from tests.support import make_sale_row, write_csv_tables, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


def test_stage_finish_and_score(spark, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text(
        "model.trees = 2\nhorizon_factors = [1, 2]\n"
    )
    input_dir = write_csv_tables(tmp_path / "in", **TABLES)
    common_args = [
        "--input",
        input_dir,
        "--settings",
        f"{tmp_path}/settings.toml",
        "--output",
    ]
    assert main(["stage", *common_args, f"{tmp_path}/first"]) == 0
    assert json.loads(capsys.readouterr().out)["staged_sales"]["rows"] == len(
        TABLES["goods_sale"]
    )
    assert main(["finish", *common_args, f"{tmp_path}/first"]) == 0
    assert (
        main(
            [
                "score",
                *common_args,
                f"{tmp_path}/second",
                "--model",
                f"{tmp_path}/first",
            ]
        )
        == 0
    )
    forecast_df = spark.read.csv(f"{tmp_path}/second/forecast", header=True)
    assert (forecast_df.columns, forecast_df.count()) == (
        ["sku_id", "week1", "week2"],
        len(TARGETS),
    )


def test_strict_run_reports_failure_reason(odd_dir, tmp_path, capsys):
    assert main(["run", "--input", odd_dir, "--output", str(tmp_path), "--strict"]) == 1
    assert "18 invalid dates" in capsys.readouterr().err


def test_query(spark, odd_dir, tmp_path):
    assert (
        main(
            ["query", "target_coverage", "--input", odd_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/target_coverage.parquet").count() == len(
        TARGETS
    )


def test_rule_and_load(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    for command, input_dir in [
        ("rule", odd_dir),
        ("stage", odd_dir),
        ("load", output_dir),
    ]:
        assert main([command, "--input", input_dir, "--output", output_dir]) == 0
    assert spark.read.csv(f"{output_dir}/rule_forecast", header=True).count() == len(
        TARGETS
    )
    assert spark.read.parquet(f"{output_dir}/typed_sales").count() == len(
        TABLES["goods_sale"]
    )


def test_model_option_saves_model_and_is_rejected_for_non_model_query(
    odd_dir, tmp_path
):
    (tmp_path / "settings.toml").write_text("model.trees = 1")
    options = ["--input", odd_dir, "--output", str(tmp_path), "--model", str(tmp_path)]
    options += ["--settings", f"{tmp_path}/settings.toml"]
    assert main(["query", "fit_demand_model", *options]) == 0
    assert (tmp_path / "model/inputs.json").exists()
    assert main(["query", "weekly_sales", *options]) == 1


def test_fitted_model_is_saved_under_output_dir_by_default(odd_dir, tmp_path):
    (tmp_path / "settings.toml").write_text("model.trees = 1")
    options = ["--input", odd_dir, "--settings", f"{tmp_path}/settings.toml"]
    assert (
        main(["query", "fit_demand_model", *options, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert (tmp_path / "out/model/inputs.json").exists()


def test_merge(spark, folder_of, tmp_path):
    path_args = [
        "--input",
        folder_of(goods_sale=[make_sale_row("a", 0, 3)]),
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "merge",
                "march",
                *path_args,
                "--first",
                "2018-03-01",
                "--last",
                "2018-03-31",
            ]
        )
        == 0
    )
    assert read_upsert_table(spark, str(tmp_path)).first().units == 3


def test_stream(spark, tmp_path):
    write_parquet(
        tmp_path / "in/goods_sale/1.parquet", SALES, [make_sale_row("a", 0, 3)]
    )
    path_args = ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert main(["stream", "weekly_sales", *path_args]) == 0
    assert read_upsert_table(spark, f"{tmp_path}/out").first().units == 3
