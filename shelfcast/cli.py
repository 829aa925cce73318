"""The command line: one subcommand per job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ForecastConfig
from shelfcast.errors import InputError
from shelfcast.plans import forecasting, staging, weekly_merge
from shelfcast.queries import features, forecasts, history, models, reports
from shelfcast.schemas import ACTIVITY, SALES, Table
from shelfcast.session import build_session
from shelfcast.shop import Shop
from shelfcast.sources.storage import Location
from shelfcast.streaming import activity, sales
from shelfcast.streaming.feeds import await_all, read_file_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (history, features, forecasts, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# The queries whose model is part of their output.
MODEL_TRAINERS = (models.fit_demand_model, models.model_grid_search)
# Each streaming job and the feeds it reads.
STREAMS: dict[str, tuple[Callable, Sequence[Table]]] = {
    "clean_sales": (sales.clean_sales, [SALES]),
    "weekly_sales": (sales.keep_weekly_sales, [SALES]),
    "rule_forecast": (sales.keep_rule_forecast, [SALES]),
    "target_activity": (activity.keep_target_activity, [ACTIVITY]),
    "listing_dates": (activity.keep_listing_dates, [ACTIVITY]),
    "sales_activity_match": (activity.keep_sales_activity_match, [SALES, ACTIVITY]),
}


def run(shop: Shop, options: argparse.Namespace) -> None:
    """Stage the facts, train the model and write the forecast."""
    print(json.dumps(forecasting.demand_forecast(shop, options.output).counts))


def stage(shop: Shop, options: argparse.Namespace) -> None:
    """Only stage the facts."""
    print(json.dumps(staging.prepare_facts(shop, options.output)))


def finish(shop: Shop, options: argparse.Namespace) -> None:
    """Finish the forecast from staged facts and the three lists."""
    done = forecasting.forecast_from_staged(
        shop, options.staged or options.output, options.output
    )
    print(json.dumps(done.counts))


def score(shop: Shop, options: argparse.Namespace) -> None:
    """Write a forecast with the model of an earlier run."""
    forecasting.forecast_with_stored_model(shop, options.model, options.output)


def rule(shop: Shop, options: argparse.Namespace) -> None:
    """Write the forecast that needs no model."""
    forecasting.export_rule_forecast(shop, options.output)


def load(shop: Shop, options: argparse.Namespace) -> None:
    """Load the staged sales in the input folder into a typed Parquet table."""
    _, counts = staging.load_staged_sales(
        shop.spark, options.input, options.output, shop.config
    )
    print(json.dumps(counts))


def query(shop: Shop, options: argparse.Namespace) -> None:
    """Write the result of a ready-made query as Parquet."""
    path = (
        Location(shop.spark, options.output) / f"{options.name}.parquet"
    ).as_output()
    function = QUERIES[options.name]
    model_dir = options.model or (
        options.output if function in MODEL_TRAINERS else None
    )
    extra = {"model_dir": model_dir} if model_dir else {}
    if extra and "model_dir" not in inspect.signature(function).parameters:
        raise InputError(f"{options.name} neither stores nor loads a model")
    function(shop.spark, options.input, shop.config, **extra).write.mode(
        "overwrite"
    ).parquet(path)


def merge(shop: Shop, options: argparse.Namespace) -> None:
    """Merge the sales in the input folder into stored weekly sales."""
    delivery = weekly_merge.Delivery(
        options.name, shop.raw_sales, options.first, options.last
    )
    weekly_merge.merge_sales_batch(delivery, options.output, shop.config)


def stream(shop: Shop, options: argparse.Namespace) -> None:
    """Keep a table current from the files arriving in goods_sale/ and goods_daily/."""
    job, tables = STREAMS[options.name]
    rules, feeds = shop.config.inputs, []
    for table in tables:
        folder = f"{options.input}/{rules.file_names.get(table.name, table.name)}"
        feeds.append(
            read_file_stream(
                shop.spark, folder, table, options.format, options.files, rules
            )
        )
    await_all(job(*feeds, shop, options.output, options.every))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting."
    )
    commands = parser.add_subparsers(required=True)

    def add(job: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument("--output", required=True, help="folder to write below")
        command.add_argument(
            "--settings", type=Path, help="TOML file that overrides the defaults"
        )
        command.set_defaults(job=job, strict=False)
        if job in (run, stage, finish, load):
            command.add_argument(
                "--strict", action="store_true", help="stop on malformed values"
            )
        return command

    add(run)
    add(stage)
    add(finish).add_argument(
        "--staged", help="output folder of the staging run, if another"
    )
    add(score).add_argument(
        "--model", required=True, help="output folder of the training run"
    )
    add(rule)
    add(load)
    querying = add(query)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--model", help="folder in which the query stores or finds its model"
    )
    merging = add(merge)
    merging.add_argument(
        "name", help="name of the delivery; a name is applied only once"
    )
    merging.add_argument(
        "--first", type=date.fromisoformat, required=True, help="its first day"
    )
    merging.add_argument(
        "--last", type=date.fromisoformat, required=True, help="its last day"
    )
    streaming = add(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    streaming.add_argument("--files", type=int, help="most files per micro-batch")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    config = ForecastConfig.from_toml(
        options.settings.read_text() if options.settings else ""
    )
    if options.strict:
        config = replace(config, inputs=replace(config.inputs, strict=True))
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.job(Shop.open(spark, options.input, config), options)
    except InputError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
