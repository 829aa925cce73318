"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from shelfcast import Shop
from shelfcast.session import build_session
from tests import odd_shop
from tests.support import write_parquet_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow one task retry to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("odd"), **odd_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Factory that writes input tables (empty unless given) and returns their directory."""
    return lambda **tables: write_parquet_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def shop_of(spark, folder_of):
    return lambda **tables: Shop.open(spark, folder_of(**tables))
