"""A shop's five input tables and the configuration used to read them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import map_concurrently
from shelfcast.config import DEFAULTS, ForecastConfig
from shelfcast.operators.catalog import sku_catalog
from shelfcast.operators.facts import parse_prices, tag_weeks
from shelfcast.schemas import (
    ACTIVITY,
    INFO,
    INPUT_TABLES,
    RELATION,
    SALES,
    TARGETS,
    Table,
)
from shelfcast.sources.tables import read_table


class Shop:
    """Lazy access to the inputs. A table is opened on first use, so unused ones may be absent."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        config: ForecastConfig = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.config = config
        self._read = cache(read)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, config: ForecastConfig = DEFAULTS
    ) -> Shop:
        """Create a shop from the tables in `folder`, each in Parquet or CSV with a header."""
        return cls(
            spark, lambda table: read_table(spark, folder, table, config.inputs), config
        )

    @classmethod
    def of(cls, config: ForecastConfig = DEFAULTS, **tables: DataFrame) -> Shop:
        """Create a shop from existing DataFrames, keyed by table name."""
        spark = next(iter(tables.values())).sparkSession
        return cls(spark, lambda table: tables[table.name], config)

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables replaced."""

        def read(table: Table) -> DataFrame:
            return tables[table.name] if table.name in tables else self._read(table)

        return Shop(self.spark, read, self.config)

    def open_all_tables(self) -> None:
        """Open every input table to fail fast if a table or required column is missing."""
        map_concurrently(self.spark, self._read, INPUT_TABLES)

    @property
    def raw_sales(self) -> DataFrame:
        return self._read(SALES)

    @property
    def raw_activity(self) -> DataFrame:
        return self._read(ACTIVITY)

    @property
    def relation(self) -> DataFrame:
        return self._read(RELATION)

    @property
    def info(self) -> DataFrame:
        return self._read(INFO)

    @property
    def targets(self) -> DataFrame:
        return self._read(TARGETS)

    @cached_property
    def sales(self) -> DataFrame:
        """All sales rows, with parsed dates, week numbers and numeric prices."""
        return parse_prices(tag_weeks(self.raw_sales, self.config.anchor))

    @cached_property
    def activity(self) -> DataFrame:
        """All activity rows, with parsed dates and week numbers."""
        return tag_weeks(self.raw_activity, self.config.anchor)

    @cached_property
    def catalog(self) -> DataFrame:
        """All SKUs with a known product, joined to that product's attributes."""
        return sku_catalog(self.relation, self.info)
