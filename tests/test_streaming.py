"""Check that streaming jobs produce the same results as their batch equivalents."""

from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfcast import InputError, InputRules, Shop
from shelfcast.functions.aggregates import total
from shelfcast.operators.facts import filter_valid_facts
from shelfcast.queries import forecasts, history
from shelfcast.schemas import ACTIVITY, SALES
from shelfcast.sources.storage import OwnedFolder
from shelfcast.sources.upsert import read_upsert_table
from shelfcast.streaming import activity, sales
from shelfcast.streaming.feeds import await_all, read_file_stream
from tests.odd_shop import TABLES
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    day,
    make_sale_row,
    stop_before_writing,
    write_csv_file,
    write_parquet,
)

# Split the shuffled rows into unevenly sized batches, including an empty one.
BATCH_SLICES = [slice(0, 40), slice(0, 0), slice(40, 500), slice(500, None)]


@pytest.fixture
def shop(spark, odd_dir):
    return Shop.open(spark, odd_dir)


@pytest.fixture
def replay(spark, shop, tmp_path):
    """Run a job on the first batch, then restart it on the rest, one file per trigger."""

    def run_job(job, *tables):
        output_dir = str(tmp_path / "table")
        for batch_index, batch_slice in enumerate(BATCH_SLICES):
            for table in tables:
                path = tmp_path / table.name / f"{batch_index}.parquet"
                write_parquet(path, table, TABLES[table.name][batch_slice])
            if batch_slice in (BATCH_SLICES[0], BATCH_SLICES[-1]):
                input_dirs = {table: str(tmp_path / table.name) for table in tables}
                streams = [
                    read_file_stream(spark, input_dirs[table], table, "parquet", 1)
                    for table in tables
                ]
                await_all(job(*streams, shop, output_dir))
        return output_dir

    return run_job


def assert_stored_rows_equal(spark, table_dir, expected_df):
    assert_same_rows(
        read_upsert_table(spark, table_dir).select(expected_df.columns), expected_df
    )


def test_clean_sales_splits_rows_into_accepted_and_quarantine(spark, shop, replay):
    output_dir = replay(sales.clean_sales, SALES)
    is_valid = expr("sku_id IS NOT NULL AND data_date IS NOT NULL")
    expected_by_table = {
        sales.ACCEPTED_TABLE: shop.sales.filter(is_valid).withColumn(
            "status", lit("accepted")
        ),
        sales.QUARANTINE_TABLE: shop.sales.filter(~is_valid).withColumn(
            "status", expr("IF(sku_id IS NULL, 'no_sku', 'bad_date')")
        ),
    }
    for name, expected_df in expected_by_table.items():
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{name}").select(expected_df.columns),
            expected_df,
        )


def test_weekly_sales(spark, shop, replay):
    expected_df = (
        filter_valid_facts(shop.sales, "sku_id")
        .groupBy("sku_id", "own_week")
        .agg(
            total("1", "sale_rows"),
            total("goods_num", "units"),
            expr("avg(DOUBLE(goods_price)) AS goods_price"),
        )
    )
    assert_stored_rows_equal(spark, replay(sales.keep_weekly_sales, SALES), expected_df)


def test_rule_forecast(spark, odd_dir, replay):
    expected_df = forecasts.rule_forecast(spark, odd_dir)
    assert_stored_rows_equal(
        spark, replay(sales.keep_rule_forecast, SALES), expected_df
    )


def test_target_activity(spark, odd_dir, replay):
    target_goods_df = history.target_goods(spark, odd_dir)
    expected_df = history.weekly_activity(spark, odd_dir).join(
        target_goods_df, "goods_id", "left_semi"
    )
    assert_stored_rows_equal(
        spark, replay(activity.keep_target_activity, ACTIVITY), expected_df
    )


def test_listing_dates(spark, shop, odd_dir, replay):
    listing_df = history.listing_dates(spark, odd_dir).select(
        "goods_id", "row_seq", "open_date"
    )
    activity_stats_df = shop.activity.groupBy("goods_id").agg(
        F.max("data_date").alias("last_date"), total("1", "activity_rows")
    )
    expected_df = listing_df.join(activity_stats_df, "goods_id")
    assert_stored_rows_equal(
        spark, replay(activity.keep_listing_dates, ACTIVITY), expected_df
    )


def test_sales_activity_match(spark, shop, replay):
    join_keys = ["goods_id", "data_date"]
    sales_df = (
        shop.sales.join(shop.relation, "sku_id")
        .groupBy(join_keys)
        .agg(total("goods_num", "units"))
    )
    activity_df = shop.activity.groupBy(join_keys).agg(
        total("goods_click"), total("sales_uv")
    )
    status_sql = (
        "IF(units IS NULL, 'activity_only', IF(sales_uv IS NULL, 'sales_only', 'both'))"
    )
    joined_df = sales_df.join(activity_df, join_keys, "full").dropna(subset=join_keys)
    expected_df = joined_df.withColumn("status", expr(status_sql))
    assert expected_df.select("status").distinct().count() == 3
    assert_stored_rows_equal(
        spark, replay(activity.keep_sales_activity_match, SALES, ACTIVITY), expected_df
    )


def test_sales_activity_match_limits_rows_per_task(
    spark, shop_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.operators.partitions.MAX_ROWS_PER_TASK", 200)
    shop = shop_of(goods_sku_relation=[(f"s{n}", f"g{n}") for n in range(2000)])
    write_parquet(
        tmp_path / "sold/1.parquet",
        SALES,
        [make_sale_row(f"s{n}", 0, n) for n in range(2000)],
    )
    write_parquet(
        tmp_path / "seen/1.parquet", ACTIVITY, [(1, day(0), "g0", 1, 1, 1, 1, 1)]
    )
    sales_stream = read_file_stream(spark, str(tmp_path / "sold"), SALES)
    activity_stream = read_file_stream(spark, str(tmp_path / "seen"), ACTIVITY)
    output_dir = tmp_path / "table"
    await_all(
        activity.keep_sales_activity_match(
            sales_stream, activity_stream, shop, str(output_dir)
        )
    )
    assert max(len(pq.read_table(path)) for path in output_dir.rglob("*.parquet")) < 300
    stored_rows = (
        read_upsert_table(spark, str(output_dir))
        .select("goods_id", "units", "status")
        .collect()
    )
    expected_rows = [(f"g{n}", n, "sales_only" if n else "both") for n in range(2000)]
    assert sorted(stored_rows) == sorted(expected_rows)


def stop_after_committing():
    original_publish = OwnedFolder.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise SimulatedJobFailure

    return mock.patch.object(OwnedFolder, "publish", publish_then_fail)


@pytest.mark.parametrize(
    "stop", [partial(stop_before_writing, "_complete"), stop_after_committing]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, shop, tmp_path, stop
):
    def run_job():
        stream = read_file_stream(spark, str(tmp_path / "inbox"), SALES, "csv")
        await_all(sales.keep_weekly_sales(stream, shop, str(tmp_path / "table")))

    write_csv_file(
        tmp_path / "inbox/1.csv",
        SALES.columns,
        [make_sale_row("a", 0, 1), make_sale_row("a", 50, 2)],
    )
    run_job()
    write_csv_file(
        tmp_path / "inbox/2.csv", SALES.columns, [make_sale_row("a", 50, 10, "1,000")]
    )
    with stop(), pytest.raises(StreamingQueryException):
        run_job()
    run_job()
    stored_df = read_upsert_table(spark, str(tmp_path / "table")).select(
        "own_week", "units", "goods_price"
    )
    assert sorted(map(tuple, stored_df.collect())) == [(0, 1, 10), (50, 12, 505)]


@pytest.mark.parametrize(
    ("job", "table", "row_of"),
    [
        (sales.keep_rule_forecast, SALES, lambda key: make_sale_row(key, 0)),
        (
            activity.keep_listing_dates,
            ACTIVITY,
            lambda key: (int(key), day(0), key, 1, 1, 1, 1, 1),
        ),
    ],
)
def test_small_batch_writes_only_affected_keys(
    spark, shop_of, tmp_path, job, table, row_of
):
    keys = [str(n) for n in range(20_000)]
    shop = shop_of(forecast_targets=[(key,) for key in keys])
    row_counts = []
    for batch_index, batch_keys in enumerate([keys, keys[::200]]):
        write_parquet(
            tmp_path / f"inbox/{batch_index}.parquet", table, map(row_of, batch_keys)
        )
        await_all(
            job(
                read_file_stream(spark, f"{tmp_path}/inbox", table),
                shop,
                f"{tmp_path}/table",
            )
        )
        paths = (tmp_path / "table").rglob("*.parquet")
        row_counts.append(sum(pq.read_metadata(path).num_rows for path in paths))
    assert row_counts[1] - row_counts[0] == 100
    assert read_upsert_table(spark, f"{tmp_path}/table").count() == 20_000


def test_csv_stream_accepts_quoted_newlines_when_multiline_enabled(
    spark, shop, tmp_path
):
    rows = [make_sale_row("a", 0, 1, "ask\nus"), make_sale_row("a", 0, 2, "7")]
    write_csv_file(tmp_path / "inbox/1.csv", SALES.columns, rows)
    stream = read_file_stream(
        spark, f"{tmp_path}/inbox", SALES, "csv", rules=InputRules(multiline=True)
    )
    await_all(sales.clean_sales(stream, shop, f"{tmp_path}/table"))
    accepted_df = spark.read.parquet(f"{tmp_path}/table/{sales.ACCEPTED_TABLE}")
    assert sorted(accepted_df.select("goods_num", "goods_price").collect()) == [
        (1, None),
        (2, 7),
    ]


def test_csv_stream_accepts_missing_row_seq_when_configured(spark, shop, tmp_path):
    rows = [(20180305, "g", 0, 0, 0, 0, 2), (20180301, "g", 0, 0, 0, 0, 10)]
    write_csv_file(tmp_path / "inbox/1.csv", ACTIVITY.without("row_seq").columns, rows)
    rules = InputRules(numbered_activity=False)
    stream = read_file_stream(spark, f"{tmp_path}/inbox", ACTIVITY, "csv", rules=rules)
    await_all(activity.keep_listing_dates(stream, shop, f"{tmp_path}/table"))
    assert (
        str(read_upsert_table(spark, f"{tmp_path}/table").first().open_date)
        == "2018-02-19"
    )


def test_running_query_processes_files_moved_into_input_dir(spark, shop, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    input_dir.mkdir()
    stream = read_file_stream(spark, str(input_dir), SALES)
    (query,) = sales.keep_weekly_sales(stream, shop, output_dir, every="1 second")
    try:
        for units, expected_total in [(2, 2), (3, 5)]:
            write_parquet(
                tmp_path / "upload.parquet", SALES, [make_sale_row("a", 0, units)]
            )
            (tmp_path / "upload.parquet").rename(input_dir / f"{units}.parquet")
            # The first call can return early if a file listing started just before the move.
            query.processAllAvailable()
            query.processAllAvailable()
            assert read_upsert_table(spark, output_dir).first().units == expected_total
    finally:
        query.stop()


def test_restart_fails_when_checkpoint_is_missing(spark, shop, tmp_path):
    (tmp_path / "table/applied").mkdir(parents=True)
    (tmp_path / "table/applied/batch-0").touch()
    (tmp_path / "table/commits").mkdir()
    with pytest.raises(InputError, match="_checkpoint is gone"):
        sales.keep_weekly_sales(
            read_file_stream(spark, str(tmp_path), SALES), shop, f"{tmp_path}/table"
        )


def test_csv_stream_selects_columns_by_name(spark, shop, tmp_path):
    header = [
        "",
        "orginal_shop_price",
        "goods_price",
        "shop",
        "goods_num",
        "sku_id",
        "data_date",
    ]
    write_csv_file(
        tmp_path / "inbox/1.csv", header, [(0, "9", "7", "g", 2, "a", day(0))]
    )
    stream = read_file_stream(spark, f"{tmp_path}/inbox", SALES, "csv")
    await_all(sales.clean_sales(stream, shop, f"{tmp_path}/table"))
    (row,) = spark.read.parquet(f"{tmp_path}/table/{sales.ACCEPTED_TABLE}").collect()
    assert (row.sku_id, row.goods_num, row.goods_price, row.orginal_shop_price) == (
        "a",
        2,
        7,
        9,
    )


def test_csv_stream_accepts_empty_dir_but_rejects_missing_column(spark, tmp_path):
    assert read_file_stream(spark, str(tmp_path), SALES, "csv").columns == list(
        SALES.columns
    )
    write_csv_file(tmp_path / "1.csv", SALES.without("goods_num").columns, [])
    with pytest.raises(InputError, match="lacks the columns goods_num"):
        read_file_stream(spark, str(tmp_path), SALES, "csv")


def test_csv_stream_fails_on_header_mismatch(spark, shop, tmp_path):
    reordered_header = [
        "data_date",
        "sku_id",
        "goods_num",
        "orginal_shop_price",
        "goods_price",
    ]
    write_csv_file(tmp_path / "inbox/1.csv", SALES.columns, [make_sale_row("a", 0)])
    stream = read_file_stream(spark, str(tmp_path / "inbox"), SALES, "csv")
    write_csv_file(tmp_path / "inbox/2.csv", reordered_header, [make_sale_row("a", 0)])
    with pytest.raises(StreamingQueryException):
        await_all(sales.clean_sales(stream, shop, str(tmp_path / "table")))
    assert spark.streams.active == []
