"""Check that upserts are applied exactly once, regardless of where a run fails."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast import InputError
from shelfcast.config import DEFAULTS
from shelfcast.plans.weekly_merge import Delivery, merge_sales_batch, read_merged_weeks
from shelfcast.queries import history
from shelfcast.schemas import SALES
from shelfcast.shop import Shop
from shelfcast.sources.tables import small_table
from shelfcast.sources.upsert import (
    UpsertTable,
    read_upsert_table,
    list_unused_segments,
)
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_sale_row,
    stop_before_writing,
)


def summed(rows):
    return rows.groupBy("part", "key").agg(F.sum("amount").alias("amount"))


def add(spark, table_dir, update_id, *rows):
    updates_df = small_table(spark, rows, "part int, key string, amount bigint")
    UpsertTable(spark, str(table_dir), ["part", "key"]).upsert(
        update_id, updates_df, summed
    )


def read_parquet_files(table_dir):
    return {path: pq.read_table(path) for path in table_dir.rglob("*.parquet")}


def read_stored_amounts(spark, table_dir):
    return sorted(
        (row.key, row.amount)
        for row in read_upsert_table(spark, str(table_dir)).collect()
    )


def merge_and_collect(spark, table_dir, batch_name, rows, **date_range):
    merge_sales_batch(
        Delivery(batch_name, small_table(spark, rows, SALES.ddl), **date_range),
        str(table_dir),
    )
    return sorted(
        map(tuple, read_merged_weeks(spark, str(table_dir), batch_name).collect())
    )


def test_upsert_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    add(spark, tmp_path, "one", (1, "a", 1), (2, "b", 2), (2, "c", 3))
    files_before = read_parquet_files(tmp_path)
    for _ in range(2):
        add(spark, tmp_path, "two", (2, "b", 10), (3, "d", 4))
    add(spark, tmp_path, "one", (1, "a", 1))
    add(spark, tmp_path, "nothing")
    assert read_stored_amounts(spark, tmp_path) == [
        ("a", 1),
        ("b", 12),
        ("c", 3),
        ("d", 4),
    ]
    assert files_before.items() <= read_parquet_files(tmp_path).items()
    assert list_unused_segments(spark, str(tmp_path)) == []


@pytest.mark.parametrize("marker", ["_complete", "applied/one"])
def test_failed_upsert_is_not_visible_and_can_be_retried(spark, tmp_path, marker):
    add(spark, tmp_path, "one", (1, "a", 1), (1, "b", 2))
    with stop_before_writing(marker), pytest.raises(SimulatedJobFailure):
        add(spark, tmp_path, "two", (1, "a", 10))
    assert read_stored_amounts(spark, tmp_path) == [("a", 1), ("b", 2)]
    add(spark, tmp_path, "three", (1, "a", 100))
    add(spark, tmp_path, "two", (1, "a", 10))
    assert read_stored_amounts(spark, tmp_path) == [("a", 111), ("b", 2)]
    assert len(list_unused_segments(spark, str(tmp_path))) == (marker == "_complete")


def test_compacts_small_segments_without_rewriting_large_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.upsert.MAX_SEGMENTS", 3)
    table = UpsertTable(spark, str(tmp_path), ["part", "key"])
    source_df = spark.range(20_000).selectExpr(
        "id AS part", "md5(STRING(id)) AS key", "1L AS amount"
    )
    table.upsert("all", source_df, summed)
    large_segment_files = read_parquet_files(tmp_path)
    for n in range(1, 6):
        table.upsert(f"few-{n}", source_df.filter(f"part < {n}"), summed)
    stored_df = read_upsert_table(spark, str(tmp_path)).orderBy("part")
    assert [row.amount for row in stored_df.collect()] == [6, 5, 4, 3, 2] + [1] * 19_995
    assert large_segment_files.items() <= read_parquet_files(tmp_path).items()
    assert sum(map(len, read_parquet_files(tmp_path).values())) < 20_020
    assert len(list_unused_segments(spark, str(tmp_path))) == 2


def test_upsert_fails_when_commits_are_missing(spark, tmp_path):
    (tmp_path / "applied").mkdir()
    with pytest.raises(InputError, match="lists no commit"):
        add(spark, tmp_path, "two", (1, "a", 1))


def test_upsert_rejects_path_traversal_in_update_id(spark, tmp_path):
    with pytest.raises(ValueError, match="update id"):
        add(spark, tmp_path, "../elsewhere", (1, "a", 1))


def test_merge_overwrites_date_range_starting_midweek(spark, tmp_path):
    first_rows = [
        make_sale_row("a", 1, 5, days_earlier=6),
        make_sale_row("a", 1, 7),
        make_sale_row("b", 1, 2),
        make_sale_row("c", 1, 3),
    ]
    merge_and_collect(
        spark,
        tmp_path,
        "first",
        [*first_rows, make_sale_row("a", 9, 4)],
        last_day=date(2018, 3, 9),
    )
    second_rows = [
        make_sale_row("a", 1, 8),
        make_sale_row("b", 1, 1),
        make_sale_row("b", 1, 1),
        make_sale_row("a", 0, None),
    ]
    expected_rows = [
        ("a", 0, None, 0, "inserted"),
        ("a", 1, 12, 13, "updated"),
        ("a", 9, 4, 4, "kept"),
        ("b", 1, 2, 2, "kept"),
    ]
    files_before = read_parquet_files(tmp_path)
    for _ in range(2):
        assert (
            merge_and_collect(
                spark, tmp_path, "second", second_rows, first_day=date(2018, 3, 8)
            )
            == expected_rows
        )
    files_after = read_parquet_files(tmp_path)
    assert files_before.items() <= files_after.items()
    assert (
        sum(table["own_week"].to_pylist().count(9) for table in files_after.values())
        == 1
    )


def test_merge_deletes_covered_week_missing_from_batch(spark, tmp_path):
    merge_and_collect(
        spark, tmp_path, "first", [make_sale_row("a", 0), make_sale_row("a", 1)]
    )
    assert merge_and_collect(spark, tmp_path, "second", [make_sale_row("a", 0)]) == [
        ("a", 0, 1, 1, "kept")
    ]


def test_merge_fails_on_row_outside_batch_date_range(spark, tmp_path):
    with pytest.raises(Exception, match="does not cover 2018-03-16"):
        merge_and_collect(
            spark,
            tmp_path,
            "first",
            [make_sale_row("a", 0)],
            last_day=date(2018, 3, 15),
        )


def test_merge_fails_on_anchor_date_mismatch(spark, tmp_path):
    merge_and_collect(spark, tmp_path, "first", [make_sale_row("a", 0)])
    second_batch = Delivery(
        "second", small_table(spark, [make_sale_row("a", 0)], SALES.ddl)
    )
    with pytest.raises(InputError, match="2018-03-16, not .* 2018-03-23"):
        merge_sales_batch(
            second_batch, str(tmp_path), DEFAULTS.moved_to(date(2018, 3, 23))
        )


def test_merging_overlapping_batches_matches_full_history(spark, odd_dir, tmp_path):
    sales_df = Shop.open(spark, odd_dir).raw_sales
    table_dir = str(tmp_path)
    early_df = sales_df.filter("data_date <= 20171205")
    late_df = sales_df.filter("data_date >= 20171101")
    merge_sales_batch(
        Delivery("early", early_df, last_day=date(2017, 12, 5)), table_dir
    )
    merge_sales_batch(Delivery("late", late_df, first_day=date(2017, 11, 1)), table_dir)
    merged_df = read_merged_weeks(spark, table_dir, "late").selectExpr(
        "sku_id", "own_week", "units goods_num"
    )
    assert_same_rows(merged_df, history.weekly_sales(spark, odd_dir).drop("sale_rows"))


def test_large_batch_merge_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfcast.operators.partitions.MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr("shelfcast.sources.upsert.FEW_KEYS", 100)
    sales_df = small_table(
        spark, [make_sale_row(str(n), 0) for n in range(3000)], SALES.ddl
    )
    for batch_name, units in {"first": 1, "second": 2}.items():
        merge_sales_batch(
            Delivery(batch_name, sales_df.withColumn("goods_num", lit(units))),
            str(tmp_path),
        )
    assert max(map(len, read_parquet_files(tmp_path).values())) < 300
    merged_df = read_merged_weeks(spark, str(tmp_path), "second")
    assert sorted(merged_df.collect()) == sorted(
        (str(n), 0, 1, 2, "updated") for n in range(3000)
    )
    assert (
        max(
            row_count
            for _, row_count in merged_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 300
    )


def test_upsert_with_many_keys_updates_only_latest_matching_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.upsert.FEW_KEYS", 1)
    add(spark, tmp_path, "one", (1, "a", 1), (1, "b", 2), (1, "c", 3))
    add(spark, tmp_path, "two", (1, "a", 10), (1, "b", 20))
    add(spark, tmp_path, "three", (1, "a", 100), (2, "d", 4))
    assert read_stored_amounts(spark, tmp_path) == [
        ("a", 111),
        ("b", 22),
        ("c", 3),
        ("d", 4),
    ]
    assert sum(map(len, read_parquet_files(tmp_path).values())) == 7
