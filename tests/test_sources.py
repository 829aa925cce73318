"""Tests for reading and writing files."""

import gzip
import json
from dataclasses import replace
from datetime import date
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql.functions import collect_set, count

from shelfcast import InputError, InputRules, Shop
from shelfcast.config import DEFAULTS
from shelfcast.plans.staging import load_staged_sales
from shelfcast.queries import forecasts, history
from shelfcast.schemas import ACTIVITY, LIST_PRICE, RELATION, SALES, TARGETS, Table
from shelfcast.sources.csv_files import scan_csv, write_csv
from shelfcast.sources.listing import get_file_stats, aggregate_first_lines
from shelfcast.sources.scratch import (
    ensure_checkpoint_dir,
    materialize,
    temporary_tables,
)
from shelfcast.sources.staged import MANIFEST, read_staged, stage_table
from shelfcast.sources.storage import Location
from shelfcast.sources.tables import small_table
from tests import odd_shop
from tests.support import (
    assert_same_rows,
    make_sale_row,
    write_csv_file,
    write_csv_tables,
)

NOTES = Table("notes", {"number": "int", "text": "string"})


def read_csv_rows(spark, path, table=RELATION, **options):
    return sorted(
        map(tuple, scan_csv(spark, str(path), table, **options).collect()), key=repr
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", ["sku_id", "goods_id"], [("s1", "g1")])
    write_csv_file(
        tmp_path / "b [1].csv", ["goods_id", "a,b", "sku_id"], [("g2", "x", "s2")]
    )
    write_csv_file(
        tmp_path / "c/d.csv", ["goods_id", "sku_id"], [("g3", "s3")], "utf-8-sig"
    )
    (tmp_path / "e.csv.gz").write_bytes(gzip.compress(b"sku_id,goods_id\ns4,g4\n"))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_SUCCESS").write_text("not data")
    assert read_csv_rows(spark, tmp_path) == [(f"s{i}", f"g{i}") for i in range(1, 5)]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (["sku_id", "goods"], "b.csv lacks .* goods_id"),
        (["sku_id", "goods_id"] * 2, "repeats"),
    ],
)
def test_scan_fails_if_any_header_is_invalid(spark, tmp_path, header, complaint):
    write_csv_file(tmp_path / "a.csv", RELATION.columns, [("s1", "g1")])
    write_csv_file(tmp_path / "b.csv", header, [])
    with pytest.raises(InputError, match=complaint):
        scan_csv(spark, str(tmp_path), RELATION)


def test_py4j_calls_do_not_grow_with_file_count(spark, tmp_path):
    def count_py4j_calls(num_files):
        df = spark.range(num_files, numPartitions=num_files).selectExpr(
            "1 AS number", "'a' AS text"
        )
        folder = str(tmp_path / str(num_files))
        client = spark.sparkContext._gateway._gateway_client
        stage_table(df, folder, NOTES)
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            stage_table(df, folder, NOTES)
            assert read_staged(spark, folder, NOTES).count() == num_files
        return sum(
            call.args[0].startswith(CALL_COMMAND_NAME)
            for call in send_spy.call_args_list
        )

    assert 0 < count_py4j_calls(40) <= count_py4j_calls(2)


def test_aggregate_first_lines_uses_one_line_per_file(spark, tmp_path):
    for i in range(20):
        (tmp_path / f"{i}.csv").write_text(f"\nheader {i % 2}\n" + "row\n" * 5000)
    num_files, lines = aggregate_first_lines(
        spark, str(tmp_path), count("*"), collect_set("line")
    )
    assert (num_files, sorted(lines)) == (20, ["header 0", "header 1"])


@pytest.mark.parametrize("text", [None, "", "\n \n"])
def test_scan_fails_if_no_file_has_header(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "a.csv").write_text(text)
    with pytest.raises(InputError, match="no CSV file with a header"):
        scan_csv(spark, str(tmp_path), NOTES)


def test_each_header_group_scans_only_matching_files(spark, tmp_path):
    for name in "abc":
        write_csv_file(tmp_path / f"{name}.csv", NOTES.columns, [(1, name)])
    write_csv_file(tmp_path / "d é%20.csv", ["text", "number"], [("d", 2)])
    assert read_csv_rows(spark, tmp_path, NOTES) == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (2, "d"),
    ]


def test_staged_columns_are_resolved_by_name_and_week_column_is_optional(
    spark, tmp_path
):
    folder = tmp_path / "staged_sales"

    def write_staged_file(name, text):
        folder.mkdir(exist_ok=True)
        (folder / name).write_text(text)
        manifest = {"format": "csv", **get_file_stats(spark, str(folder))}
        (folder / MANIFEST).write_text(json.dumps(manifest))

    write_staged_file(
        "a.csv",
        f"data_date,sku_id,goods_num,goods_price,{LIST_PRICE}\n2018-03-09,a,1,2,3\n",
    )
    write_staged_file(
        "b.csv",
        f"{LIST_PRICE},goods_price,own_week,goods_num,sku_id,data_date\n6,5,9,4,b,\n",
    )
    typed_df, _ = load_staged_sales(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [(date(2018, 3, 9), "a", 1, 2, 3, 1), (None, "b", 4, 5, 6, None)]
    assert typed_df.orderBy("sku_id").collect() == expected
    write_staged_file("c.csv", "data_date,sku_id,goods_price,orginal_shop_price\n")
    with pytest.raises(InputError, match="c.csv lacks the columns goods_num"):
        load_staged_sales(spark, str(tmp_path), str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_empty_string_id_is_preserved_in_csv_round_trip_and_forecast(
    spark, folder_of, tmp_path
):
    write_csv(small_table(spark, [("",), ("a",)], TARGETS.ddl), str(tmp_path))
    for multiline in (False, True):
        assert read_csv_rows(spark, tmp_path, TARGETS, multiline=multiline) == [
            ("",),
            ("a",),
        ]
    folder = folder_of(goods_sale=[make_sale_row("", 0)], forecast_targets=[("",)])
    assert (
        forecasts.rule_forecast(spark, folder).filter("week1 > 0").first().sku_id == ""
    )


def test_scan_fails_on_type_mismatch(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", NOTES.columns, [("many", "x")])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv_rows(spark, tmp_path, NOTES)


def test_date_strings_must_be_exactly_eight_digits(spark, tmp_path):
    raw_dates = [
        "20180316",
        "020180316",
        "+20180316",
        " 20180316",
        "2018-03-16",
        "soon",
        "",
    ]
    folder = write_csv_tables(
        tmp_path, goods_sale=[(text, "a", 1, "1", "1") for text in raw_dates]
    )
    dates = [row.data_date for row in Shop.open(spark, folder).sales.collect()]
    assert dates == [date(2018, 3, 16)] + [None] * 6


def test_multiline_option_allows_quoted_line_breaks(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", NOTES.columns, [(1, "two\nlines"), (2, "one")])
    assert read_csv_rows(spark, tmp_path, NOTES, multiline=True) == [
        (1, "two\nlines"),
        (2, "one"),
    ]


def test_query_results_match_for_csv_and_parquet(spark, odd_dir, tmp_path):
    folder = write_csv_tables(tmp_path, **odd_shop.TABLES)
    for query in (history.mean_prices, history.smooth_sales, history.listing_dates):
        assert_same_rows(query(spark, folder), query(spark, odd_dir))


def test_listing_date_uses_earliest_row_of_custom_activity_file_without_row_seq(
    spark, tmp_path
):
    days_listed = {0: 1, 20180305: 2, 20180301: 10}
    rows = [(date_key, "g", 0, 0, 0, 0, days) for date_key, days in days_listed.items()]
    write_csv_file(tmp_path / "visits.csv", list(ACTIVITY.columns)[1:], rows)
    rules = InputRules(
        numbered_activity=False, file_names={"goods_daily": "visits.csv"}
    )
    listing_dates_df = history.listing_dates(
        spark, str(tmp_path), replace(DEFAULTS, inputs=rules)
    )
    assert listing_dates_df.first().open_date == date(2018, 2, 19)


def test_queries_require_only_tables_they_read(spark, tmp_path):
    folder = write_csv_tables(tmp_path, goods_sale=[(20180316, "a", 2, "1", "1")])
    assert history.weekly_sales(spark, folder).count() == 1
    with pytest.raises(InputError, match="forecast_targets"):
        history.smooth_sales(spark, folder)


def test_shop_can_be_created_from_dataframes(spark):
    sales_df = small_table(spark, [(20180309, "a", 2, "1,000", None)], SALES.ddl)
    row = Shop.of(goods_sale=sales_df).sales.first()
    assert (row.own_week, row.goods_price) == (1, 1000)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('ab ,"\\#\t\n\ré套', max_size=6), min_size=30, max_size=60))
@example([" a ", '""', '"', "\\", "null", "a\r\nb", "x" * 20_000, "", None])
def test_staging_preserves_strings_except_empty_becomes_null(
    spark, tmp_path_factory, texts
):
    folder = str(tmp_path_factory.mktemp("staged"))
    stage_table(small_table(spark, enumerate(texts), NOTES.ddl), folder, NOTES)
    rows = read_staged(spark, folder, NOTES).orderBy("number").collect()
    assert [row.text for row in rows] == [text or None for text in texts]


def test_staged_csv_is_gzip_compressed(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "INT(id) AS number", "'a note' AS text"
    )
    stage_table(df, str(tmp_path), NOTES)
    (part_file,) = (tmp_path / "notes").glob("part-*")
    expected_csv = "number,text\n" + "".join(f"{i},a note\n" for i in range(5000))
    assert part_file.stat().st_size < len(expected_csv) / 3
    assert gzip.decompress(part_file.read_bytes()).decode() == expected_csv
    assert sorted(read_staged(spark, str(tmp_path), NOTES).collect()) == df.collect()


@pytest.mark.parametrize(
    "damage", ["no manifest", "cut manifest", "lost part", "cut part"]
)
def test_read_staged_fails_on_missing_or_truncated_files(spark, tmp_path, damage):
    stage_table(
        small_table(spark, [(1, "a"), (2, "b")], NOTES.ddl), str(tmp_path), NOTES
    )
    manifest = tmp_path / "notes" / MANIFEST
    part_file = next((tmp_path / "notes").glob("part-*"))
    target_file = manifest if "manifest" in damage else part_file
    target_file.with_name(f".{target_file.name}.crc").unlink()
    if damage.startswith("cut"):
        target_file.write_bytes(target_file.read_bytes()[:-3])
    else:
        target_file.unlink()
    with pytest.raises(InputError, match="stage it again"):
        read_staged(spark, str(tmp_path), NOTES)


@pytest.mark.parametrize(
    "name", ["notes.txt", "p", "plan", "part", "party.csv", "-part-1"]
)
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    folder = tmp_path / "out [1] {a,b}"
    folder.mkdir()
    (folder / name).write_text("keep me")
    for target in (folder, folder / name):
        with pytest.raises(InputError, match="will not replace"):
            write_csv(spark.range(1), str(target))
    assert (folder / name).read_text() == "keep me"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(5), "numbers")
        temp_files = temp_df.inputFiles()
        materialized_df = materialize(temp_df, "kept")
    assert not any(Location(spark, file).exists() for file in temp_files)
    assert materialized_df.count() == 5


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_new_child_raises_if_folder_exists(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).new_child("theirs")
