"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from shelfcast.llm.specification import load_specification_sql
from shelfcast.sources.tables import small_table
from tests.llm.support import (
    assert_columns_pass_through,
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan

BENCHMARK_ITEM = generate_text("item", 14)


def make_benchmark(spark, rows):
    return with_clashing_columns(small_table(spark, rows, "item_id long, text string"))


def brute_force_overlaps(text, items, window):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, SHARD_BYTES), (6, 400)])
def test_overlaps_match_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)

    def generate_random_text(n_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [
        *enumerate(generate_random_text(rng.randint(5, 20)) for _ in range(25)),
        (90, "Zed"),
        (91, "y z"),
    ]
    texts = {
        n: generate_random_text(rng.randint(0, 400)) + rng.choice(["", "zed", "y"])
        for n in range(40)
    }
    texts |= {40: "x y", 41: "z", 42: "zedd Y-Z"}
    docs_df = make_documents(spark, texts)
    result_df = find_contamination(
        docs_df, make_benchmark(spark, items), window, shard_bytes
    )
    assert {row.doc_id: row[1:] for row in result_df.collect()} == {
        doc_id: brute_force_overlaps(text, items, window)
        for doc_id, text in texts.items()
    }


def test_handles_null_empty_duplicate_and_long_rows(spark):
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (None, "nameless item"),
    ]
    items += [(1, None), (2, ""), (3, "?")]
    rows = [
        (None, "A nameless item"),
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
    ]
    rows.append((4, f"{generate_text(1, 200_000)} {BENCHMARK_ITEM.upper()}"))
    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert [row[1:] for row in result_df.orderBy("doc_id").collect()] == [
        (3, [1, 2], []),
        *[(0, [], [])] * 2,
        *[(14, list(range(14)), ["10", "9"])] * 2,
        (200_014, list(range(200_000, 200_014)), ["10", "9"]),
    ]


def test_filter_applies_ten_word_overlap_threshold_without_shuffle(spark):
    docs_df = make_documents(
        spark,
        {n: " ".join(BENCHMARK_ITEM.split()[2 : 2 + n]) or None for n in (0, 9, 10)},
    )
    filtered_df = drop_contaminated(
        docs_df, make_benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert sorted(collect_by_id(filtered_df)) == [0, 9]
    assert_columns_pass_through(filtered_df, docs_df)
    assert "Exchange" not in physical_plan(filtered_df)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            make_documents(spark, {1: BENCHMARK_ITEM}), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(
        medium_dir, load_specification_sql("benchmark_contamination")
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, medium_dir), expected)
