"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import near_dedup, queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_dedup import drop_near_duplicates, near_duplicates
from shelfcast.llm.specification import load_specification_sql
from shelfcast.sources.tables import small_table
from tests.llm.support import (
    assert_columns_pass_through,
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_components_match_brute_force_with_small_tiles(spark):
    rng = random.Random(1)
    numbers = [str(number) for number in range(104)]
    # A cluster with similarities on both sides of the threshold, and a transitive chain of
    # near duplicates whose endpoints are dissimilar.
    texts = [
        apply_random_edits(generate_text("group", 150), rng.randint(0, 7), rng)
        for _ in range(70)
    ]
    texts.append(generate_text("chain", 150))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [
        f"{generate_text('shared passage', 60)} {generate_text(seed, seed)}"
        for seed in range(5, 35)
    ]
    texts += [" ".join(numbers), " ".join(numbers[:79]), " ".join(numbers[26:])]
    texts += [None, None, "", " \n", "One two", "one\tTWO", "one two three", "É", "é"]
    texts += [
        "la " * 5,
        "la " * 900,
        "la " * 4,
        generate_text("long", 60_000),
        generate_text("long", 59_000),
    ]
    corpus = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    shingle_sets = {doc_id: shingles(text) for doc_id, text in corpus.items()}
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = find_connected_components(corpus, edges)
    actual = collect_by_id(
        near_duplicates(make_documents(spark, corpus), tile_shingles=20_000)
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            component_id,
            component_id == doc_id,
        )
        for doc_id, component_id in expected.items()
    }


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_verified_links = near_dedup._verified_links

    def spy_verified_links(tiles, minhash):
        tile_row_counts.append(tiles.count())
        return original_verified_links(tiles, minhash)

    monkeypatch.setattr(near_dedup, "_verified_links", spy_verified_links)
    passage = generate_text("passage", 100)
    texts = {n: f"{passage} {generate_text(n, 40)}" for n in range(3000)}
    texts |= {3000 + n: f"{texts[n]} too" for n in range(5)}
    duplicates_df = near_duplicates(make_documents(spark, texts)).filter("NOT kept")
    assert sorted(row.component_id for row in duplicates_df.collect()) == list(range(5))
    assert sum(tile_row_counts) < 2 * len(texts)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, load_specification_sql("near_duplicates"))
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    duplicate_text = generate_text(1, 50)
    rows = [
        (3, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (None, "no id"),
    ]
    rows += [(4, None), (5, None), (6, "a"), (6, "b")]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(collect_by_id(deduped_df)) == [2, 4, 5, 6]
    assert_columns_pass_through(deduped_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).count() == 0


def test_minhash_signatures_approximate_jaccard_similarity():
    words = generate_text(1, 1004).split()
    texts = pa.array(
        [" ".join(words[: n_shingles + 4]) for n_shingles in (1000, 750, 300)]
    )
    bands = np.array(MinHash(bands=400).sketch(texts).field("signature").to_pylist())
    min_hashes = bands.view(np.uint16)
    assert (min_hashes[1:] == min_hashes[0]).mean(axis=1) == pytest.approx(
        [0.75, 0.3], abs=0.04
    )


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (-1, -2),
        (-2, -1),
    ]
    edges_df = small_table(
        spark, [*edges, (7000, 7000), (None, 7001)], "a long, b long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_rejects_similarity_threshold_above_100_percent():
    with pytest.raises(ValueError, match="percent"):
        MinHash(percent=101)
