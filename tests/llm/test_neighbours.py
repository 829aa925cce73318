"""Tests for nearest neighbour search against brute force, in Hamming and Euclidean space."""

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.multi_index import MultiIndex, Quantiser
from shelfcast.llm.neighbours import SearchSettings, nearest_neighbours
from shelfcast.sources.tables import small_table
from tests.llm.support import with_clashing_columns
from tests.support import to_pandas


def make_embeddings(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(result_df, vectors, query_ids):
    neighbours = to_pandas(result_df, "query_id", "rank")
    hits = 0
    assert list(neighbours.index) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        query_neighbours = neighbours.loc[query_id]
        distances[query_id] = np.inf
        assert list(query_neighbours.score) == pytest.approx(
            sorted(distances[query_neighbours.vec_id]), abs=1e-12
        )
        hits += len(
            set(query_neighbours.vec_id)
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(neighbours)


@pytest.mark.parametrize("count", [1, 7, 300, 5000])
def test_probing_finds_all_codes_within_hamming_radius(count):
    rng = np.random.default_rng(count)
    bits = rng.random((2000, 128)) < rng.random((2000, 1))
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for query_id in range(5):
        distances = (bits != bits[query_id]).sum(axis=1)
        expected_ids = np.flatnonzero(distances <= np.sort(distances)[:count][-1])
        assert list(index.nearest(codes[query_id], count)) == list(expected_ids)


def test_fitted_rotation_aligns_data_with_hypercube_vertices():
    rng = np.random.default_rng(1)
    rotated_vectors = (
        rng.choice([-1.0, 1.0], (500, 2)) @ np.linalg.qr(rng.normal(size=(2, 2)))[0]
    )
    rotation = Quantiser.fit(rotated_vectors, bits=2, seed=1).rotation
    assert np.abs(rotated_vectors @ rotation) == pytest.approx(1, abs=0.01)


def test_recall_on_real_embeddings(spark, medium_dir):
    embeddings = to_pandas(
        queries.read_table(spark, medium_dir, "embeddings"), "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    result_df = queries.nearest_neighbours(spark, medium_dir)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(vectors), 100))
        >= 0.9
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(sigma=0.5, size=(3000, 1)) + 5
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(sample_rows=600, shard_rows=800, block_queries=25)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0"), settings=settings
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3000, 50)) >= 0.9


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (7, [1, 2]), (3, [1, -2]), (5, [4, 4])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 0, 0],
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=100), (None, [1, 1])]
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted(result_df.collect()) == [(0, 1, 3, 2), (0, 2, 7, 2), (0, 3, 5, 5)]


def test_empty_and_single_row_tables_have_no_neighbours(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(0, [1.0])])
    results = [
        nearest_neighbours(*inputs)
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ]
    assert [result_df.count() for result_df in results] == [0, 0, 0]
    assert results[0].dtypes == results[1].dtypes
