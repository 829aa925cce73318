"""Approximate nearest neighbour search by multi-index hashing, reranked on the original vectors.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size. Each
shard-block pair runs in a task that indexes and probes the shard, so nothing is broadcast, no
candidate pairs are shuffled, and duplicate vectors cause no skew. Tasks emit only each shard's
top k results per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from shelfcast.llm.multi_index import MultiIndex, Quantiser, hamming_distances
from shelfcast.llm.rows import deduplicate_by_key
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import small_table

_CALIBRATION_QUERIES = 256
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Code length, target recall and the size limits that bound memory use.

    The rotation is fitted on at most `sample_rows` rows. A brute-force search on the same sample
    estimates the fraction of rows a Hamming radius must cover to reach `target_recall`. That
    fraction decreases as the dataset grows, so the estimate is conservative.
    """

    bits: int = 256
    target_recall: float = 0.98
    sample_rows: int = 4096
    shard_rows: int = 16_384
    block_queries: int = 4096
    seed: int = 1

    def __post_init__(self) -> None:
        if self.bits < 1 or self.bits % 64:
            raise ValueError(f"codes are whole 64-bit words, not {self.bits} bits")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a
    1-based `rank`, `vec_id` and `score`, the Euclidean distance as a double. Ties go to the smaller
    id. The row with the query's own id is excluded; if fewer than `k` remain, all are returned.

    Rows are dropped if the id or vector is null, if the vector is empty, all zeros or has a null or
    non-finite component, or if its dimension is not the most common one. Rows are deduplicated by
    id. The result is empty if either input is empty.
    """
    vectors = materialize(_clean_vectors(vectors), "vectors")
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    modal_dim = dim_counts.orderBy(desc("count"), "length").first()
    if modal_dim is None:
        return small_table(vectors.sparkSession, [], _RESULT_SCHEMA)
    has_valid_dim = size("embedding") == modal_dim["length"]
    vectors = vectors.filter(has_valid_dim)
    queries = materialize(_clean_vectors(queries).filter(has_valid_dim), "queries")

    sample = _sample(vectors, modal_dim["count"], settings)
    quantiser = Quantiser.fit(sample, settings.bits, settings.seed)
    rerank_fraction = _estimate_rerank_fraction(
        sample, quantiser, k, settings.target_recall
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, quantiser, rerank_fraction, k)

    n_shards = math.ceil(modal_dim["count"] / settings.shard_rows)
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    by_shard = _replicate_across_grid(
        vectors, ("shard", n_shards), ("block", n_blocks)
    ).groupBy("shard", "block")
    by_block = _replicate_across_grid(
        queries, ("block", n_blocks), ("shard", n_shards)
    ).groupBy("shard", "block")
    candidates = by_shard.cogroup(by_block).applyInArrow(search, _CANDIDATE_SCHEMA)
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = df.select(col("vec_id").cast("long"), "embedding").filter(is_valid)
    return deduplicate_by_key(df, "vec_id", xxhash64("embedding"))


def _replicate_across_grid(
    df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition rows along `hash_axis` and replicate them along `replica_axis`."""
    return df.selectExpr(
        "*",
        "int(pmod(xxhash64(vec_id), {1})) AS {0}".format(*hash_axis),
        "explode(sequence(0, {1} - 1)) AS {0}".format(*replica_axis),
    )


def _to_matrix(table: pa.Table, dim: int = -1) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), dim)


def _sample(vectors: DataFrame, n_rows: int, settings: SearchSettings) -> np.ndarray:
    """Sample the rows with the smallest id hashes. Prefiltering avoids a full top-N per task."""
    sample_key = pmod(xxhash64("vec_id", lit(settings.seed)), 2**53) / 2**53
    prefiltered = vectors.filter(sample_key < (2 * settings.sample_rows + 50) / n_rows)
    return _to_matrix(
        prefiltered.orderBy(sample_key).limit(settings.sample_rows).toArrow()
    )


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _estimate_rerank_fraction(
    sample: np.ndarray, quantiser: Quantiser, k: int, recall: float
) -> float:
    """Estimate the fraction of rows, in Hamming distance order, to rerank to reach `recall`."""
    codes = quantiser.encode(sample)
    hamming_ranks = []
    for query, code in zip(sample[:_CALIBRATION_QUERIES], codes):
        true_neighbours = np.argsort(_distances(sample, query), kind="stable")[
            1 : k + 1
        ]
        distances = hamming_distances(codes, code)
        hamming_ranks.extend(
            np.searchsorted(np.sort(distances), distances[true_neighbours])
        )
    return (
        float(np.quantile(hamming_ranks, recall)) / len(sample)
        if hamming_ranks
        else 1.0
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    quantiser: Quantiser,
    rerank_fraction: float,
    k: int,
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    dim = len(quantiser.centre)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard, dim)
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block, dim)
    index = MultiIndex(quantiser.encode(vectors))
    n_candidates = math.ceil(rerank_fraction * len(ids)) + k + 1
    results = {"query_id": [ids[:0]], "vec_id": [ids[:0]], "score": [np.empty(0)]}
    for query_id, query, code in zip(query_ids, queries, quantiser.encode(queries)):
        candidates = index.nearest(code, n_candidates)
        candidates = candidates[ids[candidates] != query_id]
        scores = _distances(vectors[candidates], query)
        top_k = np.argsort(scores, kind="stable")[:k]
        results["query_id"].append(np.full(len(top_k), query_id))
        results["vec_id"].append(ids[candidates[top_k]])
        results["score"].append(scores[top_k])
    return pa.table({name: np.concatenate(parts) for name, parts in results.items()})
