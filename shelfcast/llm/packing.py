"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Only token counts are shuffled. They are hash-partitioned into shards of bounded size, which are
packed independently. Each shard is a random sample, so it packs about as tightly as the corpus.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)

from shelfcast.llm.rows import compute_text_features, deduplicate_documents
from shelfcast.llm.tokens import Tokenizer
from shelfcast.operators.joins import join_reduced
from shelfcast.sources.scratch import materialize

# Cost by sequence length: fixed overhead, a linear token term and a quadratic attention term.
# Length 2048 has the lowest cost per token.
SEQUENCE_COSTS = MappingProxyType(
    {
        length: 64 + length + length**2 / 65_536
        for length in (512, 1024, 2048, 4096, 8192)
    }
)
SHARD_PIECES = 20_000
_PLAN_SCHEMA = "sequence_id long, capacity int, position int, doc_id long, first_token long, n_tokens int"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Build a packing plan with one row per document chunk.

    Each row places `n_tokens` tokens of `doc_id`, starting at `first_token`, at `position` in
    sequence `sequence_id`. The sequence length is `capacity`, a key of `costs`. A document is split
    only if it exceeds the maximum length, and every token is placed exactly once. Ties go to the
    smaller id, so the plan does not depend on partitioning.

    A null or empty text yields one end token. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Empty input returns an empty result.
    """
    costs = dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            f"sequence lengths must be given and positive: {sorted(costs)}"
        )
    max_length = max(costs)
    docs = docs.select(col("doc_id").cast("long"), "text")
    sizes = materialize(
        compute_text_features(docs, tokenizer.count("text").alias("size")), "sizes"
    )
    chunks = sizes.selectExpr(
        "*", f"explode(sequence(0, size - 1, {max_length})) AS first_token"
    )
    n_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    chunks = chunks.selectExpr(
        f"pmod(xxhash64(doc_id, first_token), {n_shards}) AS shard",
        "doc_id",
        "first_token",
        f"int(least(size - first_token, {max_length})) AS n_tokens",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        order = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("first_token", "ascending"),
        ]
        shard = shard.sort_by(order)
        bins, positions, capacities = best_fit(shard["n_tokens"].to_pylist(), costs)
        placement = {
            "sequence_id": bins * n_shards + shard["shard"].to_numpy(),
            "capacity": capacities[bins].astype(np.int32),
            "position": positions.astype(np.int32),
        }
        return pa.table(
            placement | {name: shard[name] for name in shard.column_names[1:]}
        )

    return chunks.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def best_fit(sizes: list[int], costs: Mapping[int, float]) -> tuple[np.ndarray, ...]:
    """Pack items into bins and return each item's bin and position, and each bin's capacity.

    Works best with `sizes` in descending order. Each item goes to the open bin where it leaves the
    least free space. If it fits none, a bin is opened with the lowest cost per token that can still
    be filled. Finally, each bin shrinks to the cheapest length that holds its contents.
    """
    open_bins, loads, bins, positions, remaining = [], [], [], [], sum(sizes)
    for size in sizes:
        if (best_index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            _, free_space = min(
                (cost / min(n, remaining), n) for n, cost in costs.items() if n >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        remaining -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, n) for n, cost in costs.items() if n >= load)[1] for load in loads
    ]
    return np.array(bins), np.array(positions), np.array(capacities)


def assemble_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_token: int | None = None
) -> DataFrame:
    """Build sequences from a packing plan, returning `sequence_id`, padded `tokens` and `segments`.

    Segments have `position`, `n_tokens`, `doc_id` and `first_token`, for masking attention between
    documents. `pad_token` defaults to the tokenizer's end token.
    """
    placement = struct("sequence_id", "capacity", "position", "first_token", "n_tokens")
    by_document = plan.groupBy("doc_id").agg(collect_list(placement).alias("pieces"))
    joined = join_reduced(
        deduplicate_documents(docs.select("doc_id", "text")), by_document, "doc_id"
    )
    chunks = joined.withColumn("ids", tokenizer.encode("row.text")).selectExpr(
        "doc_id",
        "inline(transform(pieces, p -> struct(p, slice(ids, int(p.first_token) + 1, p.n_tokens))))"
        " AS (piece, ids)",
    )
    segment = struct("piece.position", "piece.n_tokens", "doc_id", "piece.first_token")
    parts = sort_array(collect_list(struct(segment.alias("segment"), "ids")))
    sequences = chunks.groupBy("piece.sequence_id", "piece.capacity").agg(
        parts.alias("parts")
    )
    tokens = flatten("parts.ids")
    pad = lit(tokenizer.end_token if pad_token is None else pad_token)
    padded = concat(tokens, array_repeat(pad, col("capacity") - F.size(tokens)))
    return sequences.select(
        "sequence_id", padded.alias("tokens"), col("parts.segment").alias("segments")
    )
