"""Detect benchmark contamination in documents.

The search tables are broadcast, so the documents are scanned without a shuffle. The benchmark size
is computed first. If it is too large for a single set of tables, it is split into shards and the
documents are scanned once per shard; only the matches are materialized between scans.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import (
    iter_chunks,
    to_list_array,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from shelfcast.llm.rows import text_key
from shelfcast.llm.sharing import broadcast
from shelfcast.llm.words import NON_ALPHANUMERIC, Words
from shelfcast.llm.wu_manber import WuManber
from shelfcast.operators.joins import lookup
from shelfcast.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per shard. A shard's search tables are about 15 times this size.
SHARD_BYTES = 8 << 20
_CHUNK_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` for each row of `docs`.

    `benchmark` has `item_id` and `text` columns. Every n-gram of `window` words in an item is
    searched for; shorter items are matched whole. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lower-cased. `hit_words` holds the zero-based positions of the document's
    words covered by a match, and `item_ids` holds the ids of all matching items as sorted strings.

    Texts are never truncated, and null or empty texts have no words. Duplicate documents each
    produce a row, with the id unchanged. Item ids are deduplicated, and an item with a null id
    still matches but is not listed. Other columns are ignored. An empty benchmark matches nothing,
    and empty `docs` returns no rows.
    """
    results = _search_benchmark(
        docs.select("doc_id", "text"), benchmark, window, shard_bytes
    )
    return results.select("row.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    results = _search_benchmark(docs, benchmark, window, SHARD_BYTES)
    return results.filter("size(hit_words) = 0").select("row.*")


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard_col = pmod(xxhash64("item_id", "text"), n_shards)

    def scan_shard(shard_id: int) -> DataFrame:
        matches = _match_shard(items.filter(shard_col == shard_id), window).alias(
            "found"
        )
        return docs.select(struct("*").alias("row"), matches).selectExpr(
            *("row", "found.n_words", "found.hit_words"),
            "sort_array(array_distinct(array_compact(found.item_ids))) AS item_ids",
        )

    return (
        scan_shard(0)
        if n_shards == 1
        else _merge_scans(map(scan_shard, range(n_shards)))
    )


def _merge_scans(scans: Iterator[DataFrame]) -> DataFrame:
    """Merge matches from the remaining scans into the first scan's rows, joining on the text key."""
    keyed_scans = (scan.withColumn("key", text_key("row.text")) for scan in scans)
    first_scan = next(keyed_scans)
    hit_cols = ("hit_words", "item_ids")
    hits = (
        scan.filter("size(hit_words) > 0").select("key", *hit_cols).distinct()
        for scan in keyed_scans
    )
    stored_hits = reduce(DataFrame.union, (materialize(df, "hits") for df in hits))
    hits_by_key = stored_hits.groupBy("key").agg(
        collect_list(struct(*hit_cols)).alias("more")
    )
    union_expr = (
        "sort_array(array_union({0}, coalesce(flatten(more.{0}), array()))) AS {0}"
    )
    return lookup(first_scan, hits_by_key, ["key"]).selectExpr(
        "row", "n_words", *map(union_expr.format, hit_cols)
    )


def _match_shard(shard: DataFrame, window: int) -> Column:
    items = shard.toArrow()
    words = Words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    lengths = np.minimum(words.counts, window)
    # Build one table per pattern length so short items do not reduce the shift distance for the rest.
    tables = [
        WuManber(
            words,
            concat_ranges(words.bounds[:-1], (words.counts - n + 1) * (lengths == n)),
            n,
        )
        for n in np.unique(lengths[lengths > 0]).tolist()
    ]
    tables_bc = broadcast(
        shard.sparkSession, (tables, items["item_id"].combine_chunks())
    )

    @arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, _CHUNK_BYTES):
                yield _scan_words(Words(texts, NON_ALPHANUMERIC), *tables_bc.value)

    return find_matches("text")


def _scan_words(words: Words, tables: list[WuManber], item_ids: pa.Array) -> pa.Array:
    is_hit = np.zeros(len(words), np.bool_)
    pairs = [np.zeros((2, 0), np.int64)]
    for table in tables:
        starts, text_item_pairs = table.search(words)
        for offset in range(table.length):
            is_hit[starts + offset] = True
        pairs.append(text_item_pairs)
    text_idx, item_idx = np.unique(np.hstack(pairs), axis=1)
    hit_counts = segment_sums(is_hit, words.counts)
    hit_words = np.flatnonzero(is_hit) - np.repeat(words.bounds[:-1], hit_counts)
    return to_struct_array(
        n_words=words.counts,
        hit_words=to_list_array(hit_words.astype(np.int32), hit_counts),
        item_ids=to_list_array(
            item_ids.take(item_idx), np.bincount(text_idx, minlength=len(hit_counts))
        ),
    )
