"""Near-duplicate detection using MinHash LSH, Jaccard verification and connected components.

Documents whose signatures match in a band share a bucket. Candidate pairs are never materialised:

1. Deduplicate documents with identical shingle sets, however many there are.
2. Verify each document against one pivot, the leader of most of its buckets. This resolves a
   cluster of near-duplicates with one comparison per member.
3. In buckets that still contain multiple clusters, use an exact bound to prune documents that share
   too few shingles with other clusters, such as those that only quote the same passage.
4. Verify the remaining documents outside the bucket's largest cluster against the whole bucket, in
   tiles of bounded size that return only spanning forest edges.

Any two documents in a bucket are thus compared, already connected, or provably below the threshold.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    posexplode,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import iter_chunks
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import SKETCH_SCHEMA, MinHash
from shelfcast.llm.rows import compute_text_features, deduplicate_documents
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.sources.scratch import MaterialiseFn, materialize, temporary_tables

# Shingle budget per tile side. A fixed overhead per document also bounds the row count.
TILE_SHINGLES = 250_000
_WEIGHT = "n_shingles + 2000"
# Pruning shuffles every shingle twice, roughly the cost of shuffling each text this many times.
_PRUNING_COST = 8
# Small enough to keep a chunk's shingles in the CPU cache across all hash functions.
_CHUNK_BYTES = 256 << 10
_SET_KEY = ["set_hash", "set_check"]


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept` for each document. `component_id` is
    the smallest id in its connected component, and only that document is `kept`, which also breaks
    ties. Words are split on ASCII whitespace, with A-Z lowercased. Texts are never truncated; one
    shorter than a shingle yields a single shingle. A null or wordless text has no shingles and
    matches nothing. Rows with a null id are dropped, rows are deduplicated by id, and other columns
    are ignored. Empty input returns an empty result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    with temporary_tables(docs.sparkSession) as store:
        sketches = compute_text_features(
            docs, _apply_text_udf(minhash.sketch, SKETCH_SCHEMA).alias("sketch")
        )
        sketches = store(sketches.select("doc_id", "sketch.*"), "sketches")
        sets = store(_distinct_sets(sketches), "sets")
        members = store(_shared_buckets(sets), "members")
        candidates = join_reduced(
            sets, members.select("doc_id").distinct(), "doc_id", "semi"
        )
        candidates = join_reduced(deduplicate_documents(docs), candidates, "doc_id")
        candidates = store(
            candidates.select("doc_id", "signature", "row.text"), "candidates"
        )

        def verify_groups(groups: DataFrame) -> DataFrame:
            tiles = _assign_tiles(groups, candidates, tile_shingles)
            return store(_verified_links(tiles, minhash), "links")

        def prune_groups(groups: DataFrame) -> DataFrame:
            return store(
                _prune_candidates(groups, candidates, minhash, store), "groups"
            )

        pivot_edges = verify_groups(store(_pivot_groups(members), "groups"))
        unresolved = prune_groups(
            store(_unresolved_groups(members, pivot_edges), "groups")
        )
        if _has_oversized_group(unresolved, tile_shingles):
            # With outliers removed, a second pass may prune entire clusters.
            unresolved = prune_groups(unresolved)
        remaining_edges = verify_groups(unresolved)
        components = connected_components(
            pivot_edges.unionByName(remaining_edges), store
        )
        return materialize(
            _label_documents(sketches, sets, components), "near-duplicates"
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all input columns, for each document that `near_duplicates` keeps."""
    kept_ids = near_duplicates(docs, minhash).filter("kept").select("doc_id")
    return join_reduced(deduplicate_documents(docs), kept_ids, "doc_id", "semi").select(
        "row.*"
    )


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    @arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_chunks(texts, _CHUNK_BYTES))

    return apply_in_chunks("text")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, keeping the smallest `doc_id` for each."""
    first_values = [first(name).alias(name) for name in ("n_shingles", "signature")]
    non_empty = sketches.filter("n_shingles > 0")
    return non_empty.groupBy(_SET_KEY).agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one document.

    `company` sums the sizes of a document's buckets, so it is highest for a typical duplicate.
    """
    bands = sets.select(
        "doc_id", "n_shingles", posexplode("signature").alias("band", "minima")
    )
    members = bands.select(
        "doc_id", "n_shingles", xxhash64("band", "minima").alias("bucket")
    )
    sizes = members.groupBy("bucket").count().filter("count > 1")
    total_size = F.sum("count").over(Window.partitionBy("doc_id"))
    return (
        lookup(members, sizes, ["bucket"], "inner")
        .withColumn("company", total_size)
        .drop("count")
    )


def _pivot_groups(members: DataFrame) -> DataFrame:
    """Group documents by pivot, their most frequent bucket leader, with the pivot as the probe."""
    leaders = members.groupBy("bucket").agg(
        expr("min_by(struct(doc_id, n_shingles), struct(-company, doc_id))").alias(
            "leader"
        )
    )
    non_leaders = lookup(members, leaders, ["bucket"]).filter("doc_id != leader.doc_id")
    votes = (
        non_leaders.repartition("doc_id")
        .groupBy("doc_id", "n_shingles", "leader")
        .count()
    )
    assignments = votes.groupBy("doc_id", "n_shingles").agg(
        expr("min_by(leader, struct(-count, leader))").alias("pivot")
    )
    groups = assignments.selectExpr(
        "pivot.doc_id AS host", "inline(array(struct(doc_id, n_shingles), pivot))"
    )
    return groups.distinct().selectExpr(
        "*", "doc_id AS label", "doc_id = host AS probes"
    )


def _unresolved_groups(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Merge multi-cluster buckets by their largest cluster and mark the other clusters as probes.

    Merging shuffles a text once for all bands in which it collides with the same cluster.
    """
    label = coalesce("probe_id", "doc_id")
    labelled = lookup(members, pivot_edges, ["doc_id"]).withColumn("label", label)
    cluster_sizes = labelled.groupBy("bucket", "label").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        expr("min_by(label, struct(-count, label))").alias("host"),
        count("*").alias("classes"),
    )
    unresolved = lookup(labelled, buckets.filter("classes > 1"), ["bucket"], "inner")
    groups = unresolved.select("host", "doc_id", "n_shingles", "label").distinct()
    return groups.selectExpr("*", "label != host AS probes")


def _prune_candidates(
    groups: DataFrame, candidates: DataFrame, minhash: MinHash, store: MaterialiseFn
) -> DataFrame:
    """Keep members that could reach the Jaccard threshold with another cluster in their group.

    The upper bound assumes a match containing all of the document's shingles that occur in multiple
    clusters, plus only enough others to reach the size of the group's smallest member.
    """
    min_sizes = groups.groupBy("host").agg(F.min("n_shingles").alias("smallest"))
    memberships = collect_list(struct("host", "probes", "smallest")).alias(
        "memberships"
    )
    by_document = lookup(groups, min_sizes, ["host"]).repartition("doc_id")
    documents = by_document.groupBy("doc_id", "n_shingles", "label").agg(memberships)
    documents = join_reduced(documents, candidates, "doc_id").select(
        *documents.columns,
        _apply_text_udf(minhash.shingle_lists, "array<long>").alias("shingles"),
    )
    documents = store(documents, "shingled")

    shingles = documents.select("doc_id", "label", explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(label) < max(label)").alias("several")
    )
    shared = lookup(
        shingles, shingle_flags.filter("several"), ["shingle"], "semi"
    ).groupBy("doc_id")
    return (
        join_reduced(documents, shared.agg(count("*").alias("shared")), "doc_id")
        .selectExpr("*", "inline(memberships)")
        .filter(
            f"100 * shared >= {minhash.percent} * (n_shingles + greatest(smallest - shared, 0))"
        )
        .select(groups.columns)
    )


def _has_oversized_group(groups: DataFrame, tile_shingles: int) -> bool:
    """Check whether any group has so many probes that tiling costs more than pruning again."""
    weights = (
        groups.filter("probes")
        .groupBy("host")
        .agg(expr(f"sum({_WEIGHT})").alias("weight"))
    )
    return weights.filter(col("weight") > _PRUNING_COST * tile_shingles).count() > 0


def _assign_tiles(
    groups: DataFrame, candidates: DataFrame, tile_shingles: int
) -> DataFrame:
    """Partition each group into tiles that pair every probe block with every target block."""
    grids = groups.groupBy("host").agg(
        ceil(expr(f"sum(IF(probes, {_WEIGHT}, 0))") / tile_shingles).alias("grid_rows"),
        ceil(expr(f"sum({_WEIGHT})") / tile_shingles).alias("grid_columns"),
    )
    groups_with_probes = lookup(
        groups, grids.filter("grid_rows > 0"), ["host"], "inner"
    )
    assigned = lookup(groups_with_probes, candidates, ["doc_id"]).selectExpr(
        "*",
        "pmod(xxhash64(doc_id, 'row'), grid_rows) AS own_row",
        "pmod(xxhash64(doc_id, 'column'), grid_columns) AS own_column",
    )
    tile = "named_struct('tile_row', {}, 'tile_column', {})"
    target_tiles = (
        f"transform(sequence(0, grid_rows - 1), i -> {tile.format('i', 'own_column')})"
    )
    probe_tiles = (
        f"transform(sequence(0, grid_columns - 1), j -> {tile.format('own_row', 'j')})"
    )
    tiles = f"inline(IF(probes, array_union({target_tiles}, {probe_tiles}), {target_tiles}))"
    return assigned.selectExpr("*", tiles).selectExpr(
        *("host", "tile_row", "tile_column", "doc_id", "label", "signature", "text"),
        "probes AND tile_row = own_row AS is_probe",
        "tile_column = own_column AS is_target",
    )


def _verified_links(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    min_matches = minhash.least_agreement()

    def verify_tile(tile: pa.Table) -> pa.Table:
        return minhash.spanning_links(tile, min_matches)

    by_tile = tiles.groupBy("host", "tile_row", "tile_column")
    return by_tile.applyInArrow(verify_tile, "doc_id long, probe_id long")


def _label_documents(
    sketches: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = sets.select(*_SET_KEY, col("doc_id").alias("node"))
    labelled = lookup(
        sketches, join_reduced(nodes, components, "node", "left"), _SET_KEY
    )
    component = coalesce("component", "node", "doc_id")
    is_canonical = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )
