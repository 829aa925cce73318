"""Remove blocks of lines that duplicate content from earlier documents.

A shared line or run of lines is matched only to the first document containing it, so one that
occurs in n documents yields n - 1 pairs. Runs are the shortest windows that start or end at each
line and reach a given size. They cover every block of that size, regardless of where its individual
lines first appeared. Alignment shuffles line hashes rather than text, about as many per pair as the
shorter document has lines. Texts are shuffled once, for the final rewrite.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    btrim,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from shelfcast.llm.patience import common_blocks
from shelfcast.llm.rows import compute_text_features, deduplicate_documents
from shelfcast.llm.words import GOLDEN_RATIO, mix64
from shelfcast.operators.joins import join_reduced, lookup
from shelfcast.sources.scratch import MaterialiseFn, materialize, temporary_tables

BATCH_LINES = 10_000


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for detecting and removing overlap. Sizes include each line's line break.

    A document is aligned with the first document containing one of its lines, or runs of
    `block_chars`, if that line or run occurs in at most `rare_documents` documents. Common lines,
    such as licence notices, trigger alignment only if they total `passage_chars`: a passage found
    in any earlier document is removed regardless of its frequency. Aligned blocks shorter than
    `block_chars` are treated as coincidental.
    """

    rare_documents: int = 20
    passage_chars: int = 100
    block_chars: int = 40


def deduplicate_lines(
    docs: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_deleted` and `source_ids` per document.

    Smaller ids count as earlier, and `source_ids` lists the documents that deleted blocks were
    aligned with. Lines are split on line feeds and trimmed for comparison. The first document
    containing a line keeps all its occurrences. Texts are never truncated; null and empty texts are
    unchanged and have zero lines. Rows with a null id are dropped, rows sharing an id count as one
    document, and other columns are ignored. Empty input returns no rows.
    """
    return _remove_duplicate_lines(docs.select("doc_id", "text"), rules).drop("row")


def drop_repeated_blocks(
    docs: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Remove duplicate blocks and drop documents left blank as a result, preserving all columns."""
    deduped = _remove_duplicate_lines(docs, rules)
    remaining = deduped.filter((col("n_deleted") == 0) | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    return remaining.select(row.alias("row")).select("row.*")


def _remove_duplicate_lines(docs: DataFrame, rules: OverlapRules) -> DataFrame:
    with temporary_tables(docs.sparkSession) as materialize_fn:
        fingerprints = materialize_fn(
            compute_text_features(docs, *_line_fingerprints()), "outlines"
        )
        batches = _batch_pairs(
            _overlapping_pairs(fingerprints, rules), fingerprints, materialize_fn
        )
        deletions = materialize(
            _find_lines_to_delete(batches, rules.block_chars), "deleted-lines"
        )
    joined = join_reduced(deduplicate_documents(docs), deletions, "doc_id", "left")
    joined = joined.withColumn("lines", split("row.text", "\n"))
    # Keep the slices before, between and after the deleted lines.
    retained_slices = """zip_with(
        array_prepend(deleted, -1), array_append(deleted, size(lines)),
        (above, below) -> slice(lines, above + 2, below - above - 1))"""
    return joined.selectExpr(
        "doc_id",
        f"IF(deleted IS NULL, row.text, array_join(flatten({retained_slices}), '\\n')) AS text",
        "bigint(IF(row.text != '', size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(deleted), 0)) AS n_deleted",
        "coalesce(source_ids, array()) AS source_ids",
        "row",
    )


def _line_fingerprints() -> tuple[Column, Column]:
    """Return the `hashes` and `sizes` columns for the trimmed lines of `text`."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    return (
        transform(lines, lambda line: xxhash64(line)).alias("hashes"),
        transform(lines, lambda line: length(line) + 1).alias("sizes"),
    )


def _overlapping_pairs(fingerprints: DataFrame, rules: OverlapRules) -> DataFrame:
    """Pair each `doc_id` with every `source_id` where its runs first appeared, subject to `rules`."""

    @arrow_udf("array<struct<hash: long, chars: int>>")
    def extract_runs(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        return _overlap_evidence(hashes, sizes, rules)

    runs = fingerprints.select("doc_id", inline(extract_runs("hashes", "sizes")))
    run_stats = runs.groupBy("hash", "chars").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("holders")
    )
    shared_runs = lookup(
        runs, run_stats.filter("holders > 1"), ["hash", "chars"], "inner"
    )
    pairs = shared_runs.filter("source_id < doc_id").groupBy("doc_id", "source_id")
    overlaps = (F.min("holders") <= rules.rare_documents) | (
        F.sum("chars") >= rules.passage_chars
    )
    return pairs.agg(overlaps.alias("overlaps")).filter("overlaps").drop("overlaps")


def _overlap_evidence(
    hashes: pa.Array, sizes: pa.Array, rules: OverlapRules
) -> pa.Array:
    """Return the `hash` and `chars` of each distinct non-blank line and run, per document.

    Multi-line runs shorter than `passage_chars` get 0 `chars`, to avoid double-counting their lines.
    """
    n_lines = sizes.value_lengths().fill_null(0).to_numpy()
    hashes = hashes.flatten().to_numpy()
    sizes = sizes.flatten().to_numpy()
    starts, lengths = _shortest_runs(
        sizes, n_lines, 1, rules.block_chars, rules.passage_chars
    )
    offsets = lengths_to_offsets(sizes)
    doc_idx = segment_ids(n_lines)[starts]
    keys = _run_hashes(hashes, starts, lengths)
    chars = offsets[starts + lengths] - offsets[starts]
    order = np.lexsort((keys, doc_idx))
    is_first = (np.diff(doc_idx[order], prepend=-1) != 0) | (
        np.diff(keys[order], prepend=0) != 0
    )
    run_idx = order[is_first & (chars > lengths)[order]]
    counted_chars = (chars * ((lengths == 1) | (chars >= rules.passage_chars))).astype(
        np.int32
    )
    n_runs = np.bincount(doc_idx[run_idx], minlength=len(n_lines))
    return to_list_array(
        to_struct_array(hash=keys[run_idx], chars=counted_chars[run_idx]), n_runs
    )


def _shortest_runs(
    sizes: np.ndarray, n_lines: np.ndarray | list[int], *thresholds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the shortest runs that reach each character threshold.

    Runs may start or end at any line. `sizes` holds the concatenated line sizes of documents with
    `n_lines` lines each, and runs never cross a document boundary.
    """
    offsets = lengths_to_offsets(sizes)
    line_idx = np.arange(len(sizes))
    lines_before = concat_ranges(0, n_lines)
    lines_after = np.repeat(n_lines, n_lines) - lines_before - 1
    base, encoded_runs = max(1, *thresholds) + 1, []
    for min_chars in thresholds:
        forward_len = np.maximum(
            offsets.searchsorted(offsets[:-1] + min_chars) - line_idx, 1
        )
        backward_len = np.maximum(
            line_idx + 2 - offsets.searchsorted(offsets[1:] - min_chars, "right"), 1
        )
        encoded_runs.append(
            (line_idx * base + forward_len)[forward_len <= lines_after + 1]
        )
        encoded_runs.append(
            ((line_idx + 1 - backward_len) * base + backward_len)[
                backward_len <= lines_before + 1
            ]
        )
    runs = np.sort(np.concatenate(encoded_runs))
    return np.divmod(runs[np.diff(runs, prepend=-1) > 0], base)


def _run_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Combine each run's line hashes into a 64-bit hash. A single-line run keeps its line hash."""
    hashes = hashes.view(np.uint64)
    keys = hashes[starts]
    active = np.arange(len(starts))
    for step in range(1, lengths.max(initial=0)):
        active = active[lengths[active] > step]
        keys[active] = (
            mix64(keys[active] + GOLDEN_RATIO) + hashes[starts[active] + step]
        )
    return keys.view(np.int64)


def _batch_pairs(
    pairs: DataFrame, fingerprints: DataFrame, materialize_fn: MaterialiseFn
) -> DataFrame:
    """Batch pairs by their longer document, with fingerprints for it (`host`) and the rest (`guests`).

    The `guests` in a batch total about `BATCH_LINES` lines, or the `host` line count if larger. The
    longer side therefore shuffles no more lines than the shorter sides, and a document with many
    pairs is spread across many tasks to avoid skew.
    """
    lengths = fingerprints.selectExpr("doc_id", "size(sizes) AS n_lines")
    source_lengths = lengths.toDF("source_id", "source_lines")
    pair_lengths = lookup(
        lookup(pairs, lengths, ["doc_id"]), source_lengths, ["source_id"]
    )
    oriented_pairs = pair_lengths.selectExpr(
        "IF(n_lines > source_lines, doc_id, source_id) AS host_id",
        "IF(n_lines > source_lines, source_id, doc_id) AS guest_id",
        f"least(n_lines, source_lines) / greatest(n_lines, source_lines, {BATCH_LINES}) AS share",
    )
    oriented_pairs = materialize_fn(oriented_pairs, "pairs")
    batch_counts = oriented_pairs.groupBy("host_id").agg(
        ceil(F.sum("share")).alias("batches")
    )
    doc_structs = fingerprints.select("doc_id", struct("*"))
    longer_docs = doc_structs.toDF("host_id", "host")
    shorter_docs = doc_structs.toDF("guest_id", "guest")
    joined = lookup(
        lookup(oriented_pairs, batch_counts, ["host_id"]), shorter_docs, ["guest_id"]
    )
    batch_id = pmod(xxhash64("guest_id"), "batches").alias("batch")
    batches = joined.groupBy("host_id", batch_id).agg(
        collect_list("guest").alias("guests")
    )
    return lookup(batches, longer_docs, ["host_id"])


def _find_lines_to_delete(batches: DataFrame, block_chars: int) -> DataFrame:
    """Return the sorted zero-based line indices to delete, and source ids, per affected document."""

    @arrow_udf("array<array<int>>")
    def align_pairs(longer_docs: pa.Array, shorter_doc_lists: pa.Array) -> pa.Array:
        line_idx = [
            [
                _find_repeated_lines(longer, _LineIndex(shorter), block_chars)
                for shorter in shorter_docs
            ]
            for longer, shorter_docs in zip(
                map(_LineIndex, longer_docs), shorter_doc_lists
            )
        ]
        return pa.array(line_idx, pa.list_(pa.list_(pa.int32())))

    alignments = inline(arrays_zip("guests.doc_id", align_pairs("host", "guests")))
    pairs = batches.select("host_id", alignments.alias("guest_id", "places"))
    lines = pairs.selectExpr(
        "greatest(host_id, guest_id) AS doc_id",
        "least(host_id, guest_id) AS source_id",
        "explode(places) AS place",
    )
    return lines.groupBy("doc_id").agg(
        sort_array(collect_set("place")).alias("deleted"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )


class _LineIndex:
    """A document's line hashes and sizes, indexed once and reused across comparisons."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.doc_id = row["doc_id"].as_py()
        self.hashes = row["hashes"].values.to_numpy()
        self.sizes = row["sizes"].values.to_numpy()
        self._order = np.argsort(self.hashes)
        self._sorted = self.hashes[self._order]

    def shared_with(self, hashes: np.ndarray) -> np.ndarray:
        """Return the distinct values of `hashes` that also occur in this document."""
        distinct = np.unique(hashes)
        nearest = self._sorted.take(self._sorted.searchsorted(distinct), mode="clip")
        return distinct[nearest == distinct]

    def worth_aligning(self, shared_hashes: np.ndarray, block_chars: int) -> np.ndarray:
        """Return the line indices of shared runs of at least `block_chars`, plus the line after each."""
        starts, stops = (
            self._sorted.searchsorted(shared_hashes, side) for side in ("left", "right")
        )
        shared_idx = np.sort(self._order[concat_ranges(starts, stops - starts)])
        run_starts = np.flatnonzero(np.diff(shared_idx, prepend=-2) > 1)
        lengths = np.diff(run_starts, append=len(shared_idx))
        meets_min_size = (
            np.add.reduceat(self.sizes[shared_idx], run_starts) >= block_chars
        )
        line_idx = concat_ranges(
            shared_idx[run_starts[meets_min_size]], lengths[meets_min_size] + 1
        )
        return line_idx[line_idx < len(self.hashes)]

    def runs(
        self, line_idx: np.ndarray, min_chars: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return starts, lengths and hashes of the shortest runs in `line_idx` reaching `min_chars`."""
        starts, lengths = _shortest_runs(
            self.sizes[line_idx], [len(line_idx)], min_chars
        )
        is_contiguous = line_idx[starts + lengths - 1] - line_idx[starts] < lengths
        starts = line_idx[starts[is_contiguous]]
        lengths = lengths[is_contiguous]
        return starts, lengths, _run_hashes(self.hashes, starts, lengths)


def _find_repeated_lines(
    longer: _LineIndex, shorter: _LineIndex, block_chars: int
) -> list[int]:
    """Return the later document's line indices for all common blocks of at least `block_chars`."""
    earlier, later = (
        (longer, shorter) if longer.doc_id < shorter.doc_id else (shorter, longer)
    )
    shared_hashes = longer.shared_with(shorter.hashes)
    earlier_idx, later_idx = (
        doc.worth_aligning(shared_hashes, block_chars) for doc in (earlier, later)
    )
    runs = list(
        common_blocks(
            earlier.hashes[earlier_idx].tolist(), later.hashes[later_idx].tolist()
        )
    )
    blocks = (later_idx[run] for run in runs)
    duplicate_idx = [
        i for block in blocks if later.sizes[block].sum() >= block_chars for i in block
    ]
    if len(duplicate_idx) == sum(map(len, runs)):
        return duplicate_idx
    # Alignment can fragment a block if its lines also occur elsewhere in the earlier document.
    starts, lengths, hashes = later.runs(later_idx, block_chars)
    is_duplicate = np.isin(hashes, earlier.runs(earlier_idx, block_chars)[-1])
    return sorted(
        {*duplicate_idx, *concat_ranges(starts[is_duplicate], lengths[is_duplicate])}
    )
