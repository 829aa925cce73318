"""Exactly-once upserts into a merge-on-read table, at a cost that scales with the changed keys.

A table is a list of Parquet `segments/`, oldest first. A key's current row comes from the newest
segment that contains it. An update writes its rows once, as a new segment, and then commits by
adding the new segment list to `commits/`. Updates are therefore atomic, and readers never see
data from an interrupted update.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, desc, lit, row_number

from shelfcast.errors import InputError
from shelfcast.operators.partitions import repartition_by_keys
from shelfcast.sources.listing import escape_glob
from shelfcast.sources.storage import Location, OwnedFolder

Transform = Callable[[DataFrame], DataFrame]

# At this segment count, the next update first compacts the newest segments.
MAX_SEGMENTS = 8
# Broadcast up to this many changed keys to avoid shuffling the stored rows of unchanged keys.
FEW_KEYS = 100_000

_COMPLETION_MARKER = "_complete"
_TABLE_METADATA_FILE = "_meaning"


@dataclass(frozen=True)
class _Commit:
    number: int
    update_id: str
    keys: list[str]
    schema: str
    segments: list[str]


def read_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by `UpsertTable`."""
    root = Location(spark, folder)
    commit = _read_latest_commit(root)
    if commit is None:
        raise InputError(f"{folder} holds no table yet")
    return _read_snapshot(root, commit)


def list_unused_segments(spark: SparkSession, folder: str) -> list[str]:
    """List superseded or orphaned segment folders. Safe to delete while no writer is active."""
    root = Location(spark, folder)
    commit = _read_latest_commit(root)
    names = set((root / "segments").child_names()) - set(
        commit.segments if commit else []
    )
    return [(root / f"segments/{name}").path for name in sorted(names)]


def ensure_table_metadata(spark: SparkSession, folder: str, description: str) -> None:
    """Record a persistent table's description, or raise if it differs from the stored one.

    Week numbers are relative to one anchor date; mixing anchors would silently corrupt the table.
    """
    metadata_file = Location(spark, folder) / _TABLE_METADATA_FILE
    existing = metadata_file.first_line() if metadata_file.exists() else ""
    if not existing:
        metadata_file.write_line(description)
    elif existing != description:
        raise InputError(
            f"{folder} holds {existing}, not {description}; start a new table"
        )


class UpsertTable:
    """A single-writer table that supports upserts on non-null `keys`.

    Files are sorted by key, so an update can skip data outside its range of the leading key.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self._root = Location(spark, folder)
        self._keys = list(keys)
        self._written: dict[str, OwnedFolder] = {}
        if (self._root / "applied").exists() and not (self._root / "commits").exists():
            raise InputError(
                f"{folder} has had updates but lists no commit; start a new table"
            )

    def upsert(
        self,
        update_id: str,
        changes: DataFrame,
        combine: Transform,
        reach: Column | None = None,
    ) -> None:
        """Merge `changes` with the matching stored rows using `combine`, once per `update_id`.

        `changes` should already be aggregated to one row per key. If `reach`, a predicate on the
        keys, is given, it selects the stored rows to combine instead and must cover all changes.
        Columns missing from either the stored rows or the changes are filled with nulls.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", update_id):
            raise ValueError(
                f"an update id is letters, digits, '-' and '_': {update_id!r}"
            )
        if self.has_applied(update_id):
            return
        last_commit = _read_latest_commit(self._root)
        if last_commit is None:
            self._commit(_Commit(0, update_id, self._keys, "", []), combine(changes))
            return
        # `has_applied` reads only the latest commit, so mark it as applied before superseding it.
        self._receipt(last_commit.update_id).write_line()
        if len(last_commit.segments) >= MAX_SEGMENTS:
            last_commit = self._merge_newest(last_commit)
        changes.persist()
        try:
            unioned = self._with_stored_rows(changes, last_commit, reach)
            self._commit(replace(last_commit, update_id=update_id), combine(unioned))
        finally:
            changes.unpersist()

    def has_applied(self, update_id: str) -> bool:
        """Return whether an update with this ID has already been committed."""
        commit = _read_latest_commit(self._root)
        return (
            bool(commit and commit.update_id == update_id)
            or self._receipt(update_id).exists()
        )

    def _receipt(self, update_id: str) -> Location:
        return self._root / f"applied/{update_id}"

    def _with_stored_rows(
        self, changes: DataFrame, last_commit: _Commit, reach: Column | None
    ) -> DataFrame:
        """Union the changes with the current rows they affect, using a single shuffle."""
        leading_key = col(self._keys[0])
        version = col("version")
        change_count, *bounds = changes.agg(
            count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        stored = _union_segments(_read_segments(self._root, last_commit))
        stored = stored.filter(leading_key.between(*bounds) if reach is None else reach)
        if reach is None and change_count <= FEW_KEYS:
            stored = stored.join(
                broadcast(changes.select(self._keys)), self._keys, "semi"
            )
            stored_count = change_count * len(last_commit.segments)
        else:
            stored_count = stored.count()
        unioned = stored.unionByName(changes, allowMissingColumns=True)
        unioned = repartition_by_keys(unioned, self._keys, stored_count + change_count)
        key_window = Window.partitionBy(self._keys)
        is_change = version.isNull()
        is_affected = version == F.max(version).over(key_window)
        if reach is None:
            is_affected &= bool_or(is_change).over(key_window)
        flagged = unioned.withColumn("takes_part", is_change | is_affected)
        return flagged.filter("takes_part").drop("version", "takes_part")

    def _commit(self, last_commit: _Commit, df: DataFrame) -> _Commit:
        """Append `df` as a segment after those of `last_commit` and publish the list atomically."""
        name = uuid.uuid4().hex
        segment = self._written[name] = (self._root / "segments").new_child(name)
        df.sortWithinPartitions(self._keys).write.mode("append").parquet(segment.path)
        schema = df.schema.toNullable().toDDL()
        segments = [*last_commit.segments, name]
        commit = replace(
            last_commit, number=last_commit.number + 1, schema=schema, segments=segments
        )
        (segment / _COMPLETION_MARKER).write_line(json.dumps(asdict(commit)))
        segment.publish(_COMPLETION_MARKER, self._root / f"commits/{commit.number}")
        return commit

    def _merge_newest(self, commit: _Commit) -> _Commit:
        """Compact the newest segments, stopping before one that is over twice their total size.

        A row is thus rewritten only as often as the data after it doubles. This writer's obsolete
        segments are deleted at the next compaction, which gives active readers time to finish.
        """
        for name in self._written.keys() - set(commit.segments):
            self._written.pop(name).remove()
        sizes = [(self._root / f"segments/{name}").size() for name in commit.segments]
        merge_start = len(sizes) - 2
        while merge_start and sizes[merge_start - 1] <= 2 * sum(sizes[merge_start:]):
            merge_start -= 1
        merged = _read_snapshot(
            self._root, replace(commit, segments=commit.segments[merge_start:])
        )
        return self._commit(
            replace(commit, segments=commit.segments[:merge_start]), merged
        )


def _read_latest_commit(root: Location) -> _Commit | None:
    number = (root / "commits").child_count()
    return (
        _Commit(**json.loads((root / f"commits/{number}").first_line()))
        if number
        else None
    )


def _read_segments(root: Location, commit: _Commit) -> list[DataFrame]:
    reader = root.spark.read.schema(commit.schema)
    return [
        reader.parquet(escape_glob(f"{root}/segments/{name}"))
        for name in commit.segments
    ]


def _union_segments(segments: Sequence[DataFrame]) -> DataFrame:
    """Union the segments, adding each segment's index as a `version` column."""
    versioned = (
        df.withColumn("version", lit(index)) for index, df in enumerate(segments)
    )
    return reduce(DataFrame.union, versioned)


def _keep_latest_versions(
    versions: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("version")))
    ranked = repartition_by_keys(versions, keys, row_count).withColumn("version", rank)
    return ranked.filter("version = 1").drop("version")


def _read_snapshot(root: Location, commit: _Commit) -> DataFrame:
    """Return the latest row per key. If few keys changed, the base segment is not shuffled."""
    base, *deltas = segments = _read_segments(root, commit)
    if not deltas:
        return base
    updates = _union_segments(deltas)
    update_count = updates.count()
    if update_count > FEW_KEYS:
        return _keep_latest_versions(
            _union_segments(segments), commit.keys, base.count() + update_count
        )
    unchanged = base.join(broadcast(updates.select(commit.keys)), commit.keys, "anti")
    return unchanged.unionByName(
        _keep_latest_versions(updates, commit.keys, update_count)
    ).select(base.columns)
