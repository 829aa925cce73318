"""Point-in-time URL filtering against the blocklist and allowlist in effect at fetch time.

A list is a changelog with columns `pattern`, `action` (`block`, `allow` or `remove`), `category`
and `listed_on`. A pattern is a domain with an optional path, such as `example.com/shop`. It also
matches subdomains and subpaths, on whole host labels and path segments. An entry is valid from
`listed_on` until the next entry for the same pattern. Dates are treated as the start of the day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    expr,
    lag,
    lead,
    lit,
    lower,
    max_by,
    regexp_extract,
    reverse,
    split,
    struct,
)

from shelfcast.operators.joins import lookup
from shelfcast.sources.scratch import materialize

# Highest precedence first. Breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("block", "allow", "remove")
# Matches scheme, user, host (group 1), port and path (group 2). Only the host is required.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)*+"
    r"(\[[0-9A-Fa-f:.]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)
_URL_KEY = ["host", "path"]


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return each capture's ID, `url`, `fetched_at`, `blocked` flag and matching entry.

    Among the entries that match the URL at fetch time, the longest domain takes precedence, then
    the longest path. If none matches, `rule`, `action`, `category`, `valid_from` and `valid_until`
    (exclusive) are null and the capture is not blocked. A null or empty URL or a null fetch time
    never matches. Matching ignores scheme, user, port, query, fragment and host case, and URLs may
    have any length. Timestamps without a time zone use the session time zone.

    Entries without a domain, a date or a known action are ignored, and the rest are deduplicated.
    Timestamp ties are broken by action precedence, then by category in ascending order. Duplicate
    captures are preserved, and other columns are ignored. An empty list blocks nothing, and empty
    `captures` produces an empty result.
    """
    evaluated = _with_verdicts(captures.select(id_column, "url", "fetched_at"), entries)
    return evaluated.select("row.*", _is_blocked().alias("blocked"), "verdict.*")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out the captures that `evaluate_captures` marks as blocked, keeping all columns."""
    return _with_verdicts(captures, entries).filter(~_is_blocked()).select("row.*")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the changelog to validity intervals (SCD Type 2).

    Returns `host`, `path`, `action`, `category`, `valid_from` and `valid_until` (null if still
    active). The bounds are dates if `listed_on` is a date column, and timestamps otherwise.
    Consecutive entries for a pattern with the same action and category share one interval.
    """
    precedence = array_position(lit(list(ACTIONS)), col("action")).alias("strength")
    ((_, source_type),) = entries.select("listed_on").dtypes
    time_type = source_type if source_type in ("date", "timestamp_ntz") else "timestamp"
    valid_entries = entries.select(
        array_join(_host_labels("pattern"), ".").alias("host"),
        array_join(_path_segments("pattern"), "/").alias("path"),
        col("listed_on").try_cast(time_type).alias("valid_from"),
        struct(precedence, "action", "category").alias("state"),
    ).filter("host != '' AND valid_from IS NOT NULL AND state.strength > 0")
    deduped = valid_entries.groupBy(*_URL_KEY, "valid_from").agg(
        F.min("state").alias("state")
    )
    window = Window.partitionBy(_URL_KEY).orderBy("valid_from")
    changes = deduped.withColumn("before", lag("state").over(window)).filter(
        "NOT state <=> before"
    )
    intervals = changes.withColumn("valid_until", lead("valid_from").over(window))
    rules = intervals.filter("state.action != 'remove'")
    return rules.select(
        *_URL_KEY, "state.action", "state.category", "valid_from", "valid_until"
    )


def _with_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    intervals = materialize(validity_intervals(entries), "validity-intervals")
    # Truncate URLs to the maximum rule depth, since deeper parts cannot affect the verdict.
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1)",
        "coalesce(max(size(split(path, '/'))) FILTER (WHERE path != ''), 0)",
    ).first()
    keyed = captures.select(
        struct("*").alias("row"),
        reverse(F.slice(reverse(_host_labels("url")), 1, max_labels)).alias("labels"),
        F.slice(_path_segments("url"), 1, max_segments).alias("segments"),
        col("fetched_at").try_cast("timestamp").alias("instant"),
    )
    join_keys = ["labels", "segments", "instant"]
    return lookup(
        keyed,
        _resolve_verdicts(keyed.select(join_keys).distinct(), intervals),
        join_keys,
    )


def _resolve_verdicts(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each key's candidate patterns to `intervals` and keep the most specific match."""
    candidates = (
        capture_keys.filter("size(labels) > 0")
        .selectExpr("*", "explode(sequence(1, size(labels))) AS n_labels")
        .selectExpr("*", "explode(sequence(0, size(segments))) AS n_segments")
        .selectExpr(
            "*",
            "array_join(slice(labels, -n_labels, n_labels), '.') AS host",
            "array_join(slice(segments, 1, n_segments), '/') AS path",
        )
    )
    matches = candidates.join(intervals, _URL_KEY).filter(
        "instant >= valid_from AND (valid_until IS NULL OR instant < valid_until)"
    )
    rule = expr("concat_ws('/', host, nullif(path, ''))").alias("rule")
    entry = struct(rule, "action", "category", "valid_from", "valid_until")
    most_specific = max_by(entry, struct("n_labels", "n_segments"))
    return matches.groupBy(capture_keys.columns).agg(most_specific.alias("verdict"))


def _is_blocked() -> Column:
    return col("verdict.action").eqNullSafe("block")


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), "[.]"), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")
