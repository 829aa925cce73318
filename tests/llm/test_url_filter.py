"""Tests for point-in-time URL blocklist filtering. All sites and entries are synthetic."""

import random
from datetime import date, datetime

import pytest

from shelfcast.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    validity_intervals,
)
from shelfcast.sources.tables import small_table
from tests.llm.support import (
    assert_columns_pass_through,
    assert_no_python_udfs_or_cross_joins,
    collect_by_id,
    with_clashing_columns,
)

BLOCKLIST_ENTRIES = [
    *[("bad.test", "block", "spam", 5)] * 2,
    ("BAD.test/", "block", "spam", 7),
    ("bad.test", "remove", None, 10),
    ("bad.test", "block", "malware", 20),
    ("bad.test", "allow", "appeal", 20),
    ("www.bad.test/help", "allow", None, 6),
    ("[::1]", "block", "local", 1),
    (None, "block", "spam", 1),
    ("", "block", "spam", 1),
    ("good.test", "block", "spam", None),
    ("good.test", None, "spam", 1),
    ("good.test", "frown", "spam", 1),
]
# (URL, fetch day, expected block category or None if not blocked)
CASES = [
    ("http://bad.test/", 4, None),
    ("http://bad.test/", 5, "spam"),
    ("http://bad.test/", 9, "spam"),
    ("http://bad.test/", 10, None),
    ("http://bad.test/", 20, "malware"),
    ("HTTPS://user:secret@A.B.Bad.Test.:8080/x?y#z", 8, "spam"),
    ("bad.test:80/" + "a/" * 100_000, 8, "spam"),
    ("http://" + "a." * 100_000 + "bad.test", 8, "spam"),
    ("http://[::1]:80/", 8, "local"),
    ("http://notbad.test/bad.test?bad.test", 8, None),
    ("http://bad.test@good.test/", 8, None),
    ("http://www.bad.test/help/me", 5, "spam"),
    ("http://www.bad.test/help/me", 6, None),
    ("http://www.bad.test/helpless", 6, "spam"),
    ("http://bad.test/", None, None),
    ("", 8, None),
    (None, 8, None),
]


def make_blocklist_entries(spark, rows):
    dated_rows = [(*entry, day and date(2024, 1, day)) for *entry, day in rows]
    schema = "pattern string, action string, category string, listed_on date"
    return with_clashing_columns(small_table(spark, dated_rows, schema))


def make_captures(spark, rows):
    timestamped_rows = [
        (page_id, url, day and datetime(2024, 1, day, 23, 59))
        for page_id, url, day in rows
    ]
    schema = "page_id long, url string, fetched_at timestamp_ntz"
    return with_clashing_columns(small_table(spark, timestamped_rows, schema))


@pytest.fixture(scope="module")
def judged(spark):
    captures_df = make_captures(
        spark, [(n, url, day) for n, (url, day, _) in enumerate(CASES)]
    )
    return collect_by_id(
        evaluate_captures(
            captures_df, make_blocklist_entries(spark, BLOCKLIST_ENTRIES)
        ),
        "page_id",
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_capture_matches_entry_active_at_fetch_time(judged, case):
    category = CASES[case][2]
    assert (judged[case].blocked, judged[case].category) == (
        category is not None,
        category,
    )


def test_builds_validity_intervals_from_entries(spark):
    intervals_df = validity_intervals(
        make_blocklist_entries(spark, BLOCKLIST_ENTRIES)
    ).filter("host = 'bad.test'")
    assert sorted(row[3:] for row in intervals_df.collect()) == [
        ("malware", date(2024, 1, 20), None),
        ("spam", date(2024, 1, 5), date(2024, 1, 10)),
    ]


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz", "string"])
def test_same_day_entries_and_captures_are_ordered_by_timestamp(spark, time_type):
    changelog = [
        ("block", "09:00"),
        ("remove", "15:00"),
        ("allow", "18:00"),
        ("block", "18:00"),
    ]
    expected = {
        "08:00": False,
        "09:00": True,
        "14:59": True,
        "15:00": False,
        "18:00": True,
    }
    time_expr = f"CAST('2024-01-05 ' || clock || ':00' AS {time_type})"
    blocklist_df = small_table(
        spark, changelog, "action string, clock string"
    ).selectExpr(
        "'bad.test' AS pattern",
        "action",
        "'spam' AS category",
        f"{time_expr} AS listed_on",
    )
    captures_df = small_table(
        spark, [(fetch_time,) for fetch_time in expected], "clock string"
    ).selectExpr(
        "clock AS page_id", "'http://bad.test/' AS url", f"{time_expr} AS fetched_at"
    )
    result_df = evaluate_captures(captures_df, blocklist_df)
    assert {row.page_id: row.blocked for row in result_df.collect()} == expected


def test_results_match_blocklist_changelog_replay(spark):
    rng = random.Random(1)
    urls = [
        (h, p) for h in ("a.test", "b.a.test", "c.b.a.test") for p in ("", "/x", "/x/y")
    ]
    changelog = [
        (rng.randint(1, 28), rng.choice(ACTIONS), rng.choice(urls)) for _ in range(60)
    ]
    captures = [(url, day) for url in urls for day in range(1, 29)]

    def replay_changelog(url, day):
        sorted_entries = sorted(
            changelog, key=lambda entry: (entry[0], -ACTIONS.index(entry[1]))
        )
        state = {
            pattern: action
            for listed_on, action, pattern in sorted_entries
            if listed_on <= day
        }
        matching_rules = [
            (len(host), len(path), host + path, action)
            for (host, path), action in state.items()
            if action != "remove" and url[0].endswith(host) and url[1].startswith(path)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, None)

    captures_df = make_captures(
        spark, [(n, "".join(url), day) for n, (url, day) in enumerate(captures)]
    )
    blocklist_df = make_blocklist_entries(
        spark, [("".join(url), action, None, day) for day, action, url in changelog]
    )
    result_df = evaluate_captures(captures_df, blocklist_df).orderBy("page_id")
    assert [(row.rule, row.action) for row in result_df.collect()] == [
        replay_changelog(*c) for c in captures
    ]
    assert_no_python_udfs_or_cross_joins(result_df)


def test_drop_blocked_preserves_duplicates_and_handles_empty_tables(spark):
    captures_df = make_captures(
        spark, [(1, "bad.test", 8), *[(None, "good.test", 8)] * 2]
    )
    allowed_df = drop_blocked(
        captures_df, make_blocklist_entries(spark, BLOCKLIST_ENTRIES)
    )
    assert [row.url for row in allowed_df.collect()] == ["good.test"] * 2
    assert_columns_pass_through(allowed_df, captures_df)
    assert drop_blocked(captures_df, make_blocklist_entries(spark, [])).count() == 3
    assert (
        drop_blocked(
            make_captures(spark, []), make_blocklist_entries(spark, BLOCKLIST_ENTRIES)
        ).count()
        == 0
    )
