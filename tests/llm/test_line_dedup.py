"""Tests for line-level deduplication and patience diff alignment."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.line_dedup import (
    OverlapRules,
    deduplicate_lines,
    drop_repeated_blocks,
)
from shelfcast.llm.patience import align, common_blocks
from tests.llm.support import (
    assert_columns_pass_through,
    collect_by_id,
    make_documents,
    generate_text,
)

A, B, C, D, E = (generate_text(name, 12) for name in "ABCDE")
BOILERPLATE_LINE = "This notice stands at the foot of very many pages."
PASSAGE = generate_text("passage", 55)
LONG_DOCUMENT_LINES = [
    f"line {number} of a very long document" for number in range(20_000)
]


def lines(*parts):
    return "\n".join(parts)


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        (1, lines(A, "", B, "}", C, A)),
        (2, lines("own start", f"  {A}\r", "", B, "}", "own end", "")),
        (3, lines(C, D, A, E, C)),
        (4, lines("other", "}", "code")),
        (5, lines(D, E)),
        (5, lines(D, E)),
        (None, "without an id"),
        (6, None),
        (7, ""),
        (8, lines(*LONG_DOCUMENT_LINES)),
        (
            9,
            lines(
                *LONG_DOCUMENT_LINES[:9000], "an insertion", *LONG_DOCUMENT_LINES[9500:]
            ),
        ),
        (
            10,
            lines(
                *(
                    line
                    for start in range(19_998, -1, -2)
                    for line in LONG_DOCUMENT_LINES[start : start + 2]
                )
            ),
        ),
        *((100 + n, lines(generate_text(n, 9), BOILERPLATE_LINE)) for n in range(5)),
        *((200 + n, lines(f"before {n}", PASSAGE, f"after {n}")) for n in range(30)),
    ]
    return collect_by_id(
        deduplicate_lines(make_documents(spark, rows), OverlapRules(rare_documents=4))
    )


def test_first_document_is_unchanged_despite_internal_duplicates(result):
    assert result[1][1:] == (lines(A, "", B, "}", C, A), 6, 0, [])


def test_removes_aligned_block_including_blank_and_short_lines(result):
    assert result[2][1:] == (lines("own start", "own end", ""), 7, 4, [1])


def test_removes_reordered_and_repeated_blocks(result):
    assert result[3].text == lines(D, E)
    assert result[10].n_deleted == len(LONG_DOCUMENT_LINES)


def test_keeps_isolated_short_duplicate_line(result):
    assert result[4].n_deleted == 0


def test_keeps_short_boilerplate_but_removes_frequent_long_passage(result):
    assert all(result[100 + n].text.endswith(BOILERPLATE_LINE) for n in range(5))
    assert PASSAGE in result[200].text
    assert all(result[200 + n].text == f"before {n}\nafter {n}" for n in range(1, 30))


@pytest.mark.parametrize(
    ("widths", "copies"), [((60, 63), 30), ((25, 25), 3), ((120, 10), 30)]
)
def test_removes_block_whose_lines_first_appear_in_different_documents(
    spark, widths, copies
):
    first_line = "a" * widths[0]
    second_line = "b" * widths[1]
    texts = {1: first_line, 2: second_line}
    texts |= {
        n: lines(f"top {n}", first_line, second_line, f"end {n}")
        for n in range(3, 3 + copies)
    }
    result = collect_by_id(deduplicate_lines(make_documents(spark, texts)))
    assert (result[1].text, result[2].text) == (first_line, second_line)
    for n in range(4, 3 + copies):
        assert result[n].text == f"top {n}\nend {n}"
        assert 3 in result[n].source_ids


def test_deletions_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = ["x" * width for width in (0, 1, 4, 9, 14, 19, 24, 30, 38, 45)]
    lines_by_id = {n: rng.choices(line_pool, k=rng.randint(2, 30)) for n in range(20)}
    seen, expected = set(), {}
    for n, doc_lines in lines_by_id.items():
        blocks = {
            (i, j): lines(*doc_lines[i:j])
            for j in range(len(doc_lines) + 1)
            for i in range(j)
        }
        deleted_positions = {
            pos
            for span, block in blocks.items()
            if block in seen
            for pos in range(*span)
        }
        expected[n] = lines(
            *(
                line
                for pos, line in enumerate(doc_lines)
                if pos not in deleted_positions
            )
        )
        seen |= {
            block
            for block in blocks.values()
            if len(block) + 1 >= OverlapRules.block_chars
        }
    result_df = deduplicate_lines(
        make_documents(
            spark, {n: lines(*doc_lines) for n, doc_lines in lines_by_id.items()}
        )
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == expected


def test_handles_null_empty_duplicate_and_long_documents(result):
    assert None not in result
    assert result[5][1:] == ("", 2, 2, [3])
    assert (result[6][1:], result[7][1:]) == ((None, 0, 0, []), ("", 0, 0, []))
    assert (result[8].n_deleted, result[9].text) == (0, "an insertion")


def test_filter_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = make_documents(spark, {1: A, 2: f"{A}\n", 3: lines(A, B), 4: None, 5: ""})
    deduped_df = drop_repeated_blocks(docs_df)
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: A,
        3: B,
        4: None,
        5: "",
    }
    assert_columns_pass_through(deduped_df, docs_df)


@pytest.mark.parametrize("anthology_id", [0, 9000])
def test_aligns_concatenated_document_with_thousands_of_sources(spark, anthology_id):
    source_texts = {
        n: lines(*(f"verse {verse} of poem {n}\n" for verse in range(10)))
        for n in range(1, 3001)
    }
    titles = [f"title {n}" for n in source_texts]
    anthology = lines(*map(lines, titles, source_texts.values()))
    result = collect_by_id(
        deduplicate_lines(
            make_documents(spark, source_texts | {anthology_id: anthology})
        )
    )
    anthology_row = result.pop(anthology_id)
    if anthology_id < min(source_texts):
        assert anthology_row.text == anthology
        assert all(
            (row.text, row.source_ids) == ("", [anthology_id])
            for row in result.values()
        )
    else:
        assert (anthology_row.text, anthology_row.source_ids) == (
            lines(*titles),
            list(source_texts),
        )
        assert {n: row.text for n, row in result.items()} == source_texts


def test_removes_duplicates_spanning_multiple_batches(spark):
    text = lines(*LONG_DOCUMENT_LINES[:100])
    result = collect_by_id(
        deduplicate_lines(make_documents(spark, dict.fromkeys(range(500), text)))
    )
    assert [result[n].text for n in range(500)] == [text, *[""] * 499]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents(spark, [])).count() == 0


def test_keeps_first_occurrences_and_deduplicates_long_lines_across_documents(
    spark, medium_dir
):
    def collect_doc_ids_by_line(df):
        doc_ids_by_line = {}
        for row in df.collect():
            for line in filter(None, row.text.split("\n")):
                doc_ids_by_line.setdefault(line.strip(), set()).add(row.doc_id)
        return doc_ids_by_line

    before = collect_doc_ids_by_line(queries.read_table(spark, medium_dir, "documents"))
    after = collect_doc_ids_by_line(queries.deduplicated_lines(spark, medium_dir))
    assert {line: min(ids) for line, ids in after.items()} == {
        line: min(ids) for line, ids in before.items()
    }
    assert any(len(ids) > 1 for line, ids in before.items() if len(line) >= 100)
    assert all(len(ids) == 1 for line, ids in after.items() if len(line) >= 100)


def test_alignment_prefers_unique_lines_over_longer_repeated_match():
    assert align(["x", "}", "}", "}", "f", "y"], ["z", "f", "}", "}", "}", "w"]) == [
        (4, 1)
    ]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 9), max_size=25)] * 2)
def test_alignment_is_monotonic_and_blocks_cover_each_common_item_once(earlier, later):
    matches = align(earlier, later)
    assert all(earlier[i] == later[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))
    blocks = list(common_blocks(earlier, later))
    assert all(
        bytes(later[block.start : block.stop]) in bytes(earlier) for block in blocks
    )
    covered_positions = sorted(pos for block in blocks for pos in block)
    assert covered_positions == [
        pos for pos, item in enumerate(later) if item in earlier
    ]
