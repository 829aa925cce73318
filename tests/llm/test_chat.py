"""Tests for reconstructing and formatting conversations from synthetic chat event logs."""

import random
from hashlib import sha256

import pytest

from shelfcast.llm.chat import (
    final_messages,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from shelfcast.llm.queries import conversation_digests
from shelfcast.sources.tables import small_table
from tests.llm.support import (
    assert_no_python_udfs_or_cross_joins,
    collect_by_id,
    with_clashing_columns,
)
from tests.support import physical_plan

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
# Each case holds one message's (seq, kind, text) events and its expected final text.
MESSAGE_EVENT_CASES = {
    "streamed": ([(3, "delta", "c"), (1, "start", "a"), (2, "delta", "b")], "abc"),
    "delivered twice": (
        [(1, "start", "a"), *[(2, "delta", "b")] * 2, (3, "delta", "b")],
        "abb",
    ),
    "edited": (
        [(1, "start", "a"), (2, "delta", "b"), (3, "edit", "c"), (4, "delta", "d")],
        "cd",
    ),
    "regenerated": (
        [(1, "start", "a"), (2, "regenerate", None), (3, "delta", "b")],
        "b",
    ),
    "deleted": ([(1, "start", "a"), (2, "delete", None), (3, "delta", "late")], None),
    "restored": ([(1, "start", "a"), (2, "delete", None), (3, "edit", "b")], "b"),
    "tied": ([(1, "delta", "b"), (1, "delta", "a"), (1, "start", "z")], "zab"),
    "unnumbered": ([(1, "delta", "b"), (None, "start", "a")], "ab"),
    "unknown kinds": ([(1, "start", "a"), (2, "typing", "b"), (3, None, "c")], "a"),
    "never started": ([(1, "delta", "a"), (2, "delta", None), (3, "delta", "b")], "ab"),
}


def log(spark, events):
    return with_clashing_columns(small_table(spark, events, SCHEMA))


def make_start_events(conv_id, turns):
    return [
        (conv_id, turn, 0, 0, "start", role, text)
        for turn, (role, text) in enumerate(turns)
    ]


@pytest.fixture(scope="module")
def folded(spark):
    events = [
        (1, turn, 0, seq, kind, "assistant" if kind == "start" else None, text)
        for turn, (history, _) in enumerate(MESSAGE_EVENT_CASES.values())
        for seq, kind, text in history
    ]
    return {
        list(MESSAGE_EVENT_CASES)[row.turn]: row
        for row in final_messages(log(spark, events)).collect()
    }


@pytest.mark.parametrize("name", MESSAGE_EVENT_CASES)
def test_reconstructs_final_text_from_events(folded, name):
    assert (folded[name].text if name in folded else None) == MESSAGE_EVENT_CASES[name][
        1
    ]


def test_role_is_preserved_across_edits_and_defaults_to_empty(folded):
    assert (folded["edited"].role, folded["never started"].role) == ("assistant", "")


def test_applies_chat_template_and_computes_loss_spans(spark):
    events = make_start_events(
        1, [("user", "a < b\\"), ("assistant", "😀</turn>"), ("assistant", None)]
    )
    row = format_conversations(log(spark, events)).first()
    assert row.formatted == (
        "<turn>user<text>a < b\\</turn>\n"
        "<turn>assistant<text>😀<\\/turn></turn>\n"
        "<turn>assistant<text></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀<\\/turn>",
        "",
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>\n",
        "<turn>",
        "<text>",
        "$1",
        "套",
        "\n",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    chats = {
        n: [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(6)
        ]
        for n in range(80)
    }
    chats[80] = [("assistant", "<" + "\\" * 300_000 + "turn>" + "long " * 100_000)]
    parts_df = format_conversations(
        log(spark, [e for n in chats for e in make_start_events(n, chats[n])])
    )
    loss_texts_col = extract_loss_texts("formatted", "loss_spans")
    parsed_df = parts_df.select("conv_id", parse_turns("formatted"), loss_texts_col)
    assert {
        conv_id: (turns, loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    } == {
        n: (turns, [text for role, text in turns if role == "assistant"])
        for n, turns in chats.items()
    }


def test_handles_null_ids_and_duplicate_or_null_turn_numbers(spark):
    events = [
        (None, None, None, 0, "start", "user", "last"),
        (None, 5, 1, 0, "start", "user", "b"),
        (None, 5, 2, 0, "start", "user", "a"),
        (None, 5, 3, 0, "start", "user", "a"),
    ]
    parts_df = format_conversations(log(spark, events)).orderBy("part")
    texts = [row[0] for row in parts_df.select(parse_turns("formatted").text).collect()]
    assert texts == [["a", "a", "b"], ["last"]]
    assert format_conversations(log(spark, [])).count() == 0


def test_splits_long_conversation_into_parts_without_data_loss(spark):
    turns = [(("user", "assistant")[n % 2], f"text {n}") for n in range(1000)]
    events_df = log(spark, make_start_events(1, turns))
    parts_df = format_conversations(events_df)
    assert sorted(row.n_turns for row in parts_df.collect()) == [232, 256, 256, 256]
    assert physical_plan(parts_df).count("Exchange") == 1
    assert_no_python_udfs_or_cross_joins(parts_df)
    digest = collect_by_id(conversation_digests(events_df), "conv_id")[1]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    expected_hashes = [
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert digest[1:5] == (1000, expected_hashes[0], len(loss_text), expected_hashes[1])


def test_digests_are_independent_of_part_count(spark):
    turn_numbers_by_id = {
        1: (0, 1),
        2: (300, 301),
        3: (0, 300),
        4: (0, None),
        None: (0, 1),
    }
    events = [
        (conv_id, turn, 0, 0, "start", role, text)
        for conv_id, turn_numbers in turn_numbers_by_id.items()
        for turn, role, text in zip(
            turn_numbers, ("user", "assistant"), ("hi", "</turn>")
        )
    ]
    digests = collect_by_id(conversation_digests(log(spark, events)), "conv_id")
    transcript_hash = sha256(b"user\nhi\nassistant\n</turn>\n")
    loss_text_hash = sha256(b"</turn>")
    expected = (2, transcript_hash.hexdigest(), 7, loss_text_hash.hexdigest(), 63)
    assert {n: row[1:] for n, row in digests.items()} == dict.fromkeys(
        turn_numbers_by_id, expected
    )
