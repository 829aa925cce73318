r"""Reconstruct conversations from an event log and render them with a loss mask.

The log has one row per event: `conv_id`, `turn` (message position), `message_id` (distinguishes
messages in the same turn), `seq` (event order), `kind`, `role` and `text`.

    start       opens a message with its role and initial text
    delta       appends streamed text
    edit        replaces the text
    regenerate  discards the text and starts a new attempt, which later deltas append to
    delete      removes the message, until a later start, edit or regenerate

A message is rendered as `<turn>role<text>text</turn>` and a line feed. Markers inside a role or
text, including already escaped ones, are escaped by inserting a backslash after the `<`: `</turn>`
becomes `<\/turn>`, which becomes `<\\/turn>`. This is reversible and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_MARKER_BODY = r"\\*+(?:/?turn|text)>"
TURNS_PER_PART = 256
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]


def format_conversations(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    trained_role: str = "assistant",
) -> DataFrame:
    """Return `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans` per conversation part.

    Each part covers `turns_per_part` turn numbers, so no task holds an unbounded conversation.
    Concatenating by ascending `part` gives the full conversation. `loss_spans` holds the `start`
    and exclusive `end` of each `trained_role` text, in code points of `formatted`. The log is
    shuffled once.

    Events are deduplicated, and those with an unknown or null kind are dropped. Events are ordered
    by `seq`, nulls first; ties put deltas last and are then broken by text. Messages with a null
    turn sort last, and those in the same turn sort by role and text. A message's role is the last
    non-null role among its events, or empty if there is none. Null text is treated as empty, and
    long text is never truncated. Null ids are grouped like any other value. Other columns are
    ignored. Empty input gives empty output.
    """
    return _render(_merge_message_events(events, turns_per_part), trained_role)


def final_messages(events: DataFrame) -> DataFrame:
    """Return the final state of each message, merging events as `format_conversations` does.

    The output columns are `conv_id`, `turn`, `message_id`, `role` and `text`.
    """
    return _merge_message_events(events, TURNS_PER_PART).drop("part")


def single_part_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id` and `part` of conversations with exactly one part, without reading text."""
    parts = events.select("conv_id", _part_index(turns_per_part)).groupBy("conv_id")
    part_bounds = parts.agg(
        F.min("part").alias("part"), F.max("part").alias("last_part")
    )
    return part_bounds.filter("part = last_part").select(_PART_KEY)


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text into an array of (`role`, `text`) structs."""
    turns = F.filter(split(formatted, TURN_END), lambda turn: turn != "")
    fields = transform(turns, lambda turn: split(turn, f"{TURN_START}|{TEXT_START}"))
    return transform(
        fields,
        lambda f: struct(
            _unescape_markers(f[1]).alias("role"), _unescape_markers(f[2]).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each span in a loss mask."""
    return transform(
        loss_spans,
        lambda span: _unescape_markers(
            substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def _part_index(turns_per_part: int) -> Column:
    return expr(f"coalesce(turn div {turns_per_part}, {2**63 - 1})").alias("part")


def _escape_markers(text: Column | str) -> Column:
    return regexp_replace(text, f"<(?={_MARKER_BODY})", r"<\\")


def _unescape_markers(text: Column) -> Column:
    return regexp_replace(text, rf"<\\(?={_MARKER_BODY})", "<")


def _merge_message_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Build each message by concatenating its last non-delta event and all subsequent deltas."""
    valid_events = events.filter(
        col("kind").isin("start", "delta", "edit", "regenerate", "delete")
    )
    event = expr(
        "struct(seq, kind = 'delta' AS appends, coalesce(text, '') AS text, kind, role)"
    )
    valid_events = valid_events.select(
        "conv_id",
        _part_index(turns_per_part),
        "turn",
        "message_id",
        event.alias("event"),
    )
    history = sort_array(collect_list("event")).alias("history")
    messages = (
        valid_events.repartition(*_PART_KEY)
        .distinct()
        .groupBy(_MESSAGE_KEY)
        .agg(history)
    )
    last_reset = "array_max(transform(history, (event, i) -> IF(event.appends, 0, i)))"
    latest_versions = messages.selectExpr(
        "*", f"slice(history, {last_reset} + 1, size(history)) AS live"
    )
    return latest_versions.filter("live[0].kind != 'delete'").selectExpr(
        *_MESSAGE_KEY,
        "coalesce(try_element_at(array_compact(history.role), -1), '') AS role",
        "array_join(live.text, '') AS text",
    )


def _render(messages: DataFrame, trained_role: str) -> DataFrame:
    header = concat(lit(TURN_START), _escape_markers("role"), lit(TEXT_START))
    turns = messages.withColumns({"head": header, "body": _escape_markers("text")})
    window = Window.partitionBy(_PART_KEY).orderBy("turn", "role", "text")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_offset = F.sum(length("head") + length("body") + len(TURN_END)).over(
        window
    ) - len(TURN_END)
    turn = struct(
        struct((col("end") - length("body")).alias("start"), "end").alias("span"),
        (col("role") == trained_role).alias("trained"),
        concat("head", "body", lit(TURN_END)).alias("rendered"),
    )
    parts = turns.withColumn("end", end_offset.cast("int")).groupBy(_PART_KEY)
    return parts.agg(sort_array(collect_list(turn)).alias("turns")).selectExpr(
        *_PART_KEY,
        "bigint(size(turns)) AS n_turns",
        "array_join(turns.rendered, '') AS formatted",
        "filter(turns, turn -> turn.trained).span AS loss_spans",
    )
