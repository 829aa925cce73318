"""Tests for best-fit sequence packing and lossless round trips through packed sequences."""

import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from shelfcast.llm.tokens import SPLIT_PATTERN, Tokenizer
from tests.llm.support import make_documents, generate_text
from tests.support import assert_same_rows, to_pandas

COSTS = {16: 20, 32: 34, 64: 75}
# Synthetic vocabulary: all single bytes, plus a few merges that span spaces and apostrophes.
MERGES = [
    b"  ",
    b" b",
    b" ba",
    b"de",
    b"'s",
    b"\n\n",
    b" \n",
    b"\xc2\xa0",
    b"\xc2\xa0 ",
]
RANKS = {
    token: rank
    for rank, token in enumerate([*(bytes([n]) for n in range(256)), *MERGES])
}
ENCODING = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


@pytest.fixture(scope="module")
def tokenizer(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "small.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for t, n in RANKS.items())
    )
    return Tokenizer(spark, str(path))


def test_best_fit_picks_tightest_bin_then_shrinks_bins():
    bins, positions, capacities = best_fit([22, 14, 14, 4], {16: 20, 32: 34})
    assert (list(bins), list(positions)) == ([0, 1, 1, 1], [0, 0, 14, 28])
    assert list(capacities) == [32, 32]
    # Each bin opens with capacity 30, receives only one item, and shrinks to 16.
    assert list(best_fit([16, 16], {16: 20, 30: 31})[2]) == [16, 16]


def test_new_bins_use_capacity_with_lowest_cost_per_token():
    assert list(best_fit([8] * 10, COSTS)[2]) == [32, 32, 16]
    assert list(best_fit([8] * 10, COSTS | {64: 60})[2]) == [64, 16]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 64), min_size=1))
def test_each_bin_has_cheapest_capacity_that_fits_its_load(sizes):
    bins, _, capacities = best_fit(sizes, COSTS)
    loads = np.bincount(bins, sizes)
    assert list(capacities) == [min(n for n in COSTS if n >= load) for load in loads]


def test_packed_sequences_round_trip_to_document_tokens(spark, tokenizer):
    texts = {n: generate_text(n, n % 13) for n in range(60)}
    texts |= {
        60: None,
        61: generate_text(1, 5000),
        62: "it's  ba \n\n de\xa0  套😀 <|endoftext|>  ",
    }
    docs = make_documents(spark, [*texts.items(), (5, texts[5]), (None, "no id")])
    plan = pack_documents(docs, tokenizer, COSTS, shard_pieces=100)
    pieces_by_doc = {}
    for _, tokens, segments in assemble_sequences(
        docs, plan, tokenizer, pad_token=-1
    ).collect():
        assert len(tokens) in COSTS
        assert set(tokens[sum(segment.n_tokens for segment in segments) :]) <= {-1}
        for position, n_tokens, doc_id, first_token in segments:
            pieces_by_doc.setdefault(doc_id, []).append(
                (first_token, tokens[position:][:n_tokens])
            )
    assert {
        n: [t for _, piece in sorted(pieces) for t in piece]
        for n, pieces in pieces_by_doc.items()
    } == {
        n: [*ENCODING.encode_ordinary(text or ""), len(RANKS)]
        for n, text in texts.items()
    }
    assert all(
        len(piece) == 64
        for pieces in pieces_by_doc.values()
        for _, piece in sorted(pieces)[:-1]
    )
    assert_same_rows(
        pack_documents(docs.repartition(7), tokenizer, COSTS, shard_pieces=100), plan
    )


def test_packing_accepts_empty_input_and_rejects_empty_lengths(spark, tokenizer):
    assert pack_documents(make_documents(spark, []), tokenizer).count() == 0
    with pytest.raises(ValueError, match="lengths"):
        pack_documents(make_documents(spark, []), tokenizer, {})


def test_real_documents_pack_with_minimal_padding(spark, medium_dir):
    plan = to_pandas(queries.packed_sequences(spark, medium_dir))
    docs = queries.read_table(spark, medium_dir, "documents")
    encoded = to_pandas(
        docs.withColumn("ids", Tokenizer(spark).encode("text")), "doc_id"
    )
    assert (
        plan.groupby("doc_id").n_tokens.sum().to_dict()
        == encoded.ids.map(len).to_dict()
    )
    assert set(plan.capacity) <= set(SEQUENCE_COSTS)
    assert (
        plan.n_tokens.sum() > 0.99 * plan.groupby("sequence_id").capacity.first().sum()
    )
