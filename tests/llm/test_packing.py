from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm import queries, tokens
from lakeferry.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_bins,
)
from tests.llm import corpora
from tests.support import plain
from tests.support.compare import assert_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)
FRAGMENTS = [
    *" \n\t",
    "  ",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1c",
    "a",
    "Ré",
    "'s",
    "12",
    ".",
    "日",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, capacity: int, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def validate_sequences(pieces_df, capacity: int) -> dict[int, list]:
    sequences = plain.group_by(
        sorted(pieces_df.collect(), key=lambda row: row.offset),
        lambda row: row.sequence_id,
    )
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    return sequences


def test_sample_is_packed_losslessly_with_minimal_padding(spark, sample_dir):
    docs = [(doc.doc_id, doc.text) for doc in plain.read(sample_dir, "documents")]
    expected = expected_pieces(docs, 1024, tokenizer_file())
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert_rows(
        pieces_df[pieces_df.columns[:5]],
        [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected],
    )
    assert (
        len(validate_sequences(pieces_df, 1024))
        <= 1.01 * sum(piece[3] for piece in expected) / 1024
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_sequences_preserve_tokens_for_edge_cases(odd_docs, name):
    pieces_df = pack_documents(odd_docs, tokenizer_file(name), capacity=128, end_id=2)
    assert_rows(
        pieces_df[pieces_df.columns[:5]],
        expected_pieces(corpora.make_edge_case_rows(), 128, tokenizer_file(name)),
    )
    expected_sequences = [
        (
            sequence_id,
            b"".join(piece.ids for piece in pieces),
            [piece.offset for piece in pieces],
        )
        for sequence_id, pieces in validate_sequences(pieces_df, 128).items()
    ]
    assert_rows(assemble_sequences(pieces_df), expected_sequences)


def test_literal_special_token_can_be_encoded_as_plain_text(spark):
    text = "It ends with <|endoftext|>, then<|endoftext|> more"
    tokenizer = Tokenizer.from_file(tokenizer_file())
    end_id = tokenizer.token_to_id("<|endoftext|>")
    docs_df = corpora.make_text_df(spark, [text])
    (piece,) = pack_documents(
        docs_df, tokenizer_file(), capacity=64, end_id=end_id, special_as_text=True
    ).collect()
    *token_ids, last_id = np.frombuffer(piece.ids, "<u4").tolist()
    assert (
        last_id == end_id
        and end_id not in token_ids
        and tokenizer.decode(token_ids) == text
    )


def test_skewed_document_lengths_and_empty_table(spark, no_docs):
    docs_df = spark.range(5000).selectExpr("id AS doc_id", "'a b' AS text")
    assert (
        len(
            validate_sequences(
                pack_documents(docs_df, tokenizer_file(), capacity=31, end_id=2), 31
            )
        )
        == 500
    )
    assert pack_documents(no_docs, tokenizer_file(), capacity=8, end_id=2).count() == 0


@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(histogram, capacity):
    choices = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    solution = Counter(solve_subset_sum(histogram, capacity))
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_bin_plan_assigns_all_pieces_in_bounded_iterations(histogram, scale):
    histogram, assigned = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    plan = list(plan_bins(histogram, 30))
    for combination, num_bins in plan:
        assert sum(length * count for length, count in combination.items()) <= 30
        assigned.update(
            {length: count * num_bins for length, count in combination.items()}
        )
    assert assigned == Counter(histogram) and len(plan) <= 60


@pytest.fixture(scope="module")
def word_encoder() -> tokens.Encoder:
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    assert tokens.select_encoder_class(tokenizer_json) is tokens.WordEncoder
    return tokens.WordEncoder(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_word_encoder_matches_tokenizer_ids(word_encoder, texts):
    token_ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            token_ids[start:end].tolist()
            == word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
