from __future__ import annotations

import math
import re
import string
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, col

from lakeferry.llm.fingerprints import (
    SUBSETS,
    add_fingerprints,
    format_fingerprint,
    build_lexicon,
    estimate_similarity,
)
from tests.llm import corpora
from tests.support.compare import assert_rows, collect_rows

CORPUS = [corpora.generate_text(seed, 200, 50_000) for seed in range(600)]


def extract_terms(text: str | None) -> set[str]:
    return set(
        re.findall(f"[^ \t-\r{re.escape(string.punctuation)}]+", (text or "").lower())
    )


FREQUENCIES = Counter(term for text in CORPUS for term in extract_terms(text))
MID_FREQUENCY_TERMS = {term for term, count in FREQUENCIES.items() if 2 <= count <= 30}


def expected_first_hash(text: str | None) -> int | None:
    terms = (
        extract_terms(text) & MID_FREQUENCY_TERMS
        if len(extract_terms(text) & MID_FREQUENCY_TERMS) >= 5
        else extract_terms(text)
    )
    hashes = sorted(
        int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)
        for term in terms
    )
    digest = xxhash.xxh3_64_digest(struct.pack(f"<{len(hashes)}q", *hashes))
    return int.from_bytes(digest, signed=True) | 1 if terms else None


def build_test_lexicon(spark, **options):
    return build_lexicon(
        corpora.make_text_df(spark, CORPUS), max_idf=math.log(300), **options
    )


def test_broadcast_and_join_match_brute_force_for_edge_cases(spark, odd_docs):
    lexicon = build_test_lexicon(spark)
    broadcast_df, joined_df = (
        add_fingerprints(odd_docs, lexicon_variant)
        for lexicon_variant in (
            lexicon,
            build_test_lexicon(spark, max_broadcast_terms=0),
        )
    )
    assert lexicon.terms.count() == len(MID_FREQUENCY_TERMS)
    assert_rows(
        broadcast_df.selectExpr("text", "fingerprint[0]"),
        [
            (row[1], expected_first_hash(row[1]))
            for row in corpora.make_edge_case_rows()
        ],
    )
    assert_rows(joined_df, collect_rows(broadcast_df))
    assert corpora.preserves_conflicting_columns(broadcast_df, "fingerprint")


def test_fingerprint_ignores_order_case_and_terms_outside_lexicon(spark):
    most_common_term, _ = FREQUENCIES.most_common(1)[0]
    edited_text = (
        ", ".join(
            word.upper()
            for word in reversed(CORPUS[0].split())
            if word != most_common_term
        )
        + " typpo"
    )
    fingerprints_df = add_fingerprints(
        corpora.make_text_df(spark, [CORPUS[0], edited_text, CORPUS[1]]),
        build_test_lexicon(spark),
    )
    original, edited, unrelated = (
        row[0]
        for row in fingerprints_df.select(
            format_fingerprint(col("fingerprint"))
        ).collect()
    )
    assert original == edited != unrelated and original.count(":") == SUBSETS - 1


def test_estimated_similarity_approximates_jaccard_for_short_and_long_texts(spark):
    terms = sorted(MID_FREQUENCY_TERMS)
    lexicon = build_test_lexicon(spark)
    pairs = [
        (
            size,
            overlap,
            " ".join(terms[start:][:size]),
            " ".join(terms[start + int(size * (1 - overlap)) :][:size]),
        )
        for size in (40, 400)
        for overlap in (0.0, 0.5, 0.75, 1.0)
        for start in range(0, len(terms) - 800, 200)
    ]
    df = add_fingerprints(
        corpora.table(
            spark, pairs, "size int, share double, text string, other string"
        ),
        lexicon,
    )
    df = add_fingerprints(df, lexicon, text_column="other", into="second")
    for _, overlap, mean in (
        df.groupBy("size", "share")
        .agg(avg(estimate_similarity(df.fingerprint, df.second)))
        .collect()
    ):
        assert mean == pytest.approx(
            overlap / (2 - overlap), abs=0.08 if 0 < overlap < 1 else 0
        )


def test_empty_table_and_empty_texts(spark, no_docs):
    lexicon = build_lexicon(no_docs)
    assert add_fingerprints(no_docs, lexicon).collect() == []
    fingerprints_df = add_fingerprints(
        corpora.make_text_df(spark, [None, "", "?!"]), lexicon
    )
    similarity = estimate_similarity(
        fingerprints_df.fingerprint, fingerprints_df.fingerprint
    )
    assert_rows(
        fingerprints_df.select("fingerprint", similarity), [([None] * SUBSETS, 1.0)] * 3
    )
