from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from lakeferry.llm import hmm, queries
from lakeferry.llm.lm_scoring import score_texts, train_language_model
from lakeferry.llm.words import lengths_to_offsets
from tests.llm import corpora
from tests.support import plain
from tests.support.compare import assert_rows, collect_rows

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


def unigram_scores(train_rows: list[tuple], eval_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for row in train_rows for token in [*corpora.tokenize(row[1]), None]
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    results = []
    for doc_id, text, *_ in eval_rows:
        token_counts = [counts[token] for token in [*corpora.tokenize(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        results.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return results


def random_model() -> hmm.Hmm:
    rng = np.random.default_rng(1)
    return hmm.Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def test_forward_backward_matches_sum_over_all_paths():
    model, log_likelihoods = random_model(), []
    expected = hmm.Hmm(*map(np.zeros_like, model))
    for symbols in SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        transition_probs = model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        joint_probs = (
            model.start[paths[:, 0]]
            * transition_probs
            * model.emission[symbols, paths].prod(axis=1)
        )
        log_likelihoods.append(math.log10(joint_probs.sum()))
        for path, posterior in zip(paths, joint_probs / joint_probs.sum()):
            expected.start[path[0]] += posterior
            np.add.at(expected.transition, (path[:-1], path[1:]), posterior)
            np.add.at(expected.emission, (symbols, path), posterior)
    batch = np.concatenate(SEQUENCES), lengths_to_offsets(list(map(len, SEQUENCES)))
    assert hmm.log10_likelihoods(model, *batch) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    assert hmm.expected_counts(model, *batch).stacked() == pytest.approx(
        expected.stacked(), rel=1e-4
    )


def test_counts_every_symbol_in_long_sequence():
    symbols = np.arange(5000) % 4
    counts = hmm.expected_counts(random_model(), symbols, np.array([0, 1, 5000]))
    assert counts.emission.sum(axis=1) == pytest.approx([1250] * 4, rel=1e-4)


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    docs = [(doc.doc_id, doc.text) for doc in plain.read(sample_dir, "documents")]
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    result_df = queries.language_model_scores(spark, sample_dir)
    assert_rows(
        result_df["doc_id", "n_tokens", "n_known", "base_score"],
        unigram_scores(train_docs, docs),
    )
    totals_df = result_df.groupBy("held_out", "train_tokens").sum(
        "n_tokens", "base_score", "score"
    )
    train, held_out = sorted(collect_rows(totals_df))
    assert train[1] == train[2] and (held_out[4] - held_out[3]) / held_out[2] > 0.2


def test_model_learns_word_order(spark):
    def generate_ordered_words(seed: int) -> list[str]:
        rng = random.Random(seed)
        return [
            f"{word_class}{rng.randrange(4)}"
            for _ in range(30)
            for word_class in ("who", "does", "what")
        ]

    docs_df = corpora.make_text_df(
        spark, [" ".join(generate_ordered_words(seed)) for seed in range(1000)]
    )
    model = train_language_model(docs_df, states=6, iterations=20)
    held_out_words = generate_ordered_words(-1)
    scores_df = score_texts(
        corpora.make_text_df(
            spark, [" ".join(held_out_words), " ".join(sorted(held_out_words))]
        ),
        model,
    )
    original, reordered = scores_df.orderBy("doc_id").collect()
    assert (
        original.unigram_score == pytest.approx(reordered.unigram_score)
        and original.score > reordered.score + 10
    )


def test_broadcast_and_join_scores_match_for_edge_cases(spark, odd_docs):
    train_rows = corpora.make_edge_case_rows()[:-2]
    model = train_language_model(
        corpora.add_conflicting_columns(corpora.table(spark, train_rows)),
        iterations=2,
        own_symbols=10,
    )
    scores_df = score_texts(odd_docs, model)
    assert_rows(
        scores_df.drop("score"),
        unigram_scores(train_rows, corpora.make_edge_case_rows()),
    )
    assert_rows(
        score_texts(odd_docs, model, broadcast_tokens=0), collect_rows(scores_df)
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_empty_table(spark, no_docs):
    model = train_language_model(no_docs, iterations=1)
    assert score_texts(no_docs, model).count() == 0
    assert_rows(
        score_texts(corpora.make_text_df(spark, ["a"]), model),
        [(0, 2, 0, 0.0, -2 * math.log10(1024))],
    )
