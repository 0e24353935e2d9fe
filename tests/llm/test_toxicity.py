from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import queries, text_cnn
from lakeferry.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    score_toxicity,
    train_classifier,
)
from tests.llm import corpora
from tests.support.compare import assert_rows, collect_rows

LABELS = "doc_id long, toxic int"

# Synthetic insults.
INSULTS = ["Zorgwit", "grunchface,", "SNIVELPOX!"]


def example(number: int) -> str:
    words = corpora.generate_text(number, 60).split()
    rng = random.Random(number)
    for _ in range(2 * (number % 5 == 0)):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labels(spark):
    return corpora.table(
        spark,
        [*((n, int(n % 5 == 0)) for n in range(500)), (0, 0), (1, None), (None, 1)],
        LABELS,
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    docs = corpora.add_conflicting_columns(
        corpora.make_text_df(spark, [*map(example, range(498)), None, ""])
    )
    return train_classifier(docs, labels, max_documents=400, steps=150)


def test_sample_accuracy_on_held_out_documents(spark, sample_dir):
    result = queries.toxicity_scores(spark, sample_dir)
    held_out = (
        result.filter("held_out")
        .join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    toxic_scores, clean_scores = (
        [row.score for row in held_out if row.toxic == label] for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
    assert np.mean([row.predicted == row.toxic for row in held_out]) > 0.92
    assert result.filter("score BETWEEN 0 AND 1").count() == 1000


def test_detects_insults_at_either_end_of_long_text(spark, model):
    clean = corpora.generate_text("filler", 40_000)
    docs = corpora.make_text_df(
        spark,
        [clean, f"{clean} zorgwit grunchface", f"zorgwit grunchface {clean}", None, ""],
    )
    assert [row.score > 0.5 for row in score_toxicity(docs, model).collect()] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, labels, model):
    toxic_rows = [
        (4, example(1000), "en", "a"),
        (None, example(1005), None, None),
        (None, example(1005), None, None),
    ]
    docs = corpora.add_conflicting_columns(
        corpora.table(spark, corpora.make_edge_case_rows() + toxic_rows)
    )
    expected = [(row[0], False) for row in corpora.make_edge_case_rows()] + [
        (row[0], True) for row in toxic_rows
    ]
    assert_rows(classify_toxicity(docs, labels, model)["doc_id", "rejected"], expected)
    filtered_df = drop_toxic(docs, labels, model)
    assert (
        filtered_df.columns == docs.columns
        and corpora.preserves_conflicting_columns(filtered_df)
    )
    assert_rows(filtered_df[docs.columns[:4]], corpora.make_edge_case_rows())


def test_calibrates_threshold_per_language(spark):
    scores = {"timid": (0.1, 0.3), "eager": (0.7, 1.0), None: (0.0, 0.9)}
    rows = [
        (language, pair[label], label)
        for language, pair in scores.items()
        for label in (0, 1)
    ] * 10
    examples = corpora.table(
        spark, [*rows, ("rare", 0.2, 1)], "language string, score double, label int"
    )
    assert_rows(
        calibrate_thresholds(examples),
        [("timid", 19 / 64), ("eager", 45 / 64), (None, 0.5)],
    )


def test_rejects_no_rows_without_labels(spark, odd_docs, no_docs):
    empty_labels = corpora.table(spark, [], LABELS)
    untrained = train_classifier(no_docs, empty_labels)
    assert collect_rows(
        classify_toxicity(odd_docs, empty_labels, untrained)
        .select("rejected")
        .distinct()
    ) == [(False,)]
    assert drop_toxic(no_docs, empty_labels, untrained).count() == 0


def test_training_sample_respects_max_bytes_without_truncating_texts(
    spark, labels, monkeypatch
):
    monkeypatch.setattr(
        text_cnn,
        "fit",
        lambda texts, targets, *_: Counter(zip(map(len, texts), targets.tolist())),
    )
    sample = train_classifier(
        corpora.make_text_df(spark, list(map(example, range(500)))),
        labels,
        max_bytes=12_000,
    )
    assert sample == {(60, 0): 30, (62, 1): 9}


def test_gradients_match_finite_differences():
    texts = text_cnn.HashedTexts([pa.array([example(0), example(1)])])
    network = text_cnn.fit(texts, np.array([1, 0]), steps=1, seed=1)
    network.embeddings *= 50
    dense_grads, row_indices, row_grads = network.gradients(texts[0], 1.0)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for weights, gradient in zip(
        [*network.dense_weights(), network.embeddings], [*dense_grads, embedding_grads]
    ):
        max_index = np.abs(gradient).argmax()
        base_prob = network.probability(texts[0])
        weights.flat[max_index] += 1e-3
        numerical_grad = np.log(base_prob / network.probability(texts[0])) / 1e-3
        weights.flat[max_index] -= 1e-3
        assert numerical_grad == pytest.approx(gradient.flat[max_index], rel=0.02)
