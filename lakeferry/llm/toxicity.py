"""Detect toxic documents with a convolutional classifier, using a threshold calibrated per language.

A score depends only on the full text; null and empty texts get the model's lowest evidence of toxicity. Labels are
0/1 or boolean. Null labels and labels with a null id are ignored; if an id has several labels, the maximum is used.
A null language is treated as its own language. Duplicate rows get identical results, and output columns overwrite
existing columns of the same name. Nothing is rejected unless there are examples of both classes. Empty input gives
an empty result.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from lakeferry.frames import column_named, create_local_df
from lakeferry.llm import text_cnn
from lakeferry.llm.bloom import split_by_keys
from lakeferry.llm.columns import row_key, sanitize_text, unwrap_rows, wrap_rows
from lakeferry.llm.groups import join_lookup
from lakeferry.llm.scratch import materialize_result, temporary_tables
from lakeferry.llm.text_cnn import HashedTexts, TextCnn
from lakeferry.llm.words import make_text_udf

_DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 64
_MIN_CALIBRATION_EXAMPLES = 10
_EXAMPLES_PER_CHUNK = 500
_BYTES_PER_FETCH = 8 << 20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 48 << 20,
    steps: int = 600,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> TextCnn:
    """Train the classifier on a bounded sample of distinct, untruncated texts from the labelled documents.

    Sampling is hash-based and capped at `max_documents` and `max_bytes`. Label 1 gets up to a quarter of each limit.
    """
    class_fractions = {0: 0.75, 1: 0.25}
    valid_labels = _clean_labels(labels, id_column, label_column)
    sort_key = xxhash64("id", lit(seed))
    clean, toxic = (
        valid_labels.filter(col("label") == label)
        .orderBy(sort_key, "id")
        .limit(int(max_documents * class_fractions[label]))
        for label in class_fractions
    )
    texts = docs.select(
        column_named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    with temporary_tables(docs, "toxicity") as materialize:
        sample = texts.join(broadcast(clean.union(toxic)), "id")
        sample = materialize(
            sample.withColumns(
                {"content": xxhash64("text"), "bytes": octet_length("text")}
            )
        )
        sizes = sample.groupBy("content", "bytes").agg(F.max("label").alias("label"))
        byte_budgets = {
            label: max_bytes * fraction for label, fraction in class_fractions.items()
        }
        selected = list(
            _take_within_budget(
                sizes.orderBy("content").take(max_documents), byte_budgets
            )
        )
        selected_df = broadcast(
            create_local_df(docs.sparkSession, selected, "content long, label int")
        )
        train_df = sample.join(selected_df, "content", "left_semi").dropDuplicates(
            ["content"]
        )
        sorted_df = train_df.repartitionByRange(
            max_bytes // _BYTES_PER_FETCH + 1, "content"
        ).sortWithinPartitions("content")
        sorted_texts = (row.text for row in sorted_df.toLocalIterator())
        examples = HashedTexts(
            map(pa.array, batched(sorted_texts, _EXAMPLES_PER_CHUNK))
        )
    model = text_cnn.fit(
        examples, np.array([label for _, label in selected], int), steps, seed
    )
    del examples
    _release_unused_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: TextCnn, *, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, without a shuffle."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.probability, HashedTexts([texts])), pa.float64())

    return docs.withColumn(
        "score", make_text_udf(predict_batch, "double")(sanitize_text(text_column))
    )


def calibrate_thresholds(examples: DataFrame) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each language, using all (`language`, `score`, `label`) rows.

    Ties go to the threshold closest to 0.5. Languages with fewer than ten examples of either class are omitted.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = examples.groupBy("language", "label", score_bin.alias("step")).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    rejected_count = when(col("step") >= col("cut"), col("count")).otherwise(0)
    metrics = candidates.groupBy(
        "language", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(rejected_count * col("label")).alias("caught"),
        F.sum(rejected_count).alias("rejected"),
        F.sum(col("count") * col("label")).alias("toxic"),
        F.sum(col("count") * (1 - col("label"))).alias("clean"),
    )
    f1 = 2 * col("caught") / (col("rejected") + col("toxic"))
    rank_key = struct(f1, -F.abs(col("threshold") - _DEFAULT_THRESHOLD), "threshold")
    eligible = metrics.filter(least("toxic", "clean") >= _MIN_CALIBRATION_EXAMPLES)
    return eligible.groupBy("language").agg(
        max_by("threshold", rank_key).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Return the id, `score`, per-language `threshold` and `rejected` flag for each row of `docs`."""
    classified = _score_and_classify(
        docs, labels, model, id_column, text_column, language_column, label_column
    )
    return classified.select(
        col("key.id").alias(id_column), "score", "threshold", "rejected"
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    label_column: str = "toxic",
) -> DataFrame:
    """Return the rows that `classify_toxicity` does not reject, unchanged. Nearly all of them avoid a shuffle."""
    classified = _score_and_classify(
        docs, labels, model, id_column, text_column, language_column, label_column
    )
    rejected_keys = materialize_result(
        classified.filter("rejected").select("key").distinct(), "rejected"
    )
    keyed_docs = wrap_rows(docs, key=row_key(id_column, text_column, language_column))
    candidates, unmatched = split_by_keys(keyed_docs, rejected_keys, "key")
    return unwrap_rows(
        unmatched.unionByName(candidates.join(rejected_keys, "key", "left_anti"))
    )


def _take_within_budget(
    candidates: list[Row], remaining_bytes: dict[int, float]
) -> Iterator[tuple[int, int]]:
    """Yield the hash and label of each text that fits in its label's remaining byte budget."""
    for content_hash, size, label in candidates:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            yield content_hash, label


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and malloc would otherwise hold the sample's pages until exit."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    label = column_named(label_column).cast("boolean").cast("int")
    return (
        labels.groupBy(column_named(id_column).alias("id"))
        .agg(F.max(label).alias("label"))
        .dropna()
    )


def _score_and_classify(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn,
    id_column: str,
    text_column: str,
    language_column: str,
    label_column: str,
) -> DataFrame:
    # Wrap the language in a struct to make the join key null-safe.
    keyed_docs = docs.select(
        row_key(id_column, text_column, language_column).alias("key"),
        struct(column_named(language_column).alias("name")).alias("language"),
        column_named(text_column).alias("text"),
    )
    scores = materialize_result(
        score_toxicity(keyed_docs, model).drop("text"), "scores"
    )
    with temporary_tables(docs, "labels") as materialize:
        examples = scores.join(
            materialize(_clean_labels(labels, id_column, label_column)),
            col("key.id") == col("id"),
        )
        thresholds = materialize_result(calibrate_thresholds(examples), "thresholds")
    with_thresholds = join_lookup(scores, thresholds, "language").fillna(
        {"threshold": _DEFAULT_THRESHOLD}
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))
