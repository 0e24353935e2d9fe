"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last preserve the columns of `docs`, including any extra ones. Null text is treated as empty, and null ids, sources
and languages are treated as regular values. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm.exact_dedup import drop_exact_duplicates
from lakeferry.llm.jaccard_join import drop_near_duplicates
from lakeferry.llm.mixing import build_cyclic_weights, mix_sources
from lakeferry.llm.queries import SOURCE_WEIGHTS, pack_with_checksums, training_labels
from lakeferry.llm.scratch import materialize_result, temporary_tables
from lakeferry.llm.toxicity import drop_toxic, train_classifier
from lakeferry.queries.inputs import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the `labels` table. No-op unless both classes are present."""
    labels = training_labels(spark, sf_dir)
    return drop_toxic(docs, labels, train_classifier(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row with the smallest id, even among identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights 1, 2, 3, with up to 3x upsampling. Documents with no words are dropped."""
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and positions. Each copy of a document gets its own chunks."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with temporary_tables(docs, "stages") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)
