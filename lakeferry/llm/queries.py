"""Predefined `(spark, data_dir)` queries that run the corpus operators on the `documents` and `labels` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from lakeferry.llm.exact_dedup import find_duplicates
from lakeferry.llm.jaccard_join import find_near_duplicates
from lakeferry.llm.line_templates import drop_template_lines
from lakeferry.llm.lm_scoring import score_texts, train_language_model
from lakeferry.llm.mixing import build_cyclic_weights, plan_mix
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.sharding import assign_shards, shard_for_key
from lakeferry.llm.toxicity import classify_toxicity, train_classifier
from lakeferry.queries.inputs import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, count(*) AS component_size
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def in_fold(fold: int) -> Column:
    """Return whether a document belongs to `fold`, one of five folds assigned by hashing its id."""
    return crc32(col("doc_id").cast("string")) % 5 == fold


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. Fold 0 is held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(0))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack into 1,024-token sequences. Each row ends with the piece's checksum, placement and token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = pack_documents(
        docs, tokenizer_file, capacity=SEQUENCE_TOKENS, end_id=END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the training sequences and the checksum of its token ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, predicted class at 0.5, and whether its language's threshold rejects it."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    classified = classify_toxicity(docs, labels, train_classifier(docs, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return classified.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, and the numbers of the removed lines."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 equally weighted shards, and its shard after scaling to 41."""
    content = coalesce("text", lit(""))
    size = octet_length(content).cast("long") + 16
    checksum = crc32(content)
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, [1] * SHARDS).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), [1] * (SHARDS + 1))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the full model. Fold 1 is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~in_fold(1)))
    return score_texts(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
