"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of text hashes that may occur more than once. The second shuffles only the candidate
duplicates and compares their full SHA-256 digests; all other rows skip the shuffle.
An undersized filter produces more false positives, but never changes the result.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null text is
treated as empty, and texts are hashed in full regardless of length. Exactly one row per group is kept, even among
identical rows: one with the smallest id, with nulls last. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    lower,
    min_by,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from lakeferry.frames import column_named
from lakeferry.llm.bloom import MAX_FILTER_BYTES, BloomFilter, split_by_keys
from lakeferry.llm.columns import (
    row_key,
    collapse_whitespace,
    sanitize_text,
    unwrap_rows,
    wrap_rows,
)
from lakeferry.llm.scratch import materialize_result, temporary_tables


def find_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Other columns are ignored. To limit skew, duplicate groups are salted by input partition, so a task processes
    either one partition's rows of a group or one partial count per partition.
    """
    columns = [
        column_named(id_column).alias("id"),
        _digest(sanitize_text(text_column)).alias("digest"),
    ]
    digests = materialize_result(
        docs.select(*columns, spark_partition_id().alias("origin")), "digests"
    )
    probed = _probe_duplicates(digests, max_filter_bytes)
    candidates = probed.filter("suspect")
    id_order = col("id").asc_nulls_last()

    partial_counts = candidates.groupBy("digest", "origin").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    digest_window = Window.partitionBy("digest")
    totals = partial_counts.select(
        "digest",
        "origin",
        F.min("id").over(digest_window).alias("keep_id"),
        F.sum("rows").over(digest_window).alias("group_size"),
        (row_number().over(digest_window.orderBy(id_order, "origin")) == 1).alias(
            "kept"
        ),
    )
    is_first_in_partition = (
        row_number().over(Window.partitionBy("digest", "origin").orderBy(id_order)) == 1
    )
    resolved = candidates.join(totals, ["digest", "origin"]).withColumn(
        "kept", col("kept") & is_first_in_partition
    )
    unique_rows = probed.filter("NOT suspect").withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    return unique_rows.unionByName(resolved).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate `docs` by text, preserving all input columns regardless of their names.

    Candidates are tracked by a key that is cheap to recompute, so all other texts are normalized only once.
    Each task pre-aggregates its candidates to one row per text before the shuffle.
    """
    wrapped = wrap_rows(
        docs, key=row_key(id_column, text_column), text=sanitize_text(text_column)
    )
    with temporary_tables(docs, "digests") as materialize:
        digests = materialize(
            wrapped.select("key", _digest(col("text")).alias("digest"))
        )
        candidate_keys = materialize_result(
            _probe_duplicates(digests, max_filter_bytes)
            .filter("suspect")
            .select("key"),
            "suspects",
        )
    candidates, unique_rows = split_by_keys(wrapped, candidate_keys, "key")
    first_row = min_by("row", struct(isnull("key.id"), "key")).alias("row")
    return unwrap_rows(
        unique_rows.select("row").union(
            candidates.groupBy(_digest(col("text"))).agg(first_row).select("row")
        )
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(collapse_whitespace(text), 256))


def _probe_duplicates(df: DataFrame, max_filter_bytes: int) -> DataFrame:
    hash_col = xxhash64("digest")
    return BloomFilter.of_repeats(df, hash_col, max_filter_bytes).probe(df, hash_col)
