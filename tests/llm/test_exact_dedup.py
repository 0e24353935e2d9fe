from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import coalesce, col, floor, sqrt, when, xxhash64

from lakeferry.llm import queries
from lakeferry.llm.bloom import BloomFilter
from lakeferry.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.llm import corpora
from tests.support.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.support.plain import group_by


def group_by_normalized_text(rows: list[tuple]) -> dict[str, list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    return group_by(sorted_rows, lambda row: re.sub("[ \t-\r]+", " ", row[1] or ""))


def test_sample_matches_sql(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, sample_dir)
    assert not corpora.uses_python(get_physical_plan(result_df))


def test_keeps_one_row_per_duplicate_group_for_edge_cases(odd_docs):
    expected = [
        (
            row[0],
            group[0][0],
            len(group),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_by_normalized_text(
            corpora.make_edge_case_rows()
        ).items()
        for index, row in enumerate(group)
    ]
    assert_rows(find_duplicates(odd_docs), expected)


def test_deduplication_leaves_retained_rows_unchanged(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert (
        deduped_df.columns == odd_docs.columns
        and corpora.preserves_conflicting_columns(deduped_df)
        and not corpora.uses_python(get_physical_plan(deduped_df))
    )
    assert_rows(
        deduped_df[deduped_df.columns[:4]],
        [
            group[0]
            for group in group_by_normalized_text(
                corpora.make_edge_case_rows()
            ).values()
        ],
    )


def test_empty_table(no_docs):
    assert (
        find_duplicates(no_docs).count() == drop_exact_duplicates(no_docs).count() == 0
    )


@pytest.mark.parametrize("max_bytes", [512, 1 << 20])
def test_bloom_filter_has_no_false_negatives_at_any_group_or_filter_size(
    spark, max_bytes
):
    duplicate_value = when(col("id") < 900, floor(sqrt(col("id") * 2 + 4))).when(
        col("id") < 10_000, 0
    )
    df = spark.range(30_000).select(
        coalesce(duplicate_value, -col("id")).alias("value")
    )
    probed_df = BloomFilter.of_repeats(df, xxhash64("value"), max_bytes).probe(
        df, xxhash64("value")
    )
    counts_df = probed_df.groupBy("value", "suspect").count()
    assert counts_df.filter("count > 1 AND NOT suspect").isEmpty()
    assert counts_df.filter("count = 1 AND suspect").count() < 600


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs_df = spark.range(9000).selectExpr("id AS doc_id", "string(id % 6000) AS text")
    assert_rows(
        drop_exact_duplicates(docs_df, max_filter_bytes=1).select("doc_id"),
        [(n,) for n in range(6000)],
    )
