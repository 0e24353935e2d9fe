from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from lakeferry.llm import queries
from lakeferry.llm.mixing import build_cyclic_weights, mix_sources, plan_mix
from tests.llm import corpora
from tests.support import plain
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


def expected_source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped,
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan_df, tied: int = 1) -> None:
    rows_by_source = plain.group_by(plan_df.collect(), lambda row: row.source)
    sizes = {
        source: sum(len(corpora.tokenize(row.text)) for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        rows = rows_by_source[source]
        for row in rows:
            assert (row.size, row.source_size) == (
                len(corpora.tokenize(row.text)),
                sizes[source],
            )
            assert row.target == pytest.approx(target) and 0 <= row.copies <= 3
            assert (
                abs(row.copies - target / sizes[source]) < 1 + 1e-9
                if row.size
                else row.copies == 0
            )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= tied * max(row.size for row in rows) / 2
        )


def test_sample_meets_targets_without_python_or_hash_shuffle(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert_meets_targets(
        result_df.join(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id")
    )
    assert not corpora.uses_python(
        get_physical_plan(result_df)
    ) and "Exchange hashpartitioning" not in get_physical_plan(result_df)


def test_mix_matches_plan_for_edge_cases_regardless_of_partitioning(odd_docs):
    weights_df = build_cyclic_weights(odd_docs, [1, 2, 3])
    plan_df = plan_mix(odd_docs, weights_df)
    mixed_df = mix_sources(odd_docs.repartition(4, "doc_id"), weights_df)
    assert_meets_targets(plan_df, tied=2)
    assert corpora.preserves_conflicting_columns(
        plan_df, "size", "source_size", "target", "copies"
    )
    assert (
        mixed_df.columns == odd_docs.columns
        and corpora.preserves_conflicting_columns(mixed_df)
    )
    expected = [
        row
        for *row, copies in collect_rows(plan_df["doc_id", "text", "copies"])
        for _ in range(copies)
    ]
    assert_rows(mixed_df["doc_id", "text"], expected)


def test_sampling_rate_is_proportional_to_preference_and_capped_at_one(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "IF(id < 9000, 'a', 'unweighted') AS source",
        "id % 3 AS grade",
    )
    weights_df = corpora.table(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    plan_df = plan_mix(
        docs_df,
        weights_df,
        volume=0.45,
        preference=lit([1, 4, 1000])[col("grade").cast("int")],
    )
    rates = [
        row[2]
        for row in sorted(
            collect_rows(plan_df.groupBy("source", "grade").avg("copies"))
        )
    ]
    assert rates == pytest.approx([0.16, 0.64, 1, 0, 0, 0], abs=0.02) and sum(
        rates
    ) == pytest.approx(1.8)


def test_empty_table(no_docs):
    assert mix_sources(no_docs, build_cyclic_weights(no_docs, [1])).count() == 0
