from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from lakeferry.llm.scratch import materialize_result
from tests.llm import corpora
from tests.llm.test_packing import validate_sequences, expected_pieces, tokenizer_file
from tests.support import plain
from tests.support.compare import assert_rows


def test_each_stage_transforms_sample_data(spark, sample_dir, monkeypatch):
    stage_inputs = {}

    def capture_stage_input(name, stage):
        def run_stage(session, docs_df, data_dir):
            stage_inputs[name] = docs_df.collect()
            return stage(session, docs_df, data_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_stage_input(*entry) for entry in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    raw, non_toxic, exact_deduped, near_deduped, mixed = map(
        Counter, stage_inputs.values()
    )
    assert (
        raw > non_toxic > exact_deduped > near_deduped
        and mixed.keys() < near_deduped.keys()
    )
    assert sorted(" ".join(d.text.split()) for d in exact_deduped) == sorted(
        {" ".join(d.text.split()) for d in non_toxic}
    )
    assert 1 < max(mixed.values()) <= 3

    retained_ids = {doc.doc_id for doc in non_toxic}
    outcomes = Counter(
        (label.toxic, label.doc_id in retained_ids)
        for label in plain.read(sample_dir, "labels")
    )
    assert (
        outcomes[1, True] < 0.1 * outcomes[1, False]
        and outcomes[0, False] < 0.02 * outcomes[0, True]
    )
    expected = expected_pieces(stage_inputs["packing"], 1024, tokenizer_file())
    assert_rows(pieces_df["doc_id", "piece", "start", "length", "ids"], expected)
    validate_sequences(pieces_df, 1024)


@pytest.mark.parametrize("fixture", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, tmp_path, request, fixture
):
    corpora.table(spark, [(4, 0), (9, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = input_df = request.getfixturevalue(fixture)
    *upstream_stages, (_, packing_stage) = corpus_pipeline.STAGES
    row_counts = []
    for name, stage in upstream_stages:
        docs_df = materialize_result(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        row_counts.append(docs_df.count())
    assert row_counts[:3] == ([15, 11, 10] if fixture == "odd_docs" else [0, 0, 0])
    assert (
        packing_stage(spark, docs_df, str(tmp_path)).filter("piece = 0").count()
        == row_counts[3]
    )
