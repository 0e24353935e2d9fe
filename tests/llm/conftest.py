from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import corpora


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return corpora.add_conflicting_columns(
        corpora.table(spark, corpora.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return corpora.table(spark, [])
