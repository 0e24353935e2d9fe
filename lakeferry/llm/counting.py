"""Exact counts of hashed words over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.words import first_column_chunks


def count_keys(
    texts: DataFrame, count_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return the total `count` per signed 64-bit `key`. `count_fn` maps a chunk of texts to its keys and counts.

    Counts are partially aggregated before the shuffle, so even the most frequent word shuffles only one row per task.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in map(count_fn, first_column_chunks(batches)):
            yield pa.record_batch({"key": keys, "count": counts})

    return (
        texts.mapInArrow(count_chunks, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
