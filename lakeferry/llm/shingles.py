"""Build sets of word shingles as 64-bit hashes, and count the shingles exclusive to each set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.words import (
    first_column_chunks,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    make_text_udf,
    concat_ranges,
    rehash,
    sorted_sets,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_RANGE = 1 << 20
_MAX_SETS_PER_CHUNK = 1 << 15
_MIN_SHINGLES_PER_ROW = 1 << 10

# Each chunk of texts emits one row per non-empty hash partition (`range`), with that partition's `shingles` and the
# indices of their texts within the chunk (`places`). `ranges` is the number of rows the chunk emits. The first row
# also carries the high half of each text's digest (`highs`) and the number of shingles emitted for it (`sent`).
_SHARED_SHINGLES_SCHEMA = (
    "chunk long, ranges long, highs array<long>, sent array<long>, places array<short>"
)
_PARTITIONED_SHINGLES_SCHEMA = (
    f"range long, shingles array<int>, {_SHARED_SHINGLES_SCHEMA}"
)


def shingle_set(text: Column, width: int) -> Column:
    """Return a text's distinct `width`-word shingles. A shorter text has one, and a text with no words has none."""
    return make_text_udf(
        lambda texts: to_list_array(*_shingle_sets(texts, width)), "array<long>"
    )(text)


def set_summary(text: Column, width: int) -> Column:
    """Return the `size` of a text's shingle set and the `high` and `low` halves of its 128-bit digest."""

    def summarize(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, width)
        high, low = _digests(shingles, offsets)
        return pa.record_batch(
            {"size": np.diff(offsets), "high": high, "low": low}
        ).to_struct_array()

    return make_text_udf(summarize, "struct<size:long,high:long,low:long>")(text)


def count_exclusive_shingles(
    texts: DataFrame, width: int, total_shingles: int, min_partitions: int
) -> DataFrame:
    """Return `private`, a lower bound on each set's exclusive shingle count, keyed by its digest's `high` half.

    Shingles are hashed into partitions of bounded size and shuffled in arrays, truncated to 32 bits; collisions can
    only lower the bound. Shingles are deduplicated within each chunk of texts, so frequent ones do not cause skew.
    Each partition reports only the shingles that it received more than once.
    """
    num_partitions = max(total_shingles // _SHINGLES_PER_RANGE + 1, min_partitions)
    # Each chunk emits a row per partition, so chunk size scales with the partition count, up to one partition's size.
    chunk_size = min(num_partitions * _MIN_SHINGLES_PER_ROW, _SHINGLES_PER_RANGE)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sets = (_shingle_sets(chunk, width) for chunk in first_column_chunks(batches))
        return (
            _partition_shingles(*chunk, num_partitions)
            for chunk in _coalesce_chunks(sets, chunk_size)
        )

    shared_shingles = (
        texts.mapInArrow(partition_batches, _PARTITIONED_SHINGLES_SCHEMA)
        .groupBy("range")
        .applyInArrow(_find_shared_shingles, _SHARED_SHINGLES_SCHEMA)
    )
    exclusive_counts = shared_shingles.groupBy("chunk").applyInArrow(
        _subtract_shared_shingles, "high long, private long"
    )
    return exclusive_counts.groupBy("high").agg(F.min("private").alias("private"))


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    starts = words.offsets + np.arange(len(words.offsets)) * (width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_words(words.distinct)[
        words.codes
    ]
    window_hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return sorted_sets(
        rehash(window_hashes[concat_ranges(starts[:-1], counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], target_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge consecutive chunks until they reach `target_size` shingles or the `_MAX_SETS_PER_CHUNK` limit."""
    shingles, offsets = empty_chunk = np.empty(0, np.int64), np.zeros(1, np.int64)
    for next_shingles, next_offsets in chunks:
        if len(offsets) > 1 and (
            len(shingles) >= target_size
            or len(offsets) + len(next_offsets) > _MAX_SETS_PER_CHUNK
        ):
            yield shingles, offsets
            shingles, offsets = empty_chunk
        shingles, offsets = np.append(shingles, next_shingles), np.append(
            offsets, next_offsets[1:] + len(shingles)
        )
    if len(offsets) > 1:
        yield shingles, offsets


def _digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = b"".join(
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _partition_shingles(
    shingles: np.ndarray, offsets: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Build a chunk's `_PARTITIONED_SHINGLES_SCHEMA` rows. Shingles shared within the chunk get text index -1."""
    digest_highs, _ = _digests(shingles, offsets)
    is_repeated, is_redundant = _duplicate_masks(shingles)
    shingles = shingles[~is_redundant]
    text_indices = np.where(is_repeated, -1, offsets_to_segment_ids(offsets))[
        ~is_redundant
    ]
    partition_ids = ((shingles >> 32) % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    used_partitions, sizes = np.unique(partition_ids, return_counts=True)
    first_row_offsets = np.minimum(np.arange(len(used_partitions) + 1), 1) * len(
        digest_highs
    )
    columns = {
        "range": used_partitions.astype(np.int64),
        "shingles": to_list_array(
            shingles.astype(np.int32)[order], lengths_to_offsets(sizes)
        ),
        "chunk": np.full(
            len(used_partitions), xxhash.xxh3_64_intdigest(digest_highs.tobytes()) >> 1
        ),
        "ranges": np.full(len(used_partitions), len(used_partitions)),
        "highs": to_list_array(digest_highs, first_row_offsets),
        "sent": to_list_array(
            np.bincount(text_indices[text_indices >= 0], minlength=len(digest_highs)),
            first_row_offsets,
        ),
        "places": to_list_array(
            pa.array(text_indices[order], pa.int16()), lengths_to_offsets(sizes)
        ),
    }
    return pa.record_batch(columns)


def _find_shared_shingles(rows: pa.Table) -> pa.Table:
    shingles = rows["shingles"].combine_chunks()
    text_indices = _flatten_to_numpy(rows["places"])
    is_shared = _duplicate_masks(shingles.flatten().to_numpy())[0] & (text_indices >= 0)
    shared_indices = to_list_array(
        text_indices[is_shared],
        lengths_to_offsets(is_shared)[
            lengths_to_offsets(shingles.value_lengths().to_numpy())
        ],
    )
    return rows.select(["chunk", "ranges", "highs", "sent"]).append_column(
        "places", shared_indices
    )


def _subtract_shared_shingles(rows: pa.Table) -> pa.Table:
    digest_highs = _flatten_to_numpy(rows["highs"])
    sent_counts = _flatten_to_numpy(rows["sent"])
    exclusive_counts = sent_counts - np.bincount(
        _flatten_to_numpy(rows["places"]), minlength=len(sent_counts)
    )
    # A retried task may produce different chunks. If any partition's result is missing, the only safe bound is 0.
    is_complete = len(rows) == rows["ranges"][0].as_py()
    return pa.table({"high": digest_highs, "private": exclusive_counts * is_complete})


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_repeated, is_redundant = np.zeros((2, len(values)), bool)
    is_repeated[order[ties]] = is_redundant[order[ties + 1]] = True
    return is_repeated | is_redundant, is_redundant
