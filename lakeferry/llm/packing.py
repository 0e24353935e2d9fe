"""Pack tokenized documents into fixed-capacity sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths, whose size depends on
the capacity rather than the corpus. Each piece is then placed according to its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from lakeferry.frames import column_named, create_local_df
from lakeferry.llm.columns import sanitize_text
from lakeferry.llm.groups import rank_within_group
from lakeferry.llm.scratch import materialize_result
from lakeferry.llm.tokens import select_encoder_class
from lakeferry.llm.words import (
    to_binary_array,
    iter_chunk_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    special_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: the document id, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.

    Each document is tokenized and terminated with `end_id`; `ids` stores the token ids as little-endian uint32. Only
    documents longer than `capacity` are split, and only the first piece may be shorter than `capacity`. A full piece
    forms its own sequence and is not shuffled. Sequence ids are unique but have gaps. `tokenizer_file` is a local path.
    Special tokens in the text are encoded with their special ids, or as ordinary text if `special_as_text` is set.

    A null or empty text produces one piece containing `end_id`. Every row is packed, even if its id is null or
    duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(
        column_named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pieces = materialize_result(
        _tokenize_and_split(texts, tokenizer_json, capacity, end_id, special_as_text),
        "pieces",
    )
    short_pieces = pieces.filter(col("length") < capacity)
    placements, num_sequences = _places(
        dict(short_pieces.groupBy("length").count().collect()), capacity
    )

    ranked = rank_within_group(short_pieces, "length", col("id"))
    matched = ranked.join(
        broadcast(create_local_df(docs.sparkSession, placements, _PLACEMENT_SCHEMA)),
        "length",
    )
    packed_pieces = matched.filter("rank >= first_rank AND rank < end_rank").select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )
    full_pieces = pieces.filter(col("length") == capacity).withColumns(
        {"sequence_id": num_sequences + col("serial"), "offset": lit(0).cast("long")}
    )
    return (
        packed_pieces.unionByName(full_pieces)
        .drop("serial")
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group `pack_documents` output into sequences: `sequence_id`, concatenated `ids`, and piece start `offsets`."""
    parts = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return parts.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each packing pattern, as piece counts by length, and the number of consecutive bins that use it.

    Each pattern is the fullest one containing the longest remaining piece, so hard-to-fit pieces do not accumulate at
    the end (Fleszar and Hindi, 2002). Each iteration leaves less than a bin's worth of some length, so `capacity`
    bounds the number of iterations.
    """
    remaining = Counter(histogram)
    while remaining:
        longest = max(remaining)
        pattern = Counter([longest])
        pattern += solve_subset_sum(remaining - pattern, capacity - longest)
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining -= {length: count * num_bins for length, count in pattern.items()}
        yield pattern, num_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the counts by length with the largest total within `capacity`, using bitset dynamic programming.

    Ties are broken in favor of longer pieces, which saves short ones for filling gaps.
    """
    lengths = sorted(available)
    capacity_mask = (2 << capacity) - 1
    reachable, reachable_by_prefix = 1, []
    for length in lengths:
        reachable_by_prefix.append(reachable)
        remaining_count = min(available[length], capacity // length)
        step = 1
        while remaining_count > 0:
            reachable |= (
                reachable << length * min(step, remaining_count)
            ) & capacity_mask
            remaining_count = remaining_count - step
            step = step * 2

    pattern = {}
    remaining_sum = reachable.bit_length() - 1
    for length, reachable_with_shorter in zip(
        reversed(lengths), reversed(reachable_by_prefix)
    ):
        count = min(available[length], remaining_sum // length)
        while (
            count and not reachable_with_shorter >> (remaining_sum - count * length) & 1
        ):
            count -= 1
        if count:
            pattern[length] = count
            remaining_sum -= count * length
    return pattern


def _places(histogram: Mapping[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Return `_PLACEMENT_SCHEMA` rows mapping rank ranges to sequence ranges, and the number of sequences."""
    placements = []
    next_rank = Counter()
    num_sequences = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_bins,
                    count,
                    num_sequences,
                    offset,
                )
            )
            next_rank[length] += count * num_bins
            offset += count * length
        num_sequences += num_bins
    return placements, num_sequences


def _tokenize_and_split(
    texts: DataFrame,
    tokenizer_json: str,
    capacity: int,
    end_id: int,
    special_as_text: bool,
) -> DataFrame:
    encoder_class = select_encoder_class(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_class(tokenizer_json, special_as_text)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ):
            token_ids, offsets = encoder.encode(rows["text"])
            yield _build_piece_batch(
                rows["id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize, schema).withColumn(
        "serial", monotonically_increasing_id()
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )
