"""Executor-side operations on sets of weighted bundles.

A bundle groups all shingles that occur in exactly the same sets, and is identified by its smallest shingle.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lakeferry.llm.words import (
    search_sorted,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rehash,
)

BITMAP_WORDS = 8

BUNDLE_COLUMNS = ("node", "size", "least_overlap", "shingle", "count", "weight")
RECORD = (
    "node long, size long, own long, bitmap array<long>, shared array<long>, weights array<long>,"
    " first array<long>, rests array<long>, prefixes array<array<long>>"
)


def build_set_records(bundles: pa.Table, num_orderings: int) -> pa.Table:
    """Aggregate `BUNDLE_COLUMNS` rows, one per set and bundle, into one `RECORD` row per set.

    `first` is the prefix under the first ordering, and `rests` is the set's suffix weight starting at each of that
    prefix's bundles. `prefixes` holds the prefixes under the other orderings.
    """
    bundles = bundles.sort_by([("node", "ascending"), ("shingle", "ascending")])
    nodes, sizes, min_overlaps, shingles, counts, weights = (
        bundles[name].to_numpy() for name in BUNDLE_COLUMNS
    )
    nodes, starts = np.unique(nodes, return_index=True)
    offsets = np.append(starts, len(bundles))
    set_ids = offsets_to_segment_ids(offsets)

    def build_prefixes(ordering: int) -> tuple[pa.Array, pa.Array]:
        """Return each set's prefix and suffix weights under one ordering.

        Ordering 0 sorts by frequency. Later ones use increasingly coarse frequency buckets and different tie-breakers.
        """
        frequency_key = (np.frexp(counts)[1] - 1) // ordering if ordering else counts
        sort_indices = np.lexsort(
            (rehash(shingles.view(np.uint64), ordering), frequency_key, set_ids)
        )
        cumulative_weights = lengths_to_offsets(weights[sort_indices])
        suffix_weights = (
            cumulative_weights[offsets[1:]][set_ids] - cumulative_weights[:-1]
        )
        in_prefix = suffix_weights >= min_overlaps
        return tuple(
            to_list_array(values[in_prefix], lengths_to_offsets(in_prefix)[offsets])
            for values in (shingles[sort_indices], suffix_weights)
        )

    prefixes, suffix_weights = zip(*map(build_prefixes, range(num_orderings)))
    set_major_order = (
        np.arange(len(nodes) * num_orderings).reshape(num_orderings, -1)[1:].T.ravel()
    )
    bitmaps = np.zeros((len(nodes), BITMAP_WORDS), np.uint64)
    hashes = rehash(concat_ranges(shingles, weights).view(np.uint64))
    word_indices = np.repeat(set_ids, weights) * BITMAP_WORDS + (
        (hashes >> 6) % BITMAP_WORDS
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, np.uint64(1) << (hashes & 63))
    columns = {
        "node": nodes,
        "size": sizes[starts],
        "own": sizes[starts] - np.add.reduceat(weights, starts),
        "bitmap": to_list_array(
            bitmaps.ravel().view(np.int64), np.arange(len(offsets)) * BITMAP_WORDS
        ),
        "shared": to_list_array(shingles, offsets),
        "weights": to_list_array(weights, offsets),
        "first": prefixes[0],
        "rests": suffix_weights[0],
        "prefixes": to_list_array(
            pa.concat_arrays(prefixes).take(set_major_order),
            np.arange(len(offsets)) * (num_orderings - 1),
        ),
    }
    return pa.table(columns)


def intersection_weight(
    bundles: Column, weights: Column, other_bundles: Column
) -> Column:
    """Sum the `weights` of the `bundles` that also occur in `other_bundles`, which must be sorted ascending."""

    def sum_shared_weights(
        bundles: pa.Array, weights: pa.Array, other_bundles: pa.Array
    ) -> pa.Array:
        pairs = zip(*map(_to_numpy_arrays, (bundles, weights, other_bundles)))
        return pa.array(
            [
                weight[search_sorted(right, left) >= 0].sum()
                for left, weight, right in pairs
            ],
            pa.int64(),
        )

    return arrow_udf(sum_shared_weights, "long")(bundles, weights, other_bundles)


def _to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]
