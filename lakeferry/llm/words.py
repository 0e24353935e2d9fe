"""Split and hash batches of texts inside tasks, with Arrow and NumPy. Texts here are never null."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A task's memory follows this much text, or its longest text if that is longer.
_CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 64

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class TokenizedBatch(NamedTuple):
    """The words of a batch: those of text `i` are `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def iter_chunk_slices(values: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive ranges of a batch of texts or byte strings, each of about `size` bytes."""
    ends = np.cumsum(
        pc.binary_length(values).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(values)])
    )


def first_column_chunks(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """The first column of a task's batches, chunk by chunk."""
    return (
        batch[0][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[0], size)
    )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """A column function from `compute`, which gives one value for each text of a chunk."""

    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(in_chunks, returns)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """The runs of characters other than ASCII white space, with A-Z in lower case."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    filled = pc.binary_length(parts.values).to_numpy() > 0
    encoded = pc.dictionary_encode(
        parts.values if filled.all() else parts.values.filter(filled)
    )
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(filled)[parts.offsets.to_numpy()],
    )


def split_terms(texts: pa.Array) -> TokenizedBatch:
    """Like `split_words`, but ASCII punctuation also separates, and all letters are in lower case.

    `distinct` may then hold a term more than once.
    """
    content, offsets = text_bytes(texts)
    words = split_words(
        to_string_array(content.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def hash_words(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rehash(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Another, independent hash for each seed. The constants are those of the SplitMix64 generator."""
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % (1 << 64))
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or byte strings, and the offsets of each in them."""
    wide = values.cast(pa.large_binary())
    _, offsets, content = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `text_bytes`, for UTF-8 that is cut between characters."""
    return to_binary_array(np.frombuffer(content, np.uint8), offsets).view(pa.string())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each run of `values`, without a copy."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each run of `values` as a list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each run in ascending order, and their offsets. `values` is overwritten."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def search_sorted(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in the ascending array `known`, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[places] == wanted, places, -1)
