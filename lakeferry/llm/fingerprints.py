"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon holds the terms whose inverse document frequency (IDF) is within a range, which excludes both ubiquitous
terms and rare noise. A fingerprint has one hash for each of 64 subsets of the lexicon, computed over the text's sorted
distinct terms in that subset, or null if it has none. The first subset is the whole lexicon, so comparing first hashes
is the classic I-Match test. Each subsequent subset is sampled independently and is an eighth smaller, so that texts of
any length have some subsets that are unaffected by an edit.

Terms are split on whitespace and ASCII punctuation, lowercased, and represented by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    log,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from lakeferry.functions.sql import quoted
from lakeferry.llm.columns import sanitize_text, unwrap_rows, wrap_rows
from lakeferry.llm.counting import count_keys
from lakeferry.llm.scratch import materialize_result
from lakeferry.llm.words import (
    search_sorted,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    make_text_udf,
    concat_ranges,
    rehash,
    sorted_sets,
    split_terms,
)

SUBSETS = 64

_SHRINKAGE = 0.875
# Texts with fewer lexicon terms are fingerprinted using all their terms; otherwise unrelated short texts would match.
_MIN_TERMS = 5


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of term hashes (`key`), plus a sorted array of them if the lexicon is small enough to broadcast."""

    terms: DataFrame
    in_memory: Broadcast | None


def build_lexicon(
    docs: DataFrame,
    *,
    min_idf: float = math.log(20),
    max_idf: float = math.log(20_000),
    max_broadcast_terms: int = 1 << 22,
    text_column: str = "text",
) -> Lexicon:
    """Build a lexicon of the terms whose corpus-wide IDF, `ln(rows / rows with the term)`, is in [min_idf, max_idf].

    Regardless of corpus size, the number of terms is at most `exp(max_idf)` times the mean number of terms per text.
    """

    def count_doc_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms, codes, _ = _term_sets(texts)
        return terms, np.bincount(codes, minlength=len(terms))

    counts = count_keys(
        docs.select(sanitize_text(text_column).alias("text")), count_doc_frequencies
    )
    idf = log(docs.count() / col("count"))
    terms = materialize_result(
        counts.filter(idf.between(min_idf - 1e-12, max_idf + 1e-12)).select("key"),
        "lexicon",
    )
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    return Lexicon(
        terms,
        docs.sparkSession.sparkContext.broadcast(
            np.sort(terms.toArrow()["key"].to_numpy())
        ),
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    text_column: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add or replace the column `into` with a fingerprint of each full text, as an array of 64 hashes.

    Equal texts have equal fingerprints. Null or empty text gives an all-null fingerprint, and empty input gives an
    empty result. No shuffle is needed unless the lexicon is too large to broadcast, in which case a join produces
    the same result.
    """
    if lexicon.in_memory is None:
        return _add_fingerprints_by_join(docs, lexicon.terms, text_column, into)
    broadcast_terms = lexicon.in_memory

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        terms, codes, offsets = _term_sets(texts)
        return _compute_fingerprints(
            terms, search_sorted(broadcast_terms.value, terms) >= 0, codes, offsets
        )

    return docs.withColumn(
        into,
        make_text_udf(fingerprint_batch, "array<long>")(sanitize_text(text_column)),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' fingerprinted terms. Only equal fingerprints score 1.

    At similarity J, about `log(1 - J) / log(0.875)` hashes match. The estimate inverts this formula and normalizes
    for the number of subsets that are non-empty in either text.
    """

    def estimate(flags: Column) -> Column:
        return 1 - F.pow(lit(_SHRINKAGE), size(F.filter(flags, lambda flag: flag)))

    matches = zip_with(left, right, lambda x, y: x == y)
    non_empty = zip_with(left, right, lambda x, y: x.isNotNull() | y.isNotNull())
    return coalesce(try_divide(estimate(matches), estimate(non_empty)), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as colon-separated hexadecimal hashes, with nulls as empty strings."""
    return lower(
        array_join(
            transform(fingerprint, lambda subset_hash: F.hex(subset_hash)), ":", ""
        )
    )


def _term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted term hashes, each text's sorted distinct indices into them, and the per-text offsets."""
    words = split_terms(texts)
    terms, inverse_indices = np.unique(
        hash_words(words.distinct).view(np.int64), return_inverse=True
    )
    return terms, *sorted_sets(
        inverse_indices.astype(np.int32)[words.codes], words.offsets
    )


def _compute_fingerprints(
    terms: np.ndarray, in_lexicon: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    term_mask = in_lexicon[codes]
    below_min_terms = np.diff(lengths_to_offsets(term_mask)[offsets]) < _MIN_TERMS
    term_mask[
        concat_ranges(offsets[:-1][below_min_terms], np.diff(offsets)[below_min_terms])
    ] = True
    hashes = terms.view(np.uint64)[codes[term_mask]]
    offsets = lengths_to_offsets(term_mask)[offsets]

    fingerprints = np.zeros((len(below_min_terms), SUBSETS), np.uint64)
    for subset in range(SUBSETS):
        members = np.flatnonzero(
            rehash(hashes, subset) >> 11 < int(_SHRINKAGE**subset * (1 << 53))
        )
        buffer, bounds = (
            hashes[members].tobytes(),
            np.searchsorted(members, offsets) * hashes.itemsize,
        )
        text_indices = np.flatnonzero(np.diff(bounds))
        spans = zip(bounds[text_indices].tolist(), bounds[text_indices + 1].tolist())
        fingerprints[text_indices, subset] = [
            xxhash.xxh3_64_intdigest(buffer[start:end], subset) | 1
            for start, end in spans
        ]
    return to_list_array(
        pa.array(fingerprints.ravel().view(np.int64), mask=fingerprints.ravel() == 0),
        np.arange(len(offsets)) * SUBSETS,
    )


def _add_fingerprints_by_join(
    docs: DataFrame, lexicon: DataFrame, text_column: str, into: str
) -> DataFrame:
    def list_terms(texts: pa.Array) -> pa.Array:
        terms, codes, offsets = _term_sets(texts)
        return to_list_array(terms[codes], offsets)

    def fingerprint_batch(flagged_terms: pa.Array) -> pa.Array:
        keys, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in flagged_terms.flatten().flatten()
        )
        return _compute_fingerprints(
            keys,
            in_lexicon,
            np.arange(len(keys)),
            lengths_to_offsets(flagged_terms.value_lengths().to_numpy()),
        )

    wrapped = wrap_rows(docs, text=sanitize_text(text_column)).withColumn(
        "digest", sha2("text", 256)
    )
    texts = wrapped.select("digest", "text").dropDuplicates(["digest"])
    terms = texts.select(
        "digest",
        explode_outer(make_text_udf(list_terms, "array<long>")("text")).alias("key"),
    )
    flagged_terms = terms.join(lexicon.withColumn("listed", lit(True)), "key", "left")
    term = when(col("key").isNotNull(), struct("key", col("listed").isNotNull()))
    term_sets = flagged_terms.groupBy("digest").agg(
        sort_array(collect_list(term)).alias("terms")
    )
    fingerprints = materialize_result(
        term_sets.select(
            "digest",
            arrow_udf(fingerprint_batch, "array<long>")("terms").alias("parts"),
        ),
        "fingerprints",
    )
    joined = wrapped.drop("text").join(fingerprints, "digest")
    return unwrap_rows(
        joined.withColumn("row", col("row").withField(quoted(into), col("parts")))
    )
