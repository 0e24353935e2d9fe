"""Blocked Bloom filters over 64-bit hashes, built and probed using only DataFrame functions.

A hash selects one 64-bit word and one of 15 cells in each of the word's four interleaved lanes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_element_at,
    try_sum,
    when,
    xxhash64,
)

from lakeferry.llm.scratch import materialize_result

# Maximum size of a broadcast filter. The false positive rate is 1% at 160 million hashes and rises beyond that.
MAX_FILTER_BYTES = 256 << 20

_LANES = range(4)
_CELLS = 15
_LOW_BIT_OF_EACH_CELL = int("1" * _CELLS, 16)
_COUNTER_LIMIT = 15
_ROWS_PER_COUNTING_WORD = 4
_ENTRIES_PER_WORD = 2
_WORDS_PER_PAGE = 64


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    pages: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of all hashes in `df`. Scans `df` twice."""
        num_words = _word_count(df.count(), max_bytes)
        return cls._folded(
            df.select(hash_col.alias("word"), _mask(hash_col).alias("bits")), num_words
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of the hashes that occur more than once in `df`.

        Rows are aggregated into the four-bit counters of a counting Bloom filter, which stays distributed.
        Only cells with a count of at least two are kept, and only in words where every lane has such a cell.
        """
        num_counting_words = _round_up_to_power_of_two(
            df.count() // _ROWS_PER_COUNTING_WORD
        )
        counters = df.groupBy(
            pmod(hash_col, lit(num_counting_words)).alias("word")
        ).agg(
            count("*").alias("rows"),
            bit_or(_mask(hash_col)).alias("seen"),
            *(try_sum(_bit(hash_col, lane, 0)).alias(f"lane{lane}") for lane in _LANES),
        )
        repeated_cells = [_cells_above_one(col(f"lane{lane}")) for lane in _LANES]
        interleaved = reduce(
            Column.bitwiseOR, (shiftleft(repeated_cells[lane], lane) for lane in _LANES)
        )
        may_overflow = col("rows") > _COUNTER_LIMIT
        repeats = counters.filter(may_overflow | (least(*repeated_cells) > 0)).select(
            "word", when(may_overflow, col("seen")).otherwise(interleaved).alias("bits")
        )
        repeats = materialize_result(repeats, "bloom")
        return cls._folded(
            repeats, min(num_counting_words, _word_count(repeats.count(), max_bytes))
        )

    @classmethod
    def _folded(cls, entries: DataFrame, num_words: int) -> BloomFilter:
        merged = entries.groupBy(pmod("word", lit(num_words)).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        bits_by_offset = map_from_entries(
            collect_list(struct(_page_offset(col("word")), "bits"))
        )
        sparse = merged.groupBy(_page_index(col("word"), num_words).alias("page")).agg(
            bits_by_offset.alias("filled")
        )
        offsets = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
        dense = transform(
            offsets, lambda offset: coalesce(try_element_at("filled", offset), lit(0))
        )
        return cls(sparse.select("page", dense.alias("page_words")), num_words)

    def probe(self, df: DataFrame, *hash_cols: Column) -> DataFrame:
        """Add a `suspect` column, true if the filter may contain any of the row's hashes. Does not shuffle `df`."""
        df = df.withColumn("suspect", lit(False))
        for hash_col in hash_cols:
            joined = df.join(
                broadcast(self.pages),
                _page_index(hash_col, self.words) == col("page"),
                "left",
            )
            bits = coalesce(get("page_words", _page_offset(hash_col)), lit(0))
            mask = _mask(hash_col)
            might_contain = bits.bitwiseAND(mask) == mask
            df = joined.withColumn("suspect", col("suspect") | might_contain).drop(
                "page", "page_words"
            )
        return df


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup_df` and definite non-matches, which can skip the join."""
    probed = BloomFilter.of(lookup_df, xxhash64(key)).probe(df, xxhash64(key))
    return probed.filter("suspect").drop("suspect"), probed.filter("NOT suspect").drop(
        "suspect"
    )


def _round_up_to_power_of_two(num_words: int) -> int:
    return max(_WORDS_PER_PAGE, 1 << max(num_words - 1, 0).bit_length())


def _word_count(num_entries: int, max_bytes: int) -> int:
    return min(
        _round_up_to_power_of_two(num_entries // _ENTRIES_PER_WORD),
        _round_up_to_power_of_two(max_bytes // 16 + 1),
    )


def _page_index(hash_col: Column, num_words: int) -> Column:
    return floor(pmod(hash_col, lit(num_words)) / _WORDS_PER_PAGE)


def _page_offset(hash_col: Column) -> Column:
    return pmod(hash_col, lit(_WORDS_PER_PAGE)).cast("int")


def _bit(hash_col: Column, lane: int, bit_offset: int) -> Column:
    cell = pmod(xxhash64(hash_col, lit(lane)), lit(_CELLS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), cell * 4 + bit_offset)


def _mask(hash_col: Column) -> Column:
    return reduce(Column.bitwiseOR, (_bit(hash_col, lane, lane) for lane in _LANES))


def _cells_above_one(counters: Column) -> Column:
    high_bits = reduce(
        Column.bitwiseOR, (shiftright(counters, bit) for bit in (1, 2, 3))
    )
    return high_bits.bitwiseAND(_LOW_BIT_OF_EACH_CELL)
