"""Score texts with a hidden Markov language model trained on a full corpus using Baum-Welch.

Texts are tokenized into words, with A-Z lowercased, followed by an end token; nulls are treated as empty. A state
emits a symbol, which emits one of its tokens in proportion to the token's count plus 0.5 (additive smoothing). The
most frequent tokens each get a dedicated symbol. The rest are bucketed into suffix symbols by their last two
characters, with one unseen token reserved per bucket. The HMM parameters therefore have a fixed size, while the
vocabulary grows with the corpus and stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from lakeferry.frames import column_named
from lakeferry.llm import hmm
from lakeferry.llm.columns import sanitize_text
from lakeferry.llm.counting import count_keys
from lakeferry.llm.hmm import Hmm
from lakeferry.llm.scratch import materialize_result, temporary_tables
from lakeferry.llm.words import (
    TokenizedBatch,
    to_binary_array,
    search_sorted,
    first_column_chunks,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    make_text_udf,
    split_words,
    text_bytes,
)

# Words never contain spaces, so this cannot collide with a real word.
_END_TOKEN = " "
_SUFFIX_SYMBOLS = 1024
_LOCAL_SCORES_SCHEMA = "struct<n_tokens:long,n_known:long,log_counts:double,log_rest:double,rare_tokens:array<long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` maps 64-bit token hashes (`key`) to their `count`; other fields are fixed-size."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    own_symbols: np.ndarray
    symbol_mass: np.ndarray
    states: Hmm


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 12,
    iterations: int = 6,
    own_symbols: int = 3072,
    seed: int = 0,
    text_column: str = "text",
) -> LanguageModel:
    """Build the vocabulary and run Baum-Welch on all tokens, summing expected counts per task and then across tasks.

    All rows are used, including duplicates. Training restarts the Markov chain every 512 tokens. Empty input produces
    a model with a uniform distribution over symbols.
    """
    if states < 1 or not 0 <= own_symbols <= (1 << 16) - _SUFFIX_SYMBOLS:
        raise ValueError("a model needs a state, and at most 65,536 symbols")
    texts = docs.select(sanitize_text(text_column).alias("text"))
    vocabulary = materialize_result(count_keys(texts, _count_tokens), "vocabulary")
    total_tokens, distinct_tokens = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    dedicated_keys, _ = _get_most_frequent_tokens(vocabulary, own_symbols)
    num_symbols = len(dedicated_keys) + _SUFFIX_SYMBOLS

    def encode(chunk: pa.Array) -> pa.Array:
        tokenized = _tokenize(chunk)
        return to_binary_array(
            _keys_to_symbols(_hash_tokens(tokenized.distinct), dedicated_keys)[
                tokenized.codes
            ],
            tokenized.offsets,
        )

    def compute_symbol_mass(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.bincount(
                _keys_to_symbols(batch["key"].to_numpy(), dedicated_keys),
                batch["count"].to_numpy() + 0.5,
                num_symbols,
            )

    symbol_mass = _sum_over_tasks(vocabulary, compute_symbol_mass, (num_symbols,))
    symbol_mass[len(dedicated_keys) :] += 0.5
    model = hmm.initial_model(symbol_mass / symbol_mass.sum(), states, seed)
    with temporary_tables(docs, "symbols") as store:
        sequences = store(
            texts.select(make_text_udf(encode, "binary")("text").alias("symbols"))
        )
        for _ in range(iterations):
            model = hmm.reestimate(
                _expected_counts(sequences, model), symbol_mass / symbol_mass.sum()
            )
    return LanguageModel(
        vocabulary, total_tokens, distinct_tokens, dedicated_keys, symbol_mass, model
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    broadcast_tokens: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `unigram_score` and `score` of each input row.

    `score` is the exact log10 probability of the full text under the model; `unigram_score` uses token counts only.
    Counts for at most `broadcast_tokens` of the most frequent training tokens are sent to each task. The remaining,
    rare tokens are looked up with a join. Ids may be null or duplicated, other columns are ignored, and empty input
    produces an empty result.
    """
    frequent_keys, frequent_counts = _get_most_frequent_tokens(
        model.vocabulary, broadcast_tokens
    )
    log_counts = np.append(np.log10(frequent_counts + 0.5), 0)
    dedicated_keys = model.own_symbols
    log_mass = np.log10(model.symbol_mass)
    hmm_model = model.states

    def score_locally(chunk: pa.Array) -> pa.Array:
        _, codes, offsets = tokenized = _tokenize(chunk)
        keys = _hash_tokens(tokenized.distinct)
        symbols = _keys_to_symbols(keys, dedicated_keys)[codes]
        indices = search_sorted(frequent_keys, keys)[codes]
        rare_offsets = lengths_to_offsets(indices < 0)[offsets]
        starts = offsets[:-1]
        fields = {
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": np.add.reduceat(log_counts[indices], starts),
            "log_rest": hmm.log10_likelihoods(hmm_model, symbols, offsets)
            - np.add.reduceat(log_mass[symbols], starts),
            "rare_tokens": to_list_array(keys[codes[indices < 0]], rare_offsets),
        }
        return pa.record_batch(fields).to_struct_array()

    local_scores = make_text_udf(score_locally, _LOCAL_SCORES_SCHEMA)(
        sanitize_text(text_column)
    )
    partial_scores = docs.select(
        column_named(id_column).alias("id"), local_scores.alias("local")
    )
    partial_scores = materialize_result(
        partial_scores.select(
            "id", "local.*", monotonically_increasing_id().alias("serial")
        ),
        "scores",
    )
    rare_counts = partial_scores.select(
        "serial", explode("rare_tokens").alias("key")
    ).join(model.vocabulary, "key")
    rare_counts = rare_counts.groupBy("serial").agg(
        count("*").alias("found"), F.sum(log10(col("count") + 0.5)).alias("logs")
    )

    num_known = col("n_known") + coalesce("found", lit(0))
    log_count_sum = (
        col("log_counts")
        + coalesce("logs", lit(0.0))
        + (col("n_tokens") - num_known) * math.log10(0.5)
    )
    log_total = math.log10(model.tokens + 0.5 * (model.distinct_tokens + 1))
    return partial_scores.join(rare_counts, "serial", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        num_known.alias("n_known"),
        (log_count_sum - col("n_tokens") * log_total).alias("unigram_score"),
        (log_count_sum + col("log_rest")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    distinct_words, codes, offsets = split_words(texts)
    distinct_tokens = pa.concat_arrays(
        [distinct_words, pa.array([_END_TOKEN], distinct_words.type)]
    )
    return TokenizedBatch(
        distinct_tokens,
        np.insert(codes, offsets[1:], len(distinct_words)),
        offsets + np.arange(len(offsets)),
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash each token, storing its suffix bucket in the low bits so the symbol can be derived from the key alone."""
    suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(tokens, -2))
    low_bits = (hash_words(suffixes.dictionary) % _SUFFIX_SYMBOLS)[
        suffixes.indices.to_numpy()
    ]
    return (hash_words(tokens) * _SUFFIX_SYMBOLS + low_bits).view(np.int64)


def _keys_to_symbols(keys: np.ndarray, dedicated_keys: np.ndarray) -> np.ndarray:
    indices = search_sorted(dedicated_keys, keys)
    return np.where(
        indices >= 0, indices, len(dedicated_keys) + keys % _SUFFIX_SYMBOLS
    ).astype(np.uint16)


def _count_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokenized = _tokenize(texts)
    return _hash_tokens(tokenized.distinct), np.bincount(tokenized.codes)


def _get_most_frequent_tokens(
    vocabulary: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of up to `limit` most frequent tokens, in ascending key order.

    Tokens with equal counts are either all included or all excluded.
    """
    cumulative_tokens = F.sum("tokens").over(Window.orderBy(desc("count")))
    histogram = (
        vocabulary.groupBy("count")
        .agg(count("*").alias("tokens"))
        .withColumn("tokens", cumulative_tokens)
    )
    (min_count,) = histogram.filter(col("tokens") <= limit).agg(F.min("count")).first()
    table = vocabulary.filter(col("count") >= lit(min_count)).toArrow().sort_by("key")
    return table["key"].to_numpy(), table["count"].to_numpy()


def _expected_counts(sequences: DataFrame, model: Hmm) -> Hmm:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for data, offsets in map(text_bytes, first_column_chunks(batches, 1 << 20)):
            yield hmm.expected_counts(
                model, data.view(np.uint16), offsets // 2
            ).stacked()

    return Hmm.unstacked(
        _sum_over_tasks(sequences, compute_partial_counts, model.stacked().shape)
    )


def _sum_over_tasks(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays yielded by `compute`. Partial sums are shuffled by index, so only the total reaches the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(compute(batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sum),
                "value": partial_sum[partial_sum != 0],
            }
        )

    table = (
        rows.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[table[0].to_numpy()] = table[1].to_numpy()
    return total
