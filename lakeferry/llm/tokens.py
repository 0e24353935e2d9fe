"""Encode batches of texts as token ids within a Spark task, using a `tokenizers` file."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lakeferry.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
    to_string_array,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 24

# The leading UTF-8 bytes of all possible whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Encodes texts as token ids, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        encode = self.tokenizer.encode_batch_fast
        encoded = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            list(map(len, encoded))
        )


class WordEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster by caching them per word. See `select_encoder_class`."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        super().__init__(tokenizer_json, special_as_text)
        vocabulary = self.tokenizer.get_vocab()
        self._bytes_by_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_by_id[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = text_bytes(texts)
        is_boundary = _word_boundary_mask(content)
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_string_array(content, boundaries))
        cache_indices = self._places(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._known, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.empty(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding any words that are not yet cached."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        self._add(uncached_words)
        return cache_indices

    def _add(self, words: pa.Array) -> None:
        """Encode and cache words, several per tokenizer call, using token byte lengths to split the ids by word."""
        content, offsets = text_bytes(words)
        joins_previous = _word_boundary_mask(content)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        token_ids, _ = super().encode(
            to_string_array(content, offsets[~joins_previous])
        )
        ends = len(self._ids) + np.searchsorted(
            lengths_to_offsets(self._bytes_by_id[token_ids]), offsets[1:]
        )
        self._known = pa.concat_arrays([self._known, words])
        self._ids, self._offsets = np.concatenate(
            [self._ids, token_ids]
        ), np.concatenate([self._offsets, ends])


def select_encoder_class(tokenizer_json: str) -> type[Encoder]:
    """Return `WordEncoder` for plain byte-level BPE, where no token crosses a word's leading space, else `Encoder`."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and all(map(_is_intra_word_token, config["added_tokens"]))
    )
    return WordEncoder if is_plain_bpe else Encoder


def _is_intra_word_token(added: dict) -> bool:
    return all("!" <= character <= "~" for character in added["content"]) and not (
        added["lstrip"] or added["rstrip"]
    )


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a byte that cannot start whitespace. The mask has an extra entry for the end offset."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & ~_MAY_START_SPACE[content[1:]]
    return is_boundary
