"""Batch-encode texts with a byte-level BPE from the `tokenizers` library, deduplicating words before tokenizing."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tomescope.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    concat_ranges,
    get_bytes_and_offsets,
    segment_offsets,
)

_WORDS_PER_CALL = 512
_CACHE_CELLS = 1 << 20
_CACHE_IDS = 1 << 22
_KEY_BYTES = 24
# Lookup table indexed by the last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = np.zeros(1 << 16, bool)
_MULTIBYTE_SPACE_SUFFIXES[
    [
        int.from_bytes(c.encode()[-2:], "big")
        for c in map(chr, range(0x80, 0x3001))
        if c.isspace()
    ]
] = True


def validate_byte_level_tokenizer(tokenizer_json: bytes) -> None:
    """Raise ValueError for tokenizers where encoding word by word can differ from encoding the whole text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config.get("normalizer")
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normaliser, prefix space or added words"
        )


class WordEncoder:
    """Caching encoder that produces the same token IDs as tokenizing whole texts, several times faster.

    Texts are split into words only at boundaries that no token can span. Words are looked up by their raw bytes in a
    direct-mapped cache of about 45 MB, and only cache misses are tokenized. Special token strings in the input are
    encoded as ordinary text.
    """

    def __init__(
        self,
        tokenizer_json: bytes,
        cache_cells: int = _CACHE_CELLS,
        cache_ids: int = _CACHE_IDS,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.fromiter(map(len, tokens), np.int64)

        self.keys = np.zeros((cache_cells, _KEY_BYTES // 8), np.uint64)
        self.starts = np.zeros(cache_cells, np.int32)
        self.counts = np.zeros(cache_cells, np.uint8)
        self.ids = np.zeros(cache_ids, np.uint32)
        self.n_ids = 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs for each text. Texts must be valid UTF-8."""
        words, text_offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        token_ids = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return np.split(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[text_offsets[1:-1]],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for an array of distinct words, tokenizing any cache misses.

        The cache key is a word's bytes followed by its length. Words too long to fit in a key are never cached.
        """
        data, offsets = get_bytes_and_offsets(words)
        if self.n_ids + len(data) > len(self.ids):
            self.counts[:], self.n_ids = 0, 0
            self.ids = np.zeros(max(len(self.ids), len(data)), np.uint32)
        key_lengths = np.diff(offsets) * (np.diff(offsets) < _KEY_BYTES)
        key_bytes = np.zeros((len(words), _KEY_BYTES), np.uint8)
        key_bytes[np.arange(_KEY_BYTES) < key_lengths[:, None]], key_bytes[:, -1] = (
            data[concat_ranges(offsets[:-1], key_lengths)],
            key_lengths,
        )
        keys = key_bytes.view(np.uint64)
        slots = mix64(np.polyval(keys.T, GOLDEN_RATIO_64)) % np.uint64(len(self.keys))

        starts = self.starts[slots].astype(np.int64)
        counts = self.counts[slots].astype(np.int64)
        misses = np.flatnonzero((counts == 0) | (self.keys[slots] != keys).any(axis=1))
        token_ids, counts[misses] = self._tokenize(words.take(misses))
        starts[misses] = self.n_ids + segment_offsets(counts[misses])
        self.ids[self.n_ids : self.n_ids + len(token_ids)] = token_ids
        self.n_ids += len(token_ids)

        cacheable_misses = misses[key_lengths[misses] > 0]
        target_slots, first_indices = np.unique(
            slots[cacheable_misses], return_index=True
        )
        to_insert = cacheable_misses[first_indices]
        (
            self.keys[target_slots],
            self.starts[target_slots],
            self.counts[target_slots],
        ) = (keys[to_insert], starts[to_insert], counts[to_insert])
        return to_list_array(self.ids[concat_ranges(starts, counts)], counts)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and the token count per word."""
        id_chunks = [np.empty(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        token_ids = np.concatenate(id_chunks)
        return token_ids, np.diff(
            np.searchsorted(
                np.cumsum(self.token_bytes[token_ids]),
                get_bytes_and_offsets(words)[1],
                side="right",
            )
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all words and each text's start offset in it, plus a final end offset.

    A word starts at a space or line feed not preceded by whitespace, or at a comma or period preceded by a-z.
    """
    data, offsets = get_bytes_and_offsets(texts)
    previous, current = data[:-1], data[1:]
    space_offsets = (
        np.flatnonzero(((current == 0x20) | (current == 0x0A)) & (previous > 0x20)) + 1
    )
    follows_multibyte_space = _MULTIBYTE_SPACE_SUFFIXES[
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary[space_offsets[~follows_multibyte_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
