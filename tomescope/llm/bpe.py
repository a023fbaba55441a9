"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token IDs are stored in binary columns as little-endian uint32 values, the layout that training code memory-maps.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tomescope.llm.arrays import slice_batches
from tomescope.llm.columns import text_or_empty
from tomescope.llm.vocabularies import read_vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenisation pattern used to build the rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 1 << 16

# Splitting here is safe: SPLIT_PATTERN has no lookbehind, and no match crosses from non-whitespace into whitespace.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


class RankCodec:
    """Encodes and decodes individual texts within a task. The rank file is parsed lazily."""

    def __init__(self, rank_file: bytes, segment_chars: int = SEGMENT_CHARS):
        self.rank_file = rank_file
        self.segment_chars = segment_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self.rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def encode(self, text: str) -> np.ndarray:
        encoded_segments, start = [np.empty(0, "<u4")], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self.segment_chars)
            end = boundary.start() if boundary else len(text)
            encoded_segments.append(self._encode_segment(text[start:end]))
            start = end
        return np.concatenate(encoded_segments, dtype="<u4")

    def _encode_segment(self, segment: str) -> np.ndarray:
        if len(segment) <= 2 * self.segment_chars:
            return self._splitting.encode_to_numpy(segment, disallowed_special=())
        # Pre-tokenise oversized segments here, as they could overflow the stack in tiktoken's regex engine.
        matches = regex.findall(SPLIT_PATTERN, segment)
        return np.concatenate(
            [
                self._whole.encode_to_numpy(match, disallowed_special=())
                for match in matches
            ]
        )

    def decode(self, token_ids: np.ndarray) -> bytes:
        return self._splitting.decode_bytes(token_ids.tolist())


def encode(
    docs_df: DataFrame, rank_file: str = RANK_FILE, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenise each row's full text and return its `doc_id` and token `ids`, without a shuffle.

    Long texts are encoded in segments of about `segment_chars`, split only where the token IDs are unaffected. Special
    token strings are treated as ordinary text. Null and empty texts produce no tokens, and invalid UTF-8 is replaced
    with U+FFFD. Null `doc_id` values and duplicate rows are preserved, and other columns are dropped. Empty input
    produces an empty DataFrame.
    """
    ranks_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(rank_file)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RankCodec(ranks_broadcast.value, segment_chars)
        for batch in slice_batches(batches):
            token_ids = [
                codec.encode(text.decode(errors="replace")).tobytes()
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pa.array(token_ids, batch["text"].type),
                }
            )

    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids binary")


def decode(encoded_df: DataFrame, rank_file: str = RANK_FILE) -> DataFrame:
    """Decode each row's token IDs and return `doc_id`, `ids` and the raw `decoded` bytes, without a shuffle.

    The output is binary, so decoding is lossless even if the tokens end mid-character. Null `ids` decode to null,
    and an out-of-vocabulary ID fails the job. Other columns are dropped.
    """
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(rank_file)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RankCodec(ranks_broadcast.value)
        for batch in slice_batches(batches, "ids"):
            decoded = [
                token_ids and codec.decode(np.frombuffer(token_ids, "<u4"))
                for token_ids in batch["ids"].to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(decoded, batch["ids"].type))

    tokens_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return tokens_df.mapInArrow(
        decode_batches, "doc_id long, ids binary, decoded binary"
    )
