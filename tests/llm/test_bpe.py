"""Tests that BPE encoding matches tiktoken on unsegmented text and that decoding round-trips exactly."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    create_documents_df,
    generate_clean_text,
    read_documents,
    with_conflicting_columns,
)
from tomescope.llm import bpe, queries
from tomescope.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tomescope.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def ids_of():
    lines = map(bytes.split, read_vocabulary(bpe.RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_segmentation_does_not_change_token_ids(ids_of):
    rng = random.Random(8)
    codec = bpe.RankCodec(read_vocabulary(bpe.RANK_FILE), segment_chars=3)
    fragments = [" ", " ", "\n", "\n", "\t", "\r", "\u00a0", "\u3000", "\x1c", "\x85"]
    fragments += ["the", "'s", "'", "12", "!", "é", "📦"]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert codec.encode(text).tobytes() == ids_of(text)


def test_long_text_without_segment_boundaries_round_trips():
    codec = bpe.RankCodec(read_vocabulary(bpe.RANK_FILE))
    for text in (" " * 1_100_000 + "x", "ab" * 300_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_encodes_and_decodes_edge_case_and_long_documents(spark, ids_of):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a<|endoftext|>b"),
        (2, generate_clean_text(random.Random(9), 50_000)),
    ]
    actual = row_multiset(
        bpe.decode(
            bpe.encode(with_conflicting_columns(create_documents_df(spark, documents)))
        )
    )
    assert actual == Counter(
        (doc_id, ids_of(text), (text or "").encode()) for doc_id, text in documents
    )


def test_query_returns_digests_for_every_document(spark, small_dir, ids_of):
    expected = Counter(
        (
            doc_id,
            len(ids_of(text)) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (ids_of(text), text.encode())
            ),
        )
        for doc_id, text in read_documents(small_dir)
    )
    assert row_multiset(queries.encoding_digests(spark, small_dir)) == expected


def test_partial_utf8_character_decodes_to_raw_bytes(spark, ids_of):
    df = create_literal_df(
        spark,
        enumerate([ids_of("📦")[:4], ids_of("📦")[4:], None]),
        "doc_id long, ids binary",
    )
    head, tail, null_result = (
        row.decoded for row in bpe.decode(df).orderBy("doc_id").collect()
    )
    assert head and tail and head + tail == "📦".encode() and null_result is None


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(create_documents_df(spark, []))).isEmpty()


def test_read_vocabulary_requires_path_or_tokenizer_dir(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        read_vocabulary(bpe.RANK_FILE)
