"""Tests for sequence packing: no lost or duplicated tokens, contiguous sequences, and sum-of-squares placement."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_clean_text,
    read_documents,
    with_conflicting_columns,
)
from tomescope.llm import queries
from tomescope.llm.packing import (
    TOKENIZER_FILE,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_sequences,
)
from tomescope.llm.vocabularies import read_vocabulary
from tomescope.llm.word_encoder import WordEncoder


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sequence_sizes(pieces) -> list[int]:
    """Return the size of each sequence, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


@pytest.mark.parametrize(
    "cache",
    [{}, {"cache_cells": 50, "cache_ids": 3000}],
    ids=["roomy cache", "tiny cache"],
)
def test_word_encoder_matches_full_text_tokenization(ids_of, cache):
    rng = random.Random(10)
    encoder = WordEncoder(read_vocabulary(TOKENIZER_FILE), **cache)
    fragments = [" ", " ", "\n", "\n", "\t", "\u00a0", "\u2003", "\x85", "\x1c", "\x00"]
    fragments += ["the", "'s", "1", "!", ".", ",", "é", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(9000)]
    for batch in (
        ["", ""],
        *(texts[i : i + 30] for i in range(0, 6000, 30)),
        texts[6000:],
        ["a"],
    ):
        assert [ids.tolist() for ids in encoder.encode(pa.array(batch))] == list(
            map(ids_of, batch)
        )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(loads: list[int]) -> int:
        return sum(count**2 for load, count in Counter(loads).items() if 0 < load < 20)

    rng, packer, loads = (
        random.Random(11),
        SumOfSquaresPacker(20, max_padding=1000),
        [0],
    )
    for _ in range(300):
        size = rng.randint(1, 19)
        candidates = [
            [*loads[:i], load + size, *loads[i + 1 :]]
            for i, load in enumerate(loads)
            if load + size <= 20
        ]
        ((length, window, offset),) = packer.place(size)
        assert (length, offset) == (size, loads[window])
        loads[window] += size
        assert sum_of_squares(loads) == min(map(sum_of_squares, candidates))
        loads += [0] * (loads[-1] > 0)


def test_splits_items_that_do_not_fit_together_to_limit_padding():
    packer = SumOfSquaresPacker(1024, max_padding=0.005)
    assert all(
        sum(length for length, _, _ in packer.place(600)) == 600 for _ in range(5000)
    )
    assert packer.n_windows * 1024 < 1.006 * 5000 * 600


def test_packs_every_token_of_edge_case_and_long_documents(spark, ids_of):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_clean_text(random.Random(12), 30_000)),
        (2, " a" * 63),
        (3, " a" * 64),
    ]
    pieces = pack_sequences(
        with_conflicting_columns(create_documents_df(spark, documents)), capacity=64
    ).collect()
    assert max(sequence_sizes(pieces)) == 64
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in [(doc_id, [*ids_of(text), 0]) for doc_id, text in documents]
        for position, token in enumerate(ids)
    )


def test_query_packs_every_token_with_little_padding(spark, medium_dir, ids_of):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    tokens_by_doc = {
        doc_id: [*ids_of(text), 0] for doc_id, text in read_documents(medium_dir)
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    sizes = sequence_sizes(pieces)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert max(sizes) == 1024 and sum(sizes) > 0.99 * 1024 * len(sizes)


@pytest.mark.parametrize(("text", "n_pads"), [("a b", 13), ("a b c", 0)])
def test_sequences_are_padded_unless_size_is_power_of_two(spark, ids_of, text, n_pads):
    (sequence,) = assemble_sequences(
        pack_sequences(create_documents_df(spark, [(1, text)]), 16), 16, pad_id=7
    ).collect()
    assert sequence.ids == as_bytes([*ids_of(text), 0, *[7] * n_pads])


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(spark):
    assert pack_sequences(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        pack_sequences(
            create_documents_df(spark, []), tokenizer_file="word_bpe_49k.json"
        )
