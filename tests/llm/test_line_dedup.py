"""Tests for line chunk deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    create_documents_df,
    random_words,
    generate_clean_text,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tomescope.llm import queries
from tomescope.llm.line_dedup import ChunkSettings, remove_repeated_chunks


def reference_chunk_spans(text: str) -> list[range]:
    """Return each chunk as a range of indices into the non-blank lines."""
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
    rolling_hashes, prev_hash = [], 0
    for i in nonblank_indices:
        line_hash = xxhash.xxh64_intdigest(lines[i].encode(), seed=42)
        unsigned_hash = line_hash ^ (prev_hash << 1 | prev_hash >> 63) % 2**64
        rolling_hashes.append(unsigned_hash - (unsigned_hash >> 63 << 64))
        prev_hash = line_hash
    starts, last_start = [0], 0
    for n in range(2, len(nonblank_indices) - 1):
        if rolling_hashes[n - 1] > rolling_hashes[n] <= rolling_hashes[n + 1]:
            if n == last_start + 1:
                starts.pop()
        elif n < last_start + 6:
            continue
        starts.append(n)
        last_start = n
    return [
        range(start, end)
        for start, end in zip(starts, [*starts[1:], len(nonblank_indices)])
        if end - start > 1
    ]


def reference_passages(text: str) -> dict[range, tuple[str, ...]]:
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
    spans = [
        range(n, n + 2) for n in range(len(nonblank_indices) - 1)
    ] + reference_chunk_spans(text)
    spans += [
        range(n, n + 1)
        for n, i in enumerate(nonblank_indices)
        if len(split_words(lines[i])) > 50
    ]
    return {
        span: tuple(lines[nonblank_indices[span[0]] : nonblank_indices[span[-1]] + 1])
        for span in spans
    }


def reference_line_dedup(documents, keep_first: bool = True) -> Counter:
    passage_counts = Counter(
        passage
        for _, text in documents
        for passage in reference_passages(text or "").values()
    )
    first_end_by_passage, rows = {}, Counter()
    sorted_documents = sorted(
        documents, key=lambda document: (document[0] is None, document[0] or 0)
    )
    for row_index, (doc_id, text) in enumerate(sorted_documents):
        duplicate_spans = set()
        for span, passage in reference_passages(text or "").items():
            first_end = first_end_by_passage.setdefault(passage, (row_index, span.stop))
            if (
                first_end <= (row_index, span.start)
                if keep_first
                else passage_counts[passage] > 1
            ):
                duplicate_spans.add(span)
        removed, chunks = set().union(*duplicate_spans), duplicate_spans.intersection(
            reference_chunk_spans(text or "")
        )
        removed_outside_chunks = removed.difference(*chunks)
        lines = (text or "").split("\n")
        nonblank_counts = accumulate(bool(split_words(line)) for line in lines)
        kept_lines = [
            line
            for line, count in zip(lines, nonblank_counts)
            if max(count - 1, 0) not in removed
        ]
        n_chunks = len(chunks) + sum(
            n - 1 not in removed_outside_chunks for n in removed_outside_chunks
        )
        rows[
            doc_id,
            "\n".join(kept_lines) if removed else text,
            n_chunks,
            len(lines) - len(kept_lines),
        ] += 1
    return rows


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_duplicate_and_long_documents_match_reference(spark, keep_first):
    rng = random.Random(13)
    passage = [*random_words(rng, 12), "", " ", "é📦\r"]
    dup_text = "\n".join(random_words(rng, 20))
    texts = [
        random_words(rng, rng.randrange(4)) + passage + random_words(rng, n % 3)
        for n in range(40)
    ]
    texts += [random_words(rng, 20_000) * 2, [""] * 50]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(map("\n".join, texts)),
        (50, dup_text),
        (50, dup_text),
        (None, dup_text),
    ]
    deduped_df = remove_repeated_chunks(
        with_conflicting_columns(create_documents_df(spark, documents)),
        keep_first=keep_first,
    )
    assert row_multiset(
        deduped_df, "doc_id", "text", "removed_chunks", "removed_lines"
    ) == reference_line_dedup(documents, keep_first)


def test_detects_duplicate_passage_at_any_offset(spark):
    rng = random.Random(14)
    passage = random_words(rng, 100)
    docs = create_documents_df(
        spark,
        [
            (offset, "\n".join(random_words(rng, offset) + passage))
            for offset in range(9)
        ],
    )
    first, *duplicates = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert first.removed_lines == 0 and all(
        row.removed_lines > 90 for row in duplicates
    )
    assert not any(set(row.text.split("\n")) & set(passage[9:]) for row in duplicates)


@pytest.mark.parametrize("keep_first", [True, False])
def test_fully_removes_short_duplicate_passages_between_unique_lines(spark, keep_first):
    rng, texts, expected = random.Random(17), [], []
    for n_lines in [2, 3, 4, 5, 6] * 5:
        passage = [generate_clean_text(rng, 27) for _ in range(n_lines)]
        for occurrence in range(8):
            prefix = random_words(rng, occurrence % 4)
            suffix = random_words(rng, occurrence % 3)
            texts.append("\n".join(prefix + passage + [""] * (occurrence % 2) + suffix))
            expected.append(
                texts[-1]
                if keep_first and occurrence == 0
                else "\n".join(prefix + suffix)
            )
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, enumerate(texts)), keep_first=keep_first
    )
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(enumerate(expected))


@pytest.mark.parametrize("keep_first", [True, False])
def test_treats_long_line_as_standalone_chunk(spark, keep_first):
    rng = random.Random(19)
    long_line = generate_clean_text(rng, 51)
    short_line = f" {generate_clean_text(rng, 50)} "
    unique_line = generate_clean_text(rng, 680)
    texts = [
        long_line,
        long_line,
        f"a\n{long_line}\nb",
        f"\n{long_line}\n",
        short_line,
        short_line,
        unique_line,
    ]
    expected = [
        long_line if keep_first else "",
        "",
        "a\nb",
        "",
        short_line,
        short_line,
        unique_line,
    ]
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, enumerate(texts)), keep_first=keep_first
    )
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(enumerate(expected))


def test_overlapping_passages_match_reference(spark):
    rng = random.Random(18)
    texts = [
        rng.choices([f"a{n // 2}", f"b{n // 2}", ""], [5, 3, 1], k=n % 19)
        for n in range(300)
    ]
    documents = list(enumerate(map("\n".join, texts)))
    assert row_multiset(
        remove_repeated_chunks(create_documents_df(spark, documents))
    ) == reference_line_dedup(documents)


@pytest.mark.parametrize(
    "chunking", [ChunkSettings(), ChunkSettings(1, 1, 1), ChunkSettings(3, 4, 9)]
)
def test_keeps_first_document_intact_and_empties_its_duplicate(spark, chunking):
    rng = random.Random(15)
    texts = [
        sep.join(random_words(rng, n))
        for n in range(chunking.min_lines, 30)
        for sep in ("\n", "\n\n")
    ]
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, enumerate(texts * 2)), chunking
    )
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        enumerate(texts + [""] * len(texts))
    )


def test_collapses_consecutive_duplicate_lines_and_keeps_isolated_ones(spark):
    documents = [
        (1, "\n".join(["again"] * 600)),
        (2, "a\nlone\nb"),
        (3, "c\nlone\nd"),
        (4, "lone"),
        (5, "lone"),
    ]
    deduped_df = remove_repeated_chunks(create_documents_df(spark, documents))
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        [(1, "\n".join(["again"] * 2)), *documents[1:]]
    )


def test_query_matches_reference_on_sample_data(spark, medium_dir):
    assert row_multiset(
        queries.deduplicated_lines(spark, medium_dir)
    ) == reference_line_dedup(read_documents(medium_dir))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).isEmpty()
