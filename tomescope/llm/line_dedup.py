"""Line-level deduplication of repeated passages using content-defined chunking.

A rolling hash is computed over the line hashes, and each local minimum starts a chunk (Bjørner, Blass and Gurevich
2010). Chunk boundaries inside a duplicate passage therefore do not depend on its offset in the document. Local minima
cannot be adjacent, so every chunk has several lines and a passage's interior is removed without leaving fragments.

Boundaries near a passage's edges depend on the surrounding text, which for a short passage affects all of them. To
handle this, minimum-length passages (seeds) starting at every line are also compared. Matching seeds overlap and
together cover the whole passage.

A span is a range of non-blank lines, encoded as a single long so that Spark's array set operations run in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tomescope.functions.expressions import any_of, bind
from tomescope.llm import bloom
from tomescope.llm.columns import (
    with_row_id,
    pack_columns,
    text_update_columns,
    unpack_columns,
    text_or_empty,
)
from tomescope.operators.relational import join_salted
from tomescope.sources.scratch import materialize


@dataclass(frozen=True)
class ChunkSettings:
    """Settings for content-defined chunking.

    The rolling hash covers `window` lines. Chunks have at least `min_lines` lines, and `2 * min_lines - 1` on average.
    A segment with no boundary, such as one line repeated many times, is split every `forced_cut` lines. Blank lines are
    not counted and belong to the preceding line. A line with more than `long_line_words` words is also its own chunk.
    """

    window: int = 2
    min_lines: int = 2
    forced_cut: int = 6
    long_line_words: int = 50

    def __post_init__(self) -> None:
        if self.window < 1 or not 1 <= self.min_lines <= self.forced_cut:
            raise ValueError(
                "window and min_lines must be positive, and forced_cut no less than min_lines"
            )
        if self.long_line_words < 0:
            raise ValueError("long_line_words must not be negative")


@dataclass(frozen=True)
class _ParsedText:
    """A text's `lines`, plus the indices (`worded`) and `hashes` of its non-blank lines. Spans index into `worded`."""

    lines: Column
    worded: Column
    hashes: Column

    def joined(self, line_indices: Column) -> Column:
        return array_join(transform(line_indices, lambda i: self.lines[i]), "\n")

    def content(self, span: Column) -> Column:
        """Return the exact text from the span's first line through its last."""
        return self.joined(
            sequence(self.worded[_first(span)], self.worded[_span_end(span) - 1])
        )


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings(), keep_first: bool = True
) -> DataFrame:
    """Remove passages duplicated in the corpus, returning every row with `removed_chunks` and `removed_lines` counts.

    Duplicate passages of at least `min_lines` lines are removed in full, as are duplicate long lines. Each contiguous
    run of removed lines outside the duplicate chunks counts as one additional chunk.

    Hashes only identify candidates; removal requires a byte-for-byte match. With `keep_first`, one occurrence is
    retained: the earliest in the row with the smallest `doc_id` (nulls last), and in only one row if rows are tied or
    duplicated. Duplicates within a text are also removed, unless they overlap the retained occurrence. Lines are split
    on line feeds. Rows without a candidate passage are not shuffled.

    Null texts, empty texts and texts shorter than one chunk are unchanged. A text that loses all its lines, such as a
    later exact copy, becomes empty. Long texts are not truncated. `n_chars`, if present, is updated when the text
    changes. Output columns overwrite input columns of the same name. Empty input produces empty output.
    """
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    seed_hashes = _with_parsed_text(
        text_or_empty(), partial(_seed_hashes, settings=settings)
    )
    hashes_df = materialize(docs.select(text_hash, seed_hashes.alias("hashes")))
    hashes_df = hashes_df.select("text_hash", explode("hashes").alias("seed_hash"))
    duplicate_filter = bloom.build_duplicate_filter(hashes_df, col("seed_hash"))
    text_filter = bloom.build_membership_filter(
        duplicate_filter.possible(hashes_df, col("seed_hash")), col("text_hash")
    )

    candidate_docs, clean_docs = text_filter.split(
        docs.select(pack_columns(docs.columns), text_hash), col("text_hash")
    )
    candidate_docs = with_row_id(candidate_docs.select("carried"))
    text = coalesce("carried.text", lit(""))
    passages = _with_parsed_text(text, partial(_candidate_passages, settings=settings))
    marked_docs = candidate_docs.join(
        _find_spans_to_remove(candidate_docs, passages, duplicate_filter, keep_first),
        "row",
        "left",
    )
    removal_result = _with_parsed_text(
        text, partial(_remove_spans, spans=col("spans"), settings=settings)
    )
    marked_docs = marked_docs.withColumn(
        "cut", when(col("spans").isNotNull(), removal_result)
    )

    zero_counts = dict.fromkeys(
        ("removed_chunks", "removed_lines"), lit(0).cast("long")
    )
    updates = text_update_columns(docs, col("cut.text"))
    updates |= {
        name: coalesce(col("cut")[name], zero) for name, zero in zero_counts.items()
    }
    return clean_docs.select(unpack_columns(docs.columns, zero_counts)).union(
        marked_docs.select(unpack_columns(docs.columns, updates))
    )


def _with_parsed_text(text: Column, func: Callable[[_ParsedText], Column]) -> Column:
    """Apply `func` to the parsed text, splitting and hashing it only once."""

    def bind_hashes(lines: Column, non_blank_indices: Column) -> Column:
        hashes = transform(non_blank_indices, lambda i: xxhash64(lines[i]))
        return bind(
            hashes, lambda bound: func(_ParsedText(lines, non_blank_indices, bound))
        )

    def parse_lines(lines: Column) -> Column:
        non_blank_indices = F.filter(_indices(lines), lambda i: lines[i].rlike(r"\S"))
        return bind(non_blank_indices, lambda bound: bind_hashes(lines, bound))

    return bind(split(text, "\n"), parse_lines)


def _indices(values: Column) -> Column:
    return transform(values, lambda _, i: i)


def _encode_span(first: Column, end: Column) -> Column:
    """Pack start and length into a long. Spark's sets hash the XOR of both halves, so start and end would collide."""
    return shiftleft(first.cast("long"), 32) + (end - first)


def _first(span: Column) -> Column:
    return shiftright(span, 32).cast("int")


def _span_length(span: Column) -> Column:
    return span.bitwiseAND(2**32 - 1).cast("int")


def _span_end(span: Column) -> Column:
    return _first(span) + _span_length(span)


def _seed_spans(text: _ParsedText, settings: ChunkSettings) -> Column:
    """Return the spans of the shortest removable passages: every run of `min_lines` lines and every long line."""
    long_line_pattern = rf"^\s*+(?:\S++\s++){{{settings.long_line_words}}}\S"
    long_lines = F.filter(
        _indices(text.worded),
        lambda i: text.lines[text.worded[i]].rlike(long_line_pattern),
    )
    runs = transform(text.worded, lambda _, i: _encode_span(i, i + settings.min_lines))
    runs = F.filter(runs, lambda span: _span_end(span) <= size(text.worded))
    return array_union(runs, transform(long_lines, lambda i: _encode_span(i, i + 1)))


def _seed_hash(text: _ParsedText, span: Column, settings: ChunkSettings) -> Column:
    """Return the rolling hash of the span's first seed. Duplicate spans always share this hash."""
    run_hash = _rolling_hash(
        text.hashes, _first(span) + settings.min_lines - 1, settings.min_lines
    )
    return when(_span_length(span) == 1, text.hashes[_first(span)]).otherwise(run_hash)


def _seed_hashes(text: _ParsedText, settings: ChunkSettings) -> Column:
    return transform(
        _seed_spans(text, settings), lambda span: _seed_hash(text, span, settings)
    )


def _candidate_passages(text: _ParsedText, settings: ChunkSettings) -> Column:
    """Return a (span, seed_hash, content) struct for every chunk and seed."""

    def to_struct(span: Column) -> Column:
        seed_hash = _seed_hash(text, span, settings)
        return struct(
            span.alias("span"),
            seed_hash.alias("seed_hash"),
            text.content(span).alias("content"),
        )

    return transform(
        array_union(_chunk_spans(text, settings), _seed_spans(text, settings)),
        to_struct,
    )


def _chunk_spans(text: _ParsedText, settings: ChunkSettings) -> Column:
    """Return the spans of the text's chunks, or an empty array if the text is too short."""
    rolling_hashes = transform(
        text.hashes, lambda _, i: _rolling_hash(text.hashes, i, settings.window)
    )
    starts = bind(rolling_hashes, lambda bound: _chunk_starts(bound, settings))
    n_lines = size(text.worded)
    return when(
        n_lines >= settings.min_lines, _map_segments(starts, n_lines, _encode_span)
    ).otherwise(array())


def _rolling_hash(hashes: Column, index: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the window of line hashes ending at `index`."""
    rotated_hashes = [
        _rotate_left(coalesce(get(hashes, index - lag), lit(0)), lag)
        for lag in range(1, window)
    ]
    return reduce(
        lambda left, right: left.bitwiseXOR(right), rotated_hashes, hashes[index]
    )


def _chunk_starts(hashes: Column, settings: ChunkSettings) -> Column:
    """Return chunk starts: line 0, local minima of `hashes` with room for a chunk on each side, and forced cuts."""

    def is_boundary(i: Column) -> Column:
        smaller_neighbor_checks = [
            (get(hashes, i - offset) <= hashes[i])
            | (get(hashes, i + offset) < hashes[i])
            for offset in range(1, settings.min_lines)
        ]
        is_near_edge = ~i.between(settings.min_lines, size(hashes) - settings.min_lines)
        return (i == 0) | ~any_of([is_near_edge, *smaller_neighbor_checks])

    def with_forced_cuts(first: Column, end: Column) -> Column:
        return sequence(first, end - settings.min_lines, lit(settings.forced_cut))

    boundaries = F.filter(sequence(lit(0), size(hashes) - 1), is_boundary)
    return flatten(_map_segments(boundaries, size(hashes), with_forced_cuts))


def _map_segments(
    starts: Column, last_end: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to the (first, end) bounds of each segment. A segment ends where the next one starts."""

    def apply_to_segments(bound: Column) -> Column:
        return transform(
            bound, lambda first, i: func(first, coalesce(get(bound, i + 1), last_end))
        )

    return bind(starts, apply_to_segments)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _find_spans_to_remove(
    docs: DataFrame,
    passages: Column,
    duplicate_filter: bloom.BloomFilter,
    keep_first: bool,
) -> DataFrame:
    """Return the `spans` to remove per `row`: candidates grouped by exact content, minus the retained occurrences."""
    passages_df = docs.select("row", "carried.doc_id", inline(passages))
    candidates_df = materialize(
        duplicate_filter.possible(passages_df, col("seed_hash"))
    )

    first = F.min(struct(col("doc_id").isNull(), "doc_id", "row", "span"))
    groups_df = candidates_df.groupBy("seed_hash", "content").agg(
        first.alias("first"), count("*").alias("n")
    )
    retained_df = (groups_df if keep_first else groups_df.filter(col("n") == 1)).select(
        "first.row", "first.span"
    )
    duplicates_df = candidates_df.select("row", "span").join(
        retained_df, ["row", "span"], "left_anti"
    )
    return duplicates_df.groupBy("row").agg(collect_list("span").alias("spans"))


def _exclude_retained_overlaps(
    text: _ParsedText, spans: Column, settings: ChunkSettings
) -> Column:
    """Exclude `spans` that overlap an identical retained span. Only runs of `min_lines` lines can do so."""

    def find_overlaps(offset: int) -> Column:
        shift = offset << 32
        after_retained = array_except(
            spans, transform(spans, lambda span: span + shift)
        )
        runs = F.filter(
            after_retained,
            lambda span: (span > shift) & (_span_length(span) == settings.min_lines),
        )
        return F.filter(
            runs, lambda span: text.content(span - shift) == text.content(span)
        )

    return reduce(array_except, map(find_overlaps, range(1, settings.min_lines)), spans)


def _covered_line_indices(spans: Column) -> Column:
    return array_distinct(
        flatten(
            transform(spans, lambda span: sequence(_first(span), _span_end(span) - 1))
        )
    )


def _remove_spans(text: _ParsedText, spans: Column, settings: ChunkSettings) -> Column:
    def include_blank_lines(i: Column) -> Column:
        end = coalesce(get(text.worded, i + 1), size(text.lines))
        return sequence(when(i > 0, text.worded[i]).otherwise(0), end - 1)

    def count_runs(indices: Column) -> Column:
        return size(array_except(indices, transform(indices, lambda i: i + 1)))

    def build_result(covered: Column, chunks: Column) -> Column:
        removed_indices = flatten(transform(covered, include_blank_lines))
        n_chunks = size(chunks) + bind(
            array_except(covered, _covered_line_indices(chunks)), count_runs
        )
        return struct(
            text.joined(array_except(_indices(text.lines), removed_indices)).alias(
                "text"
            ),
            n_chunks.cast("long").alias("removed_chunks"),
            size(removed_indices).cast("long").alias("removed_lines"),
        )

    def remove_duplicates(duplicates: Column) -> Column:
        chunks = array_intersect(_chunk_spans(text, settings), duplicates)
        return bind(
            _covered_line_indices(duplicates),
            lambda covered: bind(chunks, lambda bound: build_result(covered, bound)),
        )

    return bind(_exclude_retained_overlaps(text, spans, settings), remove_duplicates)
