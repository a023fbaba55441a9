"""Vectorised helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about 1 MiB of `column`, so that working arrays stay small. Rows stay whole."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        firsts = np.flatnonzero(
            run_start_mask(segment_offsets(sizes) // _SLICE_BYTES)
        ).tolist()
        for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(first, end - first)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the offsets of their starts and of the end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments with these lengths starts."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, back to back."""
    return np.repeat(starts - segment_offsets(counts), counts) + np.arange(counts.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive segments of `values` as the lists of an Arrow column."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every whole word with A-Z in lower case, and each text's number of words.

    Words are runs of anything but ASCII white space. They are read eight bytes at a time.
    """
    nothing, padding = (pa.scalar(text, texts.type) for text in ("", " " * 8))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.ascii_lower(texts), padding, nothing)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[0::2].copy()
    lengths = edges[1::2] - edges[0::2]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = read(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    more = (lengths[longer] - 1) // 8
    word = np.repeat(longer, more)
    skipped = 8 * concat_ranges(1, more)
    np.add.at(hashes, word, read(starts[word] + skipped, lengths[word] - skipped))
    hashes[longer] = mix64(hashes[longer])
    return hashes, np.diff(np.searchsorted(starts, offsets))
