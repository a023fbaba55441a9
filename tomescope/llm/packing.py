"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006).

Each task tokenises and packs its own partition online, with no shuffle and no buffering of token ids until a window
fills. A failed task can be retried independently and produces the same result if the input is a stored table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tomescope.llm.arrays import slice_batches
from tomescope.llm.columns import text_or_empty
from tomescope.llm.vocabularies import read_vocabulary
from tomescope.llm.word_encoder import WordEncoder, validate_byte_level_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_TASK = 1 << 32
# Minimum padding budget, in windows, regardless of how few tokens have been packed.
_STARTING_ROOM = 4


class SumOfSquaresPacker:
    """Online bin packer that minimises the sum of squared open-window counts across fill levels.

    Ties go to the highest fill level. Items whose sizes do not complement each other would leave windows permanently
    underfilled, so no new window is opened for a short item while unused capacity exceeds `max_padding` as a fraction of
    all tokens. If the item then fits in no open window, it is split to fill the emptiest one.
    """

    def __init__(self, capacity: int, max_padding: float):
        self.capacity = capacity
        self.max_padding = max_padding
        self.level_counts = np.zeros(capacity + 1, np.int64)
        self.windows_at: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_windows = self.n_tokens = 0

    def place(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Pack an item and yield (length, window, offset) for each of its pieces in order."""
        while size:
            level = 0 if size >= self.capacity else self._best_level(size)
            length = min(size, self.capacity - level)
            yield length, self._fill(level, length), level
            size -= length

    def _best_level(self, size: int) -> int:
        counts = self.level_counts
        unused_capacity = self.n_windows * self.capacity - self.n_tokens
        is_eligible = counts[: self.capacity - size + 1] > 0
        is_eligible[0] = unused_capacity <= max(
            self.max_padding * self.n_tokens, _STARTING_ROOM * self.capacity
        )
        levels = np.flatnonzero(is_eligible)[::-1]
        if not len(levels):
            return int(np.flatnonzero(counts)[0])
        removal_delta = (1 - 2 * counts[levels]) * (levels > 0)
        insertion_delta = (1 + 2 * counts[levels + size]) * (
            levels + size < self.capacity
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])

    def _fill(self, level: int, length: int) -> int:
        if level:
            window = self.windows_at[level].pop()
            self.level_counts[level] -= 1
        else:
            window = self.n_windows
            self.n_windows += 1
        if level + length < self.capacity:
            self.windows_at[level + length].append(window)
            self.level_counts[level + length] += 1
        self.n_tokens += length
        return window


def pack_sequences(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.005,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    The output columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    Each document is encoded in full and followed by `eos_id`. Every token belongs to exactly one piece, and the pieces
    of a sequence are contiguous from offset 0 up to at most `capacity`. `ids` holds little-endian unsigned 32-bit
    integers. Sequence ids are unique but not consecutive, and depend on the input partitioning.

    A long document fills whole sequences, and its remainder is packed like a short document. A null or empty text
    encodes to just `eos_id`. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = read_vocabulary(tokenizer_file)
    validate_byte_level_tokenizer(definition)
    tokenizer = docs.sparkSession.sparkContext.broadcast(definition)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, max_padding)
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or WordEncoder(tokenizer.value)
            base_sequence_id, pieces = (
                batch["part"][0].as_py() * _SEQUENCES_PER_TASK,
                [],
            )
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(text_ids, eos_id).astype("<u4")
                start = 0
                for length, window, offset in packer.place(len(ids)):
                    piece_bytes = ids[start : start + length].tobytes()
                    pieces.append(
                        (
                            doc_id,
                            start,
                            length,
                            len(ids),
                            base_sequence_id + window,
                            offset,
                            piece_bytes,
                        )
                    )
                    start += length
            yield pa.record_batch(
                [list(column) for column in zip(*pieces)], schema=_PIECES_SCHEMA
            )

    text = make_valid_utf8(text_or_empty())
    rows = docs.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        spark_partition_id().alias("part"),
    )
    return rows.mapInArrow(pack_batches, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_sequences` into one row per sequence.

    The output columns are `sequence_id`, `n_tokens`, `piece_offsets` and `ids`. `ids` is padded to `capacity` with
    `pad_id`, unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
