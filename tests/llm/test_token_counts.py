"""Test separator-based token counting against files with known document lengths."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pytest

from tomescope.llm.token_counts import count_tokens


@pytest.mark.parametrize(
    ("dtype", "separator", "block_tokens"), [("<u2", 256, 7), ("<u4", 70_000, 1 << 22)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, many_partitions, dtype, separator, block_tokens
):
    rng = random.Random(15)
    file_specs = {
        "mixed é.bin": (
            [6, 0, 0, 5, 300, 7, 7, *(rng.randrange(20) for _ in range(60))],
            True,
        ),
        "unterminated.bin": ([3, 40], False),
        "no separator.bin": ([14], False),
        "only separators.bin": ([0] * 15, True),
        "empty.bin": ([], True),
    }
    expected = Counter()
    for name, (lengths, terminated) in file_specs.items():
        # If read at an odd byte offset, these token IDs would match the 16-bit separator.
        token_ids = [
            token for length in lengths for token in [1] * length + [separator]
        ]
        np.array(token_ids if terminated else token_ids[:-1], dtype).tofile(
            tmp_path / name
        )
        for index, (length, preceding_tokens) in enumerate(
            zip(lengths, accumulate(lengths, initial=0))
        ):
            expected[
                name,
                index,
                preceding_tokens + index,
                length,
                terminated or index < len(lengths) - 1,
            ] += 1
    actual = count_tokens(
        spark, str(tmp_path), separator, dtype, block_tokens
    ).collect()
    assert (
        Counter((unquote(file).rpartition("/")[2], *rest) for file, *rest in actual)
        == expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).isEmpty()


def test_truncated_token_file_raises(spark, tmp_path):
    # The file is deliberately truncated in the middle of a token ID.
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="torn.bin does not hold a whole number"):
        count_tokens(spark, str(tmp_path), 0)
