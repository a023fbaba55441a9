"""Locate and read vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024


def read_vocabulary(name_or_path: str) -> bytes:
    """Read a vocabulary file. It must be small enough to broadcast, so executors do not need a local copy.

    `name_or_path` is an absolute path, or a file name in the directory set by the TOKENIZER_DIR environment variable.
    """
    tokenizer_dir = os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir and not os.path.isabs(name_or_path):
        raise ValueError(
            f"give the full path of {name_or_path}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    path = Path(tokenizer_dir or "", name_or_path)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_FILE_BYTES} bytes, so it is no vocabulary"
        )
    return path.read_bytes()
