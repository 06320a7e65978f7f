"""Helpers for locating and reading pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

# Vocabularies are broadcast, so their size is capped. The largest public ones are about 35 MB.
MAX_VOCABULARY_BYTES = 128 * 2**20


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the driver. Executors don't need a local copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()
