"""Locate and load tokenizer files. They are read once on the driver and sent to the executors."""

from __future__ import annotations

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(file: str | Path) -> str:
    """Return the contents of a tokenizer file, resolving relative paths against `$TOKENIZER_DIR`."""
    path = (
        Path(file)
        if Path(file).is_absolute()
        else Path(os.environ["TOKENIZER_DIR"], file)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    return path.read_text(encoding="utf-8")
