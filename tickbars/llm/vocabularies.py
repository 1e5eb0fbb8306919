"""Locate and load vocabulary files. They are read once on the driver and sent to the executors."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_BYTES = 64 * 2**20


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of ``file_name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return str(Path(directory, file_name))


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > _MAX_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: over {_MAX_BYTES} bytes"
        )
    return Path(path).read_bytes()
