"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path


def read_vocabulary(name: str | Path) -> bytes:
    """Read a vocabulary file by path, or by file name from the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and then broadcast, so executors do not need a local copy.
    """
    path = (
        Path(os.environ.get("TOKENIZER_DIR", ""), name)
        if Path(name).name == str(name)
        else Path(name)
    )
    if not path.is_file():
        raise FileNotFoundError(
            f"There is no vocabulary at {path}; give its path or set TOKENIZER_DIR"
        )
    return path.read_bytes()
