"""Locate and read tokenizer vocabulary files."""

import os

from tallymill.sources.files import open_file


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file, resolving a relative name against ``folder`` (default: ``TOKENIZER_DIR``).

    Only the process that submits the job reads the file; executors receive its contents with their tasks.
    """
    if not os.path.isabs(name) and "://" not in name:
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"Give the whole path of {name!r}, or set TOKENIZER_DIR")
        name = f"{folder}/{name}"
    with open_file(name) as file:
        return file.read()
