"""Load public tokenizer vocabularies. Files are read once on the driver and sent to the tasks."""

import base64
import os
from pathlib import Path

# Pre-tokenization regex for the byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 64 * 2**20


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, which must be small enough to send to every task."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large for a vocabulary"
        )
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a tiktoken file (one base64 token and rank per line) into a token-to-rank mapping."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
