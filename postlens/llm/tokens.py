"""Byte-level BPE vocabularies in rank files, and the pattern that splits a text before encoding."""

from __future__ import annotations

import base64
from functools import lru_cache

import tiktoken

# The published split pattern of these vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoding without special tokens, so that their names in a text are ordinary text."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
