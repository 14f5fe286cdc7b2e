"""Byte-pair encoding of whole texts under a rank file."""

from __future__ import annotations

import base64
import re

import numpy as np

#: How byte-pair rank files of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern, without the sign that goes with the next word.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{10000,}(?=[^\S\x1c-\x1f]|\Z))")


class ByteEncoder:
    """Ids of texts under a byte-pair rank file (a token in base64 and its rank per line)."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, however long, as unsigned 32-bit numbers."""
        parts = LONG_SPACE.split(text)
        ids = [self.encoding._encode_single_piece(p) if i % 2 else self.encoding.encode_to_numpy(p, disallowed_special=())
               for i, p in enumerate(parts)]
        return np.concatenate(ids).astype("<u4") if len(ids) > 1 else ids[0]
