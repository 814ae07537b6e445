"""Hashes of word shingles."""

from __future__ import annotations

import numpy as np
import xxhash


def shingle_hashes(text: bytes, width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of each run of ``width`` words joined by one space, repeats included.

    Words are separated by ASCII white space and A-Z is lower-cased.  Fewer words make
    one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(width, len(words))
    begins = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[a:b], seed) for a, b in zip(begins, ends[width - 1 :].tolist(), strict=True))
    return np.fromiter(hashes, np.uint64, len(begins))
