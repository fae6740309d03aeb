"""Words of texts as 64-bit numbers, and numbers of runs of words."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

_PIECE = 1 << 20
_SPACE = re.compile(rb"\s")
_STEP = 0xD6E8FEB86659FD93


def pieces(text: bytes, most: int = _PIECE):
    """Cut a long text at white space, so that its words are never all in memory as objects."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + most)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """One stable number for each word between ASCII white space."""
    found = [np.zeros(0, np.uint64)]
    for piece in pieces(text):
        words = piece.split()
        if words:
            column = np.empty(len(words), object)
            column[:] = words
            found.append(pd.util.hash_array(column, categorize=False))
    return np.concatenate(found)


def word_count(text: bytes) -> int:
    return sum(len(piece.split()) for piece in pieces(text))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_STEP)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One number for the ``size`` words from each word on; none if there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return words[:0]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + words[k : k + n]
    return mix(total)


def texts_of(column):
    """The texts of an Arrow column as UTF-8 bytes, one at a time; a null is empty."""
    for value in column:
        yield (value.as_py() or "").encode()
