"""Hashes of word n-grams (shingles), computed on whole arrays."""

from __future__ import annotations

import re

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_CHUNK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_PLACE = mixed(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def _chunk_words(data: bytes) -> np.ndarray:
    signs = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(_IS_WORD[signs])
    if not len(at):
        return np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    factor = _PLACE[place] if lengths.max() <= len(_PLACE) else mixed(place.astype(np.uint64) + np.uint64(1000)) | np.uint64(1)
    return mixed(np.add.reduceat(_BYTE[signs[at]] * factor, first))


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """A hash of each word in order: runs without ASCII white space, A-Z lower-cased unless ``lower`` is false."""
    data, parts, start = text.encode("utf-8", "surrogatepass"), [], 0
    data = data.lower() if lower else data
    while start < len(data):
        border = _SPACE.search(data, start + _CHUNK)
        stop = border.start() if border else len(data)
        parts.append(_chunk_words(data[start:stop]))
        start = stop
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all ``words``-word shingles; a shorter text is one shingle."""
    each = word_hashes(text or "")
    if not len(each):
        return each
    width = min(words, len(each))
    total = np.zeros(len(each) - width + 1, np.uint64)
    for i in range(width):
        total = (total + each[i:len(each) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(mixed(total + np.uint64(width)))
