"""Word shingles of whole texts as sets of 64-bit hashes, computed with numpy inside Spark tasks.

A word is a longest run of characters other than space, tab, newline, vertical
tab, form feed and carriage return; ASCII capitals count as small letters.  A
text with fewer words than a shingle takes has its whole word sequence as its
only shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np

#: Texts are hashed in pieces of about this many bytes, cut between words, to bound memory.
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = (tables[0], tables[1])
    return _powers


def _piece_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of the words in one piece of text, from a prefix sum of a polynomial over its bytes."""
    inside = ~_SEPARATOR[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[codes] * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    codes = np.frombuffer(text, dtype=np.uint8)
    if len(codes) <= _PIECE:
        return _piece_hashes(codes)
    out, at = [], 0
    while at < len(codes):
        end = min(at + _PIECE, len(codes))
        while end < len(codes):  # a word that crosses the cut stays whole
            gap = np.flatnonzero(_SEPARATOR[codes[end : end + _PIECE]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + _PIECE, len(codes))
        out.append(_piece_hashes(codes[at:end]))
        at = end
    return np.concatenate(out)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The text's distinct shingles of ``words`` words as sorted 64-bit hashes."""
    h = word_hashes(text)
    n = len(h)
    if n == 0:
        return h
    take = min(n, words)
    total = np.full(n - take + 1, take, dtype=np.uint64)
    for k in range(take):
        total = mix(total + h[k : n - take + 1 + k])
    return np.unique(total)
