"""Words of a text as 64-bit hashes, in numpy arrays inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE = 1 << 20
_GAP = 0x20
_LOWER = bytes(range(256)).lower()
# What words are made of, as tables that lower A-Z and turn all else into gaps:
# everything but ASCII white space, or ASCII letters, digits and non-ASCII bytes.
ANY_WORD = bytes(_GAP if b in b"\t\n\v\f\r " else b for b in _LOWER)
ALNUM_WORD = bytes(b if b >= 0x80 or chr(b).isalnum() else _GAP for b in _LOWER)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of a number and of its inverse."""
    base = 0x9E3779B97F4A7C13
    powers = [np.full(PIECE + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
    return (mix(np.arange(1, 257, dtype=np.uint64)), *(np.cumprod(p) for p in powers))


def _hash_piece(piece: bytes) -> np.ndarray:
    """Hashes of the words in at most ``PIECE`` bytes.

    A word's hash is a polynomial in its bytes: the difference of two prefix
    sums, shifted to the start of the word.
    """
    table, powers, inverse = _tables()
    codes = np.frombuffer(piece, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], codes != _GAP, [False]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(table[codes] * powers[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: str | None, alphabet: bytes = ANY_WORD) -> np.ndarray:
    """Hashes of a text's words in order; none for a null text."""
    data = (text or "").encode().translate(alphabet)
    if len(data) <= PIECE:
        return _hash_piece(data)
    found, start = [], 0
    while start < len(data):
        end = len(data) if len(data) - start <= PIECE else data.rfind(b" ", start, start + PIECE)
        if end < 0:  # one word longer than a piece: its pieces together are its hash
            end = data.find(b" ", start)
            end = len(data) if end < 0 else end
            parts = [_hash_piece(data[i:min(end, i + PIECE)]) for i in range(start, end, PIECE)]
            found.append(np.bitwise_xor.reduce([mix(p + np.uint64(i)) for i, p in enumerate(parts)]))
        else:
            found.append(_hash_piece(data[start:end]))
        start = end + 1
    return np.concatenate(found)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = words[:len(words) - size + 1].copy()
    for start in range(1, size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words[start:len(words) - size + 1 + start]
    hashes = np.sort(mix(hashes + np.uint64(size)))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
