"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
#: A random value for each byte, alike for both cases of A-Z; 0 for white space.
BYTE_VALUES = np.where(_SPACE, 0, np.random.default_rng(64).integers(1, 1 << 63, 256)[_LOWER]).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are turned into hashes at once; each takes some 30 bytes of memory meanwhile.
PIECE_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hashed(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes that have a value."""
    value = values[data]
    inside = np.concatenate([[False], value != 0])
    first = inside[1:] & ~inside[:-1]
    starts = np.flatnonzero(first)
    if not starts.size:
        return starts, np.empty(0, dtype=np.uint64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[: starts[0]] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP, dtype=np.uint64))
    return starts, mix(np.add.reduceat(value * powers[place], starts))


def words(texts: list[str | None], values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word, in order; the case of A-Z makes no difference.

    ``values`` gives every byte a value, 0 if it separates words, as a space must. Long texts are read piece by
    piece, so that beside the texts only the result takes memory.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
    starts, hashes, begin = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)], 0
    while begin < len(data):
        end = begin + PIECE_BYTES
        while end < len(data) and values[data[end - 1]]:
            end += 1
        found, hashed = _hashed(data[begin:end], values)
        starts.append(found + begin)
        hashes.append(hashed)
        begin = end
    ends = np.cumsum([len(t) + 1 for t in encoded])
    return np.searchsorted(ends, np.concatenate(starts), side="right"), np.concatenate(hashes)


def shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of ``width`` words, repeats included.

    A text with fewer words has one shingle of them all, one without words has none.
    """
    text, word = words(texts)
    if not word.size:
        return text, word
    counts = np.bincount(text, minlength=len(texts))
    combined = word[: max(len(word) - width + 1, 0)].copy()
    for i in range(1, width):
        combined = mix(combined + _STEP) + word[i : len(combined) + i]
    whole = text[: len(combined)] == text[len(text) - len(combined) :]
    owner, found = [text[: len(combined)][whole]], [mix(combined[whole])]
    starts = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.array([counts[i]], dtype=np.uint64)
        for w in word[starts[i] : starts[i] + counts[i]]:
            value = mix(value + _STEP) + w
        owner.append(np.array([i]))
        found.append(mix(value))
    return np.concatenate(owner), np.concatenate(found)
