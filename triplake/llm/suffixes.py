"""Repeated strings of a fixed length in a few million bytes, by a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def _name(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of ``keys`` in sorted order."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), dtype=np.int64)
    ordered = keys[order]
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def sorted_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations of ``symbols``, sorted by at least their first ``depth`` symbols."""
    ranks, span = _name(symbols.astype(np.int64)), 1
    while span < depth:
        ranks = _name(ranks * len(symbols) + np.roll(ranks, -span))
        span *= 2
    return np.argsort(ranks, kind="stable")


def repeated_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal strings of ``length`` bytes: (positions in the joined texts, group of each).

    Positions count one separator after each text. Only strings within one text and groups of
    two or more are returned.

    Strings are found as intervals of the sorted rotations. From the interval of the empty
    string, a breadth-first search extends every interval backward by each symbol that the
    transform holds in it. An interval's end that was not seen before separates neighbours
    with as many symbols in common as the search has levels behind it. So common prefixes come
    out by increasing length, and the search can stop at ``length``: neighbours not separated
    by then have at least so much in common.
    """
    symbols = np.zeros(sum(map(len, texts)) + len(texts), dtype=np.int16)
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = np.ones(len(symbols), dtype=bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int16) + 1
    total = len(symbols)
    starts = sorted_rotations(symbols, length)
    transform = symbols[starts - 1]
    by_symbol = np.argsort(transform, kind="stable")
    back = np.empty(total, dtype=np.int64)  # where the rotation that starts one symbol earlier is sorted
    back[by_symbol] = np.arange(total)

    separated = np.zeros(total + 1, dtype=bool)
    separated[[0, total]] = True
    low, high = np.array([0]), np.array([total])
    for _ in range(length):
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        member = np.arange(len(interval)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        symbol, target = transform[member], back[member]
        order = np.argsort(interval * 257 + symbol, kind="stable")
        key = (interval * 257 + symbol)[order]
        edge = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        target = target[order]
        low, high = target[edge[:-1]], target[edge[1:] - 1] + 1
        new = ~separated[high]
        low, high = low[new], high[new]
        separated[high] = True
        if not len(low):
            break

    group = np.cumsum(separated[:total])
    text_end = np.repeat(ends - 1, [len(t) + 1 for t in texts])
    whole = starts + length <= text_end[starts]
    group, positions = group[whole], starts[whole]
    several = np.bincount(group, minlength=1)[group] > 1
    return positions[several], group[several]
