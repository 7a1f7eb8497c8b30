"""Hashes of all words of a text at once, as arrays."""

from __future__ import annotations

import re

import numpy as np

# Texts are hashed in steps of about this many bytes, which end at white space.
STEP = 1 << 16
BASE = 0x5851F42D4C957F2D
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IN_WORD = np.array([byte != 32 and not 9 <= byte <= 13 for byte in range(256)])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


_UP, _DOWN = (_powers(base, 2 * STEP) for base in (BASE, pow(BASE, -1, 1 << 64)))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts, and its 64-bit hash.

    A word's hash is a polynomial of its bytes, taken from running sums over the text.
    """
    starts, hashes, begin = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while begin < len(text):
        space = _SPACE.search(text, begin + STEP)
        end = space.start() if space else len(text)
        part = np.frombuffer(text, np.uint8, end - begin, begin)
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (_powers(BASE, len(part)), _powers(pow(BASE, -1, 1 << 64), len(part)))
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = _IN_WORD[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[: len(part)], out=sums[1:])
        mixed = (sums[last] - sums[first]) * down[first]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        starts.append(first + begin)
        hashes.append(mixed ^ mixed >> np.uint64(32))
        begin = end
    return np.concatenate(starts), np.concatenate(hashes)
