"""Sets of word shingles as sorted arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed in groups of about so many bytes.
GROUP_BYTES = 1 << 20

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20_240_101)
_LETTERS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_PLACES = _random.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_WORDS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text starts, and a hash of it with A-Z taken as a-z."""
    letters = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(~_SPACES[letters])
    if not len(at):
        return at, np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    values = _LETTERS[letters[at]] * _PLACES[place & 4095] + (place >> 12).astype(np.uint64)
    return at[first], mixed(np.add.reduceat(values, first))


def _grouped(texts: list[str | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending.

    A text with fewer words than a shingle has its whole sequence as the only one; one without words has none.
    """
    for group in _grouped(texts):
        starts, words = word_hashes(b"\n".join(group))
        ends = np.cumsum([len(text) + 1 for text in group])
        cuts = [0, *np.searchsorted(starts, ends).tolist()]
        rows = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for i, factor in enumerate(_WORDS):
            rows += words[i:i + len(rows)] * factor
        rows = mixed(rows)
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rows[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed(np.array([(words[a:b] * _WORDS[:b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield rows[:0]
