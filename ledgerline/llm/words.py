"""Vectorised hashing of the words of a text.

The text jobs compare documents through 64-bit hashes of their words. Hashing
in numpy over a document's UTF-8 bytes costs a few nanoseconds a byte and never
builds a Python object for a word. A long text is hashed piece by piece, so its
working memory stays at a few megabytes beside the eight bytes kept per word.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(x):
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int = SEGMENT) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)

# What a byte is: 0 white space (space, tab to carriage return), 1 part of a
# word, 2 ASCII punctuation.
_KIND = np.ones(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]

_CASED = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CASED.copy()
_FOLDED[65:91] = _CASED[97:123]


class WordHasher:
    """Hashes the words of one text at a time.

    ``fold`` treats A-Z as a-z. ``marks`` says what ASCII punctuation is: part
    of the word it touches (``"word"``), a separator (``"space"``), or a word
    of its own for each run (``"own"``); ``"all"`` makes it and all control
    characters separators. ``prefix`` hashes only so many leading
    bytes of each word.
    """

    def __init__(self, fold: bool = True, marks: str = "word"):
        self._values = _FOLDED if fold else _CASED
        self._kind = _KIND.copy()
        self._kind[_MARKS] = {"word": 1, "space": 0, "own": 2, "all": 0}[marks]
        if marks == "all":
            self._kind[[*range(32), 127]] = 0

    def _pieces(self, text: str | None):
        """The text's bytes in pieces of at most SEGMENT, cut between words; only
        a single longer word makes a longer piece."""
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        at = 0
        while raw.size - at > SEGMENT:
            size = SEGMENT
            while not (space := np.flatnonzero(self._kind[raw[at:at + size]] == 0)).size and at + size < raw.size:
                size *= 2
            end = at + int(space[-1]) + 1 if space.size else raw.size
            yield raw[at:end]
            at = end
        yield raw[at:]

    def __call__(self, text: str | None, prefixes: tuple[int, ...] = ()):
        """The text's word hashes in order, as uint64; with ``prefixes``, a
        tuple of those and of the hashes of each word's first so many bytes."""
        found = [self._hash(piece, prefixes) for piece in self._pieces(text)]
        joined = [np.concatenate(parts) if len(parts) > 1 else parts[0] for parts in zip(*found)]
        return tuple(joined) if prefixes else joined[0]

    def _hash(self, raw: np.ndarray, prefixes: tuple[int, ...]) -> list[np.ndarray]:
        kind = np.zeros(raw.size + 2, np.uint8)
        kind[1:-1] = self._kind[raw]
        turns = kind[1:] != kind[:-1]
        starts = np.flatnonzero(turns & (kind[1:] != 0))
        ends = np.flatnonzero(turns & (kind[:-1] != 0))
        sums = np.zeros(raw.size + 1, np.uint64)
        long = raw.size > SEGMENT
        powers = _powers(_BASE, raw.size) if long else _POWERS
        np.cumsum(self._values[raw] * powers[:raw.size], out=sums[1:])
        back = (_powers(_INVERSE, raw.size) if long else _INVERSES)[starts]
        out = [mix((sums[ends] - sums[starts]) * back)]
        for n in prefixes:
            out.append(mix((sums[np.minimum(ends, starts + n)] - sums[starts]) * back + np.uint64(n)))
        return out


def windows(words: np.ndarray, size: int, kept: tuple[int, ...] | None = None) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, from the words at
    the offsets ``kept`` (all by default); empty if there are fewer words."""
    n = words.size - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for offset in kept if kept is not None else range(size):
        total += words[offset:offset + n] * _POWERS[2 * offset + 1]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; fewer words
    count as a single run, no words give the empty set."""
    if 0 < words.size < size:
        return windows(words, words.size)
    return np.unique(windows(words, size))


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its end, and where each span begins among them."""
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts - begins, sizes) + np.arange(int(sizes.sum())), begins
