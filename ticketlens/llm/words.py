"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space and the controls 9 to 13.  Those
are single bytes in UTF-8, so words are cut on bytes.  Equal words have equal
64-bit hashes in every process; nothing depends on Python's seeded ``hash``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at a time; bounds the helper arrays, not the texts.
BLOCK = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)


def row_ranges(column: pa.Array, size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows, in order, of about ``size`` bytes of text each; a longer text comes alone."""
    lengths = np.asarray(pc.binary_length(column).fill_null(0))
    ends, first = np.cumsum(lengths, dtype=np.int64), 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield first, last
        first = last


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the position in ``words`` at which each row starts.

    The second array has one entry more than the column; a null is a text
    without words.  ``fold_case`` makes A-Z equal to a-z.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    text = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = np.concatenate(([False], ~_SPACE[text], [False]))
    cut = np.zeros(len(text) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
    ends = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
    return _hash_spans(text, starts, ends, _FOLDED if fold_case else _PLAIN), np.searchsorted(starts, offsets)


def _hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    hashes, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + BLOCK, side="right")))
        size = int(ends[last - 1] - at)
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(BASE, size), _powers(INVERSE, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(letters[text[at : at + size]] * up[:size], out=sums[1:])
        own, until = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = mix((sums[until] - sums[own]) * down[own])
        first = last
    return hashes


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes, ascending, of a text's runs of ``size`` words.

    A text of fewer words has its whole sequence as the only run; one without
    words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + words[k : k + count]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
