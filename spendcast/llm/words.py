"""Words and rolling hashes over whole Arrow batches of text.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), as in
the pattern ``[^\\x20\\x09-\\x0D]+``. Everything works on the UTF-8 bytes that
Arrow hands to a task, so no Python string is made per word. Null texts have
no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_PLAIN = _LOWER.copy()
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0x20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """The words of consecutive texts: byte spans in ``data`` and one hash each.

    ``first[i]`` is the index of text ``i``'s first word; ``first`` has one
    entry more than there are texts.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _table(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of ``base`` modulo 2**64."""
    return _powers(base, 1 << max(12, (size - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[b:e]`` for every span, equal for equal contents and lengths."""
    if not len(begin):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _table(_BASE, len(values))[: len(values)], out=sums[1:])
    rolled = (sums[end] - sums[begin]) * _table(_INVERSE, len(values) + 1)[begin]
    return mix(rolled + (end - begin).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, plain: bool = False) -> Words:
    """The words of the texts ``data[offsets[i]:offsets[i + 1]]``, optionally with A-Z lower-cased.

    With ``plain``, A-Z are lower-cased and ASCII punctuation counts as white space.
    """
    data = _PLAIN[data] if plain else _LOWER[data] if lower else data
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a word never runs on into the next text
    begin = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
    end = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
    return Words(data, begin, end, span_hashes(data, begin, end), np.searchsorted(begin, offsets))


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes.

    Yields first row, row after the last, bytes and offsets. A longer text is a
    run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_chunks(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``find_words`` over a text column, one run of whole texts at a time."""
    for row, stop, data, offsets in text_chunks(column, size):
        yield row, stop, find_words(data, offsets, lower)


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` consecutive words of one text: index of its first word, and its hash."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    text = words.text_of()
    at = np.flatnonzero(text[: n - length + 1] == text[length - 1 :])
    return at, span_hashes(words.hashes, at, at + length)
