"""Elias-Fano sequences in memory-mapped files, read for many positions at once.

A rising sequence keeps each value's low bits as they are; its high bits are
the gaps between the ones of a bit vector. That takes about two bits per value
more than the low bits, and any value is found without reading the others.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections.abc import Mapping

import numpy as np
from pyarrow import fs

_BLOCK = 8  # words of 64 bits between counts of the bits before
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_EACH = np.uint64(0x0101010101010101)  # one in every byte
_TOPS = np.uint64(0x8080808080808080)
#: Place of the k-th one in each byte value.
_IN_BYTE = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], dtype=np.int64).ravel()


def _select_in_word(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th one (from 0) of each word, which must have that many."""
    k = k.astype(np.uint64)
    ones = word - ((word >> np.uint64(1)) & np.uint64(0x5555555555555555))
    ones = (ones & np.uint64(0x3333333333333333)) + ((ones >> np.uint64(2)) & np.uint64(0x3333333333333333))
    ones = ((ones + (ones >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _EACH  # in each byte and those below
    at = np.bitwise_count(((k * _EACH | _TOPS) - ones) & _TOPS).astype(np.uint64) << np.uint64(3)
    before = ((ones << np.uint64(8)) >> at) & np.uint64(255)
    return at.astype(np.int64) + _IN_BYTE[((((word >> at) & np.uint64(255)) << np.uint64(3)) + k - before).astype(np.int64)]


class Sequence:
    """A rising sequence of whole numbers, given by its three arrays."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self.size, self.width = (int(x) for x in arrays[f"{name}.shape"])
        self.low, self.high = arrays[f"{name}.low"], arrays[f"{name}.high"]
        self.ones = arrays[f"{name}.ones"].astype(np.int64)
        self.zeros = np.arange(len(self.ones)) * 64 * _BLOCK - self.ones

    @staticmethod
    def build(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """The arrays of a sequence of unsigned 64-bit values in rising order."""
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * width // 64 + 2, dtype=np.uint64)
        held = low.view(np.uint8)
        for at in range(0, n if width else 0, 1 << 16):  # whole words, as 2**16 values fill them
            bits = (values[at : at + (1 << 16), None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
            packed = np.packbits(bits.ravel(), bitorder="little")
            held[at * width // 8 : at * width // 8 + len(packed)] = packed
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-((top >> width) + n + 2) // (64 * _BLOCK)) * 64 * _BLOCK, dtype=np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(high).reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint64)
        ones = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(counts)])
        return {f"{name}.shape": np.array([n, width], dtype=np.uint64), f"{name}.low": low, f"{name}.high": high, f"{name}.ones": ones}

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th one or zero (from 0) of the high bits."""
        counts = self.ones if ones else self.zeros
        block = np.searchsorted(counts, k, side="right") - 1
        left = k - counts[block]
        word = block * _BLOCK
        flip = np.uint64(0) if ones else _ALL
        for _ in range(_BLOCK - 1):
            held = np.bitwise_count(self.high[word] ^ flip).astype(np.int64)
            onward = left >= held
            if not onward.any():
                break
            left = np.where(onward, left - held, left)
            word = word + onward
        return word * 64 + _select_in_word(self.high[word] ^ flip, left)

    def _ones_from(self, place: np.ndarray, zero: np.ndarray) -> np.ndarray:
        """How many ones stand from each place on, up to zero number ``zero``."""
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        rest = ~(self.high[word] >> shift)  # zeros come in from above, so the word's end counts as a zero
        size = np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        cut = np.flatnonzero(size + (place & 63) == 64)
        size[cut] = self._select(zero[cut], False) - place[cut]
        return size

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), dtype=np.uint64)
        bit = i * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        spill = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> shift) | spill) & np.uint64((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        return ((self._select(i, True) - i).astype(np.uint64) << np.uint64(self.width)) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1 if the sequence doesn't have it. Values must not repeat in the sequence."""
        out = np.full(len(values), -1, dtype=np.int64)
        if not self.size:
            return out
        high = (values >> np.uint64(self.width)).astype(np.int64)
        at = np.flatnonzero(high < self.zeros[-1])
        high = high[at]
        place = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) + 1, 0)
        begin = place - high
        end = begin + self._ones_from(place, high)
        want = values[at] & np.uint64((1 << self.width) - 1)
        stop = end
        while (open_ := begin < end).any():
            middle = (begin + end) >> 1
            smaller = open_ & (self._low(np.minimum(middle, self.size - 1)) < want)
            begin, end = np.where(smaller, middle + 1, begin), np.where(open_ & ~smaller, middle, end)
        hit = begin < np.minimum(stop, self.size)
        hit[hit] = self._low(begin[hit]) == want[hit]
        out[at[hit]] = begin[hit]
        return out


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to one file, in a folder that all executors share."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    head = json.dumps([[k, v.dtype.str, len(v)] for k, v in arrays.items()]).encode()
    with system.open_output_stream(path) as out:
        out.write(len(head).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
        for v in arrays.values():
            out.write(v.tobytes() + b"\0" * (-v.nbytes % 8))


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of such a file, memory-mapped. A file in a remote store is copied to a nameless local one first."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(path, dtype=np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, dtype=np.uint8, mode="r")
    data = data.view(np.ndarray)  # still the mapped file, without the subclass's cost on each access
    size = int.from_bytes(data[:8].tobytes(), "little")
    at, out = 8 + size + -size % 8, {}
    for name, kind, length in json.loads(data[8 : 8 + size].tobytes()):
        kind = np.dtype(kind)
        out[name] = data[at : at + length * kind.itemsize].view(kind)
        at += length * kind.itemsize + -length * kind.itemsize % 8
    return out
