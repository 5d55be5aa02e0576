"""Words and shingles of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than ASCII white space.  Texts are handled a few megabytes
at a time, whole texts each, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 21
WINDOW = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
WRAP = 1 << 64


class Part(NamedTuple):
    """Rows ``first`` up to ``stop`` of a column: their bytes back to back, and row offsets."""

    first: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: hash, row within the part, first byte and end byte."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_parts(column: pa.Array, size: int = PART_BYTES) -> Iterator[Part]:
    """The column's UTF-8 bytes in parts of whole texts; a null text counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        stop = min(stop, len(texts))
        yield Part(first, stop, data[offsets[first]:offsets[stop]],
                   offsets[first:stop + 1] - offsets[first])
        first = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(FACTOR) + np.uint64(seed)
    return mix(steps) | np.uint64(1)


class WordReader:
    """Hashes the words of a part with prefix sums of a polynomial over their bytes."""

    def __init__(self, separators: bytes = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "):
        self.blank = np.zeros(256, bool)
        self.blank[list(separators)] = True
        self.codes = constants(256, 7)
        self.power = np.cumprod(np.full(WINDOW, FACTOR, np.uint64)) * np.uint64(
            pow(FACTOR, -1, WRAP))
        back = pow(FACTOR, -1, WRAP)
        self.inverse = np.cumprod(np.full(WINDOW, back, np.uint64)) * np.uint64(FACTOR)

    def read(self, part: Part) -> Words:
        blank = self.blank[part.data]
        edges = part.offsets[:-1][np.diff(part.offsets) > 0]
        opens, closes = ~blank, ~blank
        opens[1:] &= blank[:-1]
        closes[:-1] &= blank[1:]
        opens[edges] = ~blank[edges]
        closes[edges[edges > 0] - 1] = ~blank[edges[edges > 0] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        row = np.searchsorted(part.offsets, start, "right") - 1
        return Words(self._hash(part.data, start, end), row, start, end)

    def _hash(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.uint64)
        done = 0
        while done < len(start):
            low = start[done]
            stop = int(np.searchsorted(end, low + WINDOW, "right"))
            if stop == done:
                out[done] = self._long(data[low:end[done]])
                done += 1
                continue
            sums = self._sums(data[low:end[stop - 1]])
            at = start[done:stop] - low
            out[done:stop] = (sums[end[done:stop] - low] - sums[at]) * self.inverse[at]
            done = stop
        return mix(out)

    def _sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.power[:len(data)], out=sums[1:])
        return sums

    def _long(self, data: np.ndarray) -> np.uint64:
        total = sum(int(self._sums(data[at:at + WINDOW])[-1]) * pow(FACTOR, at, WRAP)
                    for at in range(0, len(data), WINDOW))
        return np.uint64(total % WRAP)


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the index of their first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for shift, factor in enumerate(constants(size, 11)):
        total += words.hash[shift:shift + n] * factor
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(total[at]), at


def shingles(words: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and their rows, by row; a text of fewer words has all of them as one."""
    found, at = grams(words, size)
    row = words.row[at]
    counts = np.bincount(words.row, minlength=rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.cumsum(counts)[short] - counts[short]
        total = np.zeros(len(short), np.uint64)
        for shift, factor in enumerate(constants(size, 11)):
            inside = shift < counts[short]
            total[inside] += words.hash[first[inside] + shift] * factor
        found, row = np.concatenate([found, mix(total)]), np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        found, row = found[order], row[order]
    return found, row
