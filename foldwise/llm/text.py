"""Hashing of words in bulk, over the byte buffers of Arrow text columns.

A batch of texts is one run of bytes with document bounds. Every word gets a 64-bit
hash in a few passes over these bytes, with no Python object per word. White space
is space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SPACES = b" \t\n\x0b\x0c\r"


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    size = max(SEGMENT_BYTES + 4096, 1 << int(n).bit_length())
    return _powers(int(_BASE), size)[:n], _powers(int(_INVERSE), size)[:n]


def byte_classes(punctuation_apart: bool = False) -> np.ndarray:
    """Class of each byte: 0 between words, 1 in words, and 2 for ASCII punctuation
    where runs of it shall be words of their own."""
    out = np.ones(256, dtype=np.uint8)
    if punctuation_apart:
        out[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
    out[list(SPACES)] = 0
    return out


def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed 64-bit value for each byte; A-Z share those of a-z if folded."""
    out = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        out[65:91] = out[97:123]
    return out


class WordHasher:
    """Hashes the words of many texts at once."""

    def __init__(self, fold_case: bool = True, punctuation_apart: bool = False):
        self.classes = byte_classes(punctuation_apart)
        self.values = byte_values(fold_case)
        self.values[self.classes == 0] = 0

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word, its first byte, and per document the number of its
        first word (with the total at the end)."""
        hashes, starts = [], []
        at, end = int(bounds[0]), int(bounds[-1])
        while at < end:
            to = self._cut(data, bounds, at, end)
            h, s = self._segment(data[at:to], bounds, at, to)
            hashes.append(h)
            starts.append(s)
            at = to
        hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
        return hashes, starts, np.searchsorted(starts, bounds)

    def _cut(self, data: np.ndarray, bounds: np.ndarray, at: int, end: int) -> int:
        """End of the segment from ``at``: a document bound, or white space within a long text."""
        to = at + SEGMENT_BYTES
        if to >= end:
            return end
        bound = int(bounds[np.searchsorted(bounds, to, side="right") - 1])
        if bound > at:
            return bound
        stop = int(bounds[np.searchsorted(bounds, at, side="right")])
        while to < stop:
            space = np.flatnonzero(self.classes[data[to:min(to + 4096, stop)]] == 0)
            if len(space):
                return to + int(space[0])
            to += 4096
        return stop

    def _segment(self, data: np.ndarray, bounds: np.ndarray, at: int, to: int) -> tuple[np.ndarray, np.ndarray]:
        kind = self.classes[data]
        first = np.empty(len(data), dtype=bool)
        first[0] = True
        np.not_equal(kind[1:], kind[:-1], out=first[1:])
        inner = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, to)]
        first[inner - at] = True
        first &= kind > 0
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, np.uint64), starts
        up, down = powers(len(data))
        summed = np.add.reduceat(self.values[data] * up, starts)
        return mix(summed * down[starts]), starts + at


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each place on; the last n-1 places have none."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out *= _BASE
        out += words[k:len(words) - n + 1 + k]
    return mix(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document bounds of an Arrow text column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), bounds.astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
