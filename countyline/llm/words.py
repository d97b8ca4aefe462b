"""Word hashes of whole Arrow text batches, computed in numpy without a Python loop over words.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Every function takes texts of any length: bytes are processed in blocks
that end between words, so scratch memory does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20210811)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``max_bytes`` of text; a longer text stands alone."""
    text = batch.column(column)
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(text), 0), dtype=np.int64)
    at = 0
    ends = np.cumsum(sizes)
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's first byte with the end added.

    A null text counts as empty.
    """
    texts = pa.compute.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """Words of a batch of texts.

    ``hashes``: 64-bit hash of each word; ``starts`` and ``ends``: its bytes in the batch;
    ``first``: for each text the index of its first word, with the number of words at the end.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        data, self.offsets = text_bytes(texts)
        self.data = data
        inside = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[self.offsets] = True
        follows = np.empty(len(data), bool)
        if len(data):
            follows[0] = False
            follows[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & ~(follows & ~cut[:-1]))
        ends = np.empty(len(data), bool)
        if len(data):
            ends[-1] = True
            ends[:-1] = ~inside[1:] | cut[1:-1]
        self.ends = np.flatnonzero(inside & ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hashes(lower)

    def _hashes(self, lower: bool) -> np.ndarray:
        out = np.zeros(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK_BYTES, side="right")))
            part = self.data[begin : self.ends[to - 1]]
            part = _LOWER[part] if lower else part
            up, down = _power_tables(len(part))
            sums = np.empty(len(part) + 1, np.uint64)
            sums[0] = 0
            np.cumsum(_CODES[part] * up[: len(part)], out=sums[1:])
            s = self.starts[at:to] - begin
            out[at:to] = (sums[self.ends[at:to] - begin] - sums[s]) * down[s]
            at = to
        return mix(out)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words inside one text, and each text's first run."""
        n = np.maximum(self.counts() - length + 1, 0)
        first = np.concatenate([[0], np.cumsum(n)])
        total = max(0, len(self.hashes) - length + 1)
        h = np.zeros(total, np.uint64)
        for i in range(length):
            h = h * np.uint64(_BASE) + self.hashes[i : i + total]
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], n)
        return mix(h[at]), first


_tables: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; a word beyond a block's size gets its own."""
    global _tables
    if n <= len(_tables[0]):
        return _tables
    size = max(n, BLOCK_BYTES)
    made = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    if size == BLOCK_BYTES:
        _tables = made
    return made
