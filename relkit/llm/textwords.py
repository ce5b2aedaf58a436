"""Vectorised word splitting and hashing of Arrow text batches.

Operators that compare texts by words run inside ``mapInArrow``. They take the
bytes of many texts at once and find words with a byte table, so the cost per
byte is a few numpy passes and no Python object is made per word. A null text
has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTES = np.arange(256)
#: ``[^\x20\x09-\x0D]+``
NON_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
#: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` on lower-cased text
ALNUM = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)

#: Texts are handled in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """Words of a slice of texts, in order."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions within the slice
    ends: np.ndarray
    first: np.ndarray  # per text, index of its first word; one more entry than texts
    data: np.ndarray  # the (lower-cased) bytes
    offsets: np.ndarray  # per text, its first byte; one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: a bijection that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run ``data[start:end]``; the runs ascend and do not overlap."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    values = data[np.repeat(starts, lengths) + within].astype(np.uint64) + np.uint64(1)
    values *= powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's first byte (null: empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows with about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch[column])[1]) + 16
    group = np.cumsum(sizes) // size
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(int(a), int(b - a))


def split_words(texts: pa.Array, is_word: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Find and hash the words of each text."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    stops[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(hash_runs(data, starts, ends), starts, ends, first, data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first one.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    h, counts = words.hashes, words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.full(len(at), 0x1234567, np.uint64) * length.astype(np.uint64)
    for i in range(size):
        use = length > i
        part = mix(h[np.where(use, at + i, 0)] + np.uint64(i + 1)) if len(at) else at.astype(np.uint64)
        total = np.where(use, total * np.uint64(_MULTIPLIER) + part, total)
    return mix(total), first
