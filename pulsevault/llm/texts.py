"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
#: ASCII characters other than letters and digits.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Texts are hashed together in slices of about this many bytes, which stay in a processor's cache.
SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15 | 1


class Words(NamedTuple):
    """Words of several texts: their hashes, for every text the index of its first word (and the end), and their places.

    The places count bytes of all texts with one blank after each.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a finaliser that loses nothing)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(powers, out=powers)


@cache
def _cached_powers(base: int) -> np.ndarray:
    return _powers(base, SLICE_BYTES + 1)


def _power_table(base: int, n: int) -> np.ndarray:
    return _cached_powers(base)[:n] if n <= SLICE_BYTES + 1 else _powers(base, n)


def prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Running hashes from which ``span_hashes`` takes that of any span."""
    sums = np.zeros(len(chars) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_byte_values()[chars] * _power_table(_BASE, len(chars)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``; equal bytes have equal hashes wherever they stand."""
    back = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    with np.errstate(over="ignore"):
        return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def unmixed_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Quick hashes of the ``size`` bytes from each place on, good enough in their upper half."""
    back = _power_table(pow(_BASE, -1, 1 << 64), len(sums) - size)
    with np.errstate(over="ignore"):
        hashes = sums[size:] - sums[:-size]
        hashes *= back
    return hashes


def word_table(blanks: bytes = BLANKS, lower: bool = True) -> bytes:
    """Translation that turns blanks into spaces and, on request, A-Z into a-z."""
    table = bytearray(range(256))
    for b in blanks:
        table[b] = 32
    if lower:
        table[65:91] = bytes(range(97, 123))
    return bytes(table)


def hash_words(texts: list[bytes], table: bytes) -> Words:
    """Hash every word of ``texts``; equal words have equal hashes wherever they stand."""
    joined = b"\n".join([*texts, b""]).translate(table)
    chars = np.frombuffer(joined, np.uint8)
    blank = chars == 32
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    offsets = np.searchsorted(starts, text_starts)
    return Words(span_hashes(prefix_hashes(chars), starts, ends), offsets, starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; windows may cross texts, which callers leave out."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mixed(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text; a shorter text is one shingle, an empty one has none."""
    windows = window_hashes(words.hashes, size)
    for start, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if end - start >= size:
            yield np.unique(windows[start:end - size + 1])
        elif end > start:
            yield window_hashes(words.hashes[start:end], int(end - start))
        else:
            yield np.empty(0, np.uint64)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of bounded size, each with its texts as UTF-8 (null: empty)."""
    texts = [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) + 1 > SLICE_BYTES:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield batch.slice(start), texts[start:]
