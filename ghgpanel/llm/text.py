"""Words of Arrow text columns as NumPy arrays.

Texts stay UTF-8 bytes: words, their hashes and their n-grams are found with
array operations over all texts of a slice at once, without a Python object
for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_HASH = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Byte spans of words: text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``size`` bytes of text; a longer
    text is a slice of its own. Rows without text count as empty texts."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0))
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and ends."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def translated(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for bytes and a table of 256 bytes, without wide indices."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """Runs of bytes marked in ``inside`` (one flag per byte); no run crosses
    from one text to the next."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between white space (space and U+0009 to U+000D), A-Z lower-cased
    on request."""
    data, bounds = text_bytes(texts)
    return find_words(LOWER[data] if lower else data, bounds, ~WHITE_SPACE[data])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[start:end]``, equal for equal runs
    wherever they stand."""
    if len(_powers[0]) < len(values) + 1:
        for i, step in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            factors = np.full(max(len(values) + 1, SLICE_BYTES + 1), step, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span."""
    return run_hashes(_BYTE_HASH[data], start, end)


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.start, words.end)


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text again from its kept words, with one space between them."""
    sizes = (words.end - words.start + 1) * kept
    ends = np.cumsum(sizes)
    at = np.repeat(words.start - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    data = np.append(words.data, np.uint8(32))[at]
    data[ends[kept] - 1] = 32
    bounds = np.concatenate([[0], ends])[words.first]
    filled = np.flatnonzero(np.diff(bounds))
    dropped = bounds[filled + 1] - 1  # the space behind a text's last word
    offsets = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    data = np.delete(data, dropped)
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring values (texts not kept apart)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total *= np.uint64(_STEP)
        total += hashes[i : i + len(total)]
    return mixed(total)


def gram_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Flags the words at which ``n`` words of one text begin."""
    whole = np.zeros(first[-1] + 1, np.int32)
    has = np.diff(first) >= n
    np.add.at(whole, first[:-1][has], 1)
    np.add.at(whole, first[1:][has] - n + 1, -1)
    return np.cumsum(whole)[: max(0, first[-1] - n + 1)] > 0
