"""Document fingerprints from content-defined chunks.

A rolling gear hash cuts a text where its content says so, which an insertion
or deletion elsewhere does not change. A fingerprint is the text's set of
chunk digests with the chunks' lengths; two texts are as alike as the share
of their length that lies in common chunks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ghgpanel.llm.text import slices, span_hashes, text_bytes

# Chunks have at least 16 bytes and at most 256. Up to 48 bytes a cut needs six
# zero bits of the gear hash, beyond that three, which evens out the lengths.
LEAST, USUAL, MOST = 16, 48, 256
STRICT_BITS, EASY_BITS = 6, 3
# Bytes that the gear hash looks back on.
GEAR_BYTES = 16

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)

# A digest and the bytes of text it stands for.
_CHUNK = np.dtype([("digest", ">u4"), ("length", ">u2")])


def add_fingerprints(rows: DataFrame, columns: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add a fingerprint column for each text column (``columns`` maps the new
    name to the text's). Equal texts have equal fingerprints; a null or empty
    text has an empty one. Hexadecimal: for each distinct chunk in order of its
    digest, eight digits of digest and four of length.

    ``compared`` adds the ``likeness`` of two fingerprint columns, given before or
    added here, under a new name. Other columns stay; those with a new column's
    name are replaced.
    """
    compared = compared or {}
    rows = rows.drop(*columns, *compared)
    added = [*(T.StructField(c, T.StringType()) for c in columns), *(T.StructField(c, T.DoubleType()) for c in compared)]
    return rows.mapInArrow(partial(_fingerprints, columns=columns, compared=compared), T.StructType([*rows.schema, *added]))


def _fingerprints(batches: Iterator[pa.RecordBatch], columns: dict[str, str], compared: dict[str, tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(iter([batch]), max(columns.values(), key=lambda c: batch[c].nbytes)):
            for name, text in columns.items():
                rows = rows.append_column(name, pa.array(fingerprint(rows[text]), pa.string()))
            for name, pair in compared.items():
                values = [likeness(a or "", b or "") for a, b in zip(*(rows[c].to_pylist() for c in pair), strict=True)]
                rows = rows.append_column(name, pa.array(values, pa.float64()))
            yield rows


def fingerprint(texts: pa.Array) -> list[str]:
    data, bounds = text_bytes(texts)
    gear, reach = _GEAR[data], 1
    while reach < GEAR_BYTES:  # doubling: the hash of 2n bytes from two of n bytes
        gear[reach:] += gear[:-reach] << np.uint32(reach)
        reach *= 2
    # The upper half of the kept bits depends on all the bytes looked back on.
    easy = np.flatnonzero((gear >> np.uint32(GEAR_BYTES - EASY_BITS)) & np.uint32((1 << EASY_BITS) - 1) == 0) + 1
    strict = easy[(gear[easy - 1] >> np.uint32(GEAR_BYTES - STRICT_BITS)) & np.uint32((1 << STRICT_BITS) - 1) == 0]
    easy, strict = easy.tolist(), strict.tolist()
    cuts, first = [], [0]
    for at, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        while at < stop:
            i = bisect_left(strict, at + LEAST)
            cut = strict[i] if i < len(strict) else stop
            if cut > at + USUAL:
                i = bisect_left(easy, at + USUAL)
                cut = min(cut, easy[i] if i < len(easy) else stop, at + MOST)
            at = min(cut, stop)
            cuts.append(at)
        first.append(len(cuts))
    end = np.array(cuts, np.int64)
    start = np.concatenate([[0], end[:-1]]).astype(np.int64) if cuts else end
    chunks = np.empty(len(end), _CHUNK)
    chunks["digest"] = span_hashes(data, start, end) >> np.uint64(32)
    chunks["length"] = end - start
    # Sorting by text, then digest, keeps texts apart and puts repeats together.
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    key = (text.astype(np.uint64) << np.uint64(32)) | chunks["digest"]
    key, kept = np.unique(key, return_index=True)
    bytes_, size = chunks[kept].tobytes(), _CHUNK.itemsize
    ends = np.searchsorted(key, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    return [bytes_[a * size : b * size].hex() for a, b in zip(ends, ends[1:], strict=False)]


def likeness(one: str, other: str) -> float:
    """Share of the length of the longer chunk set that both fingerprints have: 1
    for equal ones, two empty ones included, and 0 without a common chunk."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), _CHUNK) for x in (one, other))
    common = np.isin(a["digest"], b["digest"], assume_unique=True)
    return float(a["length"][common].sum(dtype=np.int64) / max(a["length"].sum(dtype=np.int64), b["length"].sum(dtype=np.int64), 1))
