"""Groups of texts with nearly equal SimHash fingerprints, compared in tiles.

A fingerprint's bits are cut into parts, and fingerprints with the same number of
ones in every part form a tile. Fingerprints at most r bits apart differ by at
most r in these population counts taken together, so only tiles whose counts are
that near are compared, each pair exactly: an exclusive-or and a bit count over
whole arrays. Equal fingerprints are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ghgpanel.llm.components import components
from ghgpanel.llm.storage import stored
from ghgpanel.llm.text import gram_starts, joined_words, slices, split_words

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42

# Fingerprints of one block at most; a larger tile has several blocks.
BLOCK = 4096
# More parts make more and smaller tiles. Each number of parts serves up to so
# many distinct fingerprints; the result is the same for all.
PARTS = {4: 1 << 22, 8: 1 << 30, 16: 1 << 62}


def near_fingerprints(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE_WORDS, parts: int | None = None) -> DataFrame:
    """Rows ``doc_id, fingerprint, component_id`` for every document:
    ``fingerprint`` as 16 hexadecimal digits, and the least id that links
    between fingerprints at most ``radius`` bits apart reach.

    Texts without words, null ones included, have fingerprint zero and link like
    any other. Rows that share an id count one by one; a null ``doc_id`` stays
    null, is never a ``component_id`` and has one only if its group has another
    id. Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, print long"), "fingerprints")
    kinds = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")), "fingerprint_kinds")
    if parts is None:
        total = kinds.count()
        parts = next(p for p, most in PARTS.items() if total <= most)
    found = components(_links(kinds.select("print"), radius, parts)).withColumnRenamed("id", "print")
    kinds = kinds.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = kinds.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = kinds.join(least, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        yield pa.record_batch({"doc_id": rows["doc_id"], "print": fingerprints(rows["text"], shingle).view(np.int64)})


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text's word shingles, repeats included: a bit is set if
    more than half of the shingles' hashes have it."""
    words = split_words(texts, lower=True)
    words = split_words(joined_words(words, np.ones(len(words.start), bool)))  # one space between words
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < shingle))
    whole = np.flatnonzero(gram_starts(words.first, shingle))
    begin = np.concatenate([words.start[whole], words.start[words.first[short]]])
    end = np.concatenate([words.end[whole + shingle - 1], words.end[words.first[short + 1] - 1]])
    text = np.concatenate([words.text_of_word()[whole], short])
    data = words.data.tobytes()
    hashes = np.fromiter((xxh64_intdigest(data[a:b], SEED) for a, b in zip(begin.tolist(), end.tolist(), strict=True)), np.uint64, len(begin))
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = text[at : at + (1 << 15)]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        np.add.at(ones, own[first], np.add.reduceat(bits, first, axis=0, dtype=np.int64))
    most = 2 * ones > np.bincount(text, minlength=len(texts))[:, None]
    return np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()


def _links(prints: DataFrame, radius: int, parts: int) -> DataFrame:
    """Links ``a, b`` that join the fingerprints at most ``radius`` bits apart
    to the same groups as all such pairs would."""
    size = 64 // parts
    digit = (size + radius).bit_length()  # so that a count below zero or beyond the size meets no tile
    ones = (F.bit_count(F.shiftrightunsigned("print", i * size).bitwiseAND((1 << size) - 1)).cast("long") * (1 << i * digit) for i in range(parts))
    tiled = prints.withColumn("tile", sum(ones, F.lit(0)))
    tiled = tiled.repartitionByRange("tile", "print").sortWithinPartitions("tile", "print")
    blocks = stored(tiled.mapInArrow(_blocks, "tile long, block long, prints binary"), "fingerprint_tiles")
    steps = F.array(*(F.lit(s).cast("long") for s in _steps(radius, parts, digit)))
    visits = blocks.select(F.explode(F.transform(steps, lambda s: s + F.col("tile"))).alias("tile"), F.col("tile").alias("home"), F.col("block").alias("visitor"), F.col("prints").alias("visiting"))
    pairs = visits.join(blocks, "tile").where((F.col("tile") != F.col("home")) | (F.col("visitor") <= F.col("block")))
    return pairs.select("visiting", "prints").mapInArrow(partial(_compare, radius=radius), "a long, b long")


def _steps(radius: int, parts: int, digit: int) -> list[int]:
    """What to add to a tile's number to get itself and those greater ones whose
    population counts differ by at most ``radius`` together."""
    steps = {0}
    for _ in range(radius):
        steps |= {s + sign * (1 << i * digit) for s, i, sign in product(steps, range(parts), (-1, 1))}
    return sorted(s for s in steps if s >= 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the fingerprints of a tile, which follow each other, into rows."""
    tile, held = None, []
    for rows in batches:
        tiles, prints = np.asarray(rows["tile"]), np.asarray(rows["print"])
        cuts = np.flatnonzero(np.diff(tiles)) + 1
        full = []
        for start, part in zip([0, *cuts.tolist()], np.split(prints, cuts), strict=True):
            if not len(part):
                continue
            if tiles[start] != tile:
                full += [(tile, p) for p in _cut(held)]
                tile, held = int(tiles[start]), []
            held.append(part)
        if full:
            yield _block_rows(full)
    if held:
        yield _block_rows([(tile, p) for p in _cut(held)])


def _cut(held: list[np.ndarray]) -> list[np.ndarray]:
    prints = np.concatenate(held) if held else np.zeros(0, np.int64)
    return [prints[i : i + BLOCK] for i in range(0, len(prints), BLOCK)]


def _block_rows(full: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch({"tile": pa.array([t for t, _ in full], pa.int64()), "block": pa.array([int(p[0]) for _, p in full], pa.int64()), "prints": pa.array([p.tobytes() for _, p in full], pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        links = []
        for one, other in zip(rows["visiting"], rows["prints"], strict=True):
            a, b = np.frombuffer(one.as_buffer(), np.int64), np.frombuffer(other.as_buffer(), np.int64)
            for at in range(0, len(a), 256):
                near = np.bitwise_count(a[at : at + 256, None] ^ b) <= radius
                if near.any():
                    i, j = np.nonzero(near)
                    links.append(_forest(a[at + i], b[j]))
        if links:
            a, b = np.concatenate(links, axis=1)
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As few links as keep the same fingerprints together, so that a group of
    many near copies gives no link for each pair."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    if len(a) < len(names):
        return np.stack([a, b])
    i, j = ends[: len(a)], ends[len(a) :]
    least, before = np.arange(len(names)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
    return np.stack([names, names[least]])
