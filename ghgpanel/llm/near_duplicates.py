"""Groups of near-identical texts by a parity-sketch join.

A text is its set of word n-grams. In a parity sketch every n-gram flips one
bit, so two sketches differ in at most as many bits as the sets differ in
elements. Sets that are alike enough to link differ in at most D elements for
their size; a sketch cut into more than D words must then have a word in
common with the other's (pigeonhole). With some words to spare they have several
in common, which tells them from unlike texts that only share frequent phrases.
Texts are joined on these words, within bands of similar set size, and candidates
are verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.components import components
from ghgpanel.llm.storage import stored
from ghgpanel.llm.text import gram_hashes, gram_starts, mixed, run_hashes, slices, split_words, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80

# Set sizes of one band differ by at most this factor.
BAND_RATIO = 1.5
# Longs of the small sketch that rejects unlike candidates within a join.
SKETCH_LONGS = 8
SKETCH = [f"bits{i}" for i in range(SKETCH_LONGS)]
# Sets that link have more sketch words in common than this.
COMMON_WORDS = 16
# A word is crowded if more sets have it. A set has a word for about every
# (100 + percent) / (200 - 2 * percent) shingles, so from about twice as many sets
# on, comparing them takes more steps than counting their shingles.
CROWD = 10
# Sets are sent to every executor up to this size, and joined by key beyond it.
BROADCAST_BYTES = 16 << 20


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id`` for every document.

    Words stand between white space, A-Z lower-cased; a text of fewer words
    than a shingle is one shingle as a whole, and one without words has none
    and links with nothing. Two texts link if their sets' intersection is at
    least ``percent`` of their union; ``component_id`` is the least id that
    links reach. Equal sets are compared once, whatever their number. Other
    columns are ignored; a null ``doc_id`` stays null and is never reached.
    """
    texts = docs.select("doc_id", "text")
    columns = ", ".join(f"{name} long" for name in SKETCH)
    sets = stored(texts.mapInArrow(partial(_sets, shingle=shingle), f"doc_id long, set long, n_shingles long, sketch binary, {columns}"), "shingle_sets")
    kinds = stored(sets.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), *(F.first(c).alias(c) for c in SKETCH)), "set_kinds")

    members = _members(texts, shingle, percent)

    # First compare every set with two partners for each of its words, any one
    # and the one with the fewest shingles of its own, such as the text that
    # others are edited from; then what is still in different components: groups
    # of like texts are not paired off.
    own = stored(_own_shingles(members, texts, kinds, shingle), "own_shingles")
    partners = F.array(F.min_by("set", F.xxhash64("word", "set")), F.min_by("set", F.struct("own", "set")))
    partner = members.join(own, "set", "left").groupBy("word").agg(partners.alias("partners")).select("word", F.explode("partners").alias("partner"))
    pairs = members.join(partner, "word").where("partner <> set").select(F.least("partner", "set").alias("a"), F.greatest("partner", "set").alias("b"))
    pairs = _alike(pairs.distinct(), kinds, percent)
    links = _verified(pairs, texts, kinds, shingle, percent)
    found = components(links)

    placed = members.join(found, members["set"] == found["id"], "left").select("word", "set", F.coalesce("component", "set").alias("component"))
    mixed_words = placed.groupBy("word").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("sets")).where("x < y").select("word", "sets")
    placed = placed.join(mixed_words, "word").join(kinds.drop("least_id", "sketch"), "set").join(own, "set", "left")
    shared = F.when(F.col("sets") > CROWD, F.col("n") - F.coalesce("own", F.lit(0))).otherwise(F.col("n"))
    placed = stored(placed.withColumn("shared", shared).drop("sets", "own"), "open_words")
    pairs = _apart(placed, percent)
    found = components(links.union(_verified(pairs, texts, kinds, shingle, percent)))

    kinds = kinds.select("set", "least_id").join(found.withColumnRenamed("id", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = kinds.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = kinds.join(least, "component").select("set", "component_id")
    rows = sets.select("doc_id", "n_shingles", "set").join(named, "set", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def _members(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Rows ``word, set``: the sketch words by which sets that may link find each
    other.

    Sets that link have more than ``COMMON_WORDS`` words in common. So each leaves
    out as many, those that most sets have, and still shares the rarest one with
    every partner. A set that shares only a few frequent phrases has none left.
    """
    words = texts.mapInArrow(partial(_sketch_words, shingle=shingle, percent=percent), "word long, set long")
    in_order = words.repartition("word").sortWithinPartitions("word", "set")
    shared = stored(in_order.mapInArrow(_shared_words, "word long, set long"), "shared_words")
    counted = shared.join(shared.groupBy("word").agg(F.count(F.lit(1)).alias("sets")), "word")
    place = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("sets"), "word"))
    rare = stored(counted.withColumn("place", place).where(F.col("place") > COMMON_WORDS).select("word", "set"), "rare_words")
    return stored(rare.join(rare.groupBy("word").count().where("count > 1").select("word"), "word"), "members")


def _own_shingles(members: DataFrame, texts: DataFrame, kinds: DataFrame, shingle: int) -> DataFrame:
    """Rows ``set, own`` for the sets of crowded words: how many shingles a set
    has that no other of them has."""
    crowded = members.groupBy("word").count().where(F.col("count") > CROWD).select("word")
    chosen = members.join(crowded, "word").select("set").distinct()
    elements = _texts_of(chosen.join(kinds, "set"), texts).mapInArrow(partial(_elements, shingle=shingle), "set long, element long")
    single = elements.groupBy("element").agg(F.min("set").alias("set"), F.max("set").alias("last"))
    counts = single.select("set", (F.col("set") == F.col("last")).cast("long").alias("own"))
    return counts.where("own = 1").groupBy("set").agg(F.sum("own").alias("own")).join(chosen, "set", "right").select("set", F.coalesce("own", F.lit(0)).alias("own"))


def _texts_of(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each row of ``chosen``. Their ids are stored first: while their
    size is known to be small, the join does not shuffle all texts."""
    return texts.join(stored(chosen.select(F.col("least_id").alias("doc_id")), "chosen_ids"), "doc_id")


def _apart(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that have a word in common, lie in different
    components and may link.

    Many edited copies of one text have the same words, and comparing all of
    them takes time that grows with the square of their number. So the sets of a
    word's largest component are only compared with those outside it, and a set
    only with those of the sizes it can link with: shingles of its own are never
    common, so it may have too many of them for all sizes there.
    """
    largest = placed.groupBy("word", "component").count().groupBy("word").agg(F.max_by("component", "count").alias("largest"))
    others = placed.join(largest, "word").where("component <> largest")
    sizes = placed.groupBy("word", F.col("n").alias("n_b")).agg(F.max("shared").alias("most"))
    common = F.least("shared", "most") * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent
    left = others.join(sizes, "word").where(common)
    left = left.select("word", "n_b", *(F.col(c).alias(f"{c}_a") for c in ("set", "component", "n", *SKETCH)))
    right = placed.select("word", F.col("n").alias("n_b"), *(F.col(c).alias(f"{c}_b") for c in ("set", "component", "shared", *SKETCH)))
    enough = F.col("shared_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    pairs = left.join(right, ["word", "n_b"]).where((F.col("component_a") != F.col("component_b")) & enough & _may_link(percent))
    return pairs.select(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b")).distinct()


def _may_link(percent: int) -> Column:
    """Whether sizes and small sketches of sets a and b allow a link."""
    a, b = F.col("n_a"), F.col("n_b")
    differ = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    sizes = (F.least(a, b) * 100 >= F.greatest(a, b) * percent)
    return sizes & (differ * (100 + percent) <= (a + b) * (100 - percent))


def _alike(pairs: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(kinds.select(F.col("set").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ["n", *SKETCH])), side)
    return pairs.where(_may_link(percent)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, kinds: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose sets are truly alike enough. Whole sketches, of a few
    bits for each element, are compared before the sets are fetched."""
    for side in "ab":
        pairs = pairs.join(kinds.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    near = _bits_apart("sketch_a", "sketch_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    pairs = stored(pairs.where(near).select("a", "b"), "pairs")
    needed = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct().join(kinds, "set")
    sets = stored(_texts_of(needed, texts).mapInArrow(partial(_shingles, shingle=shingle), "set long, shingles array<long>"), "shingles")
    if (needed.agg(F.sum("n")).first()[0] or 0) * 8 <= BROADCAST_BYTES:
        sets = F.broadcast(sets)
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return stored(pairs.where(common * 100 >= union * percent).select("a", "b").distinct(), "links")


@F.pandas_udf(T.LongType())
def _bits_apart(ones: pd.Series, others: pd.Series) -> pd.Series:
    """Hamming distance of sketches. XORing a sketch's halves gives the one of
    half the size, so any two can be compared."""
    counts = []
    for pair in zip(ones, others, strict=True):
        a, b = sorted((np.frombuffer(x, np.uint64) for x in pair), key=len)
        while len(b) > len(a):
            b = b[: len(b) // 2] ^ b[len(b) // 2 :]
        counts.append(int(np.bitwise_count(a ^ b).sum()))
    return pd.Series(counts, dtype="int64")


def _documents(rows: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(rows["text"], lower=True)
    hashes = word_hashes(words)
    grams = gram_hashes(hashes, shingle)
    short = run_hashes(hashes, words.first[:-1], words.first[1:])
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        yield np.unique(grams[a : b - shingle + 1]) if b - a >= shingle else short[i : i + (b > a)]


def _set_id(values: np.ndarray) -> int:
    return int(mixed(np.array([np.add.reduce(values) + np.uint64(len(values))]))[0].view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        ids, sizes, sketches, small = [], [], [], []
        for values in _documents(rows, shingle):
            bits = max(SKETCH_LONGS * 64, 1 << (2 * len(values)).bit_length())
            flips = np.bincount((values % np.uint64(bits)).view(np.int64), minlength=bits) & 1
            sketch = np.packbits(flips.astype(np.uint8)).view(np.int64)
            ids.append(_set_id(values))
            sizes.append(len(values))
            sketches.append(sketch.tobytes())
            small.append(np.bitwise_xor.reduce(sketch.reshape(-1, SKETCH_LONGS), axis=0))
        columns = {"doc_id": rows["doc_id"], "set": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "sketch": pa.array(sketches, pa.binary())}
        yield pa.record_batch(columns | dict(zip(SKETCH, np.array(small).T.copy(), strict=True)))


def _shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted pairs of a word and a set, each once, those whose word another
    set has too. The last pair waits for the next batch."""
    word, of, taken = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for rows in batches:
        word, of = np.append(word, np.asarray(rows["word"])), np.append(of, np.asarray(rows["set"]))
        new = np.concatenate([[True], (np.diff(word) != 0) | (np.diff(of) != 0)]) if len(word) else np.zeros(0, bool)
        word, of = word[new], of[new]
        same = np.concatenate([[False], np.diff(word) == 0, [False]])
        shared = same[:-1] | same[1:]
        shared[:1] &= not taken  # the pair that waited may be out already
        taken = len(word) > 0 and bool(same[-2] or (len(word) == 1 and taken))
        yield pa.record_batch({"word": word[shared], "set": of[shared]})
        word, of = word[-1:], of[-1:]


def _band_floor(band: int) -> int:
    return int(np.ceil(BAND_RATIO**band))


@cache
def _word_counts(band: int, percent: int) -> tuple[int, int]:
    """How many elements two sets that link within a band differ in at most, and
    how many sketch words it has beyond those that the pigeonhole needs: enough
    that even the band's smallest sets fill more words than they may differ in.
    Both are 0 where only equal sets link."""
    differ = 2 * (_band_floor(band + 1) - 1) * (100 - percent) // (100 + percent)
    if not differ:
        return 0, 0
    least = max(1, _band_floor(band) * percent // 100)
    for spare in range(COMMON_WORDS, 1 << 30):
        words = differ + 1 + spare
        empty = np.exp(-least / words)
        spread = np.sqrt(max(0.0, words * empty * (1 - (1 + least / words) * empty)))
        if words * (1 - empty) - 5 * spread > differ or spare > 8 * least:
            return differ, spare


def _sketch_words(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The words of each text's parity sketch, for the band of its size and,
    where a larger partner may lie there, for the next one.

    A sketch word is a long row of bits; the codes of its set bits XORed together
    stand for it, and a shingle's hash is the code of the bit it flips. Words
    with no bit set are common to many texts, so a band has spare words beyond
    those that the pigeonhole needs. Sets that link then share more words than
    there are spare ones. If all leave out the last ones in a common order, all
    spare words but ``COMMON_WORDS``, they still share more than that number.
    Words with no bit set come last in the order.
    """
    for rows in slices(batches):
        keys, sets, counts = [], [], []
        for values in _documents(rows, shingle):
            n = len(values)
            if not n:
                continue
            band = next(b for b in range(200) if n < _band_floor(b + 1))
            own = [band, band + 1] if n * 100 >= _band_floor(band + 1) * percent else [band]
            for b in own:
                differ, spare = _word_counts(b, percent)
                if not differ:
                    continue
                words = np.zeros(differ + 1 + spare, np.uint64)
                np.bitwise_xor.at(words, (values % np.uint64(len(words))).view(np.int64), values)
                key = mixed(words ^ mixed(np.arange(len(words), dtype=np.uint64) + np.uint64(b << 40)))
                keys.append(key[np.lexsort((key, words == 0))][: differ + 1 + COMMON_WORDS])
                counts.append(differ + 1 + COMMON_WORDS)
                sets.append(_set_id(values))
        if keys:
            yield pa.record_batch({"word": np.concatenate(keys).view(np.int64), "set": np.repeat(np.array(sets, np.int64), counts)})


def _shingles(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        found = list(_documents(rows, shingle))
        bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found).view(np.int64)))
        yield pa.record_batch({"set": pa.array([_set_id(v) for v in found], pa.int64()), "shingles": lists})


def _elements(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        found = list(_documents(rows, shingle))
        ids = np.repeat(np.array([_set_id(v) for v in found], np.int64), [len(v) for v in found])
        yield pa.record_batch({"set": ids, "element": np.concatenate(found).view(np.int64)})
