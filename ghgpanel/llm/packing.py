"""Packing of documents into training sequences by lexical retrieval.

Documents are encoded once and kept as compact ids. Sorted by topic (the nearest
of some centres learned from a sample) and by MinHashes that favour rare tokens,
alike documents lie together whatever file they came from; runs of neighbours
form shards, each with a BM25 inverted index of its own, weighed
by token counts of the whole corpus. Within a shard a seed document asks the
index for its nearest unused documents, which fill the seed's window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgpanel.llm.storage import stored
from ghgpanel.llm.text import slices
from ghgpanel.llm.tokens import with_end, word_encoder

WINDOW = 4096
SHARD_DOCS = 4096
SHARD_TOKENS = 8 << 20
# Topics, the documents they are learned from, and the length of the vectors
# that stand for documents.
TOPICS, SAMPLE_DOCS, DIMENSIONS = 128, 2048, 1024
# Share of a shard's documents beyond which a term's scores are kept as a row.
COMMON_SHARE = 1 / 8
# Used documents leave the index when fewer than this share of it is unused.
KEPT_SHARE = 7 / 8
FIRST_RANKED = 32
# The usual BM25 constants: how soon repeats of a term saturate, and how much
# a document's length counts.
K1, B = 1.2, 0.75


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Cut and order all documents' ids into sequences of at most ``window``.

    One row for each piece of a document: ``doc_id, start`` (its document's ids
    before it), ``length, ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with ``end_id``), ``sequence_id, offset`` (in the
    sequence). Each id lies in exactly one piece. All sequences are full but
    the last ones of a shard, whose lengths are powers of two. A null text
    counts as empty and has ``end_id`` alone; rows with a repeated id are packed
    each; other columns are ignored.
    """
    key = docs.schema["doc_id"]
    schema = T.StructType([key, T.StructField("ids", T.BinaryType())])
    encoded = stored(docs.select("doc_id", "text").mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), schema), "packed_ids")
    size = F.sum(F.octet_length("ids")), F.count(F.lit(1))
    total_bytes, n_docs = encoded.agg(*size).first()
    # One count for each entry of the vocabulary, however large the corpus.
    seen = encoded.select("ids").mapInArrow(partial(_document_counts, tokenizer=tokenizer), "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(1 + max((r["id"] for r in seen), default=0), np.float32)
    for r in seen:
        weights[r["id"]] = np.log1p((n_docs - r["n"] + 0.5) / (r["n"] + 0.5))
    fields = [("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]
    pieces = T.StructType([key, *(T.StructField(name, kind) for name, kind in fields)])
    sample = encoded.select("ids").sample(min(1.0, SAMPLE_DOCS / max(1, n_docs)), seed=1)
    vectors = sample.mapInArrow(partial(_sample_vectors, tokenizer=tokenizer, weights=weights), "vector binary").collect()
    topics = learn_topics(np.frombuffer(b"".join(r["vector"] for r in vectors), np.float32).reshape(-1, DIMENSIONS))
    order = ["topic", "likeness", "likeness_2", "doc_id"]
    ordered = T.StructType([*schema, T.StructField("topic", T.LongType()), T.StructField("likeness", T.DoubleType()), T.StructField("likeness_2", T.DoubleType())])
    in_order = encoded.mapInArrow(partial(_add_order, tokenizer=tokenizer, weights=weights, topics=topics), ordered).repartitionByRange(*order).sortWithinPartitions(*order)
    return in_order.mapInArrow(partial(_pack_part, tokenizer=tokenizer, weights=weights, mean_bytes=(total_bytes or 0) / max(1, n_docs), window=window), pieces)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    for rows in slices(batches):
        ids, bounds = with_end(*encoder.encode(rows["text"]), end_id)
        data = pa.py_buffer(ids.tobytes())
        offsets = pa.py_buffer((bounds * encoder.dtype.itemsize).astype(np.int32))
        yield pa.record_batch({"doc_id": rows["doc_id"], "ids": pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, data])})


def _document_counts(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    counts = np.zeros(encoder.tokenizer.get_vocab_size(), np.int64)
    last, places = np.zeros(len(counts), np.int64), np.arange(0)
    for rows in slices(batches, "ids"):
        for ids in _ids_of(rows, encoder.dtype):
            # An id counts where it stands last in its document; nothing is sorted.
            if len(ids) > len(places):
                places = np.arange(2 * len(ids))
            last[ids] = places[: len(ids)]
            counts[ids[last[ids] == places[: len(ids)]]] += 1
    found = np.flatnonzero(counts)
    yield pa.record_batch({"id": found.astype(np.int32), "n": counts[found]})


def document_vectors(docs: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """A unit vector for each document: its terms' weights, dealt over
    ``DIMENSIONS`` places."""
    ids = np.concatenate(docs).astype(np.int64)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    sums = np.bincount(row * DIMENSIONS + ids % DIMENSIONS, weights[ids], len(docs) * DIMENSIONS)
    vectors = np.sqrt(sums).astype(np.float32).reshape(-1, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_topics(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Centres of the vectors by k-means, each followed by its nearest unused one."""
    if not len(vectors):
        return np.zeros((1, DIMENSIONS), np.float32)
    centres = np.random.default_rng(1).permutation(vectors)[:TOPICS]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        for i in np.unique(nearest):
            mean = vectors[nearest == i].mean(0)
            centres[i] = mean / max(np.linalg.norm(mean), 1e-9)
    alike, chain = centres @ centres.T, [0]
    alike[:, 0] = -1
    while len(chain) < len(centres):
        chain.append(int(alike[chain[-1]].argmax()))
        alike[:, chain[-1]] = -1
    return centres[chain]


def token_draws(weights: np.ndarray) -> np.ndarray:
    """Two random orders of all tokens, in which heavy ones tend to come first."""
    return np.random.default_rng(2).exponential(size=(2, len(weights))) / np.maximum(weights, 1e-9)


def order_keys(docs: list[np.ndarray], weights: np.ndarray, topics: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's topic, and its first token's place in each of the draws.
    The end id and the commonest words weigh next to nothing and hardly count."""
    topic = np.concatenate([(document_vectors(docs[i : i + 512], weights) @ topics.T).argmax(1) for i in range(0, len(docs), 512)])
    ids, first = np.concatenate(docs), np.cumsum([0, *(len(d) for d in docs[:-1])])
    return topic, *(np.minimum.reduceat(d[ids], first) for d in draws)


def _sample_vectors(batches: Iterator[pa.RecordBatch], tokenizer: str, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    dtype = word_encoder(tokenizer).dtype
    for rows in slices(batches, "ids"):
        yield pa.record_batch({"vector": pa.array([v.tobytes() for v in document_vectors(_ids_of(rows, dtype), weights)], pa.binary())})


def _add_order(batches: Iterator[pa.RecordBatch], tokenizer: str, weights: np.ndarray, topics: np.ndarray) -> Iterator[pa.RecordBatch]:
    dtype, draws = word_encoder(tokenizer).dtype, token_draws(weights)
    for rows in slices(batches, "ids"):
        topic, likeness, likeness_2 = order_keys(_ids_of(rows, dtype), weights, topics, draws)
        yield pa.record_batch({"doc_id": rows["doc_id"], "ids": rows["ids"], "topic": topic, "likeness": likeness, "likeness_2": likeness_2})


def _ids_of(rows: pa.RecordBatch, dtype: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype) for x in rows["ids"]]


def _pack_part(batches: Iterator[pa.RecordBatch], tokenizer: str, weights: np.ndarray, mean_bytes: float, window: int) -> Iterator[pa.RecordBatch]:
    dtype = word_encoder(tokenizer).dtype
    sequence = TaskContext.get().partitionId() << 36
    keys, docs, held = [], [], 0
    for rows in slices(batches, "ids"):
        for key, ids in zip(rows["doc_id"], _ids_of(rows, dtype), strict=True):
            keys.append(key)
            docs.append(ids)
            held += len(ids)
            if len(docs) == SHARD_DOCS or held >= SHARD_TOKENS:
                sequence, packed = _pack_shard(keys, docs, weights, mean_bytes / dtype.itemsize, window, sequence)
                yield from packed
                keys, docs, held = [], [], 0
    if docs:
        yield from _pack_shard(keys, docs, weights, mean_bytes / dtype.itemsize, window, sequence)[1]


class Bm25:
    """Inverted index of a shard's documents (arrays of term ids)."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float):
        found = [np.unique(ids, return_counts=True) for ids in docs]
        self.terms = [t for t, _ in found]
        terms = np.concatenate(self.terms)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        times = np.concatenate([n for _, n in found]).astype(np.float32)
        lengths = np.array([len(ids) for ids in docs], np.float32)
        score = weights[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[doc] / mean_length))
        # Terms that many documents have get a whole row of scores each.
        common = np.flatnonzero(np.bincount(terms, minlength=len(weights)) > len(docs) * COMMON_SHARE)
        self.row = np.full(len(weights), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        row = self.row[terms]
        self.rows[row[row >= 0], doc[row >= 0]] = score[row >= 0]
        terms, doc, score = (x[row < 0] for x in (terms, doc, score))
        order = np.argsort(terms, kind="stable")
        self.doc, self.score, self.open = doc[order], score[order], np.arange(len(docs))
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 of the documents in ``self.open`` for one document's terms."""
        rows = self.row[self.terms[doc]]
        rare = self.terms[doc][rows < 0]
        a, b = self.first[rare], self.first[rare + 1]
        ends = np.cumsum(b - a)
        at = np.repeat(b - ends, b - a) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.doc[at], self.score[at], len(self.open)) + self.rows[rows[rows >= 0]].sum(0)

    def keep(self, unused: np.ndarray) -> None:
        """Drop the documents of ``self.open`` that are not marked as unused."""
        self.open, self.rows = self.open[unused], np.ascontiguousarray(self.rows[:, unused])
        kept = unused[self.doc]
        self.first = np.concatenate([[0], np.cumsum(kept)])[self.first]
        self.doc, self.score = (np.cumsum(unused) - 1)[self.doc[kept]], self.score[kept]

    def ranked(self, doc: int, left: np.ndarray) -> Iterator[int]:
        """The documents of which some is left, best scores first, ties in order.
        Few are asked for as a rule, so the best ones are sorted first."""
        unused = left[self.open] > 0
        if np.count_nonzero(unused) < KEPT_SHARE * len(unused):
            self.keep(unused)
            unused = unused[unused]
        score = np.where(unused, self.scores(doc), -1)
        if len(score) > 4 * FIRST_RANKED:
            best = np.flatnonzero(score > np.partition(score, -FIRST_RANKED)[-FIRST_RANKED])
            yield from self.open[best[np.argsort(-score[best], kind="stable")]].tolist()
        yield from self.open[np.argsort(-score, kind="stable")].tolist()


def _pack_shard(keys: list, docs: list[np.ndarray], weights: np.ndarray, mean_length: float, window: int, sequence: int) -> tuple[int, Iterator[pa.RecordBatch]]:
    """Fill windows until the shard's documents are used up. Returns the next
    free sequence number and the pieces."""
    index = Bm25([ids.astype(np.int64) for ids in docs], weights, mean_length)
    lengths = np.array([len(ids) for ids in docs])
    used = lengths // window * window  # whole windows of long documents stand alone
    pieces = []  # document, start, length, sequence, offset
    for doc in np.flatnonzero(used):
        for start in range(0, used[doc], window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
    left = lengths - used
    seeds = iter(np.argsort(-left, kind="stable"))
    filled = []
    while (seed := next((d for d in seeds if left[d]), None)) is not None:
        # A document cut at the end of its window seeds the next one.
        while left[seed]:
            filled, room, cut = [], window, seed
            near = iter([seed])
            ranked = False
            while room:
                doc = next(near, None)
                if doc is None and not ranked:
                    near, ranked = index.ranked(seed, left), True
                    continue
                if doc is None:
                    break
                take = min(room, left[doc])
                if take:
                    filled.append((doc, lengths[doc] - left[doc], take))
                    left[doc] -= take
                    room -= take
                    cut = doc
            if room:
                break
            pieces += _placed(filled, [window], sequence)
            sequence, seed, filled = sequence + 1, cut, []
        if filled:
            break
    if filled:  # the shard's last tokens: a sequence for each power of two in their number
        total = sum(n for *_, n in filled)
        sizes = [1 << i for i in range(total.item().bit_length() - 1, -1, -1) if total >> i & 1]
        pieces += _placed(filled, sizes, sequence)
        sequence += len(sizes)
    return sequence, _rows(keys, docs, pieces)


def _placed(parts: list[tuple], sizes: list[int], sequence: int) -> Iterator[tuple]:
    """Lay parts of documents one after the other into sequences of ``sizes``."""
    sizes = iter(sizes)
    size, offset = next(sizes), 0
    for doc, start, length in parts:
        while length:
            if offset == size:
                size, offset, sequence = next(sizes), 0, sequence + 1
            n = min(length, size - offset)
            yield doc, start, n, sequence, offset
            start, length, offset = start + n, length - n, offset + n


def _rows(keys: list, docs: list[np.ndarray], pieces: list[tuple], at_once: int = 512) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(pieces), at_once):
        doc, start, length, sequence, offset = zip(*pieces[i : i + at_once], strict=True)
        yield pa.record_batch(
            {
                "doc_id": pa.array([keys[d].as_py() for d in doc], keys[0].type),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.array([docs[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length, strict=True)], pa.binary()),
                "doc_tokens": pa.array([len(docs[d]) for d in doc], pa.int64()),
                "sequence_id": pa.array(sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
            }
        )
