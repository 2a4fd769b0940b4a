"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ghgpanel.llm.text import LOWER, WHITE_SPACE, find_words, span_hashes, text_bytes, translated

# White space is 0. ASCII letters and digits (1) are always split from ASCII
# punctuation (2); apostrophes and other characters (3) may join either.
_KIND = np.full(256, 3, np.uint8)
_KIND[33:127] = [1 if chr(c).isalnum() else 3 if chr(c) == "'" else 2 for c in range(33, 127)]
_KIND[WHITE_SPACE] = 0

KNOWN_UNITS = 1 << 20
ENCODED_AT_ONCE = 20_000


class WordEncoder:
    """Encodes texts as the tokenizer file does (special tokens not added, and
    their strings ordinary text).

    For tokenizers that drop white space and encode letters, digits and
    punctuation apart: a text's ids are those of its units in a row, so each
    distinct unit is encoded once and then looked up. At most ``KNOWN_UNITS``
    are kept; then the lookup starts anew.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        probe = ["ab", "12", "!?", "it's", "é"]
        whole, parts = self._ids([" \n".join(probe), "ab!?12"]), self._ids([*probe, "ab", "!?", "12"])
        if whole[0] != sum(parts[:5], []) or whole[1] != sum(parts[5:], []):
            raise ValueError(f"{path} does not encode words apart")
        self.lower = self._ids(["A"]) == self._ids(["a"])
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, self.dtype)
        self.offsets = np.zeros(1 << 16, np.int64)

    def _learn(self, keys: list[int], units: list[str]) -> None:
        """Encode units joined by spaces; a token belongs to the unit in which
        it begins."""
        for at in range(0, len(units), ENCODED_AT_ONCE):
            some = units[at : at + ENCODED_AT_ONCE]
            starts = np.cumsum([0, *(len(u) + 1 for u in some)])
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
            counts = np.diff(np.searchsorted(begins, starts))
            n, used = len(self.slots), self.offsets[len(self.slots)]
            self.offsets = _grown(self.offsets, n + len(some) + 1)
            self.ids = _grown(self.ids, used + len(found.ids))
            self.offsets[n + 1 : n + len(some) + 1] = used + np.cumsum(counts)
            self.ids[used : used + len(found.ids)] = found.ids
            self.slots.update(zip(keys[at : at + ENCODED_AT_ONCE], range(n, n + len(some)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end.
        A missing text has none."""
        data, bounds = text_bytes(texts)
        if self.lower:
            data = translated(data, LOWER)
        kind = translated(data, _KIND)
        inside = kind > 0
        words = find_words(data, bounds, inside)
        turns = np.flatnonzero((kind[1:] ^ kind[:-1]) == 3) + 1  # letters beside punctuation
        turns = np.setdiff1d(turns, words.start, assume_unique=True)
        start, end = np.sort(np.concatenate([words.start, turns])), np.sort(np.concatenate([words.end, turns]))
        coded = pa.array(span_hashes(data, start, end)).dictionary_encode()
        keys, codes = np.asarray(coded.dictionary).tolist(), np.asarray(coded.indices)
        if len(self.slots) > KNOWN_UNITS:
            self._forget()
        slots = np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            raw, at = data.tobytes(), example[new]
            units = [raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self._learn([keys[i] for i in new.tolist()], units)
        slots = slots[codes]
        lengths = self.offsets[slots + 1] - self.offsets[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.offsets[slots] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(start, bounds)]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for this file, kept from task to task."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
