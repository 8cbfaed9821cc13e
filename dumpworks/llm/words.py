"""Array-wise word splitting and hashing of Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters, the
pattern ``[^\\x20\\x09-\\x0D]+``. Everything here works on whole chunks of
documents at once, so no Python code runs for a single word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Text held in numpy arrays at a time; a longer document makes a chunk of its own."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20210517).integers(1, 2**64 - 1, 256, np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    up, down = np.full(size, _ODD), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit of the result depends on every bit of the key."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, "Texts"]]:
    """Cut record batches so that each piece holds at most ``limit`` bytes of text, or one document."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, len(texts))
            bounds = offsets[first:last + 1]
            yield batch.slice(first, last - first), Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])
            first = last


class Texts:
    """The bytes of some documents laid end to end; ``bounds[i]:bounds[i + 1]`` is document ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def total(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each document has."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.bounds])

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """Running hash sums from which ``span_hashes`` takes the hash of any span."""
        up, _ = _powers(1 << max(20, len(self.data).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[self.data] * up[:len(self.data)], out=sums[1:])
        return sums

    @staticmethod
    def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each span of bytes, the same wherever the span stands."""
        _, down = _powers(1 << max(20, (len(sums) - 1).bit_length()))
        return mixed((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of some documents: start, end, document and hash of each."""

    def __init__(self, texts: Texts, sums: np.ndarray):
        space = _SPACES[texts.data]
        firsts = np.zeros(len(space) + 1, bool)
        firsts[texts.bounds] = True
        inside = ~space
        before = np.concatenate(([True], space[:-1])) if len(space) else space
        after = np.concatenate((space[1:], [True])) if len(space) else space
        self.inside = inside
        self.start = np.flatnonzero(inside & (before | firsts[:-1]))
        self.end = np.flatnonzero(inside & (after | firsts[1:])) + 1
        self.doc = texts.document_of(self.start)
        self.count = np.bincount(self.doc, minlength=len(texts)).astype(np.int64)
        self.hash = texts.span_hashes(sums, self.start, self.end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and order-aware hash of every run of ``size`` words inside one document."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        keys = self.hash[:n].copy()
        for i in range(1, size):
            keys *= _ODD
            keys += self.hash[i:n + i]
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return at, mixed(keys[at])


def in_document(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Make equal keys of different documents differ."""
    return mixed(keys ^ mixed(docs.astype(np.uint64) + _ODD))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flag every key that occurs more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.concatenate(([False], ranked[1:] == ranked[:-1]))
    flags = np.zeros(len(keys), bool)
    flags[order] = same | np.concatenate((same[1:], [False]))
    return flags


def text_pieces(batches: Iterable[pa.RecordBatch], overlap: int, limit: int = CHUNK_BYTES,
                column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts, int]]:
    """Like ``text_chunks``, but a longer document comes in pieces too, each with the place where it starts.

    Neighbouring pieces share ``overlap`` bytes, so that every longer string by one lies whole in exactly one piece.
    """
    for batch, texts in text_chunks(batches, column, limit):
        size = len(texts.data)
        if size <= limit + overlap:
            yield batch, texts, 0
            continue
        for first in range(0, size - overlap, limit):  # only a single document is longer than the limit
            piece = texts.data[first:first + limit + overlap]
            yield batch, Texts(piece, np.array([0, len(piece)])), first
