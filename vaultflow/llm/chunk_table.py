"""Token ids of distinct chunks of text, each encoded once and joined back by position.

A tokenizer that never merges across certain places, such as the start of a
word, gives the same ids for a text as for the chunks between them. A task keeps
one table for all its texts, so a frequent word reaches the tokenizer once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from vaultflow.llm.words import hash_spans, utf8

# The table starts anew beyond this many ids, which bounds its memory.
MAX_IDS = 8 << 20


def take_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of an array end to end, and the edges between them."""
    edges = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=edges[1:])
    return values[np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])], edges


class ChunkTable:
    """Encodes texts by their chunks.

    ``find_starts`` marks the bytes at which chunks start, besides those at which texts
    do. ``encode`` gets chunks as bytes end to end with the edges between them, and
    returns their ids end to end and how many each has.
    """

    def __init__(
        self,
        find_starts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        max_ids: int = MAX_IDS,
    ) -> None:
        self._find_starts, self._encode, self._max_ids = find_starts, encode, max_ids
        self._clear()

    def _clear(self) -> None:
        """Entries by hash, with their ids at ids[first : first + size]."""
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._first, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (from ``large_text``) end to end, and the edges between texts."""
        data, offsets = utf8(texts)
        edge = np.zeros(len(data) + 1, bool)
        edge[:-1] = self._find_starts(data)
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        hashes, example, chunk = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        self._add(hashes, data, starts[example], ends[example])
        entry = np.searchsorted(self._hashes, hashes)[chunk]
        ids, before = take_spans(self._ids, self._first[entry], self._sizes[entry])
        return ids, before[np.searchsorted(starts, offsets)]

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the chunks that the table doesn't have."""
        if len(self._ids) > self._max_ids:
            self._clear()
        place = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self._hashes)
        known[inside] = self._hashes[place[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            ids, sizes = self._encode(*take_spans(data, starts[new], ends[new] - starts[new]))
            first = len(self._ids) + np.cumsum(sizes) - sizes
            self._hashes = np.insert(self._hashes, place[new], hashes[new])
            self._first = np.insert(self._first, place[new], first)
            self._sizes = np.insert(self._sizes, place[new], sizes)
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
