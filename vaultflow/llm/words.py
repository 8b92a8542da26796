"""Words of many texts at once: their positions, 64-bit hashes and hashes of word windows.

Tasks receive texts in Arrow batches. These helpers work on the UTF-8 bytes of
a slice of a batch with numpy, so no Python loop runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
# ASCII white space, the bytes that separate words: tab to carriage return, and space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Words longer than this many bytes are hashed one by one.
LONG_WORD = 1024
# An odd multiplier for rolling window hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


@dataclass
class Words:
    """Words of several texts, in order. Text i owns words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def large_text(column: pa.Array) -> pa.Array:
    """A string column with 64-bit offsets and NULL as empty text."""
    return column.cast(pa.large_string()).fill_null("")


def text_slices(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``max_bytes`` together; a longer text stands alone."""
    offsets = _offsets(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, end
        at = end


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more entry than texts)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts (from ``large_text``) at separator bytes and hash every word."""
    data, offsets = utf8(texts)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = ~inside[:-1]
    before_gap = np.ones(len(data), bool)
    before_gap[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (after_gap | edge[:-1]))
    ends = np.flatnonzero(inside & (before_gap | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, first, hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, eight at a time."""
    length = ends - starts
    hashes = mix(length.astype(U64) + U64(BASE))
    if not len(starts):
        return hashes
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))  # the eight bytes from each position on
    mask = np.array([(1 << 8 * n) - 1 for n in range(9)], U64)
    live = np.flatnonzero(length <= LONG_WORD)
    at = 0
    while len(live):
        part = eight[starts[live] + at] & mask[np.minimum(length[live] - at, 8)]
        hashes[live] = mix(hashes[live] ^ part)
        at += 8
        live = live[length[live] > at]
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


class WindowHashes:
    """Hashes of any run of consecutive words, from running sums of the word hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes)
        powers = np.ones(n + 1, U64)
        powers[1:] = BASE
        inverse = np.ones(n + 1, U64)
        inverse[1:] = BASE_INVERSE
        self._inverse = np.cumprod(inverse, dtype=U64)
        self._sums = np.zeros(n + 1, U64)
        np.cumsum(hashes * np.cumprod(powers, dtype=U64)[:n], dtype=U64, out=self._sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of ``length`` words from ``start`` on."""
        return mix((self._sums[start + length] - self._sums[start]) * self._inverse[start])


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``length`` words within one text, and the text it is in."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if len(owner) < length:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    starts = np.flatnonzero(owner[length - 1 :] == owner[: len(owner) - length + 1])
    return WindowHashes(words.hashes).of(starts, length), owner[starts]
