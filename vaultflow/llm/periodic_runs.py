"""Stretches of words that repeat with a fixed period, such as a phrase written over and over.

A run is a stretch whose words recur ``period`` words on, and which can't be extended
without breaking that. Those with at least three periods and MIN_LENGTH words are
found in every text:

1. Only places where some words occur twice in a text can be part of a run. The
   stretches they form are put end to end, with a unique word between them.
2. The first phase of Baier's suffix sorter gathers equal beginnings in groups, from
   the largest down. What it leaves is the Lyndon array: the longest Lyndon word at
   each place, a word smaller than all its endings. This is done under the order of
   the words and under its reverse.
3. Every run has a Lyndon word of its period's length under one of the two orders.
   So each Lyndon word is compared with what follows it, and matches are extended
   both ways by searching for the longest common extension (LCE) with hashes.

Each text is handled whole by one task, in time that grows in line with its length but
for the search.

Defined results: NULL text has no words and no runs; rows with equal or no doc_id
don't affect one another; an empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.words import U64, WindowHashes, Words, large_text, mix, split_words, text_slices

MIN_LENGTH = 24
MIN_PERIODS = 3
SLICE_BYTES = 2 << 20
# For hashes modulo a prime, which no arrangement of words can defeat: primes and multipliers.
MODULI = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_664_525_013))


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place of a text of letters 0, 1, 2 and so on.

    The text is kept as a row of words, at first its letters, and equal words form a group.
    Groups are taken from the largest down. Its words are joined to the smaller word on their
    left, which enters a new group just above its old one, the higher the more words it took.
    A word that isn't joined to any other is complete.
    """
    n = len(letters)
    groups = int(letters.max()) + 1 if n else 0
    group = array("q", letters.astype(np.int64).tobytes())
    left = array("q", range(-1, n))  # where the word starts that ends before a place
    size, first, done = array("q", [1]) * groups, array("q", [-1]) * groups, bytearray(groups)
    above, below = array("q", range(1, groups + 1)), array("q", range(-1, groups - 1))
    after, before = array("q", [-1]) * n, array("q", [-1]) * n  # neighbours in a group's list of places

    def enter(place: int, new: int) -> None:
        head = first[new]
        after[place], before[place], first[new], group[place] = head, -1, place, new
        if head >= 0:
            before[head] = place

    def leave(place: int) -> None:
        a, b = before[place], after[place]
        if a >= 0:
            after[a] = b
        else:
            first[group[place]] = b
        if b >= 0:
            before[b] = a

    for place in range(n):
        enter(place, group[place])
    at = groups - 1
    while at >= 0:
        done[at] = 1
        length, place = size[at], first[at]
        grown = defaultdict(list)
        while place >= 0:
            start = left[place]
            if start >= 0 and not done[group[start]]:
                end = place + length
                while end < n and group[end] == at:
                    end += length
                left[end] = start
                grown[end - place, group[start]].append(start)
            place = after[place]
        for taken, old in sorted(grown, reverse=True):
            new = len(size)
            size.append(size[old] + taken)
            first.append(-1)
            done.append(0)
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
            for place in grown[taken, old]:
                leave(place)
                enter(place, new)
        at = below[at]
    return np.frombuffer(size, np.int64)[np.frombuffer(group, np.int64)] if n else np.zeros(0, np.int64)


class CommonExtensions:
    """How far the letters at two places agree, read forwards or backwards."""

    def __init__(self, letters: np.ndarray) -> None:
        self._n = len(letters)
        self._hashes = []
        for prime, base in MODULI:
            p, powers = U64(prime), np.ones(1, U64)
            while len(powers) <= self._n:
                powers = np.concatenate([powers, powers * (powers[-1] * U64(base) % p) % p])
            sums = np.zeros(self._n + 1, U64)
            np.cumsum((letters.astype(U64) + U64(1)) * powers[: self._n] % p, out=sums[1:])
            self._hashes.append((p, powers, sums))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` letters from a and from b on are the same, for a <= b."""
        same = np.ones(len(a), bool)
        for p, powers, sums in self._hashes:
            same &= (sums[a + length] - sums[a]) % p * powers[b - a] % p == (sums[b + length] - sums[b]) % p
        return same

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._search(a, b, self._n - b, 0)

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that agree before a and before b."""
        return self._search(a, b, a, 1)

    def _search(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: int) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(self._n.bit_length())):
            step = 1 << bit
            fits = np.flatnonzero(found + step <= most)
            shift = -(found[fits] + step) if back else found[fits]
            found[fits[self.equal(a[fits] + shift, b[fits] + shift, step)]] += step
        return found


def find_runs(letters: np.ndarray, min_length: int) -> np.ndarray:
    """(start, length, period) of every run with three periods and ``min_length`` letters, by start and period."""
    extensions = CommonExtensions(letters)
    found = []
    for order in (letters, letters.max(initial=0) - letters):
        period = lyndon_lengths(order)
        start = np.flatnonzero(np.arange(len(letters)) + 2 * period <= len(letters))
        # The first Lyndon word of a run of three periods is followed by a copy.
        start = start[extensions.equal(start, start + period[start], period[start])]
        period = period[start]
        before = extensions.backwards(start, start + period)
        length = before + period + extensions.forwards(start, start + period)
        found.append(np.stack([start - before, length, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(min_length, MIN_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repetitive_words(words: Words, min_length: int) -> np.ndarray:
    """The numbers of all words that can be in a run.

    Every window of this size in a run occurs again in it, one period before or after.
    """
    size = min_length // MIN_PERIODS + 1
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    if len(owner) < size:
        return np.zeros(0, np.int64)
    windows = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1])
    codes = mix(WindowHashes(words.hashes).of(windows, size) ^ mix(owner[windows].astype(U64)))
    _, code, count = np.unique(codes, return_inverse=True, return_counts=True)
    edges = np.zeros(len(owner) + 1, np.int64)
    repeated = windows[count[code] > 1]
    edges[repeated] += 1
    edges[repeated + size] -= 1
    return np.flatnonzero(np.cumsum(edges[:-1]))


def runs_of(words: Words, min_length: int = MIN_LENGTH) -> np.ndarray:
    """(first word, length, period) of every run within a text, with words numbered over all texts."""
    places = repetitive_words(words, min_length)
    owner = np.searchsorted(words.first, places, side="right")
    # A letter of its own keeps stretches apart.
    gaps = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner) > 0)) + 1
    _, letters = np.unique(words.hashes[places], return_inverse=True)
    letters = np.insert(letters, gaps, letters.max(initial=-1) + 1 + np.arange(len(gaps)))
    runs = find_runs(letters, min_length)
    runs[:, 0] = np.insert(places, gaps, -1)[runs[:, 0]]
    return runs


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period; words numbered from 0), kept_text.

    ``kept_text`` has the words joined by one space, without those that a run repeats after its first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = large_text(batch.column(1))
            for a, b in text_slices(texts, SLICE_BYTES):
                words = split_words(texts[a:b])
                runs = runs_of(words, min_length)
                owner = np.searchsorted(words.first, runs[:, 0], side="right") - 1
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(edges[:-1]) == 0
                runs[:, 0] -= words.first[owner]
                kept = []
                for i, text in enumerate(texts[a:b].cast(pa.large_binary())):
                    own, left = text.as_py().split(), stays[words.first[i] : words.first[i + 1]]
                    kept.append(b" ".join(own if left.all() else [own[j] for j in np.flatnonzero(left).tolist()]).decode())
                offsets = np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32)
                columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), columns)]
                    + [pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "runs", "kept_text"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, the one with most periods, and digests of all runs and of the text left."""
    found = collapse_runs(docs)
    best = F.expr(
        "reduce(runs, get(runs, 0), (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
