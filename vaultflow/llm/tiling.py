"""Benchmark leaks in a corpus, found by greedy string tiling.

A document leaks a benchmark item if it contains most of its words, also in
passages that were reordered. Documents and items are first joined on seeds:
runs of ``min_match`` words that both have. Of each item's seeds, only the rarest
are looked up, just so many that no document can leak the item without one of
them; so items that merely open with the same phrase aren't compared. For each pair, the longest run of
words that are still unmarked in both is found with Karp-Rabin hashes and
marked, again and again, until no run of ``min_match`` words is left. The item
leaked if the marked tiles cover at least ``min_coverage`` of it.

The benchmark is the stated query set. It goes to the tasks in blocks of
bounded size, and every document meets every block in its own task, so nothing
is shuffled and a passage that many documents share costs no more than others.

Words are lower-cased runs of letters and digits; in scripts without spaces
between words, such as Chinese or Thai, each character is a word. Defined results: NULL and
empty texts leak nothing; an item with fewer than ``min_match`` words can't be
told from chance and never matches; repeated items are reported once each; an
empty corpus or benchmark gives no leaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.words import U64, WindowHashes, large_text, shingles, split_words, text_slices

# Bytes of benchmark text that a task holds at once.
BLOCK_BYTES = 32 << 20
LEAK = "array<struct<item_id: long, tiles: int, matched_words: int, item_words: int>>"
# Bytes that end a word: ASCII characters other than letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Punctuation, symbols and white space of all scripts.
GAPS = r"[\p{P}\p{S}\x{85}\x{A0}\x{1680}\x{2000}-\x{200B}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
# Characters of scripts without spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def folded(texts: pd.Series) -> pa.Array:
    """Lower-cased texts with a separator byte between all words, NULL as empty."""
    lower = large_text(pa.array(texts.str.lower(), pa.large_string(), from_pandas=True))
    return pc.replace_substring_regex(pc.replace_substring_regex(lower, GAPS, " "), UNSPACED, r" \1 ")


def _free_windows(marked: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows without a marked word."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(sums[length:] == sums[:-length]) if len(marked) >= length else np.zeros(0, np.int64)


def tile(doc: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (start in doc, start in item, words), longest first, for two lists of word hashes."""
    doc_marked, item_marked = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    doc_hashes, item_hashes = WindowHashes(doc), WindowHashes(item)

    def matches(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Free windows of the document whose hash a free window of the item has, and the latter."""
        own, its = _free_windows(doc_marked, length), _free_windows(item_marked, length)
        own_hash, its_hash = doc_hashes.of(own, length), item_hashes.of(its, length)
        common = np.isin(own_hash, its_hash)
        return own[common], own_hash[common], its, its_hash

    tiles = []
    longest = min(len(doc), len(item))
    while longest >= min_match and len(matches(min_match)[0]):
        least = min_match
        while least < longest:  # a common run of n words contains one of n - 1
            middle = (least + longest + 1) // 2
            least, longest = (middle, longest) if len(matches(middle)[0]) else (least, middle - 1)
        for i, code in zip(*matches(longest)[:2]):
            if doc_marked[i : i + longest].any():
                continue
            its = _free_windows(item_marked, longest)
            for j in its[item_hashes.of(its, longest) == code].tolist():
                if np.array_equal(doc[i : i + longest], item[j : j + longest]):
                    doc_marked[i : i + longest] = item_marked[j : j + longest] = True
                    tiles.append((int(i), j, longest))
                    break
    return tiles


def telling_seeds(seeds: np.ndarray, owners: np.ndarray, least: np.ndarray, length: int) -> np.ndarray:
    """Which seeds to look up so that no leak is missed.

    ``seeds`` are all runs of ``length`` words of the items, in order, and ``owners`` the items they are in. A
    leak has at least ``least[item]`` words in common with the item, all of them inside common seeds. So an
    item's rarest seeds are enough once the others cover fewer words than that.
    """
    _, value, count = np.unique(seeds, return_inverse=True, return_counts=True)
    by_rarity = np.lexsort((count[value], owners))
    sizes = np.bincount(owners, minlength=len(least))
    rank = np.empty(len(seeds), np.int64)
    rank[by_rarity] = np.arange(len(seeds)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def covered(chosen: np.ndarray) -> np.ndarray:
        """How many words of each item the chosen seeds cover."""
        new = np.full(len(chosen), length)
        gaps = np.where(np.diff(owners[chosen]) == 0, np.diff(chosen), length)
        new[:-1] = np.minimum(gaps, length)
        return np.bincount(owners[chosen], new, len(least))

    low, high = np.zeros_like(sizes), sizes
    while (low < high).any():  # the smallest number of seeds that is enough, for all items at once
        middle = (low + high) // 2
        enough = covered(np.flatnonzero(rank >= middle[owners])) < least
        low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
    return rank < high[owners]


class Benchmark:
    """A block of items with an index of their seeds."""

    def __init__(self, item_ids: list[int], texts: pd.Series, min_match: int, min_coverage: float) -> None:
        self.item_ids = item_ids
        self.min_match, self.min_coverage = min_match, min_coverage
        words = split_words(folded(texts), SEPARATORS)
        self.items = np.split(words.hashes, words.first[1:-1])
        seeds, owners = shingles(words, min_match)
        telling = telling_seeds(seeds, owners, min_coverage * np.diff(words.first), min_match)
        seeds, owners = seeds[telling], owners[telling]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners = seeds[order], owners[order]
        # One bit per hash prefix answers most lookups from a small table.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[seeds >> U64(44)] = True

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """The leaked items of each text."""
        words = split_words(texts, SEPARATORS)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        seeds, owners = shingles(words, self.min_match)
        maybe = np.flatnonzero(self.seen[seeds >> U64(44)])
        low = np.searchsorted(self.seeds, seeds[maybe], side="left")
        high = np.searchsorted(self.seeds, seeds[maybe], side="right")
        pairs = {(t, k) for t, a, b in zip(owners[maybe].tolist(), low, high) for k in self.owners[a:b].tolist()}
        for t, k in sorted(pairs):
            tiles = tile(words.hashes[words.first[t] : words.first[t + 1]], self.items[k], self.min_match)
            matched, size = sum(n for _, _, n in tiles), len(self.items[k])
            if matched >= self.min_coverage * size:
                leak = {"item_id": self.item_ids[k], "tiles": len(tiles), "matched_words": matched, "item_words": size}
                found[t].append(leak)
        return found


def _leaks_of_block(spark: SparkSession, block: pd.DataFrame, min_match: int, min_coverage: float) -> Column:
    shared = spark.sparkContext.broadcast((block["item_id"].tolist(), block["text"]))

    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Benchmark(*shared.value, min_match, min_coverage)
        for batch in batches:
            texts = folded(batch)
            found = [index.leaks(texts[a:b]) for a, b in text_slices(texts)]
            yield pd.Series([leak for part in found for leak in part], dtype=object)

    return F.pandas_udf(leaks, LEAK)(F.col("text").cast("string"))


def leak_columns(
    spark: SparkSession, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8
) -> Iterator[Column]:
    """For each block of the benchmark, the array of items that the column text leaks."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        if len(block):
            yield _leaks_of_block(spark, block, min_match, min_coverage)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """One row per leaked item of a document: doc_id, item_id, tiles, matched_words, item_words."""
    found = spark.createDataFrame([], "doc_id long, item_id long, tiles int, matched_words int, item_words int")
    for leaks in leak_columns(spark, benchmark, **limits):
        found = found.union(docs.select(F.col("doc_id").cast("long"), leaks.alias("leaks")).selectExpr("doc_id", "inline(leaks)"))
    return found


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The documents that leak no item, with all their columns."""
    for leaks in leak_columns(spark, benchmark, **limits):
        docs = docs.where(F.size(leaks) == 0)
    return docs


def benchmark_leaks_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of them was found."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), benchmark)
