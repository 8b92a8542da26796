"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint: each word shingle is hashed, and a
bit is set if it is set in over half of the hashes. Documents whose
fingerprints differ in at most ``max_distance`` bits are linked, and linked
documents form groups.

Copies collapse to one row per distinct fingerprint first. To find links
without comparing everything, a fingerprint is cut into ``max_distance + 2``
blocks; two fingerprints within the distance agree on at least two blocks. So
each fingerprint is sent once per pair of blocks to the task that owns the
pattern of those two blocks. There, the fingerprints are sorted by Gray rank
and indexed as a tree: an upper node stands for a bit pattern that its
fingerprints share, and a pair of nodes whose accumulated differences exceed
the distance is dropped with everything below it. A task returns only a
spanning set of links (at most one per fingerprint), and connected components
over those links give the groups.

Defined results: NULL text counts as empty; a text without words has
fingerprint zero and is linked like any other; rows without doc_id take part
but never name a group unless the whole group lacks ids; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.words import U64
from vaultflow.operators.graph import component_labels
from vaultflow.session import work_dir

SEED = 42
# Expected fingerprints per index task; more fingerprints make more tasks, not larger ones.
ROWS_PER_INDEX = 250_000
# Pairs of index nodes compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 2_000_000
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of one UTF-8 text; zero if it has no words."""
    words = text.lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) per row; text_hash tells rows with equal doc_id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary()).fill_null(b"")
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), U64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> U64(shift)
    return rank


def _expand(pairs: np.ndarray, child: np.ndarray) -> Iterator[np.ndarray]:
    """All pairs of children of each pair of nodes, in portions of bounded size."""
    left, right = pairs[:, 0], pairs[:, 1]
    n_left, n_right = child[left + 1] - child[left], child[right + 1] - child[right]
    sizes = np.cumsum(n_left * n_right)
    at = 0
    while at < len(pairs):
        done = sizes[at - 1] if at else 0
        end = max(int(np.searchsorted(sizes, done + PAIRS_AT_ONCE, side="right")), at + 1)
        size = (n_left * n_right)[at:end]
        own = np.repeat(np.arange(at, end), size)
        place = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
        a, b = child[left[own]] + place // n_right[own], child[right[own]] + place % n_right[own]
        fresh = (left[own] != right[own]) | (a <= b)  # a node against itself: each pair once
        yield np.stack([a[fresh], b[fresh], pairs[own[fresh], 2]], axis=1)
        at = end


def link_codes(codes: np.ndarray, shared_bits: int, max_distance: int) -> np.ndarray:
    """For distinct codes, the index of a linked representative of each (its own if it has no link).

    Only codes that agree on the first ``shared_bits`` bits are compared. Codes
    reach the same representative if a chain of links joins them.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    codes = codes[order]
    n = len(codes)
    # One level of nodes per eight bits: where each node's codes start, and its children.
    depths = [shared_bits, *range(shared_bits // 8 * 8 + 8, 65, 8)]
    starts = []
    for depth in depths:
        prefix = codes >> U64(64 - depth)
        starts.append(np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]])) if n else np.zeros(0, int))
    children = [np.append(np.searchsorted(low, high), len(low)) for high, low in zip(starts, starts[1:])]
    label = np.arange(n)
    sizes = np.diff(np.append(starts[0], n))
    roots = np.flatnonzero(sizes > 1)
    stack = [(0, np.stack([roots, roots, np.zeros_like(roots)], axis=1))]
    while stack:
        level, pairs = stack.pop()
        if level == len(depths) - 1:
            _merge(label, pairs[pairs[:, 0] != pairs[:, 1]])
            continue
        byte = codes[starts[level + 1]] >> U64(64 - depths[level + 1]) & U64(255)
        for portion in _expand(pairs, children[level]):
            portion[:, 2] += BITS[(byte[portion[:, 0]] ^ byte[portion[:, 1]]).astype(np.intp)]
            near = portion[portion[:, 2] <= max_distance]
            if len(near):
                stack.append((level + 1, near))
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _merge(label: np.ndarray, pairs: np.ndarray) -> None:
    """Give the ends of every pair the same, smallest label."""
    a, b = pairs[:, 0], pairs[:, 1]
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(label, high[apart], low[apart])
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label[:] = jumped


def near_links(spark: SparkSession, codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """(src, dst) links that connect the distinct fingerprints of ``codes`` within the distance."""
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    ranges = list(zip(edges, edges[1:]))
    pairs = list(combinations(range(blocks), 2))

    def mask(pair: tuple[int, ...]) -> int:
        return sum(((1 << b - a) - 1) << (64 - b) for a, b in (ranges[i] for i in pair))

    def signed(value: int) -> int:
        return value - (1 << 64) if value >> 63 else value

    def fronted(values: np.ndarray, pair: tuple[int, ...]) -> tuple[np.ndarray, int]:
        """The codes with the two agreed blocks moved to the front."""
        out, used = np.zeros_like(values), 0
        for i in [*pair, *(i for i in range(blocks) if i not in pair)]:
            a, b = ranges[i]
            out |= (values >> U64(64 - b) & U64((1 << b - a) - 1)) << U64(64 - used - (b - a))
            used += b - a
        return out, sum(ranges[i][1] - ranges[i][0] for i in pair)

    def run(table: pa.Table) -> pa.Table:
        values, which = table["code"].to_numpy().view(U64), table["pair"].to_numpy()
        src, dst = [], []
        for k, pair in enumerate(pairs):
            own = values[which == k]
            moved, shared = fronted(own, pair)
            to = link_codes(moved, shared, max_distance)
            linked = np.flatnonzero(to != np.arange(len(own)))
            src.append(own[linked])
            dst.append(own[to[linked]])
        return pa.table({k: np.concatenate(v).view(np.int64) for k, v in (("src", src), ("dst", dst))})

    tasks = codes.count() * len(pairs) // ROWS_PER_INDEX + 1
    tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    routes = F.array(
        *(
            F.struct(F.lit(k).alias("pair"), F.col("code").bitwiseAND(F.lit(signed(mask(pair)))).alias("pattern"))
            for k, pair in enumerate(pairs)
        )
    )
    routed = codes.select("code", F.inline(routes))
    return (
        routed.select("code", "pair", F.pmod(F.xxhash64("pair", "pattern"), F.lit(tasks)).alias("index"))
        .groupBy("index")
        .applyInArrow(run, "src long, dst long")
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint, group (its smallest fingerprint), component_id (its smallest doc_id)."""
    folder = work_dir(spark, "simhash")
    with_fingerprints(docs, shingle_words).write.parquet(f"{folder}/documents")
    prints = spark.read.parquet(f"{folder}/documents")
    prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_doc")).write.parquet(
        f"{folder}/codes"
    )
    codes = spark.read.parquet(f"{folder}/codes")
    labels = component_labels(spark, near_links(spark, codes.select("code"), max_distance))
    grouped = codes.join(labels, codes["code"] == labels["node"], "left").select(
        "code", "first_doc", F.coalesce("label", "code").alias("label")
    )
    first = grouped.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    # Written, so that the last join reads two plain tables and Spark can split a
    # fingerprint that a large share of all documents have.
    grouped.join(first, "label").select("code", F.col("label").alias("group"), "component_id").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return prints.join(groups, prints["fingerprint"] == groups["code"]).select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id"
    )


def simhash_groups_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on three-word shingles and two bits."""
    found = near_duplicates(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
