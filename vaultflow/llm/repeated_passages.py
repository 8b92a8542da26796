"""Passages that repeat across documents, found by seeds that are extended both ways.

A word of a document is removed if a window of ``length`` words around it also
stands in a document with a smaller doc_id. Windows are not compared one by one:

1. Seeds. Each window picks the smallest hash among its runs of SEED_WORDS words
   (winnowing). Equal windows pick the same seed at the same place, and
   neighbouring windows mostly share one. Documents are joined on seeds.
2. Extension. All windows around one seed form a run, which reaches as far to
   the left and right as they do. A run that equals one of an earlier document
   is a repeat as a whole.
3. Edges. Where runs around a shared seed differ, the repeat ends somewhere inside.
   Only there are single windows compared, for the first document of each run.

Overlapping repeats add up to maximal ones. Every step compares a run or window with
the smallest doc_id that has it, so groups of copies cost a row per document and
never a pair. Joins read written tables, which lets Spark split a seed that
many documents share.

Defined results: NULL text has no words; rows without doc_id neither lose words
nor make others lose any; rows with equal doc_id don't affect one another; a
text shorter than a window is kept whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.words import U64, WindowHashes, Words, large_text, mix, split_words, text_slices
from vaultflow.session import work_dir

SEED_WORDS = 10
ROW = ["doc_id", "text_hash"]


def seeds_of_windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words, where its seed starts, and the hash of every run of seed size."""
    codes = WindowHashes(hashes).of(np.arange(len(hashes) - SEED_WORDS + 1), SEED_WORDS)
    places = np.arange(len(codes))
    smallest, width = places, 1

    def last_smallest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(codes[right] <= codes[left], right, left)

    span = length - SEED_WORDS + 1
    while 2 * width <= span:
        smallest = last_smallest(smallest[:-width], smallest[width:])
        width *= 2
    rest = span - width
    return (last_smallest(smallest[:-rest], smallest[rest:]) if rest else smallest), codes


def runs_of(words: Words, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with a common seed: text, start (a word), count, seed and content hashes."""
    empty = np.zeros(0, np.int64)
    if len(words.hashes) < length:
        return {"text": empty, "start": empty, "count": empty, "seed": empty, "content": empty}
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    seed, codes = seeds_of_windows(words.hashes, length)
    windows = np.flatnonzero(owner[: len(seed)] == owner[length - 1 :])  # those within one text
    at = seed[windows]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (owner[windows[1:]] != owner[windows[:-1]])
    first = np.flatnonzero(new)
    start, count = windows[first], np.diff(np.append(first, len(at)))
    reach = WindowHashes(words.hashes).of(start, count + length - 1)
    content = mix(reach ^ mix((at[first] - start).astype(U64)))
    text = owner[start]
    return {
        "text": text,
        "start": start - words.first[text],
        "count": count,
        "seed": codes[at[first]].view(np.int64),
        "content": content.view(np.int64),
    }


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = large_text(batch.column(2))
            for a, b in text_slices(column):
                found = runs_of(split_words(column[a:b]), length)
                own = pa.array(found.pop("text") + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), *map(pa.array, found.values())],
                    [*ROW, *found],
                )

    return texts.where("doc_id IS NOT NULL").mapInArrow(
        run, "doc_id long, text_hash long, start long, count long, seed long, content long"
    )


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """The single windows of the runs in the column runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = large_text(batch.column(2))
            for i, runs in enumerate(batch.column(3).to_pylist()):
                hashes = WindowHashes(split_words(column[i : i + 1]).hashes)
                start = np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs])
                seed = np.repeat([r["seed"] for r in runs], [r["count"] for r in runs])
                own = pa.array(np.full(len(start), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(start), pa.array(seed)]
                    + [pa.array(hashes.of(start, length).view(np.int64))],
                    [*ROW, "start", "seed", "content"],
                )

    return texts.mapInArrow(run, "doc_id long, text_hash long, start long, seed long, content long")


def _without_spans(texts: DataFrame) -> DataFrame:
    """The texts without the words in the spans of the column spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(2).cast(pa.large_binary()), batch.column(3).to_pylist()):
                words = (text.as_py() or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                stays = np.cumsum(edges)[:-1] == 0
                left = words if stays.all() else [words[i] for i in np.flatnonzero(stays).tolist()]
                totals.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, text_hash, start, end) word ranges that an earlier document has; they may overlap.

    ``texts`` has doc_id (long), text_hash (xxhash64 of the text) and text.
    """
    folder = work_dir(spark, "passages")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def first_docs(df: DataFrame, name: str) -> DataFrame:
        return saved(df.groupBy("seed", "content").agg(F.min("doc_id").alias("first_doc")), name)

    runs = saved(_all_runs(texts, length), "runs")
    seeds = runs.groupBy("seed").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"), (F.min("content") < F.max("content")).alias("has_edges")
    )
    shared = saved(runs.join(saved(seeds.where("shared"), "seeds"), "seed"), "shared")
    compared = shared.join(first_docs(shared, "contents"), ["seed", "content"])
    whole = compared.where("doc_id > first_doc").selectExpr(*ROW, "start", f"start + count + {length - 1} AS end")

    edges = compared.where("doc_id = first_doc AND has_edges")
    by_row = edges.groupBy(*ROW).agg(F.collect_list(F.struct("start", "count", "seed")).alias("runs"))
    windows = saved(_windows(texts.join(by_row, ROW).select(*ROW, "text", "runs"), length), "windows")
    parts = windows.join(first_docs(windows, "window-contents"), ["seed", "content"]).where("doc_id > first_doc")
    return whole.union(parts.selectExpr(*ROW, "start", f"start + {length} AS end"))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (words joined by one space)."""
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = repeated_spans(spark, texts, length).groupBy(*ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return _without_spans(texts.join(spans, ROW, "left").select(*ROW, "text", "spans"))


def unrepeated_text_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has."""
    kept = remove_repeats(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
