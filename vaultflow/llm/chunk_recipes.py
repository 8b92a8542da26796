"""Exact duplicate documents by recipes of content-defined chunks.

A text is cut where its own bytes say so, each chunk gets an identifier, and a
document becomes its recipe: the ordered list of its chunks' identifiers.
Documents are equal if their recipes are equal, so only recipes are grouped
and joined, and long texts do not travel with every step. Chunk texts move
once, one copy per task, to verify the identifiers: no identifier may stand for
two different chunks. If one does, all chunks are named anew with another key.

Texts are compared without ASCII white space. Of equal texts, the row with the
most code points stays, then the one with the smallest doc_id. Defined results:
NULL text counts as empty, and all empty texts are equal; a row without doc_id
stays only if no equal row has one; of rows that are alike in all of this, one
stays; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.words import U64, mix
from vaultflow.session import work_dir

ID_BYTES = 16
# A chunk ends after a byte whose preceding WINDOW bytes hash to a value below the cut,
# 4 KiB further on average, and after MAX_CHUNK bytes at the latest.
WINDOW = 8
MEAN_CHUNK = 4 << 10
MAX_CHUNK = 64 << 10
WHITE_SPACE = b" \t\n\v\f\r"


def chunks(text: bytes) -> list[bytes]:
    """Cut a text into content-defined chunks; joined, they are the text."""
    if len(text) <= WINDOW:
        return [text] if text else []
    cuts = []
    for at in range(0, len(text) - WINDOW, 1 << 20):
        part = text[at : at + (1 << 20) + WINDOW - 1]
        windows = np.ndarray((len(part) - WINDOW + 1,), "<u8", part, 0, (1,))
        cuts.append(np.flatnonzero(mix(windows) < U64(2**64 // MEAN_CHUNK)) + at + WINDOW)
    out, start = [], 0
    for end in [*np.concatenate(cuts).tolist(), len(text)]:
        while end - start > MAX_CHUNK:
            out.append(text[start : start + MAX_CHUNK])
            start += MAX_CHUNK
        if end > start:
            out.append(text[start:end])
            start = end
    return out


def chunk_id(chunk: bytes, naming: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=ID_BYTES, salt=naming.to_bytes(8, "little")).digest()


def _squeezed(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Each text of the last column without white space."""
    for text in batch.column(batch.num_columns - 1).cast(pa.large_binary()):
        yield (text.as_py() or b"").translate(None, WHITE_SPACE)


def recipes(docs: DataFrame, naming: int = 0) -> DataFrame:
    """(doc_id, text_hash, n_chars, text_sha256, recipe) per row; recipe holds the chunk identifiers end to end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, lists = [], []
            for text in _squeezed(batch):
                digests.append(hashlib.sha256(text).hexdigest())
                lists.append(b"".join(chunk_id(c, naming) for c in chunks(text)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(digests, pa.string()), pa.array(lists, pa.binary())],
                ["doc_id", "text_hash", "n_chars", "text_sha256", "recipe"],
            )

    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
        text.alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_chars long, text_sha256 string, recipe binary")


def distinct_chunks(docs: DataFrame, naming: int = 0) -> DataFrame:
    """(id, chunk) for every distinct chunk of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c: None for text in _squeezed(batch) for c in chunks(text)}
            ids = [chunk_id(c, naming) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(list(found), pa.binary())], ["id", "chunk"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "id binary, chunk binary").distinct()


def is_ambiguous(store: DataFrame) -> bool:
    """Whether an identifier stands for more than one chunk."""
    return not store.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, keep_id, group_size, kept, text_sha256."""
    naming = 0
    while is_ambiguous(distinct_chunks(docs, naming)):
        naming += 1
    folder = work_dir(spark, "recipes")
    # The row number is written with the row, so it stays the same for every later reader.
    recipes(docs, naming).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    # Written, so that the join below reads two plain tables and Spark can split a
    # recipe that a large share of all documents have.
    rows.groupBy("recipe").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "recipe", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
    ).write.parquet(f"{folder}/groups")
    return rows.join(spark.read.parquet(f"{folder}/groups"), "recipe").select(
        "doc_id", "text_hash", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def exact_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which of them stays."""
    return exact_duplicates(spark, spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_hash")
