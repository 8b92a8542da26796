"""Compress vectors to short codes with codebooks that are trained on all of them.

Vectors are scaled to integers and cut into equal parts. Each part position has a
codebook, and a part is stored as the index of its nearest entry. Training repeats
two steps (Lloyd's algorithm): assign every part, then move each entry to the mean
of its parts.

Most entries stop moving early, so the assignment and its exact distance are stored
with every vector. A part whose own entry stayed where it was compares only the
entries that moved with its stored distance; the others can't have come closer. A
part whose entry moved looks at the whole codebook again. All arithmetic is in
integers, so results don't depend on how Spark splits the rows.

Each round reads the table that the last one wrote and writes the next. Tasks add up
their parts per entry, and only these sums reach the driver, one number per component
of the codebooks.

Defined results: a vector is left out if it is NULL, if it holds NULL, a non-finite
value or one too large for exact distances (a scaled value of 2**28 or more), or if its
length isn't the most common one. Codebooks start from the vectors with the smallest
vec_id (ties: smallest components; NULL last); with fewer vectors than entries they
stay shorter. Repeated rows count as often as they occur. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.session import WorkTables

LIMIT = 2**28
STATE = "vec_id long, label string, vector array<int>, code binary, distances array<long>, sums array<long>"
NAMES = ["vec_id", "label", "vector", "code", "distances", "sums"]


def _lists(rows: np.ndarray) -> pa.Array:
    """A list column with one entry per row of a matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with each component x as floor(scale * x), without vectors that have no such value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            values = column.flatten().to_numpy(zero_copy_only=False)  # NULL becomes NaN
            with np.errstate(invalid="ignore", over="ignore"):
                scaled = np.floor(values * scale)
            bad = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~(np.abs(scaled) < LIMIT), out=bad[1:])
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            good = (bad[ends] == bad[ends - sizes]) & (sizes > 0)
            kept = pa.array(scaled[np.repeat(good, sizes)].astype(np.int32))
            offsets = np.append(0, np.cumsum(sizes[good])).astype(np.int32)
            rows = pa.array(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(rows), batch.column(1).filter(rows), pa.ListArray.from_arrays(pa.array(offsets), kept)],
                NAMES[:3],
            )

    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return rows.mapInArrow(run, "vec_id long, label string, vector array<int>")


def assign(
    parts: np.ndarray, code: np.ndarray, distance: np.ndarray, codebook: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties to the lower index.

    ``code`` and ``distance`` hold the last assignment, and ``moved`` says which entries changed since.
    """
    code, distance = code.copy(), distance.copy()
    again = np.flatnonzero(moved[code])
    distance[again] = np.iinfo(np.int64).max
    for entry in range(len(codebook)):
        rows = slice(None) if moved[entry] else again
        gap = parts[rows] - codebook[entry]
        found = np.einsum("ij,ij->i", gap, gap)
        best, nearest = distance[rows], code[rows]
        closer = (found < best) | ((found == best) & (entry < nearest))
        distance[rows] = np.where(closer, found, best)
        code[rows] = np.where(closer, entry, nearest)
    return code, distance


def sums_of(parts: np.ndarray, code: np.ndarray, entries: int) -> np.ndarray:
    """Per entry, the sum of its parts and their number in the last column."""
    sums = np.zeros((entries, parts.shape[1] + 1), np.int64)
    np.add.at(sums[:, :-1], code, parts)
    sums[:, -1] = np.bincount(code, minlength=entries)
    return sums


def _assign_all(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The next state; the first row of each batch also carries the batch's sums."""
    n_parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = batch.column(2).flatten().to_numpy().reshape(n, n_parts, width).astype(np.int64)
            codes, distances = np.zeros((n, n_parts), np.uint8), np.zeros((n, n_parts), np.int64)
            if batch.num_columns > 3:
                codes = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(n, n_parts).copy()
                distances = batch.column(4).flatten().to_numpy().reshape(n, n_parts).copy()
            sums = np.zeros((n_parts, entries, width + 1), np.int64)
            for p in range(n_parts):
                codes[:, p], distances[:, p] = assign(parts[:, p], codes[:, p], distances[:, p], codebooks[p], moved[p])
                sums[p] = sums_of(parts[:, p], codes[:, p], entries)
            first = pa.array([sums.ravel()] + [None] * (n - 1), pa.list_(pa.int64()))
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], code, _lists(distances), first], NAMES)

    return state.mapInArrow(run, STATE)


@dataclass
class VectorCodes:
    """``rows`` has vec_id, label, code (one byte per part) and error (squared distance to the code's entries).

    ``codebooks`` holds integers by part, entry and position within the part.
    """

    rows: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> VectorCodes:
    """Train codebooks on ``vectors`` (vec_id, embedding, label) in ``rounds`` rounds and encode all of them."""
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    tables = WorkTables(spark, "vector-codes")
    scaled = tables.save(scaled_vectors(vectors, scale), "scaled")
    sizes = scaled.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    state = scaled.where(F.size("vector") == size)
    seeds = state.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    codebooks = np.array([row["vector"] for row in seeds], np.int64).reshape(-1, parts, size // parts).swapaxes(0, 1)
    moved, last = np.ones(codebooks.shape[:2], bool), "scaled"
    for step in range(rounds + 1):
        state = tables.save(_assign_all(state, codebooks, moved), f"round-{step}")
        tables.drop(last)
        last = f"round-{step}"
        if step == rounds or not seeds:
            break
        sums = state.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for row in sums.collect():
            totals.flat[row["pos"]] = row["total"]
        counts = totals[:, :, -1:]
        means = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
        moved, codebooks = (means != codebooks).any(axis=2), means
        if not moved.any():  # further rounds would change nothing
            break
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return VectorCodes(state.select("vec_id", "label", "code", error.alias("error")), codebooks)


def codes_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding with its error, the error of all embeddings with the same label, and a digest of the codebooks."""
    found = compress_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    by_label = found.rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # A written table lets Spark broadcast it if it is small, and split a frequent label if not.
    by_label = WorkTables(spark, "label-errors").save(by_label, "errors")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return found.rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
