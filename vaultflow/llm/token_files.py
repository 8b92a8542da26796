"""Document lengths in flat token files without an index.

A token file holds fixed-width ids, documents one after the other, each ended
by a separator id. Files are cut into blocks of a fixed size, whatever the
documents' sizes; a task reads a block's byte range and finds all separators in
it with one vectorised comparison. What a block can't know, where its first
document began and how many came before it, follows from the blocks before it
in a prefix scan. The scan runs on one small row per block and in two
levels, over groups of blocks and within each group, so that one huge file is
no single task's work.

Defined results: a last document without a separator counts too; two
separators in a row enclose a document of 0 tokens; an empty file has no
documents; bytes at the end that are less than an id are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.session import work_dir

BLOCK_TOKENS = 8 << 20
BLOCKS_PER_GROUP = 1024


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a URI as Spark writes it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def blocks_of(files: DataFrame, token_bytes: int, block_tokens: int) -> DataFrame:
    """(path, block, start, n_tokens) for files given by path and length in bytes."""
    tokens = F.expr(f"length div {token_bytes}")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(block_tokens).cast("long"))
    return files.where(tokens > 0).select("path", tokens.alias("total"), F.posexplode(starts).alias("block", "start")).select(
        "path", F.col("block").cast("long"), "start", F.least(F.lit(block_tokens), F.col("total") - F.col("start")).alias("n_tokens")
    )


def find_separators(blocks: DataFrame, separator: int, token_bytes: int) -> DataFrame:
    """``blocks`` with the places of all separators, counted from the start of the file, in the column ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                store, path = open_store(row["path"])
                with store.open_input_file(path) as file:
                    data = file.read_at(row["n_tokens"] * token_bytes, row["start"] * token_bytes)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == separator) + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, pa.array([ends], pa.list_(pa.int64()))], [*batch.schema.names, "ends"]
                )

    # Blocks are alike in size, so an even spread of rows is an even spread of work.
    spread = blocks.repartition(F.col("path"), F.col("block"))
    return spread.mapInArrow(run, "path string, block long, start long, n_tokens long, ends array<long>")


def with_carry(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the last separator before each block (-1: none) and the number of separators before it."""
    group = F.expr(f"block div {BLOCKS_PER_GROUP}")
    small = blocks.select("path", "block", group.alias("group"), F.array_max("ends").alias("last"), F.size("ends").alias("n"))

    def before(*keys: str, order: str) -> Window:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    groups = small.groupBy("path", "group").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    scan = before("path", order="group")
    groups = groups.select("path", "group", F.max("last").over(scan).alias("last_0"), F.sum("n").over(scan).alias("n_0"))
    scan = before("path", "group", order="block")
    inner = small.select("path", "group", "block", F.max("last").over(scan).alias("last_1"), F.sum("n").over(scan).alias("n_1"))
    carry = inner.join(groups, ["path", "group"]).select(
        "path",
        "block",
        F.coalesce("last_1", "last_0", F.lit(-1)).alias("last"),
        (F.coalesce("n_0", F.lit(0)) + F.coalesce("n_1", F.lit(0))).alias("n_before"),
    )
    return blocks.join(carry, ["path", "block"])


def document_lengths(
    spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document of the files in ``folder``: path, document (from 0, in file order), start, n_tokens."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    found = work_dir(spark, "separators")
    find_separators(blocks_of(files, token_bytes, block_tokens), separator, token_bytes).write.parquet(found)
    blocks = with_carry(spark.read.parquet(found))
    starts = F.expr("concat(array(last + 1), transform(ends, e -> e + 1))")
    ended = blocks.select("path", "n_before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end")))).where(
        "col.end IS NOT NULL"
    )
    closed = ended.selectExpr("path", "n_before + pos AS document", "col.start AS start", "col.end - col.start AS n_tokens")
    by_file = blocks.groupBy("path").agg(
        F.max(F.col("start") + F.col("n_tokens")).alias("total"),
        F.max(F.greatest(F.col("last"), F.array_max("ends"))).alias("last"),
        F.sum(F.size("ends")).alias("document"),
    )
    rest = by_file.where("total > last + 1").selectExpr("path", "document", "last + 1 AS start", "total - last - 1 AS n_tokens")
    return closed.union(rest)
