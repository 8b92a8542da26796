"""Token ids of a corpus in binary files that store each id in as few bits as the vocabulary needs.

Documents are sorted by doc_id, and every task writes one file of its range:

    blocks    up to BLOCK_IDS ids each, packed without gaps, lowest bit first
    index     little-endian 64-bit integers: the doc_id of every document, where each
              document starts (counted in ids), each block's first id and first byte
              (these three have a last entry for the end)
    trailer   bits per id, number of documents, number of blocks, MAGIC

The blocks' offsets give random access: any range of ids is read from the blocks
that hold it and unpacked with numpy. Beside the files lies a table that lists
them with their sizes. A task that is run again writes another file, and only
the listed one counts.

Defined results: NULL text counts as empty and has just the end id; rows without
doc_id come first, rows with equal doc_id are ordered by a hash of their text;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultflow.llm.chunk_table import ChunkTable
from vaultflow.llm.token_files import open_store
from vaultflow.llm.words import large_text, text_slices
from vaultflow.session import work_dir

BLOCK_IDS = 1 << 16
# Ids that one reading task's row stands for; a longer document stands alone.
PIECE_IDS = 4 << 20
MAGIC = int.from_bytes(b"idpack01", "little")
NO_DOC_ID = -(2**63)
# First bytes of UTF-8 characters that may be white space beyond ASCII.
MAYBE_WHITE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3, 0xEF]


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest first, without gaps."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of packed data."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eight = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))  # the eight bytes from each position on
    at = np.arange(n, dtype=np.uint64) * np.uint64(bits)
    return (eight[at >> np.uint64(3)] >> (at & np.uint64(7)) & np.uint64((1 << bits) - 1)).astype("<u4")


class PackedWriter:
    """Writes documents to an open file; ``close`` adds the index."""

    def __init__(self, file: BinaryIO, bits: int) -> None:
        self._file, self._bits = file, bits
        self._doc_ids, self._starts = [], [np.zeros(1, np.int64)]
        self._block_ids, self._block_bytes = [0], [0]

    @property
    def n_ids(self) -> int:
        return self._block_ids[-1]

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        """Documents with all their ids end to end; ``ends`` says where each one ends."""
        self._doc_ids.append(doc_ids)
        self._starts.append(ends + self.n_ids)
        for at in range(0, len(ids), BLOCK_IDS):
            block = ids[at : at + BLOCK_IDS]
            packed = pack_ids(block, self._bits)
            self._file.write(packed)
            self._block_ids.append(self._block_ids[-1] + len(block))
            self._block_bytes.append(self._block_bytes[-1] + len(packed))

    def close(self) -> None:
        n_docs = sum(map(len, self._doc_ids))
        trailer = [self._bits, n_docs, len(self._block_ids) - 1, MAGIC]
        for part in [*self._doc_ids, *self._starts, self._block_ids, self._block_bytes, trailer]:
            self._file.write(np.asarray(part, "<i8").tobytes())
        self._file.close()


class PackedReader:
    """Random access to an open file with ``read_at`` and ``size``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        size = file.size()
        self.bits, n_docs, n_blocks, magic = np.frombuffer(file.read_at(32, size - 32), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a file of packed ids")
        length = 8 * (2 * n_docs + 1 + 2 * (n_blocks + 1))
        index = np.frombuffer(file.read_at(length, size - 32 - length), "<i8")
        self.doc_ids, self.starts, self._block_ids, self._block_bytes = np.split(
            index, np.cumsum([n_docs, n_docs + 1, n_blocks + 1])
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, counted over the file."""
        if end <= start:
            return np.zeros(0, "<u4")
        first = int(np.searchsorted(self._block_ids, start, side="right")) - 1
        last = int(np.searchsorted(self._block_ids, end, side="left"))
        places = self._block_bytes[first : last + 1]
        data = self._file.read_at(int(places[-1] - places[0]), int(places[0]))
        blocks = [
            unpack_ids(data[a:b], n, self.bits)
            for a, b, n in zip(places - places[0], places[1:] - places[0], np.diff(self._block_ids[first : last + 1]))
        ]
        skip = start - int(self._block_ids[first])
        return np.concatenate(blocks)[skip : skip + end - start]


def chunk_table(tokenizer: Tokenizer) -> ChunkTable:
    """A table that encodes texts like ``tokenizer``, without special tokens around them.

    Byte-level tokenizers start a new word at a space before a character that is
    not white space, so their texts are cut there. Others get whole texts.
    """
    config = json.loads(tokenizer.to_str())
    splitter = config["pre_tokenizer"] or {}
    by_word = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    visible = np.zeros(256, bool)
    if by_word and config["normalizer"] is None:
        visible[0x21:0x7F] = visible[0xC3:] = True
        # White space before a token with a meaning of its own is left to the tokenizer, too.
        visible[[*MAYBE_WHITE_SPACE, *(token["content"].encode()[0] for token in config["added_tokens"])]] = False
    # A byte-level token has one character per byte; added ones stand for themselves.
    n_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        n_bytes[i] = len(token)
    for token in config["added_tokens"]:
        n_bytes[token["id"]] = len(token["content"].encode())

    def starts(data: np.ndarray) -> np.ndarray:
        found = np.zeros(len(data), bool)
        found[:-1] = (data[:-1] == 0x20) & visible[data[1:]]
        return found

    def encode(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Chunks that start a word can follow any other, so the tokenizer gets them as long texts.
        alone = np.append(~starts(data)[edges[:-1]], True) if len(data) else np.ones(len(edges), bool)
        alone[0] = True
        places = edges[alone]
        texts = [data[a:b].tobytes().decode() for a, b in zip(places[:-1], places[1:])]
        found = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        if len(texts) == len(edges) - 1:
            return ids, np.array([len(own) for own in found])
        return ids, np.diff(np.searchsorted(np.cumsum(n_bytes[ids]), edges, side="right"))

    return ChunkTable(starts, encode)


def write_packed_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) into ``{folder}/ids`` and list the files in the table ``{folder}/files``.

    Every document is followed by ``end_id``. ``tokenizer_file`` is read by Spark's driver process.
    """
    config = Path(tokenizer_file).read_text()
    bits = max(Tokenizer.from_str(config).get_vocab_size() - 1, end_id, 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = chunk_table(Tokenizer.from_str(config))
        name, writer, n_docs = f"{uuid.uuid4().hex}.ids", None, 0
        for batch in batches:
            texts = large_text(batch.column(1))
            doc_ids = batch.column(0).fill_null(NO_DOC_ID).to_numpy()
            for a, b in text_slices(texts):
                if writer is None:
                    store, path = open_store(f"{folder}/ids/{name}")
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    writer = PackedWriter(store.open_output_stream(path), bits)
                ids, first = table.encode(texts[a:b])
                ends = first[1:] + np.arange(1, b - a + 1)
                writer.add(doc_ids[a:b], np.insert(ids, first[1:], end_id), ends)
                n_docs += b - a
        if writer is not None:
            writer.close()
            row = {"part": TaskContext.get().partitionId(), "file": name, "n_docs": n_docs, "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.mapInArrow(run, "part long, file string, n_docs long, n_ids long").write.parquet(f"{folder}/files")


def read_packed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), ids (little-endian 32-bit integers).

    Files are read in pieces of about PIECE_IDS ids.
    """
    # One row per file, as many as there were tasks.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{folder}/files").withColumn("before", F.coalesce(before, F.lit(0)))
    pieces = files.select("file", "before", F.explode(F.expr(f"sequence(0, n_ids - 1, {PIECE_IDS})")).alias("piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(f"{folder}/ids/{row['file']}")
            with store.open_input_file(path) as file:
                packed = PackedReader(file)
                # Documents that start in this piece; the last one may end beyond it.
                a, b = np.searchsorted(packed.starts[:-1], [row["piece"], row["piece"] + PIECE_IDS]).tolist()
                if a == b:
                    continue
                starts = packed.starts[a : b + 1]
                ids = packed.read(int(starts[0]), int(starts[-1]))
            doc_ids = packed.doc_ids[a:b]
            places = pa.array(4 * (starts - starts[0]), pa.int64())
            own = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, places.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, mask=doc_ids == NO_DOC_ID), pa.array(starts[:-1] + row["before"]), own.cast(pa.binary())],
                ["doc_id", "start", "ids"],
            )

    # Rows are few but stand for much work. With a fixed number of partitions, Spark doesn't put them into one.
    spread = pieces.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "piece")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def packed_ids_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and length in the packed files of the corpus, with a checksum of its ids as read back."""
    folder = work_dir(spark, "packed-ids")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_packed_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer_file, end_id=0)
    return read_packed_ids(spark, folder).select(
        "doc_id", "start", F.expr("length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
