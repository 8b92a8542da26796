"""SentencePiece ids of whole texts, and the texts decoded from them.

In many vocabularies no piece holds a white-space marker after another
character, so a text falls apart into marked words (markers and what follows
them) that can be segmented on their own. A task keeps a table of its distinct
marked words; the library segments each of them once, and the ids are joined back
by position. A table that has grown too large starts anew, so memory stays
bounded however many words a corpus has.

The ids equal those of encoding each whole text; a model that crosses markers
or rewrites texts is refused. Defined results: NULL text counts as empty; empty
text has no ids; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.words import large_text, text_slices

MARK = "▁"
MARKED_WORD = re.compile(r" +[^ ]*")
# Size at which a task's table of words starts anew, and about what an entry takes besides its characters and ids.
TABLE_BYTES = 64 << 20
ENTRY_BYTES = 200
# Texts that show whether a model changes them before it splits them.
PROBES = ("  a  b ", "ﬁ　x", "Á", "a\tb\nc", "① ½")


def load_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model in a file's bytes; ValueError if words can't be segmented on their own."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError("a piece of this model crosses a white-space marker")
    if any(model.normalize(text) != MARK + text.replace(" ", MARK) for text in PROBES):
        raise ValueError("this model rewrites texts before it splits them")
    return model


class WordTable:
    """Encodes texts by their marked words, each of which reaches the library once."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, max_bytes: int = TABLE_BYTES) -> None:
        self._model, self._max_bytes = model, max_bytes
        self._ids: dict[str, list[int]] = {}
        self._bytes = 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, without begin or end ids."""
        if self._bytes > self._max_bytes:
            self._ids, self._bytes = {}, 0
        # The library puts one marker before a text, so a marked word is encoded without its first.
        split = [MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(split)) if word not in self._ids]
        self._ids.update(zip(new, self._model.encode([word[1:] for word in new])))
        self._bytes += sum(ENTRY_BYTES + 12 * len(word) for word in new)
        if " " in self._ids:  # a single marker at the end of a text
            self._ids[" "] = [self._model.piece_to_id(MARK)]
        return [list(chain.from_iterable(map(self._ids.__getitem__, own))) for own in split]


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) per row of ``docs``; ``model_file`` is read by the driver."""
    content = Path(model_file).read_bytes()
    load_model(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content)
        table = WordTable(model)
        for batch in batches:
            texts = large_text(batch.column(1))
            for start, end in text_slices(texts):
                ids = table.encode(texts[start:end].to_pylist())
                decoded = [model.decode(own) if own else "" for own in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text; the model defaults to the 32k one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_digests_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece token counts of every document, with digests that show a changed tokenizer or text."""
    return piece_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
