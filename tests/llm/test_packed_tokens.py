"""Packed token files give back what the tokenizer made of each whole text."""

from __future__ import annotations

import io
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from vaultflow.llm import packed_tokens
from vaultflow.llm.packed_tokens import PackedReader, PackedWriter, pack_ids, read_packed_ids, unpack_ids, write_packed_ids
from vaultflow.llm.words import large_text

END = 0
# Made up: white space of all kinds, also around a token with a meaning of its own.
SPACES = "a  <|endoftext|>  b \n c   d   x 　y  z été  <|endoftext|>\n \t"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_ids_survive_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    packed = pack_ids(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    assert unpack_ids(packed, 1001, bits).tolist() == ids.tolist()


def test_any_range_of_a_file_can_be_read(monkeypatch):
    monkeypatch.setattr(packed_tokens, "BLOCK_IDS", 10)
    ids = np.arange(57) * 3
    out = io.BytesIO()
    out.close, file = lambda: None, out
    writer = PackedWriter(file, 9)
    writer.add(np.array([4, 5]), ids[:33], np.array([3, 33]))
    writer.add(np.array([9]), ids[33:], np.array([24]))
    writer.close()
    reader = PackedReader(pa.BufferReader(out.getvalue()))
    assert (reader.doc_ids.tolist(), reader.starts.tolist()) == ([4, 5, 9], [0, 3, 33, 57])
    for start in range(58):
        for end in range(start, 58):
            assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_a_table_that_starts_anew_gives_the_same_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    table = packed_tokens.chunk_table(tokenizer)
    table._max_ids = 5
    for text in ["one two three four five six seven", "seven six five", SPACES, "", "one two"] * 2:
        ids, first = table.encode(large_text(pa.array([text, None])))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert first.tolist() == [0, len(ids), len(ids)]


def test_documents_come_back_from_the_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packed_tokens, "PIECE_IDS", 1000)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = [*documents(), (99, SPACES, None, None)]
    write_packed_ids(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path), tokenizer_file(), END)
    found = read_packed_ids(spark, str(tmp_path)).orderBy("start").collect()
    texts = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [END])) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == texts
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    order = [r.doc_id for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))


def test_no_documents_give_no_rows(spark, tmp_path):
    write_packed_ids(spark.createDataFrame([], SCHEMA), str(tmp_path), tokenizer_file(), END)
    assert read_packed_ids(spark, str(tmp_path)).count() == 0
