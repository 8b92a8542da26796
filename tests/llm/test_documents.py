"""Operators on documents agree with plain versions that compare everything."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
import xxhash

from tests.llm.rows import SCHEMA, documents
from vaultflow.llm import chunk_recipes, repeated_passages, sentence_pieces, simhash
from vaultflow.llm.keep import keep_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


def test_exact_duplicates(spark, docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents():
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id or 0))
    want = Counter()
    for text, rows in groups.items():
        for i, (_, missing, doc_id) in enumerate(sorted(rows)):
            want[None if missing else doc_id, min(rows)[2] or None, len(rows), i == 0, sha(text)] += 1
    found = chunk_recipes.exact_duplicates(spark, docs).drop("text_hash")
    assert Counter(map(tuple, found.collect())) == want


def test_chunks_join_to_the_text_and_follow_content():
    text = documents()[17][1].encode()
    cut = chunk_recipes.chunks(text)
    assert b"".join(cut) == text and len(cut) > 10
    assert len(set(cut) & set(chunk_recipes.chunks(b"moved " + text))) >= len(cut) - 2
    assert max(map(len, chunk_recipes.chunks(b"x" * 200_000))) == chunk_recipes.MAX_CHUNK


def test_kept_documents_have_all_columns(spark, docs):
    kept = keep_documents(docs, chunk_recipes.exact_duplicates(spark, docs).where("kept"))
    assert kept.columns == docs.columns
    assert kept.count() == len({"".join(WORD.findall(t or "")) for _, t, *_ in documents()})


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs):
    rows = [(doc_id, plain_fingerprint(text)) for doc_id, text, *_ in documents()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if (a ^ b).bit_count() <= 2:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((d for (d, _), h in zip(rows, group) if h == g and d), default=None) for g in group}
    want = Counter((d, f, first[g]) for (d, f), g in zip(rows, group))
    found = simhash.near_duplicates(spark, docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in found) == want


def test_index_finds_every_link():
    import numpy as np

    rng = np.random.default_rng(3)
    codes = {int(c) for c in rng.integers(0, 2**63, 6)}
    for code in list(codes):  # dense groups around six codes, all with the same first 32 bits as their centre
        codes |= {code ^ sum({1 << int(b) for b in rng.integers(0, 32, k)}) for k in range(1, 6) for _ in range(40)}
    codes = np.array(sorted(codes), np.uint64)
    found = simhash.link_codes(codes, 32, 2)
    want = np.arange(len(codes))
    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 2):
            want[want == want[j]] = want[i]
    assert len({*zip(found.tolist(), want.tolist())}) == len(set(want.tolist())) == len(set(found.tolist()))


def test_repeated_passages(spark, docs):
    rows = [(doc_id, WORD.findall(text or "")) for doc_id, text, *_ in documents()]
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 49) if doc_id else ():
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    want = Counter()
    for doc_id, words in rows:
        gone = {
            k
            for i in (range(len(words) - 49) if doc_id else ())
            if first[tuple(words[i : i + 50])] < doc_id
            for k in range(i, i + 50)
        }
        want[doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeats(spark, docs).collect())) == want


def test_sentence_pieces(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = Counter()
    for doc_id, text, *_ in documents():
        ids = model.encode(text or "")
        want[doc_id, tuple(ids), model.decode(ids) if ids else ""] += 1
    found = sentence_pieces.encode_and_decode(docs, path).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == want


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert chunk_recipes.exact_duplicates(spark, none).count() == 0
    assert simhash.near_duplicates(spark, none).count() == 0
    assert repeated_passages.remove_repeats(spark, none).count() == 0
    assert sentence_pieces.piece_digests(none).count() == 0


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_frequent_words_are_segmented_once(max_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentence_pieces.load_model(Path(path).read_bytes())
    sent = []

    class Counting:
        piece_to_id = staticmethod(model.piece_to_id)

        @staticmethod
        def encode(words: list[str]) -> list[list[int]]:
            sent.extend(words)
            return model.encode(words)

    table = sentence_pieces.WordTable(Counting(), max_bytes)
    slices = [["the cat and the dog ", "", "  a\tb"], ["the dog and the cat", "a cat "], [" "], ["the end"]]
    for texts in slices:
        assert table.encode(texts) == [model.encode(text) for text in texts]
    assert (len(sent) == len(set(sent))) == (max_bytes > 0)
