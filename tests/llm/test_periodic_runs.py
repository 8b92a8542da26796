"""Runs equal those that a search over all starts and periods finds."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, documents
from vaultflow.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths, run_digests


def plain_runs(words: list, min_length: int = 24) -> list[tuple[int, int, int]]:
    """For each period, the longest stretches whose words recur; a stretch counts for its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_letters(seed: int) -> list[int]:
    rng = random.Random(seed)
    text = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        a, b = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        text[b:b] = text[a:b] * rng.randrange(5)
        text = text[:300]
    return text


@pytest.mark.parametrize("seed", range(150))
def test_lyndon_words_and_runs_of_random_texts(seed):
    text = random_letters(seed)
    letters = np.unique(np.array(text, np.int64), return_inverse=True)[1]
    smaller = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
    assert lyndon_lengths(letters).tolist() == smaller
    assert [tuple(r) for r in find_runs(letters, 4).tolist()] == plain_runs(text, 4)


def rows() -> list[tuple]:
    """Made up: phrases repeated over and over, with breaks, shared words and runs side by side."""
    texts = [" \n".join(f"w{x}" for x in random_letters(seed)) for seed in range(60)]
    texts += ["a b " * 12, "a b " * 11 + "a", "x " * 24 + "y", "x " * 23, "x " * 23 + "y", "x " * 24 + "x y " * 12, "p q r " * 3000]
    return documents() + [(1000 + i, text, None, None) for i, text in enumerate(texts)]


def test_documents_without_their_repetitions(spark):
    want = []
    for doc_id, text, *_ in rows():
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        want.append((doc_id, len(words), runs, kept))
    found = collapse_runs(spark.createDataFrame(rows(), SCHEMA).repartition(3)).collect()
    assert sum(len(runs) for _, _, runs, _ in want) > 20
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in found), key=repr) == sorted(want, key=repr)


def test_digests_name_the_run_with_most_periods(spark):
    table = spark.createDataFrame([r for r in rows() if r[0] and r[0] >= 1000], SCHEMA)
    digests = {r.doc_id: r for r in run_digests(table).collect()}
    for r in collapse_runs(table).collect():
        found = digests[r.doc_id]
        best = max(r.runs, key=lambda x: (Fraction(x.length, x.period), -x.start, -x.period), default=(None, None, None))
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in r.runs)
        assert (found.n_runs, found.start, found.length, found.period) == (len(r.runs), *best)
        assert found.exponent_milli == (1000 * best[1] // best[2] if r.runs else None)
        assert found.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert found.collapsed_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest()


def test_no_documents_give_no_rows(spark):
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
