"""Vector codes equal those of a plain Lloyd's algorithm that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np

from vaultflow.llm.vector_codes import assign, compress_vectors

SCHEMA = "code string, vec_id long, embedding array<float>, label int, sums int"


def vectors() -> list[tuple]:
    """Clusters with many ties and repeated rows; NULL, infinite, huge, short and empty vectors; clashing column names."""
    rng = random.Random(3)
    centres = [[rng.choice([-0.5, 0.0, 0.25]) for _ in range(16)] for _ in range(5)]
    rows = [
        ("c", i * 7 % 400, [x + rng.choice([0.0, 0.0, 1 / 4096, -3 / 4096, 0.1]) for x in rng.choice(centres)], i % 3 or None, 1)
        for i in range(300)
    ]
    good = rows[0][2]
    odd = [None, [None, *good[1:]], [math.nan, *good[1:]], [math.inf, *good[1:]], [1e30, *good[1:]], good[:8], []]
    return rows + rows[:20] + [("c", i - 3, v, 1, None) for i, v in enumerate(odd)] + [("c", None, good, None, None)]


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], list]:
    kept = []
    for _, vec_id, v, label, _ in rows:
        v = None if v is None else [None if x is None else float(np.float32(x)) for x in v]
        if v is not None and len(v) == 16 and all(x is not None and abs(x) < 1000 for x in v):
            kept.append((vec_id, label, [math.floor(4096 * x) for x in v]))
    seeds = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:entries]
    width = 16 // parts
    result = [[(), 0] for _ in kept]
    books = []
    for p in range(parts):
        own = [v[p * width : (p + 1) * width] for *_, v in kept]
        book = [v[p * width : (p + 1) * width] for *_, v in seeds]

        def nearest(x: list[int]) -> tuple[int, int]:
            return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

        for _ in range(rounds):
            found = [nearest(x)[1] for x in own]
            for e in range(len(book)):
                group = [x for x, i in zip(own, found) if i == e]
                if group:
                    book[e] = [sum(column) // len(group) for column in zip(*group)]
        for row, x in zip(result, own):
            error, code = nearest(x)
            row[0] += (code,)
            row[1] += error
        books.append(book)
    coded = [(i, None if label is None else str(label), bytes(c), e) for (i, label, _), (c, e) in zip(kept, result)]
    return coded, books


def by_id(rows: list) -> list:
    return sorted((tuple(r) for r in rows), key=repr)


def test_codes_equal_a_plain_version(spark):
    table = spark.createDataFrame(vectors(), SCHEMA)
    for parts, entries, rounds in ((4, 16, 6), (8, 5, 2), (1, 3, 0)):
        want, books = plain(vectors(), parts, entries, rounds)
        for n in (1, 7):
            found = compress_vectors(spark, table.repartition(n), parts, entries, rounds)
            assert found.codebooks.tolist() == books
            rows = [(r.vec_id, r.label, bytes(r.code), r.error) for r in found.rows.collect()]
            assert by_id(rows) == by_id(want)


def test_fewer_vectors_than_entries(spark):
    found = compress_vectors(spark, spark.createDataFrame(vectors()[:3], SCHEMA))
    assert found.codebooks.shape == (8, 3, 2)
    assert [r.error for r in found.rows.collect()] == [0, 0, 0]


def test_no_vectors_give_no_rows(spark):
    for rows in ([], [("c", 1, None, 1, 1)]):
        assert compress_vectors(spark, spark.createDataFrame(rows, SCHEMA)).rows.count() == 0


def test_only_moved_entries_are_compared_with_a_stored_distance():
    parts, codebook = np.array([[0], [10], [20]]), np.array([[1], [11], [9]])
    # The stored distances are made up, so a result that keeps one shows that it was not computed again.
    code, distance = assign(parts, np.array([0, 1, 2]), np.array([-5, 1, 7]), codebook, np.array([False, False, True]))
    assert (code.tolist(), distance.tolist()) == ([0, 1, 1], [-5, 1, 81])
