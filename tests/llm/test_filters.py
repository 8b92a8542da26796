"""Leaks, toxicity, URL rules, page texts, chats and token files on small rows. All texts are made up."""

from __future__ import annotations

import random
import math
import numpy as np
import pandas as pd
import pytest

from tests.llm.rows import SCHEMA, documents
from vaultflow.llm import chat_snapshots, page_text, tiling, token_files, toxicity, url_rules

ITEM = "the quick brown fox jumps over a lazy dog while seven grey cats watch from the old wall"


def test_leaks_in_any_order(spark):
    words = ITEM.split()
    moved = " ".join(words[9:] + ["and", "then"] + words[:9])
    texts = [f"so {ITEM.upper()}, yes", moved, " ".join(words[:9]), ITEM.replace(" ", " not "), None, "", ITEM]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, leaks int")
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.tiles) for r in tiling.find_leaks(spark, docs, items).collect()}
    assert found == {(0, 1, 1), (1, 1, 2), (6, 1, 1)}
    clean = tiling.without_leaks(spark, docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4, 5}
    assert tiling.find_leaks(spark, docs, items.limit(0)).count() == 0
    assert tiling.find_leaks(spark, docs.limit(0), items).count() == 0


def test_leaks_in_scripts_without_spaces(spark):
    items = ["小猫坐在旧墙上看着七只灰色的鸟。", "แมวสีเทานั่งอยู่บนกำแพงเก่า", "古い壁の上で灰色の猫が鳥を見ている", "one two—three… four «five» six"]
    texts = [f"他说：{items[0]}然后走了", f"ก่อน{items[1]}หลัง", f"昨日、{items[2]}。", "one, two, three, four, five, six", "小鸟在飞"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in tiling.find_leaks(spark, docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_tiles_are_the_longest_first_and_do_not_overlap():
    doc, item = np.array([1, 2, 3, 9, 2, 3, 4, 5, 6], np.uint64), np.array([1, 2, 3, 4, 5, 6], np.uint64)
    assert tiling.tile(doc, item, 2) == [(4, 1, 5)]
    assert tiling.tile(doc, item, 1) == [(4, 1, 5), (0, 0, 1)]


def plain_tiling(doc: list[str], item: list[str], min_match: int) -> list[int]:
    """Lengths of the tiles, found by comparing all pairs of places."""
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < min_match:
            return tiles
        doc[i : i + n] = item[j : j + n] = [None] * n
        tiles.append(n)


@pytest.mark.parametrize("min_coverage", [0.0, 0.5, 0.8, 1.0])
def test_leaks_equal_a_plain_search(min_coverage):
    rng = random.Random(5)
    items = [rng.choices("abcd", k=rng.randrange(14)) for _ in range(25)]
    docs = [rng.choices("abcd", k=rng.randrange(30)) for _ in range(20)] + [items[3] + items[4], items[5][4:] + items[5][:4]]
    index = tiling.Benchmark(list(range(25)), pd.Series([" ".join(w) for w in items]), 3, min_coverage)
    found = index.leaks(tiling.folded(pd.Series([" ".join(w) for w in docs])))
    for doc, leaks in zip(docs, found):
        tiles = {k: plain_tiling(doc, item, 3) for k, item in enumerate(items)}
        expected = [(k, len(t), sum(t)) for k, t in tiles.items() if t and sum(t) >= min_coverage * len(items[k])]
        assert [(leak["item_id"], leak["tiles"], leak["matched_words"]) for leak in leaks] == expected


def test_items_with_a_common_opening_are_not_compared(monkeypatch):
    opening = "which of the following is"
    items = pd.Series([f"{opening} w{i} x{i} y{i} z{i} v{i} u{i}" for i in range(8000)])
    index = tiling.Benchmark(list(range(8000)), items, 5, 0.8)
    compared = []
    plain = tiling.tile
    monkeypatch.setattr(tiling, "tile", lambda *args: compared.append(1) or plain(*args))
    found = index.leaks(tiling.folded(pd.Series([f"{opening} true", items[70]])))
    assert [[leak["item_id"] for leak in leaks] for leaks in found] == [[], [70]] and len(compared) == 1


@pytest.fixture(scope="module")
def toxic_rows():
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"w{chr(97 + a)}{chr(97 + b)}" for a, b in rng.integers(0, 26, (40, 2))]
        if i % 4 == 0:
            words[3] = words[20] = ["grumbold", "grumb0ld", "grumbоlds"][i % 3]  # a digit and a Cyrillic letter
        elif i % 7 == 0:
            words[5:7] = ["grumbold", "pudding"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_is_learned(spark, toxic_rows):
    rows = spark.createDataFrame(toxic_rows, "doc_id long, text string, toxic int")
    model = toxicity.train(spark, rows.where("doc_id < 400"), rows.select("doc_id", "toxic"))
    assert any(term.startswith(" grumb") for term in model.lexicon)
    assert any("pudding" in term and weight < 0 for term, weight in model.lexicon.items())
    scored = rows.where("doc_id >= 400").select("toxic", model.score().alias("score")).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (99, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(toxicity.train(spark, docs, known).score()).collect()]
        assert len(scores) == len(documents()) and all(0 <= s <= 1 for s in scores)


def test_url_rules(spark):
    urls = {
        "https://A.Example.net/en/x?q": ("example.net/en/", "allow"),
        "http://example.net/de/": ("net/", "block"),
        "http://notexample.com/de/1": (None, "allow"),
        "x://m.example.com/de/1#a": ("example.com/de/", "block"),
        "http://a.org/fr/": ("org/fr/", "allow"),
        "http://a.net": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    rules = spark.createDataFrame(url_rules.STANDARD_RULES * 2, "host string, path string, verdict string")
    found = url_rules.judge_urls(spark, pages, rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == urls
    assert url_rules.judge_urls(spark, pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(spark, pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_has_no_mistakes(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key").cache()
    listed = spark.range(0, 20_000, 37).selectExpr("concat('k', id) AS key")
    cascade = url_rules.FilterCascade(universe, listed)
    assert len(cascade.levels) > 1
    found = {r.key for r in universe.where(cascade.contains(universe["key"])).collect()}
    assert found == {f"k{i}" for i in range(0, 20_000, 37)}


def test_filters_hardly_grow_with_the_corpus(spark):
    def bits(n: int) -> int:
        universe = spark.range(n).selectExpr("concat('k', id) AS key")
        return sum(level.n_bits for level in url_rules.FilterCascade(universe, universe.where("key IN ('k1', 'k22', 'k333')")).levels)

    assert bits(3_000_000) <= 4 * bits(3_000)


def plain_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str | None, str]:
    """The longest rule that fits, found by trying all of them."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    host, path = f".{host.lower()}", slash + path
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if host.endswith(f".{h}") and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow")


def test_url_verdicts_equal_a_plain_search(spark):
    rng = random.Random(3)
    rules = [("a", "/", "block"), ("b.a", "/", "allow"), ("b.a", "/x", "block"), ("c", "/x/y/", "block"), ("a.c", "/x", "allow")]
    hosts, paths = ["a", "b.a", "c.b.a", "ab.a", "c", "a.c", "b.A.c", "xa"], ["", "/", "/x", "/x/y", "/x/y/z", "/y", "?/x", "#/x"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=1', '#f'])}" for _ in range(300)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_rules.judge_urls(spark, pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert all((r.rule, r.verdict) == plain_verdict(r.url, rules) for r in found.collect())


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class=menu><a href=x>Home</a></div>
    <div id="content"><h2>A heading</h2><p>First, with <b>bold</b> &amp; more. It goes on; really.<p>Second
    one.</div><aside>Buy this, now!</aside><form>Name</form><section id="comments"><p>Great post, thanks.</section>
    <script>var t = "</p>";</script><footer>&copy; x</footer></body></html>"""
    short = "<nav>Menu</nav><article><h1>Hi.</h1></article><p>A long notice, which is not part of the article.</p>"
    pages = spark.createDataFrame([(1, page), (2, short), (3, None), (4, "a < b"), (5, "<p")], "text int, html string")
    found = [r.text for r in page_text.with_main_text(pages).collect()]
    assert found == ["A heading\nFirst, with bold & more. It goes on; really.\nSecond one.", "Hi.", "", "a < b", "<p"]


def test_chats(spark):
    a, b, c = ("user", "Hello"), ("assistant", None), ("user", "Bye <|im_end|>")
    chats = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b, a], 6: [(None, "x")]}
    rows = [(k, i, *turn) for k, turns in chats.items() for i, turn in enumerate(turns)]
    logged = spark.createDataFrame([*rows, rows[0], (None, 0, *a)], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_snapshots.render_maximal(spark, logged).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in found.items()} == {3: (3, 2), 5: (2, 1), 6: (1, 1)}
    assert found[3].chat == (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user\nBye < |im_end| ><|im_end|>\n"
    )
    assert chat_snapshots.render_maximal(spark, logged.limit(0)).count() == 0


def test_repeated_turns_are_combined_before_the_shuffle(spark):
    logged = spark.createDataFrame([(1, 0, "user", "Hello")] * 9, "conv_id long, turn int, role string, text string")
    prefixes = chat_snapshots.turn_prefixes(logged)
    assert [(r.n_turns, r.is_whole) for r in prefixes.collect()] == [(1, True)]
    assert "Aggregate" in prefixes._jdf.queryExecution().optimizedPlan().toString().partition("Window")[2]


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCKS_PER_GROUP", 3)
    rng, want = np.random.default_rng(0), set()
    for name, (size, kinds) in enumerate([(0, 9), (1, 9), (5, 3), (400, 60), (300, 4)]):
        ids = rng.integers(0, kinds, size).astype("<u2")
        ids.tofile(tmp_path / str(name))
        ends = [*np.flatnonzero(ids == 2).tolist(), *([size] if size and ids[-1] != 2 else [])]
        starts = [0, *(end + 1 for end in ends[:-1])]
        want |= {(str(name), i, a, b - a) for i, (a, b) in enumerate(zip(starts, ends))}
    found = token_files.document_lengths(spark, str(tmp_path), separator=2, block_tokens=7).collect()
    assert {(r.path.rpartition("/")[2], *r[1:]) for r in found} == want and len(found) == len(want)


def test_toxicity_does_not_depend_on_how_rows_are_split(spark):
    """Made-up texts, a fifth of them toxic, with near copies that are labelled differently."""
    rng = random.Random(8)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(40)] + ["Zo​grex"] * (i % 5 == 0)
        rows += [(2 * i, " ".join(text), int(i % 5 == 0)), (2 * i + 1, " ".join([*text, "again"]), int(i % 7 == 0))]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [toxicity.train(spark, table.select("doc_id", "text").repartition(n), table.select("doc_id", "toxic").repartition(n)) for n in (3, 11)]
    assert models[0] == models[1] and any("zogrex" in term for term in models[0].lexicon)
    automaton, text = models[0].automaton(), rows[0][1]
    found = sum(w * toxicity.fold(text).count(term) for term, w in models[0].lexicon.items())
    assert toxicity.text_features(automaton, text)[0] == pytest.approx(math.log1p(max(found, 0.0)))
