"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, characters of other alphabets that look
Latin, and digits or symbols that stand for letters ("1d10t"); invisible characters are left out. The lexicon holds
words and word beginnings with a weight each, and exception phrases, which take
back the weight of a term inside them. A text's weight is related to its length
and turned into a probability by a logistic curve.

All of it is learned from labelled documents: terms that occur in far more toxic
than clean texts, phrases with such a term that occur in clean texts only, and
the curve, which is fitted to texts that the lexicon was not learned from. Of a
larger set of labels, about ``max_rows`` distinct texts are used, so training costs
the same for any corpus; scoring is one pass over all texts without a shuffle.

Defined results: NULL and empty texts match nothing and get the score of a text
without any term; labels without a text, or NULL labels, are ignored; without
labels of both kinds every score is the share of toxic labels (0 without
any); an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.words import large_text, shingles, split_words, text_slices

THRESHOLD = 0.3
# Cyrillic and Greek letters, and the Latin letters that they look like.
LOOKALIKES = dict(zip("авекмнорстухіјѕһԁӏαβεικνορτυχ", "abekmhopctyxijshdlabeiknoptux"))
# Digits and symbols, and the letters that they stand for.
STAND_INS = dict(zip("0134578@$", "oieastbas"))
# Accents on their own, soft hyphens, and characters without a width.
INVISIBLE = [*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF]
# Full-width letters, and white space for the rest of ASCII.
FOLD = str.maketrans(
    {chr(c): " " for c in range(128) if not chr(c).isalnum()}
    | {chr(c): None for c in INVISIBLE}
    | {chr(0xFF41 + i): chr(ord("a") + i) for i in range(26)}
    | LOOKALIKES
    | STAND_INS
)
STEM_LENGTHS = range(3, 9)
# A term needs this many toxic texts, and odds that are this much higher there (as a logarithm,
# at the lower end of a 95 % interval).
MIN_TEXTS = 5
MIN_LOG_ODDS = 1.0
MIN_PHRASE_TEXTS = 3


def fold(text: str) -> str:
    """Folded words with one space around each."""
    return f" {' '.join(text.lower().translate(FOLD).split())} "


@dataclass
class ToxicityModel:
    """Patterns with their weights, and the curve from (weight, weight by length) to a probability."""

    lexicon: dict[str, float]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(term, (term, weight))
        found.make_automaton()
        return found if self.lexicon else None

    def score(self) -> Column:
        """The toxicity of the column text, from 0 to 1."""

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = self.automaton()
            for batch in batches:
                features = [text_features(automaton, text or "") for text in batch]
                yield pd.Series(probability(np.array(self.curve), np.array(features).reshape(-1, 2)))

        return F.pandas_udf(scores, "double")(F.col("text").cast("string"))


def text_features(automaton: ahocorasick.Automaton | None, text: str) -> tuple[float, float]:
    """The text's weight, and its weight per hundred words, both on a logarithmic scale."""
    if automaton is None:
        return 0.0, 0.0
    folded = fold(text)
    weight = max(sum(weight for _, (_, weight) in automaton.iter(folded)), 0.0)
    return math.log1p(weight), math.log1p(100 * weight / max(folded.count(" ") - 1, 1))


def probability(curve: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + features @ curve[1:], -30, 30)))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a slight pull towards zero."""
    x = np.column_stack([np.ones(len(features)), features])
    pull = np.diag([1e-3, 0.1, 0.1])
    curve = np.zeros(3)
    for _ in range(25):
        p = probability(curve, features)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ curve)
        curve += np.clip(step, -2, 2)
    return tuple(curve.tolist())


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean texts of a batch have each word and word beginning."""
    for batch in batches:
        yield _counts((set(_terms(text)), toxic) for text, toxic in zip(batch["text"], batch["toxic"]))


def _terms(text: str) -> Iterator[str]:
    for word in set(fold(text).split()):
        yield f" {word} "
        for n in STEM_LENGTHS:
            if len(word) >= n:
                yield f" {word[:n]}"


def _counts(found: Iterator[tuple[set[str], int]]) -> pd.DataFrame:
    counts = {0: Counter(), 1: Counter()}
    for terms, toxic in found:
        counts[int(toxic)].update(terms)
    terms = list(counts[0] | counts[1])
    # Without a type, an empty list of terms would become a column of numbers.
    named = pd.DataFrame({"term": pd.Series(terms, dtype=object)})
    return named.assign(clean=[counts[0][t] for t in terms], toxic=[counts[1][t] for t in terms])


def _phrases(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """Each found term's word with the word before it, and with the one after it."""
    folded = fold(text)
    out = set()
    for end, (term, _) in automaton.iter(folded):
        start = end - len(term) + 1
        after = folded.find(" ", start + 1)
        for a, b in ((folded.rfind(" ", 0, max(start, 0)), after), (start, folded.find(" ", after + 1))):
            if a >= 0 and b > after - 1:
                out.add(folded[a : b + 1])
    return out


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weighted terms from (text, toxic) rows; related terms are represented by the most telling one."""
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    counts = labelled.mapInPandas(_count_terms, "term string, clean long, toxic long").groupBy("term")
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    odds = F.log(toxic / (sizes[1] + 1)) - F.log(clean / (sizes[0] + 1))
    terms = (
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= MIN_TEXTS)
        .select("term", odds.alias("weight"), (odds - 1.96 * F.sqrt(1 / toxic + 1 / clean)).alias("least"))
        .where(F.col("least") > MIN_LOG_ODDS)
        .orderBy(F.desc("least"), F.desc(F.length("term")), "term")
        .collect()
    )
    chosen: dict[str, float] = {}
    for row in terms:
        if not any(row["term"].startswith(t) or t.startswith(row["term"]) for t in chosen):
            chosen[row["term"]] = row["weight"]
    return chosen


def learn_exceptions(labelled: DataFrame, lexicon: dict[str, float]) -> dict[str, float]:
    """Phrases around terms that clean texts have and toxic ones don't, with weights that cancel the term's."""
    model = ToxicityModel(lexicon, (0.0, 0.0, 0.0))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            yield _counts((_phrases(automaton, text), toxic) for text, toxic in zip(batch["text"], batch["toxic"]))

    found = (
        labelled.mapInPandas(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("clean") >= MIN_PHRASE_TEXTS) & (F.col("toxic") == 0))
        .orderBy(F.desc("clean"), "term")
        .collect()
    )
    automaton = model.automaton()
    return {row["term"]: -sum(weight for _, (_, weight) in automaton.iter(row["term"])) for row in found}


def smallest_shingle(texts: pd.Series) -> pd.Series:
    """The smallest hash of five consecutive words: mostly the same for near copies, which should count once."""
    found = np.array([hash_of_text(text) for text in texts], np.uint64)
    for start, end in text_slices(column := large_text(pa.array(texts, pa.string()))):
        codes, owners = shingles(split_words(column[start:end]), 5)
        long_enough = np.unique(owners) + start
        found[long_enough] = np.iinfo(np.uint64).max
        np.minimum.at(found, owners + start, codes)
    return pd.Series(found.view(np.int64))


def hash_of_text(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little")


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of ``docs``; about ``max_rows`` labelled documents are used."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    parts = max(known.count() // max_rows, 1)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The sample's size is bounded by max_rows, so it is sent to the texts and not they to it.
    code = F.pandas_udf(smallest_shingle, "long")("text").alias("code")
    joined = texts.join(F.broadcast(sample), "doc_id").select(code, F.struct("doc_id", "toxic", "text").alias("row"))
    # Of near copies, the one with the smallest doc_id counts, however Spark splits the rows.
    rows = joined.groupBy("code").agg(F.min("row").alias("row")).select("code", "row.text", "row.toxic").checkpoint()
    half = F.pmod(F.xxhash64("code"), F.lit(2))
    learn, fit = rows.where(half == 0).select("text", "toxic"), rows.where(half == 1).select("text", "toxic")
    lexicon = learn_lexicon(learn)
    if not lexicon:
        share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
        return ToxicityModel({}, (math.log((share + 1e-9) / (1 - share + 1e-9)), 0.0, 0.0))
    lexicon |= learn_exceptions(learn, lexicon)
    model = ToxicityModel(lexicon, (0.0, 0.0, 0.0))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            found = [text_features(automaton, text) for text in batch["text"]]
            yield pd.DataFrame(found, columns=["weight", "density"]).assign(toxic=batch["toxic"].to_numpy())

    points = fit.mapInPandas(features, "weight double, density double, toxic int").toPandas()
    points = points.sort_values(list(points.columns))  # sums of fractions depend on their order
    if points["toxic"].nunique() == 2:
        model.curve = fit_curve(points[["weight", "density"]].to_numpy(), points["toxic"].to_numpy())
    return model


def is_held_out() -> Column:
    """Every fourth document, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def model_of_folder(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """A model from the folder's labels, without those of held-out documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train(spark, docs, labels.where(~is_held_out()))


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it is rejected."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), model_of_folder(spark, docs, sf_dir).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
