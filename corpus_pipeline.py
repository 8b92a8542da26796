"""From raw documents to token ids, in stages that each work on what the last one kept.

STAGES lists (name, function); a function takes (spark, docs, sf_dir) and
returns the documents it keeps, with all their columns. The last one returns
token counts and digests. Each stage's result is written as Parquet to the
shared work folder and read again, so a lost executor repeats one stage at most.

Every stage accepts NULLs in any column, repeated rows, empty tables and extra
columns; the operators' modules say what each of these cases gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm import chunk_recipes, sentence_pieces, simhash, tiling, toxicity
from vaultflow.llm.keep import keep_documents
from vaultflow.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    return docs.where(toxicity.model_of_folder(spark, docs, sf_dir).score() < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return keep_documents(docs, chunk_recipes.exact_duplicates(spark, docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    return keep_documents(docs, simhash.near_duplicates(spark, docs).groupBy("group").agg(first).select("first.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return tiling.without_leaks(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def count_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document that is left."""
    return sentence_pieces.piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", count_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
