"""Keep some rows of a table of documents, with all their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY, TEXT_HASH = "__kept_key", "__kept_text_hash"


def _keys(doc_id: Column, text_hash: Column) -> dict[str, Column]:
    # A NULL doc_id leaves a hash unchanged, hence the flag.
    return {KEY: F.xxhash64(doc_id.isNull(), doc_id, text_hash), TEXT_HASH: text_hash}


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each (doc_id, text_hash) of ``kept``; text_hash is xxhash64 of the text.

    Texts move once. Of rows with the same doc_id and text, one stays.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    keyed = docs.withColumns(_keys(F.col("doc_id").cast("long"), text_hash))
    wanted = kept.select(*(c.alias(n) for n, c in _keys(F.col("doc_id"), F.col("text_hash")).items()))
    found = keyed.join(wanted, [KEY, TEXT_HASH], "left_semi")
    return found.dropDuplicates([KEY, TEXT_HASH]).select(*docs.columns)
