"""Find customers on a list of wanted people, although a name was mistyped.

Comparing every customer with every entry would not end. Two names that differ in
at most two letters become equal once up to two letters are left out of each, so
both sides are joined on all such shortened names, together with the date of birth.
Only names that are alike meet, also where very many customers share a (made-up)
date of birth. Long names have too many shortened forms; of three equal parts of a
name, two typing errors leave at least one intact, so they are joined on these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.text import norm
from vaultflow.plans.current import read_current
from vaultflow.session import WorkTables

MAX_DISTANCE = 2
# Names of both kinds of length are searched both ways, so that pairs across the limit meet.
SHORT = 40 + MAX_DISTANCE
LONG = 40 - MAX_DISTANCE

# All forms of ``name`` without up to two of its letters. Leaving out letter 0 changes nothing.
SHORTENED = """
flatten(transform(sequence(0, n), i -> transform(sequence(i, n), j ->
    concat(left(name, i - 1), substring(name, i + 1, j - i - 1), substring(name, greatest(j, i) + 1)))))
"""
# The three parts of an entry, marked with its length and their place.
PARTS = "transform(sequence(0, 2), i -> concat_ws('|', n, i, substring(name, i * n div 3 + 1, (i + 1) * n div 3 - i * n div 3)))"
# What these parts may be in a name with two errors: the entry may be longer or shorter, and its parts may have moved.
MOVED_PARTS = """
flatten(transform(sequence(n - 2, n + 2), m -> flatten(transform(sequence(0, 2), i -> transform(sequence(-2, 2), moved ->
    concat_ws('|', m, i, substring(name, greatest(i * m div 3 + moved, 0) + 1, (i + 1) * m div 3 - i * m div 3)))))))
"""


def _keys(names: DataFrame, parts: str) -> DataFrame:
    """(born, name, key): names with equal keys may be alike. Distinct names give distinct rows, as no array holds a key twice."""
    none = "array()"
    keys = f"array_union(if(n <= {SHORT}, {SHORTENED}, {none}), if(n >= {LONG}, {parts}, {none}))"
    key = F.explode(F.expr(f"transform({keys}, k -> xxhash64(born, k))"))
    return names.withColumn("n", F.length("name")).select("born", "name", key.alias("key"))


def screen(spark: SparkSession, customers: DataFrame, entries: DataFrame) -> DataFrame:
    """(entry_id, customer_id, distance) for every customer who may be an entry's person.

    Both tables have an id, ``name`` and ``born``. A hit has the same date of birth and a name that is at most
    two letters and a quarter of the longer name away. No hit is missed.
    """
    tables = WorkTables(spark, "screening")
    known = tables.save(customers.where("born IS NOT NULL AND name IS NOT NULL"), "customers")
    wanted = tables.save(entries.where("born IS NOT NULL AND name IS NOT NULL"), "entries")
    # Each distinct name is compared once, however many people have it.
    left = tables.save(_keys(wanted.select("born", "name").distinct(), PARTS).withColumnRenamed("name", "wanted"), "wanted-keys")
    right = tables.save(_keys(known.select("born", "name").distinct(), MOVED_PARTS), "known-keys")
    pairs = left.join(right, ["born", "key"]).select("born", "wanted", "name").distinct()
    distance = F.levenshtein("wanted", "name", MAX_DISTANCE)
    alike = pairs.withColumn("distance", distance).where(
        (F.col("distance") >= 0) & (4 * F.col("distance") <= F.greatest(F.length("wanted"), F.length("name")))
    )
    alike = tables.save(alike, "alike")
    return (
        alike.join(wanted.withColumnRenamed("name", "wanted"), ["born", "wanted"])
        .join(known, ["born", "name"]).select("entry_id", "customer_id", "distance")
    )


def misspelt_entries(customers: DataFrame) -> DataFrame:
    """A list to test the search with: every customer under a name that lacks one letter."""
    gap = F.expr("1 + abs(customer_id) % length(name)").cast("int")
    return customers.where(F.length("name") > 1).withColumn("gap", gap).select(
        F.col("customer_id").alias("entry_id"), F.expr("concat(left(name, gap - 1), substring(name, gap + 1))").alias("name"), "born"
    )


def watchlist_screening(spark: SparkSession, raw_root: str, entries: DataFrame | None = None) -> DataFrame:
    """Screen all customers against ``entries`` (entry_id, name, born; names in normal form).

    Without a list, every customer's own name is looked for with one letter missing.
    """
    people = read_current(spark, raw_root, "customers").select("customer_id", norm("name").alias("name"), F.col("date_of_birth").alias("born"))
    return screen(spark, people, misspelt_entries(people) if entries is None else entries)

