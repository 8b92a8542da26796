"""URL filtering with a Bloom filter cascade: exact membership in a key list without a join.

A URL has several keys: each suffix of its host (itself, its parent domain and
so on) with each prefix of its path that is as long as some rule's path. A rule
is a key with a verdict, and the longest of a URL's keys that is a rule decides.

Which keys are rules is answered by a cascade of Bloom filters. The first level
encodes the rules. It also says yes to some other keys, but the corpus's
complete set of keys is known, so exactly those false positives go into the
second level, the rules that this one wrongly contains into the third, and so
on until a level makes no mistake. For every key of the corpus the first level
that says no then gives the exact answer. Filters are small constants in the
query plan, and URLs are judged by built-in functions, in one pass without a shuffle.

A filter gets so many bits that it wrongly contains about as many keys as it
encodes. So the levels stay as small as the list of rules, while the corpus
grows: a thousand times as many keys take about three times the bits.

Defined results: NULL or a text without "://" has an empty host and path, which
no rule fits; a URL that no rule fits gets the default verdict; repeated rules
count once, and of rules with equal keys a block wins; empty tables give empty
results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.session import work_dir

# Fewest bits per key of a filter.
BITS_PER_KEY = 12
HASHES = 6
# Rules of the standard filter: host and its subdomains, start of the path, verdict.
STANDARD_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def host_of(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every host suffix with every path prefix of the given lengths, longest key first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.filter(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)),
        lambda prefix: prefix.isNotNull(),
    )
    keys = F.flatten(F.transform(suffixes, lambda suffix: F.transform(prefixes, lambda prefix: F.concat(suffix, prefix))))
    by_length = F.transform(F.array_distinct(keys), lambda key: F.struct((-F.length(key)).alias("n"), key.alias("key")))
    return F.when(host != "", F.transform(F.array_sort(by_length), lambda pair: pair["key"])).otherwise(
        F.array().cast("array<string>")
    )


def bit_places(key: Column, level: int, n_bits: int) -> list[Column]:
    """The bits of a key in one level's filter."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) for i in range(HASHES)]


class BloomFilter:
    """A Bloom filter as a constant array of 64-bit words, built by an aggregation."""

    def __init__(self, keys: DataFrame, level: int, n_keys: int, n_others: int) -> None:
        """``n_others`` keys that aren't in ``keys`` will be looked up, too."""
        self.level = level
        # About (HASHES * n_keys / n_bits) ** HASHES of the others are false positives.
        bits_per_key = max(BITS_PER_KEY, HASHES * (n_others / n_keys) ** (1 / HASHES))
        self.n_bits = 64 * (int(n_keys * bits_per_key) // 64 + 1)
        places = keys.select(F.explode(F.array(*bit_places(F.col("key"), level, self.n_bits))).alias("bit"))
        bits = F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))"))
        words = dict(places.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(bits.alias("bits")).collect())
        # One text constant, which Spark turns into an array once, when it plans the query.
        joined = ",".join(str(words.get(i, 0)) for i in range(self.n_bits // 64))
        self._words = F.split(F.lit(joined), ",").cast("array<bigint>")

    def may_contain(self, key: Column) -> Column:
        tests = [
            F.getbit(F.get(self._words, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1
            for bit in bit_places(key, self.level, self.n_bits)
        ]
        return reduce(lambda a, b: a & b, tests)


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both with a column key).

    ``universe`` is read once per level and should be a written table.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame) -> None:
        keys = listed.select("key", F.lit(True).alias("listed")).distinct()
        marked = universe.select("key").distinct().join(keys, "key", "left")
        inside = marked.where("listed").select("key")
        outside = marked.where("listed IS NULL").select("key")
        self.levels: list[BloomFilter] = []
        encode, other = inside, outside
        n_keys, n_others = marked.agg(F.count("listed"), F.count_if(F.col("listed").isNull())).first()
        while n_keys:
            level = BloomFilter(encode, len(self.levels), n_keys, n_others)
            self.levels.append(level)
            encode, other = other.where(level.may_contain(F.col("key"))), encode
            n_keys, n_others = encode.count(), n_keys

    def contains(self, key: Column) -> Column:
        """The first level that says no decides: not listed at even levels, listed at odd ones."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].may_contain(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge_urls(spark: SparkSession, urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (with a column url) plus host, path, rule and verdict.

    ``rules`` has host, path and verdict ('block' or 'allow'). Columns of
    ``urls`` with the names of results are replaced.
    """
    # There are as many different lengths as the longest rule's path has characters, at most.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    split = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    keys = keys_of(F.col("host"), F.col("path"), lengths)
    folder = work_dir(spark, "url-keys")
    split.select(F.explode(keys).alias("key")).distinct().write.parquet(folder)
    universe = spark.read.parquet(folder)
    named = rules.select(F.concat("host", "path").alias("key"), "verdict")
    listed = FilterCascade(universe, named)
    blocked = FilterCascade(universe, named.where("verdict = 'block'"))
    rule = F.get(F.filter(keys, listed.contains), F.lit(0))
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(blocked.contains(F.col("rule")), "block")
    return split.withColumn("rule", rule).withColumn("verdict", verdict.otherwise("allow"))


def verdicts_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the standard rules let into a corpus."""
    rules = spark.createDataFrame(STANDARD_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(spark, pages, rules).select("page_id", "host", "path", "rule", "verdict")
