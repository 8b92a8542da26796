"""What customers buy together, and in which order they take up products.

Both reports first reduce rows to one small set or list per customer (and month),
so a card or customer with very many purchases weighs no more than any other. Spark
then searches for frequent sets (FP-growth) and frequent orders (PrefixSpan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.dates import month_start
from vaultflow.functions.text import norm
from vaultflow.plans.current import norm_sql, read_current, with_current
from vaultflow.session import WorkTables, resolve_as_of


def category_baskets(cards: DataFrame, purchases: DataFrame) -> DataFrame:
    """The merchant categories that each customer bought from in each month, over all their cards."""
    bought = purchases.where("amount > 0 AND txn_date IS NOT NULL").select(
        "card_id", month_start("txn_date").alias("month"), norm("merchant_category").alias("category")
    )
    owners = cards.where("customer_id IS NOT NULL").select("card_id", "customer_id")
    return (
        bought.where("category <> ''").distinct().join(owners, "card_id")
        .groupBy("customer_id", "month").agg(F.collect_set("category").alias("items"))
    )


def frequent_sets(spark: SparkSession, baskets: DataFrame, min_support: float) -> DataFrame:
    """Sets of two or more ``items`` with at least this share of all baskets: categories, basket_count, support, lift."""
    tables = WorkTables(spark, "baskets")
    baskets = tables.save(baskets.select("items"), "baskets")
    total = baskets.count()
    found = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    found = tables.save(found.select(F.array_sort("items").alias("categories"), F.col("freq").alias("basket_count")), "sets")
    single = found.where(F.size("categories") == 1).select(
        F.col("categories")[0].alias("category"), (F.col("basket_count") / F.lit(total)).alias("share")
    )
    larger = found.where(F.size("categories") > 1)
    by_chance = (
        larger.select("categories", F.explode("categories").alias("category")).join(single, "category")
        .groupBy("categories").agg(F.product("share").alias("by_chance"))
    )
    support = F.col("basket_count") / F.lit(total)
    return larger.join(by_chance, "categories").select(
        "categories", "basket_count", support.alias("support"), (support / F.col("by_chance")).alias("lift")
    )


def categories_bought_together(spark: SparkSession, raw_root: str, min_support: float = 0.002) -> DataFrame:
    """Merchant categories that customers buy from in the same month, and how much more often than by chance (lift)."""
    baskets = category_baskets(read_current(spark, raw_root, "cards"), read_current(spark, raw_root, "card_transactions"))
    return frequent_sets(spark, baskets, min_support)


PRODUCTS = (
    ("accounts", "ACCOUNT", "account_type", "open_date"),
    ("cards", "CARD", "card_type", "issue_date"),
    ("loans", "LOAN", "loan_type", "start_date"),
)


def products_by_day(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Per customer, the products first taken up on each day, in order of days."""
    taken = None
    for table, kind, type_column, day in PRODUCTS:
        rows = tables[table].where(F.col("customer_id").isNotNull() & F.col(type_column).isNotNull() & (F.col(day) <= F.lit(as_of)))
        product = F.concat(F.lit(f"{kind}:"), norm(type_column)).alias("product")
        rows = rows.select("customer_id", product, F.col(day).alias("day"))
        taken = rows if taken is None else taken.union(rows)
    first = taken.groupBy("customer_id", "product").agg(F.min("day").alias("day"))
    days = first.groupBy("customer_id", "day").agg(F.collect_list("product").alias("products"))
    by_day = F.array_sort(F.collect_list(F.struct("day", "products")))
    return days.groupBy("customer_id").agg(by_day.alias("days")).select("customer_id", F.col("days.products").alias("sequence"))


def frequent_orders(spark: SparkSession, sequences: DataFrame, min_support: float) -> DataFrame:
    """Lists of two or more products that at least this share of customers took up in that order."""
    sequences = WorkTables(spark, "journeys").save(sequences.select("sequence"), "sequences")
    total = sequences.count()
    # A product occurs once per customer, so no pattern is longer than there are products.
    longest = sequences.agg(F.max(F.size("sequence"))).first()[0] or 1
    found = PrefixSpan(minSupport=min_support, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    one_by_one = found.where(F.size("sequence") > 1).where(F.forall("sequence", lambda step: F.size(step) == 1))
    return one_by_one.select(
        F.flatten("sequence").alias("journey"), F.col("freq").alias("customer_count"), (F.col("freq") / F.lit(total)).alias("support")
    )


def product_journeys(
    spark: SparkSession, raw_root: str, as_of: dt.date | str | None = "2024-12-31", min_support: float = 0.02
) -> DataFrame:
    """The orders in which customers commonly take up accounts, cards and loans; other products may lie between."""
    tables = {table: read_current(spark, raw_root, table) for table, *_ in PRODUCTS}
    return frequent_orders(spark, products_by_day(tables, resolve_as_of(as_of)), min_support)


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect): counts by growing sets and orders one item at a time.
CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH RECURSIVE {with_current("cards", "card_transactions").removeprefix("WITH ")},
items AS (
  SELECT DISTINCT customer_id, date_trunc('month', txn_date) AS m, {norm_sql("merchant_category")} AS c
  FROM card_transactions_c JOIN cards_c USING (card_id)
  WHERE customer_id IS NOT NULL AND amount > 0 AND txn_date IS NOT NULL AND {norm_sql("merchant_category")} <> ''
),
baskets AS (SELECT list(c) AS items FROM items GROUP BY customer_id, m),
total AS (SELECT count(*) AS n FROM baskets),
single AS (SELECT c, count(*) / (SELECT n FROM total) AS share FROM items GROUP BY c),
sets AS (
  SELECT [c] AS categories, NULL::BIGINT AS n FROM single WHERE share >= 0.002
  UNION ALL
  SELECT * FROM (
    SELECT list_append(s.categories, x.c) AS categories,
           (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(s.categories, x.c))) AS n
    FROM sets s JOIN single x ON x.c > s.categories[-1] AND x.share >= 0.002
  ) WHERE n >= 0.002 * (SELECT n FROM total)
)
SELECT categories, any_value(s.n) AS basket_count, any_value(s.n / total.n) AS support, any_value(s.n / total.n) / product(share) AS lift
FROM sets s JOIN single ON list_contains(categories, c), total WHERE len(categories) > 1 GROUP BY categories
"""

PRODUCT_JOURNEYS_SQL = f"""
WITH RECURSIVE {with_current("accounts", "cards", "loans").removeprefix("WITH ")},
taken AS (
  SELECT customer_id AS id, p, min(d) AS d FROM (
    SELECT customer_id, 'ACCOUNT:' || {norm_sql("account_type")} AS p, open_date AS d FROM accounts_c
    UNION ALL SELECT customer_id, 'CARD:' || {norm_sql("card_type")}, issue_date FROM cards_c
    UNION ALL SELECT customer_id, 'LOAN:' || {norm_sql("loan_type")}, start_date FROM loans_c
  ) WHERE customer_id IS NOT NULL AND p IS NOT NULL AND d <= DATE '2024-12-31' GROUP BY ALL
),
journeys AS (
  SELECT id, [p] AS journey, d FROM taken
  UNION ALL SELECT t.id, list_append(j.journey, t.p), t.d FROM journeys j JOIN taken t ON t.id = j.id AND t.d > j.d
),
total AS (SELECT count(DISTINCT id) AS n FROM taken)
SELECT journey, count(*) AS customer_count, count(*) / any_value(n) AS support
FROM journeys, total WHERE len(journey) > 1 GROUP BY journey HAVING count(*) >= 0.02 * any_value(n)
"""
