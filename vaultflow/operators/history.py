"""Version histories: attribute versions (SCD type 2) and status periods.

Rows of one entity are ordered by ``updated_at`` and then by the tracked
values (ascending, NULLs last); a row whose tracked values equal the previous
row's (NULL equal to NULL) starts nothing new.

No window spans a whole entity: rows are split into hourly buckets per
entity. The previous row of a bucket's first row is the last row of the
entity's previous bucket, and the end of a bucket's last version is the
first version start of its next bucket; both come from per-bucket summaries
that hold at most one row per hour of the data's range, so an entity with a
third of all rows is spread over as many tasks as it has busy hours.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__vf_bucket"


def _ordering(cols: Sequence[str]) -> Column:
    """A struct whose order is the rows' order: each column ascending, NULLs last."""
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def version_history(
    df: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str = "updated_at",
    number_col: str = "version",
    bucket: str = "hour",
) -> DataFrame:
    """One row per version: key, number, tracked values, valid_from, valid_to, is_current."""
    tracked = list(tracked)
    order_cols = [ts, *tracked]
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    rows = df.where(F.col(key).isNotNull()).withColumn(BUCKET, F.date_trunc(bucket, F.col(ts)))

    in_bucket = Window.partitionBy(key, BUCKET).orderBy(*order)
    rows = rows.withColumn("__rn", F.row_number().over(in_bucket))
    for c in tracked:
        rows = rows.withColumn(f"__prev_{c}", F.lag(c).over(in_bucket))

    by_bucket = Window.partitionBy(key).orderBy(F.col(BUCKET).asc_nulls_last())
    last_rows = rows.groupBy(key, BUCKET).agg(F.max(_ordering(order_cols)).alias("__last"))
    before = last_rows.select(key, BUCKET, F.lag("__last").over(by_bucket).alias("__before"))
    rows = rows.join(before, [key, BUCKET])

    first = F.col("__rn") == 1
    has_prev = ~first | F.col("__before").isNotNull()
    same = reduce(
        and_,
        [
            F.col(c).eqNullSafe(F.when(first, F.col(f"__before.v{i + 1}")).otherwise(F.col(f"__prev_{c}")))
            for i, c in enumerate(tracked)
        ],
    )
    starts = rows.where(~(has_prev & same)).select(key, BUCKET, *order_cols)

    starts = (
        starts.withColumn("__k", F.row_number().over(in_bucket))
        .withColumn("__next", F.lead(ts).over(in_bucket))
    )
    counts = starts.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_ordering([ts])).alias("__first")
    )
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        key,
        BUCKET,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
        F.lead(F.col("__first.v0")).over(by_bucket).alias("__next_bucket"),
    )
    versions = starts.join(offsets, [key, BUCKET]).select(
        key,
        (F.col("__offset") + F.col("__k")).cast("int").alias(number_col),
        *tracked,
        F.col(ts).alias("valid_from"),
        F.coalesce(F.col("__next"), F.col("__next_bucket")).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


CUSTOMER_TRACKED = (
    "name", "gender", "date_of_birth", "city", "state", "phone", "email",
    "occupation", "annual_income", "join_date", "credit_score",
)


def customers_scd2_df(raw_customers: DataFrame) -> DataFrame:
    """Customer attribute history from every raw version (exact repeats dropped)."""
    distinct = raw_customers.where(F.col("customer_id").isNotNull()).dropDuplicates()
    return version_history(distinct, "customer_id", CUSTOMER_TRACKED)


def status_periods_df(raw_accounts: DataFrame) -> DataFrame:
    """Account status periods; status compared in normal form, NULL a status of its own."""
    from vaultflow.functions.text import norm

    # Repeated (status, time) rows start nothing new; dropping them first
    # (map-side) keeps an account with many copied rows from filling one task.
    df = (
        raw_accounts.where(F.col("account_id").isNotNull())
        .select("account_id", norm("status").alias("status"), "updated_at")
        .distinct()
    )
    hist = version_history(df, "account_id", ["status"], number_col="period_no")
    return hist.select("account_id", "period_no", "status", "valid_from", "valid_to")
