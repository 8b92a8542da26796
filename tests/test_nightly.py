"""Nights in a row give the same layers as one run over everything."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultflow.plans import nightly
from vaultflow.plans.gold import customer_transaction_summary
from vaultflow.plans.silver import clean_table
from vaultflow.sources.raw import read_raw_table


def rows(df):
    return sorted(df.drop("gold_ingestion_time").collect(), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nights_equal_one_run(spark, folder, request, tmp_path, monkeypatch):
    source, root = request.getfixturevalue(folder), str(tmp_path)
    whole = customer_transaction_summary(
        *(clean_table(read_raw_table(spark, source, t), t, as_of="2024-12-31", newest_wins=True) for t in nightly.TABLES)
    )
    first, second = dt.datetime(2022, 5, 1), dt.datetime(2024, 11, 1)
    nightly.nightly_incremental_refresh(spark, source, root, (first,), run_ts="2025-01-01")

    # The second night stops before the summary is updated; the third makes up for it.
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "update_summary", stop)
        with pytest.raises(InterruptedError):
            nightly.nightly_incremental_refresh(spark, source, root, (second,), run_ts="2025-01-02")
    found = nightly.nightly_incremental_refresh(spark, source, root, (None, None), run_ts="2025-01-03")
    assert rows(found) == rows(whole)
    written = {r[0].day for r in found.select("gold_ingestion_time").distinct().collect()}
    assert 3 in written and written <= {1, 3}
    for table in nightly.TABLES:
        raw = spark.read.parquet(f"{root}/bronze/{table}")
        assert raw.count() == read_raw_table(spark, source, table).count()
