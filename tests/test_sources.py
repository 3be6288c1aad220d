"""The published table and JSON records."""

from __future__ import annotations

import datetime as dt
import json

from candela.operators.indicators import compute_features
from candela.plans.tables import run_folder
from candela.schemas import BAR_SCHEMA
from candela.sources.feature_files import publish_table
from candela.sources.records import json_records


def _bars(spark, symbol, closes):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c, c, c, 100.0, symbol) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_republish_replaces_every_row_and_keeps_old_readers_working(spark):
    name = "candela_publish_test"
    first = publish_table(spark, compute_features(_bars(spark, "0700", [1.0, 2.0, 3.0])), name, run_folder(spark, "pub"))
    first_rows = sorted(tuple(r) for r in first.collect())
    second = publish_table(spark, compute_features(_bars(spark, "BBB", [5.0, 6.0])), name, run_folder(spark, "pub"))
    assert sorted(r.symbol for r in spark.table(name).collect()) == ["BBB", "BBB"]
    assert sorted(r.symbol for r in second.collect()) == ["BBB", "BBB"]
    # A reader that resolved the earlier version still reads it whole.
    assert sorted(tuple(r) for r in first.collect()) == first_rows
    assert dict(spark.table(name).dtypes)["symbol"] == "string"


def test_json_records_keep_nulls_and_nan_as_null(spark):
    # Made-up result rows for the test.
    df = spark.createDataFrame(
        [("AAA", "2024-01-02", float("nan"), None, 1.5), ("0700", "2024-01-03", 2.0e7, 1.0, -0.0)],
        "symbol string, date string, volume double, avg_volume_20 double, gap_pct double",
    )
    values = sorted((json.loads(r.value) for r in json_records(df).collect()), key=lambda v: v["symbol"])
    assert values[1] == {"symbol": "AAA", "date": "2024-01-02", "volume": None, "avg_volume_20": None, "gap_pct": 1.5}
    assert values[0]["symbol"] == "0700" and values[0]["volume"] == 2.0e7
    assert all(list(v) == ["symbol", "date", "volume", "avg_volume_20", "gap_pct"] for v in values)


def test_publishing_over_a_foreign_table_is_refused(spark):
    import pytest

    spark.createDataFrame([(1,)], "id int").write.mode("overwrite").saveAsTable("candela_foreign_table")
    feat = compute_features(_bars(spark, "AAA", [1.0]))
    with pytest.raises(ValueError):
        publish_table(spark, feat, "candela_foreign_table", run_folder(spark, "pub"))
    assert spark.table("candela_foreign_table").count() == 1
