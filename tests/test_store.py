"""Bar and feature files, the published table, and the scheduled runs over a store."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import duckdb
import pytest

from candela.operators.bars import current_bars
from candela.plans import jobs
from candela.plans import store_queries as q
from candela.plans import store_sql
from candela.plans.feature_sql import FEATURES_SQL
from candela.plans.tables import read_payloads, read_tracked, run_folder
from candela.schemas import BAR_SCHEMA, LANDED_BAR_SCHEMA, PAYLOAD_SCHEMA
from candela.sources.bar_files import read_bars_csv, write_bars_csv
from candela.sources.store import BarStore
from tests.conftest import assert_matches_sql, assert_rows_match, data_dir, duck
from tests.test_payloads import brute_classify

ROUND_TRIPS = [
    (q.write_bars_csv, store_sql.WRITE_BARS_CSV_SQL),
    (q.write_features, store_sql.WRITE_FEATURES_SQL),
    (q.read_features, store_sql.READ_FEATURES_SQL),
    (q.publish_table, store_sql.PUBLISH_TABLE_SQL),
    (q.compute_features, store_sql.COMPUTE_FEATURES_SQL),
    (q.load_feature_table, store_sql.LOAD_FEATURE_TABLE_SQL),
    (q.cleanup_stale_symbols, store_sql.CLEANUP_STALE_SYMBOLS_SQL),
    (q.load_spikes, store_sql.LOAD_SPIKES_SQL),
]


@pytest.mark.parametrize("query,expected_sql", ROUND_TRIPS, ids=[c[0].__name__ for c in ROUND_TRIPS])
def test_round_trip_matches_expected_sql(spark, query, expected_sql):
    d = data_dir("odd")
    assert_matches_sql(query(spark, d), d, expected_sql, rel=1e-9, absolute=1e-7)


def test_csv_write_replaces_only_written_symbols(spark):
    folder = run_folder(spark, "test_csv")
    rows = [
        (dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10.0, "0000417"),
        (dt.date(2024, 1, 3), 1.5, 2.5, 1.0, None, 20.0, "0000417"),
        (dt.date(2024, 1, 2), 5.0, 6.0, 4.0, 5.5, 30.0, "ABCDE.B"),
    ]
    write_bars_csv(spark.createDataFrame(rows, BAR_SCHEMA), folder)
    newer = [(dt.date(2024, 2, 1), 7.0, 8.0, 6.0, 7.5, 40.0, "ABCDE.B")]
    write_bars_csv(spark.createDataFrame(newer, BAR_SCHEMA), folder)
    got = [tuple(r)[:7] for r in read_bars_csv(spark, folder).collect()]
    assert_rows_match(got, rows[:2] + newer, rel=0, absolute=0)


def _brute_new_bars(folder):
    """The bar set after a refresh, straight from the rules: per tracked symbol, the latest
    payload's bars when it is accepted, else the symbol's current stored bars."""
    con = duck(folder)
    tracked = {r[0] for r in con.execute("SELECT symbol FROM tracked").fetchall()}
    latest = {}
    for fetch_id, symbol, requested, status, body in con.execute(
        "SELECT fetch_id, symbol, requested_at, status, body FROM payloads"
    ).fetchall():
        if symbol in tracked and (symbol not in latest or (requested, fetch_id) > latest[symbol][0]):
            latest[symbol] = ((requested, fetch_id), status, body)
    stored = con.execute(
        "SELECT DISTINCT date, open, high, low, close, volume, symbol FROM bars "
        "WHERE file_name = symbol || '_daily.csv'"
    ).fetchall()
    new = []
    accepted = set()
    for symbol, (_, status, body) in latest.items():
        kind, rows = brute_classify(status, body)
        if kind is None:
            accepted.add(symbol)
            new += [(r[0], *r[1:], symbol) for r in rows]
    new += [r for r in stored if r[6] in tracked and r[6] not in accepted]
    return new


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_brute_force(spark, folder):
    d = data_dir(folder)
    want = _brute_new_bars(d)
    assert_rows_match([tuple(r) for r in q.refreshed_bars(spark, d).collect()], want, rel=0, absolute=0)

    con = duckdb.connect()
    con.execute(
        "CREATE TABLE bars (date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume DOUBLE, symbol VARCHAR, file_name VARCHAR)"
    )
    con.executemany("INSERT INTO bars VALUES (?, ?, ?, ?, ?, ?, ?, ?)", [(*r, f"{r[6]}_daily.csv") for r in want])
    expected = con.execute(FEATURES_SQL).fetchall()
    got = [tuple(r) for r in q.daily_refresh(spark, d).collect()]
    assert_rows_match(got, expected, rel=1e-9, absolute=1e-7)


def test_refresh_twice_is_idempotent(spark):
    d = data_dir("odd")
    store, first = q._refreshed(spark, d)
    bars_1 = [tuple(r) for r in store.bars().collect()]
    table_1 = [tuple(r) for r in first.load.table.collect()]
    second = jobs.daily_refresh(store, read_payloads(spark, d), read_tracked(spark, d))
    assert_rows_match([tuple(r) for r in store.bars().collect()], bars_1, rel=0, absolute=0)
    assert_rows_match([tuple(r) for r in second.load.table.collect()], table_1, rel=0, absolute=0)


def _day(d, close):
    return {"open": str(close), "high": str(close + 1), "low": str(close - 1), "close": str(close), "volume": "100"}


def test_refresh_hand_case(spark):
    """AAA gets new bars only, BBB keeps its old bars after a rejection, CCC (untracked) goes,
    DDD (new) arrives."""
    landed = [
        (dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 100.0, s, f"{s}_daily.csv") for s in ("AAA", "BBB", "CCC")
    ] + [(dt.date(2024, 1, 3), 2.0, 2.0, 2.0, 2.0, 100.0, "AAA", "AAA_daily.csv")]
    store = BarStore(spark, f"candela_hand_{uuid.uuid4().hex[:8]}", run_folder(spark, "hand"))
    jobs.land_bars(store, spark.createDataFrame(landed, LANDED_BAR_SCHEMA))
    jobs.process(store)
    good = json.dumps({"Time Series (Daily)": {"2024-01-05": _day("2024-01-05", 5.0)}})
    at = dt.datetime(2024, 1, 5, 17)
    payloads = spark.createDataFrame(
        [(1, "AAA", at, 200, good), (2, "BBB", at, 200, '{"Note": "slow down"}'), (3, "DDD", at, 200, good)],
        PAYLOAD_SCHEMA,
    )
    tracked = spark.createDataFrame([("AAA",), ("BBB",), ("DDD",)], "symbol string")
    result = jobs.daily_refresh(store, payloads, tracked)
    bars = sorted((r.symbol, r.date) for r in store.bars().collect())
    assert bars == [("AAA", dt.date(2024, 1, 5)), ("BBB", dt.date(2024, 1, 2)), ("DDD", dt.date(2024, 1, 5))]
    assert sorted(tuple(r) for r in result.removed.collect()) == [("bars", "CCC"), ("features", "CCC")]
    assert sorted(r.symbol for r in result.load.table.collect()) == ["AAA", "BBB", "DDD"]
    assert sorted(r.symbol for r in store.features().collect()) == ["AAA", "BBB", "DDD"]
    rejections = [tuple(r)[:2] + tuple(r)[3:] for r in spark.table(store.table("rejections")).collect()]
    assert rejections == [("BBB", 2, "no_series", "slow down")]


def test_failed_step_stops_the_refresh(spark):
    store = BarStore(spark, f"candela_fail_{uuid.uuid4().hex[:8]}", run_folder(spark, "fail"))
    payloads = spark.createDataFrame([], PAYLOAD_SCHEMA)
    broken = spark.createDataFrame([(1,)], "not_a_symbol int")
    with pytest.raises(jobs.RefreshStepFailed) as failure:
        jobs.daily_refresh(store, payloads, broken)
    assert failure.value.step == "cleanup"
    assert not spark.catalog.tableExists(store.table("bar_features"))


def test_cleanup_lists_symbols_seen_only_in_stale_copies(spark):
    day = dt.date(2024, 1, 2)
    landed = spark.createDataFrame(
        [
            (day, 1.0, 1.0, 1.0, 1.0, 100.0, "AAA", "AAA_daily.csv"),
            (day, 2.0, 2.0, 2.0, 2.0, 100.0, "OLD", "OLD_daily (1).csv"),
        ],
        LANDED_BAR_SCHEMA,
    )
    store = BarStore(spark, f"candela_stale_{uuid.uuid4().hex[:8]}", run_folder(spark, "stale"))
    jobs.land_bars(store, landed)
    tracked = spark.createDataFrame([("AAA",)], "symbol string")
    report = jobs.cleanup(store, tracked, stored=landed)
    assert sorted(tuple(r) for r in report.collect()) == [("bars", "OLD"), ("features", "OLD")]
    assert [r.symbol for r in store.bars().collect()] == ["AAA"]


def _store_of(spark, *symbols):
    landed = [(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 100.0, s, f"{s}_daily.csv") for s in symbols]
    store = BarStore(spark, f"candela_part_{uuid.uuid4().hex[:8]}", run_folder(spark, "part"))
    jobs.land_bars(store, spark.createDataFrame(landed, LANDED_BAR_SCHEMA))
    jobs.process(store)
    return store


def test_cleanup_finishes_after_a_stop_and_leaves_other_files(spark):
    from pyspark.sql import functions as F

    store = _store_of(spark, "AAA", "it's", "GONE")
    files = lambda: {r[0] for r in store.spark.table(store.table("bars")).where("symbol = 'AAA'").select(F.input_file_name()).collect()}
    before = files()
    # As if an earlier cleanup had stopped after the bars of GONE.
    store.drop_symbols(spark.createDataFrame([("bars", "GONE")], "layer string, symbol string"))
    report = jobs.cleanup(store, spark.createDataFrame([("AAA",)], "symbol string"))
    assert sorted(tuple(r) for r in report.collect()) == [("bars", "it's"), ("features", "GONE"), ("features", "it's")]
    assert [r.symbol for r in store.bars().collect()] == [r.symbol for r in store.features().collect()] == ["AAA"]
    assert files() == before


def test_written_bar_files_can_be_landed_again(spark):
    folder = run_folder(spark, "test_again")
    rows = [(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10.0, "0700"), (dt.date(2024, 1, 3), 1.5, None, 1.0, 1.2, 20.0, "0700")]
    write_bars_csv(spark.createDataFrame(rows, BAR_SCHEMA), folder)
    assert sorted(spark.read.text(folder).where("value like 'date%'").first()[0].split(",")) == sorted(BAR_SCHEMA.names)
    assert_rows_match([tuple(r) for r in current_bars(read_bars_csv(spark, folder)).collect()], rows, rel=0, absolute=0)


def test_bar_file_scan_equals_the_landed_table(spark):
    d = data_dir("odd")
    want = duck(d).execute("SELECT date, open, high, low, close, volume, symbol, file_name FROM bars").fetchall()
    assert_rows_match([tuple(r) for r in q.read_bars_csv(spark, d).collect()], want, rel=0, absolute=0)


def test_publishing_query_leaves_an_existing_table_alone(spark):
    spark.sql("DROP TABLE IF EXISTS bar_features")
    spark.createDataFrame([(1,)], "id int").write.saveAsTable("bar_features")
    assert q.publish_table(spark, data_dir("odd")).count() > 0
    assert spark.table("bar_features").columns == ["id"]
    spark.sql("DROP TABLE bar_features")


def test_first_run_on_an_empty_store(spark):
    d = data_dir("odd")
    ingested = [tuple(r) for r in q.ingest_payloads(spark, d).collect()]
    table = q.bootstrap_store(spark, d)
    assert_rows_match([tuple(r) for r in table.select(*BAR_SCHEMA.names).collect()], ingested, rel=0, absolute=0)


def test_refresh_runs_of_several_days(spark):
    d = data_dir("odd")
    con = duck(d)
    tracked = {r[0] for r in con.execute("SELECT symbol FROM tracked").fetchall()}
    stored = {}
    for row in con.execute(
        "SELECT DISTINCT date, open, high, low, close, volume, symbol FROM bars WHERE file_name = symbol || '_daily.csv'"
    ).fetchall():
        stored.setdefault(row[6], []).append(row)
    runs = con.execute(
        f"SELECT run_date, symbol, status, body FROM '{d}/payload_runs.parquet' ORDER BY run_date, requested_at, fetch_id"
    ).fetchall()
    for day in sorted({r[0] for r in runs}):
        latest = {symbol: (status, body) for run_date, symbol, status, body in runs if run_date == day}
        for symbol, (status, body) in latest.items():
            kind, rows = brute_classify(status, body)
            if kind is None:
                stored[symbol] = [(*r, symbol) for r in rows]
    want = [row for symbol, rows in stored.items() if symbol in tracked for row in rows]
    got = q.refresh_history(spark, d).select(*BAR_SCHEMA.names)
    assert_rows_match([tuple(r) for r in got.collect()], want, rel=0, absolute=0)


def test_reconciled_counts_add_up(spark):
    from candela.plans.feature_queries import rows_per_symbol
    from candela.plans.topic_queries import latest_bars_from_messages

    d = data_dir("odd")
    files = {r.symbol: r.n_rows for r in rows_per_symbol(spark, d).collect()}
    topic = {r["symbol"]: r["count"] for r in latest_bars_from_messages(spark, d).groupBy("symbol").count().collect()}
    got = q.reconcile_bars(spark, d).collect()
    assert {r.symbol for r in got} == set(files) | set(topic)
    for r in got:
        assert r.n_equal + r.n_differ + r.n_files_only == files.get(r.symbol, 0)
        assert r.n_equal + r.n_differ + r.n_topic_only == topic.get(r.symbol, 0)
    assert sum(r.n_equal for r in got) > 0


def test_symbols_share_files_and_are_replaced_and_removed_alone(spark):
    """40 symbols in 4 buckets: a bucket loses some of its symbols, then all of them, and the others keep their rows."""
    from pyspark.sql import functions as F

    names = [f" s{i}" for i in range(39)] + ["it's"]
    day, later = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    bars = lambda symbols, date, close: spark.createDataFrame([(date, 1.0, 1.0, None, close, 100.0, s) for s in symbols], BAR_SCHEMA)
    store = BarStore(spark, f"candela_shared_{uuid.uuid4().hex[:8]}", run_folder(spark, "shared"), buckets=4)
    store.replace_bars(bars(names, day, 1.0))
    store.replace_bars(bars(names[:3], later, 2.0))
    jobs.process(store)
    want = {(s, later, 2.0) for s in names[:3]} | {(s, day, 1.0) for s in names[3:]}
    rows = lambda df: sorted((r.symbol, r.date, r.close) for r in df.collect())
    assert rows(store.bars()) == rows(store.features()) == sorted(want)
    files = {r[0] for r in spark.table(store.table("bars")).select(F.input_file_name()).collect()}
    assert len(files) == 4

    bucket = {r.symbol: r.bucket for r in spark.table(store.table("bars")).collect()}
    for gone in (names[:2], [s for s in names if bucket[s] == bucket["it's"]]):
        tracked = spark.createDataFrame([(s,) for s, _, _ in want if s not in gone], "symbol string")
        jobs.cleanup(store, tracked)
        want = {row for row in want if row[0] not in gone}
        assert rows(store.bars()) == rows(store.features()) == sorted(want)

    again = BarStore(spark, store.database, store.location)
    assert again.buckets == 4 and rows(again.bars()) == sorted(want)


def test_refreshes_do_not_write_a_file_set_per_symbol(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(q, "SHARED_BUCKETS", 3)
    store, _ = q._refreshed(spark, data_dir("sf0.01"))
    for layer in ("bars", "features"):
        rows = spark.table(store.table(layer)).select("symbol", F.input_file_name().alias("file"))
        n_symbols, n_files = rows.agg(F.count_distinct("symbol"), F.count_distinct("file")).first()
        assert n_files <= 3 < n_symbols
