"""Streaming jobs: drained results equal the batch rules, across batches and a restart."""

from __future__ import annotations

import json
import os
from datetime import date as dt_date
from datetime import datetime as dt_datetime

import duckdb
import pytest

from candela.operators import reports
from candela.plans import stream_queries as q
from candela.plans.feature_sql import FEATURES_SQL
from candela.plans.tables import run_folder, table_path
from candela.plans.topic_queries import ticker_tape as batch_ticker_tape
from candela.streaming import jobs
from tests.conftest import assert_rows_match, data_dir
from tests.test_topic import _records, brute_decode


def _expected_features(folder):
    """Features by the expected SQL over the newest bar per (symbol, date), decoded by hand."""
    newest = {}
    for msg_id, published, value in _records(folder):
        dec = brute_decode(value)
        if dec is None:
            continue
        _, date, sym, nums = dec
        key, rank = (sym, date), (published, msg_id)
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, (date, *nums, sym, f"{sym}_daily.csv"))
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE bars (date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume DOUBLE, symbol VARCHAR, file_name VARCHAR)"
    )
    con.executemany("INSERT INTO bars VALUES (?, ?, ?, ?, ?, ?, ?, ?)", [v for _, v in newest.values()])
    return con.execute(FEATURES_SQL).fetchall()


def test_stream_features_match_batch_rules(spark):
    d = data_dir("sf0.01")
    got = [tuple(r) for r in q.stream_features(spark, d).collect()]
    assert_rows_match(got, _expected_features(d), rel=1e-9, absolute=1e-7)


def test_split_batches_and_restart(spark):
    d = data_dir("odd")
    folder = run_folder(spark, "test_stream")
    source = f"{folder}/topic"
    # The landed records split into three files by id, the last one arriving after a restart.
    con = duckdb.connect()
    messages = table_path(d, "messages")
    os.makedirs(source)

    def land_part(part):
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{messages}') WHERE msg_id % 3 = {part} ORDER BY random()) "
            f"TO '{source}/part-{part}.parquet' (FORMAT parquet)"
        )

    land_part(0)
    land_part(1)
    checkpoint = f"{folder}/_checkpoint"
    records = jobs.read_topic(spark, source, maxFilesPerTrigger=1)
    jobs.run_to_end(jobs.stream_features(records, folder, checkpoint))
    land_part(2)
    records = jobs.read_topic(spark, source, maxFilesPerTrigger=1)
    jobs.run_to_end(jobs.stream_features(records, folder, checkpoint))
    got = [tuple(r) for r in jobs.read_stream_features(spark, folder).collect()]
    assert_rows_match(got, _expected_features(d), rel=1e-9, absolute=1e-7)
    quarantined = jobs.read_quarantine(spark, folder).dropDuplicates(["msg_id"]).count()
    assert quarantined == q.quarantined_messages(spark, d).count() > 0


def test_stream_reports(spark):
    d = data_dir("odd")
    feat = q.stream_features(spark, d)
    for name in ("spike_report", "signals", "summary"):
        got = [tuple(r) for r in getattr(q, f"stream_{name}")(spark, d).collect()]
        want = [tuple(r) for r in getattr(reports, name)(feat).collect()]
        assert_rows_match(got, want, ordered=True, rel=0, absolute=0)


@pytest.mark.parametrize("folder", ["odd"])
def test_stream_decoding_matches_batch(spark, folder):
    d = data_dir(folder)
    assert_rows_match(
        [tuple(r) for r in q.ticker_tape(spark, d).collect()],
        [tuple(r) for r in batch_ticker_tape(spark, d).collect()],
    )
    from candela.plans import topic_queries as batch

    for name in ("subscribe_bars", "quarantined_messages"):
        assert_rows_match(
            [tuple(r) for r in getattr(q, name)(spark, d).collect()],
            [tuple(r) for r in getattr(batch, name)(spark, d).collect()],
            rel=0,
            absolute=0,
        )


def test_late_bars_replays_and_restart_give_the_hand_checked_features(spark):
    import datetime as dt
    import json

    from candela.operators.indicators import compute_features
    from candela.schemas import BAR_SCHEMA, MESSAGE_SCHEMA
    from tests.test_indicators import FIVE_BARS

    def message(msg_id, bar, published):
        d, o, h, lo, c, v = bar
        value = json.dumps({"date": d, "symbol": "AAA", "open": o, "high": h, "low": lo, "close": c, "volume": v})
        return (msg_id, "bars-raw", 0, published, None, value)

    t0 = dt.datetime(2024, 1, 9, 12)
    first = [message(i, FIVE_BARS[i], t0) for i in (0, 1, 3)]
    second = [message(10, FIVE_BARS[4], t0 + dt.timedelta(hours=1)), message(11, FIVE_BARS[2], t0 + dt.timedelta(hours=2))]
    # A replay of all five bars, plus a made-up malformed record.
    third = [message(20 + i, bar, t0 + dt.timedelta(days=1)) for i, bar in enumerate(FIVE_BARS)]
    third.append((30, "bars-raw", 0, t0 + dt.timedelta(days=1), None, '{"date": "2024-01-0'))

    folder = run_folder(spark, "test_stream_hand")
    source, checkpoint = f"{folder}/topic", f"{folder}/_checkpoint"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
    jobs.run_to_end(jobs.stream_features(jobs.read_topic(spark, source, maxFilesPerTrigger=1), folder, checkpoint))
    spark.createDataFrame(third, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/part=2")
    jobs.run_to_end(jobs.stream_features(jobs.read_topic(spark, source, maxFilesPerTrigger=1), folder, checkpoint))

    got = [tuple(r) for r in jobs.read_stream_features(spark, folder).orderBy("date").collect()]
    bars = spark.createDataFrame(
        [(dt.date.fromisoformat(d), o, h, lo, c, v, "AAA") for d, o, h, lo, c, v in FIVE_BARS], BAR_SCHEMA
    )
    want = [tuple(r) for r in compute_features(bars).orderBy("date").collect()]
    assert got == want
    assert [r.msg_id for r in jobs.read_quarantine(spark, folder).collect()] == [30]


def test_stream_current_bars_equal_batch_landing(spark):
    from candela.plans.topic_queries import latest_bars_from_messages

    d = data_dir("odd")
    got = [tuple(r) for r in q.stream_current_bars(spark, d).collect()]
    want = [tuple(r) for r in latest_bars_from_messages(spark, d).collect()]
    assert_rows_match(got, want, rel=0, absolute=0)


def test_an_empty_topic_gives_empty_tables(spark):
    from candela.schemas import MESSAGE_SCHEMA

    folder = run_folder(spark, "test_empty_topic")
    source = f"{folder}/topic"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(source)
    jobs.run_to_end(jobs.land_topic(jobs.read_topic(spark, source), folder, f"{folder}/_ck_land"))
    jobs.run_to_end(jobs.ticker_stream(jobs.read_topic(spark, source), f"{folder}/lines", f"{folder}/_ck_tape"))
    jobs.run_to_end(jobs.stream_features(jobs.read_topic(spark, source), f"{folder}/live", f"{folder}/_ck_live"))
    assert jobs.read_landed(spark, folder).count() == 0
    assert jobs.read_quarantine(spark, folder).count() == 0
    assert jobs.read_ticker_lines(spark, f"{folder}/lines").count() == 0
    assert jobs.read_stream_features(spark, f"{folder}/live").count() == 0
    assert jobs.read_quarantine(spark, f"{folder}/live").count() == 0


def _random_topic(draw):
    from hypothesis import strategies as st

    symbols = ["AAA", "aaa", "0700"]
    records, msg_id = [], 0
    for _ in range(draw(st.integers(5, 25))):
        msg_id += 1
        day = dt_date(2024, 1, 1 + draw(st.integers(0, 9)))
        close = draw(st.sampled_from([1.0, 2.5, 3.25, 10.0, None]))
        published = dt_datetime(2024, 2, 1, draw(st.integers(0, 23)))
        value = json.dumps({"date": day.isoformat(), "symbol": draw(st.sampled_from(symbols)), "open": 1.0,
                            "high": 11.0, "low": 0.5, "close": close, "volume": draw(st.sampled_from([10.0, 500.0]))})
        records.append((msg_id, "bars-raw", 0, published, None, value))
        if draw(st.booleans()):
            records.append(records[-1])  # a redelivered copy keeps its id
    return records


def test_stream_result_does_not_depend_on_batches_or_order(spark):
    from hypothesis import HealthCheck, Phase, given, settings
    from hypothesis import strategies as st

    from candela.operators.indicators import compute_features
    from candela.schemas import MESSAGE_SCHEMA
    from candela.streaming.topic import decode_bars, latest_bars

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate])
    @given(data=st.data())
    def check(data):
        records = _random_topic(data.draw)
        order = data.draw(st.permutations(range(len(records))))
        parts = data.draw(st.integers(1, 3))
        folder = run_folder(spark, "test_stream_property")
        for i in range(parts):
            chunk = [records[j] for j in order[i::parts]]
            spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/part={i}")
        source = jobs.read_topic(spark, f"{folder}/topic", maxFilesPerTrigger=1)
        jobs.run_to_end(jobs.stream_features(source, f"{folder}/live", f"{folder}/_ck"))
        got = [tuple(r) for r in jobs.read_stream_features(spark, f"{folder}/live").collect()]
        batch = latest_bars(decode_bars(spark.createDataFrame(records, MESSAGE_SCHEMA)))
        bars = batch.select("date", "open", "high", "low", "close", "volume", "symbol")
        assert_rows_match(got, [tuple(r) for r in compute_features(bars).collect()], rel=0, absolute=0)

    check()


def _message(msg_id, symbol, day, close):
    value = json.dumps({"date": f"2024-01-{day:02}", "symbol": symbol, "open": 1.0, "high": 9.0, "low": 0.5, "close": close, "volume": 10.0})
    return (msg_id, "bars-raw", 0, dt_datetime(2024, 2, 1, 0, 0, msg_id), None, value)


def test_batches_write_only_what_they_change_and_can_stop_anywhere(spark, monkeypatch):
    from candela.operators.indicators import compute_features
    from candela.schemas import BAR_COLUMNS, MESSAGE_SCHEMA
    from candela.streaming.topic import decode_bars, latest_bars

    first = [_message(i, s, d, float(d)) for i, (s, d) in enumerate((s, d) for s in ("AAA", "BBB") for d in range(1, 9))]
    second = [_message(20, "AAA", 5, 7.5), _message(21, "AAA", 9, 2.0)]
    folder = run_folder(spark, "test_stops")
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/part=0")
    start = lambda: jobs.run_to_end(jobs.stream_features(jobs.read_topic(spark, f"{folder}/topic"), f"{folder}/live", f"{folder}/_ck"))
    start()
    jobs.compact(spark, f"{folder}/live")
    spark.createDataFrame(second, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/part=1")
    write = jobs.write_batch
    for writes in range(3):  # the batch stops after so many of its three writes
        left = [writes]

        def stopping(*args):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            write(*args)

        monkeypatch.setattr(jobs, "write_batch", stopping)
        with pytest.raises(Exception, match="stopped"):
            start()
    monkeypatch.setattr(jobs, "write_batch", write)
    start()
    bars = latest_bars(decode_bars(spark.createDataFrame(first + second, MESSAGE_SCHEMA))).select(*BAR_COLUMNS)
    want = [tuple(r) for r in compute_features(bars).collect()]
    assert_rows_match([tuple(r) for r in jobs.read_stream_features(spark, f"{folder}/live").collect()], want, rel=0, absolute=0)
    written = spark.read.parquet(f"{folder}/live/features/batch=1").select("symbol", "date").collect()
    assert sorted((r.symbol, r.date.day) for r in written) == [("AAA", d) for d in range(5, 10)]

    removed = jobs.purge_features(spark, f"{folder}/live", spark.createDataFrame([("AAA",)], "symbol string"))
    assert [tuple(r) for r in removed.collect()] == [("BBB", 8)]
    assert {r.symbol for r in jobs.read_stream_features(spark, f"{folder}/live").collect()} == {"AAA"}
    assert jobs.purge_features(spark, f"{folder}/live", spark.createDataFrame([("AAA",)], "symbol string")).count() == 0


def test_a_stopped_compaction_or_purge_changes_nothing(spark, monkeypatch):
    from candela.schemas import MESSAGE_SCHEMA

    folder = run_folder(spark, "test_compaction_stops")
    live = f"{folder}/live"
    messages = [_message(i, s, d, float(d)) for i, (s, d) in enumerate((s, d) for s in ("AAA", "BBB") for d in range(1, 9))]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{folder}/topic")
    jobs.run_to_end(jobs.stream_features(jobs.read_topic(spark, f"{folder}/topic"), live, f"{folder}/_ck"))
    tables = lambda: [sorted(map(str, read(spark, live).collect())) for read in (jobs.read_stream_features, jobs.read_current)]
    before, write = tables(), jobs.write_batch
    jobs.compact(spark, live)
    only_a = spark.createDataFrame([("AAA",)], "symbol string")
    for run in (lambda: jobs.compact(spark, live), lambda: jobs.purge_features(spark, live, only_a)):
        for writes in range(3):  # it stops after so many of its three writes
            left = [writes]

            def stopping(*args):
                if not left[0]:
                    raise RuntimeError("stopped")
                left[0] -= 1
                write(*args)

            monkeypatch.setattr(jobs, "write_batch", stopping)
            with pytest.raises(RuntimeError, match="stopped"):
                run()
            assert tables() == before
    monkeypatch.setattr(jobs, "write_batch", write)
    jobs.compact(spark, live)
    assert tables() == before


def test_a_batch_reads_only_the_buckets_of_its_symbols(spark, monkeypatch):
    from candela.schemas import MESSAGE_SCHEMA

    folder = run_folder(spark, "test_buckets")
    read, asked = jobs.read_current, []
    monkeypatch.setattr(jobs, "read_current", lambda session, live, buckets=None: asked.append(buckets) or read(session, live, buckets))
    for part, symbols in enumerate([[f"S{i}" for i in range(30)], ["S7"]]):
        messages = [_message(part * 30 + i, s, 1 + part, 2.0) for i, s in enumerate(symbols)]
        spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/part={part}")
        records = jobs.read_topic(spark, f"{folder}/topic")
        jobs.run_to_end(jobs.stream_features(records, f"{folder}/live", f"{folder}/_ck", buckets=8 + part))
    assert len(asked[0]) > 1 and len(asked[1]) == 1
    assert {r.symbol for r in read(spark, f"{folder}/live", asked[1]).collect()} < {f"S{i}" for i in range(30)}
    assert read(spark, f"{folder}/live").count() == 31


def test_earlier_rows_are_read_from_the_same_buckets_only(spark):
    path = f"{run_folder(spark, 'test_same_buckets')}/rows"
    ddl = "symbol STRING, date DATE"
    day = dt_date(2024, 1, 1)
    for number, symbols in enumerate([[f"S{i}" for i in range(30)], ["S7"], ["S7", "S8"]]):
        jobs.write_buckets(spark.createDataFrame([(s, day) for s in symbols], ddl), path, number, 8)
    fresh, earlier = jobs.read_same_buckets(spark, path, ddl, 1)
    assert [r.symbol for r in fresh.collect()] == ["S7"]
    rows = earlier.collect()
    assert "S7" in {r.symbol for r in rows} and len({r.bucket for r in rows}) == 1 and {r.batch for r in rows} == {0}
    assert len(rows) < 30


def test_ticker_lines_over_a_restart(spark):
    from candela.streaming.topic import ticker_tape

    d = data_dir("odd")
    got = [tuple(r) for r in q.stream_ticker_restart(spark, d).collect()]
    both = spark.read.parquet(table_path(d, "messages")).unionByName(spark.read.parquet(table_path(d, "later_messages")))
    assert_rows_match(got, [tuple(r) for r in ticker_tape(both).collect()])


def test_features_after_a_compaction_and_later_records(spark):
    from candela.operators.indicators import compute_features
    from candela.schemas import BAR_COLUMNS
    from candela.streaming.topic import decode_bars, latest_bars

    d = data_dir("odd")
    both = spark.read.parquet(table_path(d, "messages")).unionByName(spark.read.parquet(table_path(d, "later_messages")))
    want = compute_features(latest_bars(decode_bars(both)).select(*BAR_COLUMNS))
    assert_rows_match([tuple(r) for r in q.stream_compaction(spark, d).collect()], [tuple(r) for r in want.collect()], rel=0, absolute=0)


@pytest.mark.parametrize("job", [jobs.land_topic, jobs.stream_features])
def test_a_batch_keeps_less_in_memory_than_its_json_text(spark, monkeypatch, job):
    folder = run_folder(spark, "test_kept")
    # Made-up bars of 20 symbols.
    body = "concat('{\"date\": \"2024-01-', lpad(id % 28 + 1, 2, '0'), '\", \"symbol\": \"S', id % 20, '\", \"open\": 1.25, \"high\": 2.5, \"low\": 1.0, \"close\": 1.5, \"volume\": 100.0}')"
    rows = spark.range(20_000).selectExpr(
        "id as msg_id", "'bars' as topic", "0 as topic_partition", "timestamp_seconds(id) as published_at", "'k' as msg_key", f"{body} as value"
    )
    rows.coalesce(1).write.parquet(f"{folder}/topic")
    kept, write = [], jobs.write_batch

    def spied(*args):
        write(*args)
        kept.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    before = sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    monkeypatch.setattr(jobs, "write_batch", spied)
    jobs.run_to_end(job(jobs.read_topic(spark, f"{folder}/topic"), folder, f"{folder}/_checkpoint"))
    assert 0 < max(kept) - before < rows.selectExpr("sum(length(value))").first()[0]
