"""Plan shape where it decides scale: map-side combining before shuffles, filters in the scan."""

from __future__ import annotations

import contextlib
import io
import re

from candela.operators.bars import current_bars
from candela.operators.indicators import compute_features
from candela.plans.tables import read_landed_bars, read_messages
from candela.streaming.topic import decode_bars, latest_bars
from tests.conftest import data_dir


def _operators(df) -> list[str]:
    """Physical operators from the root down, as ``explain`` lists them."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    tree = buffer.getvalue().split("\n\n")[0].splitlines()[1:]
    return [re.sub(r"\s*\(\d+\)$", "", line.strip("+- :")) for line in tree if line.strip()]


def test_copies_collapse_before_the_symbol_shuffle(spark):
    ops = _operators(compute_features(current_bars(read_landed_bars(spark, data_dir("odd")))))
    exchanges = [i for i, op in enumerate(ops) if op.startswith("Exchange")]
    assert len(exchanges) == 2
    # Below the lower exchange sits the partial (map-side) half of the dedupe aggregation.
    assert ops[exchanges[1] + 1].startswith("HashAggregate")
    assert ops[exchanges[1] - 1].startswith("HashAggregate")


def test_newest_bar_selection_combines_before_its_shuffle(spark):
    ops = _operators(latest_bars(decode_bars(read_messages(spark, data_dir("odd")))))
    first = next(i for i, op in enumerate(ops) if op.startswith("Exchange"))
    assert any(op.endswith("Aggregate") for op in ops[first + 1 :])
    assert any(op.endswith("Aggregate") for op in ops[:first])


def test_one_symbol_endpoints_read_only_that_symbol(spark):
    from candela.plans import feature_queries

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        feature_queries.indicators(spark, data_dir("odd")).explain("formatted")
    pushed = [line for line in buffer.getvalue().splitlines() if "PushedFilters" in line]
    assert len(pushed) == 1
    assert "EqualTo(symbol,ZQXT)" in pushed[0] and "EqualTo(file_name,ZQXT_daily.csv)" in pushed[0]
