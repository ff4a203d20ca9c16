"""Builds kept in step with their trades: they equal a build from the trades that count, or stay as they were."""

import os
from collections import Counter

from pyspark.sql import functions as F

from dexlens.operators.staging import stage_trades
from dexlens.plans import stored_build as B
from dexlens.session import work_dir
from dexlens.sources.tables import read_anchors, read_feed, read_trades
from dexlens.sources.versions import TradeHistory
from dexlens.streaming.feed import once_counted_trades
from tests.helpers import assert_same, duck

TABLES = ["market_state", "token_state", "trader_state", "market_prices", "token_prices", "trader_pnl"]


def tables(build):
    return {t: Counter(tuple(r) for r in build.read(t).collect()) for t in TABLES}


def started(spark, anchors, trades):
    build = B.StoredBuild(spark, work_dir(spark, "test_build"), anchors)
    build.start(trades)
    return build


def test_refresh_counts(spark, odd):
    assert_same(B.incremental_refresh(spark, odd), duck(odd), B.INCREMENTAL_REFRESH_SQL)


def test_withdrawn_slots(spark, odd):
    assert_same(B.retract_slots(spark, odd), duck(odd), B.RETRACT_SLOTS_SQL)


def test_refresh_is_all_or_nothing(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    anchors, feed = read_anchors(spark, small), read_feed(spark, small)
    # Without swaps between two anchors, which have no token, all data tests pass.
    named = lambda trades: trades.join(stage_trades(trades, anchors).where("other_mint is null").select("signature"), "signature", "left_anti").select(trades.columns)
    trades, clean_feed = named(read_trades(spark, small)), named(feed)
    build = started(spark, anchors, trades)
    before, name = tables(build), build.current()
    if once_counted_trades(feed).count() > once_counted_trades(clean_feed).count():
        assert not any(r.published for r in build.refresh(feed).collect())
        assert build.current() == name and tables(build) == before
    assert all(r.published and r.failures == 0 for r in build.refresh(clean_feed).collect())
    assert tables(build) == tables(started(spark, anchors, trades.unionByName(once_counted_trades(clean_feed))))
    assert all(r.rows_before == r.rows_after for r in build.refresh(clean_feed).collect())


def test_two_withdrawals(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    anchors, trades = read_anchors(spark, small), read_trades(spark, small)
    history, build = TradeHistory(spark, work_dir(spark, "test_history")), started(spark, anchors, trades)
    history.start(trades)
    cuts = [int(c) for c in trades.approxQuantile("slot", [0.2, 0.3, 0.9], 0)]
    files = history.dates()
    for first, last in ((cuts[2], 2**62), (cuts[0], cuts[1]), (cuts[2], 2**62), (-5, -1)):
        B.retract(history, build, first, last)
    remaining = trades.where(~F.col("slot").between(cuts[0], cuts[1]) & (F.col("slot") < cuts[2]))
    assert history.read().count() == remaining.count()
    assert tables(build) == tables(started(spark, anchors, remaining))
    assert any(history.dates().get(d) == f for d, f in files.items())


def test_touched_keys_are_found_without_a_shuffle(spark, data_root):
    """However many keys a withdrawal touches, swaps and states are not shuffled to join them."""
    small = os.path.join(data_root, "sf0.001")
    staged = stage_trades(read_trades(spark, small), read_anchors(spark, small))
    cut = staged.approxQuantile("slot", [0.8], 0)[0]
    gone, remaining = staged.where(F.col("slot") >= cut), staged.where(F.col("slot") < cut)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kind, build in B.BUILD.items():
            found = B.mended(kind, build(staged), gone, remaining)
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert Counter(map(tuple, found.collect())) == Counter(map(tuple, build(remaining).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
