"""Removal of covered partial states: storage stays bounded, and open readers keep what they opened."""

import os
from collections import Counter

import pytest

from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades
from dexlens.plans import streams as T
from dexlens.streaming.feed import land_batches, once_counted_trades
from dexlens.streaming.maintain import StateReader, StateStore, rollup
from tests.helpers import assert_same, duck


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def folders(root):
    return sorted(os.path.relpath(d, root) for d, _, files in os.walk(root) if "_SUCCESS" in files)


def test_readers_outlive_removals(spark, odd):
    assert_same(T.state_cleanup(spark, odd), duck(odd), T.STATE_CLEANUP_SQL)


def test_storage_stays_bounded(spark, data_root):
    run = T.FeedRun(spark, os.path.join(data_root, "sf0.001"), "test_cleanup")
    expected = lambda last: S.trader_state_view(S.build_trader_state(stage_trades(once_counted_trades(run.feed.where(f"batch_id <= {last}")), run.anchors)))
    counts, after, early = [], None, None
    for last in (2000, 4000, 6000, 9500):
        land_batches(run.feed, run.landing, after, last)
        run.run(("trader",))
        if last == 4000:
            early = StateReader(spark, run.store, "trader")
        rollup(spark, run.store, "trader")
        run.store.clean(spark)
        counts.append(folders(run.store.root))
        after = last
    assert run.store.last_committed_batch(spark) == run.feed.agg({"batch_id": "max"}).first()[0]
    assert rows(S.trader_state_view(early.rows)) == rows(expected(4000))
    early.close()
    run.store.clean(spark)
    counts.append(folders(run.store.root))
    assert len(counts[0]) == len(counts[-1]) and not any("epoch" in f for f in counts[-1])
    assert len(counts[3]) == len(counts[2])
    assert rows(S.trader_state_view(run.store.read_state(spark, "trader"))) == rows(expected(9500))
    with pytest.raises(ValueError):
        run.store.read_state_as_of(spark, "trader", "2020-01-01 00:00:00")


def test_only_own_folders_are_removed(spark, data_root):
    run = T.FeedRun(spark, os.path.join(data_root, "sf0.001"), "test_cleanup")
    run.land()
    run.run(("trader",))
    rollup(spark, run.store, "trader")
    before = folders(run.store.root)
    assert StateStore(run.store.root).clean(spark) == 0 and folders(run.store.root) == before
    assert run.store.clean(spark) > 0
