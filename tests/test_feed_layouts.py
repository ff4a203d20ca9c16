"""The feed store counts each delivery once, however its rows are spread over files and micro-batches."""

import os

import pytest
from pyspark.sql import functions as F

from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades
from dexlens.sources.tables import read_anchors, read_feed
from dexlens.streaming.feed import once_counted_trades
from dexlens.streaming.maintain import StateStore, process_feed_batch, rollup, run_feed
from tests.helpers import rows_of


def rows(df):
    view = S.trader_state_view(df)
    return rows_of([r.asDict() for r in view.collect()], view.columns)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed, anchors = read_feed(spark, folder), read_anchors(spark, folder)
    want = rows(S.build_trader_state(stage_trades(once_counted_trades(feed), anchors)))
    return feed, anchors, want


def test_deliveries_spread_over_many_micro_batches(spark, feed, tmp_path):
    table, anchors, want = feed
    table.repartition(5).write.parquet(f"{tmp_path}/landing")
    store = StateStore(f"{tmp_path}/store")
    run_feed(spark, f"{tmp_path}/landing", store, f"{tmp_path}/checkpoint", anchors, ("trader",), files_per_trigger=1)
    assert rows(store.read_state(spark, "trader")) == want


def test_redeliveries_first_replays_and_rollups(spark, feed, tmp_path):
    table, anchors, want = feed
    first = table.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
    again = table.join(first, ["batch_id", "arrived_at"], "left_anti").select(table.columns)
    assert not again.isEmpty()
    firsts = table.join(first, ["batch_id", "arrived_at"], "left_semi").select(table.columns)
    store = StateStore(f"{tmp_path}/store")
    half = F.crc32(F.col("signature").cast("binary")) % 2
    process_feed_batch(again, 0, store, anchors, ("trader",))
    rollup(spark, store, "trader")
    for epoch, part in ((1, firsts.where(half == 0)), (2, firsts.where(half == 1)), (2, firsts.where(half == 1))):
        process_feed_batch(part, epoch, store, anchors, ("trader",))
    assert rows(store.read_state(spark, "trader")) == want
    rollup(spark, store, "trader")
    assert rows(store.read_state(spark, "trader")) == want
