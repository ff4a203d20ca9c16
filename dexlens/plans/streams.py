"""Streaming and incremental jobs over the trade feed, with history from the trades table.

The recorded feed table is first landed into a folder in arrival order (one
sub-folder per group of deliveries); a file stream then processes it with an
available-now trigger, one landed group per micro-batch, exactly as it would
process files an indexer drops into that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.functions.sqltext import with_ctes
from dexlens.operators import marts as M
from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades, staged_sql
from dexlens.session import work_dir
from dexlens.sources.tables import read_anchors, read_feed, read_trades
from dexlens.streaming.feed import land_batches, land_deliveries, once_counted_trades
from dexlens.streaming.maintain import StateReader, StateStore, backfill, rollup, run_feed

CHUNKS = 4


class FeedRun:
    """One store, landing folder and stream checkpoint under a fresh work folder."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        root = work_dir(spark, name)
        self.store = StateStore(os.path.join(root, "store"))
        self.landing = os.path.join(root, "landing")
        self.checkpoint = os.path.join(root, "checkpoint")
        self.anchors = read_anchors(spark, folder)
        self.feed = read_feed(spark, folder)

    def backfill(self, kinds: tuple[str, ...]) -> None:
        backfill(self.spark, self.store, read_trades(self.spark, self.folder), self.anchors, kinds)

    def land(self, first: int = 0, last: int | None = None) -> int:
        return land_deliveries(self.feed, self.landing, CHUNKS, first, last)

    def run(self, kinds: tuple[str, ...]) -> None:
        run_feed(self.spark, self.landing, self.store, self.checkpoint, self.anchors, kinds)

    def record_last_batch(self) -> None:
        last = self.store.last_committed_batch(self.spark)
        self.spark.range(1).select(F.lit(last).cast("bigint").alias("last_batch_id")).write.mode("overwrite").parquet(
            os.path.join(self.store.root, "last_batch")
        )


def _feed_only(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    run = FeedRun(spark, folder, name)
    run.land()
    run.run((kind,))
    return run.store.read_state(spark, kind)


def stream_market_state(spark: SparkSession, folder: str) -> DataFrame:
    """Market state kept current from the feed stream alone."""
    return S.market_state_view(_feed_only(spark, folder, "market", "stream_market_state"))


def stream_token_state(spark: SparkSession, folder: str) -> DataFrame:
    """Token state kept current from the feed stream alone."""
    return S.token_state_view(_feed_only(spark, folder, "token", "stream_token_state"))


def stream_trader_state(spark: SparkSession, folder: str) -> DataFrame:
    """Trader state kept current from the feed stream alone."""
    return S.trader_state_view(_feed_only(spark, folder, "trader", "stream_trader_state"))


def stream_hourly_market_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and hour, swaps and USD volume from the feed; late rows update their own past hour."""
    return _feed_only(spark, folder, "hourly", "stream_hourly_market_volume")


def stream_trader_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Trader P&L over history plus the feed; trader and token state read at the same committed batches."""
    run = FeedRun(spark, folder, "stream_trader_pnl")
    run.backfill(("token", "trader"))
    run.land()
    run.run(("token", "trader"))
    ledger = run.store.ledger(spark).persist()
    trader = run.store.read_state(spark, "trader", ledger)
    token = run.store.read_state(spark, "token", ledger)
    return M.trader_pnl(trader, token)


def backfill_state(spark: SparkSession, folder: str, include_history: bool = True) -> DataFrame:
    """States started from trades (or not), then continued from the feed; returns the trader state."""
    run = FeedRun(spark, folder, "backfill_state")
    kinds = ("market", "token", "trader")
    if include_history:
        run.backfill(kinds)
    run.land()
    run.run(kinds)
    run.record_last_batch()
    return S.trader_state_view(run.store.read_state(spark, "trader"))


def state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll a history snapshot and per-batch feed partials of market state into a new snapshot."""
    run = FeedRun(spark, folder, "state_rollup")
    run.backfill(("market",))
    run.land()
    run.run(("market",))
    snapshot, _ = rollup(spark, run.store, "market")
    return S.market_state_view(snapshot)


def state_cleanup(spark: SparkSession, folder: str, reader_batch: int = 4800) -> DataFrame:
    """Trader state while batches arrive in order, are rolled up and cleaned away, as two readers see it.

    ``early`` opens the state once the batches up to ``reader_batch`` are in, ``late`` at the end.  Both fetch their
    rows after the last removal.
    """
    run = FeedRun(spark, folder, "state_cleanup")
    cuts = run.feed.approxQuantile("batch_id", [i / CHUNKS for i in range(1, CHUNKS)], 0.001)
    readers, after = {}, None
    for last in [*sorted({int(c) for c in cuts} | {reader_batch}), None]:
        land_batches(run.feed, run.landing, after, last)
        run.run(("trader",))
        if last in (reader_batch, None):
            readers["late" if last is None else "early"] = StateReader(spark, run.store, "trader").rows
        rollup(spark, run.store, "trader")
        run.store.clean(spark)
        after = last
    early, late = (S.trader_state_view(readers[r]).select(F.lit(r).alias("reader"), "*") for r in ("early", "late"))
    return early.unionByName(late)


def stream_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the stream after the first half of the feed, restart from its checkpoint, then publish prices."""
    run = FeedRun(spark, folder, "stream_restart_recovery")
    run.backfill(("market",))
    chunks = run.land(0, CHUNKS // 2 - 1)
    run.run(("market",))
    run.land(CHUNKS // 2, chunks - 1)
    run.run(("market",))
    return M.market_prices(run.store.read_state(spark, "market"), run.anchors)


def late_trade_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Token state over history and the feed, late rows merged whatever their age."""
    run = FeedRun(spark, folder, "late_trade_merge")
    run.backfill(("token",))
    run.land()
    run.run(("token",))
    return S.token_state_view(run.store.read_state(spark, "token"))


def _two_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    anchors = read_anchors(spark, folder)
    history = stage_trades(read_trades(spark, folder), anchors)
    feed = stage_trades(once_counted_trades(read_feed(spark, folder)), anchors)
    return history, feed


def merge_market_state(spark: SparkSession, folder: str) -> DataFrame:
    """Market states built separately over trades and over the feed, merged into one."""
    history, feed = _two_inputs(spark, folder)
    parts = S.build_market_state(history).unionByName(S.build_market_state(feed))
    return S.market_state_view(S.merge_market_state(parts))


def merge_token_state(spark: SparkSession, folder: str) -> DataFrame:
    """Token states built separately over trades and over the feed, merged into one."""
    history, feed = _two_inputs(spark, folder)
    parts = S.build_token_state(history).unionByName(S.build_token_state(feed))
    return S.token_state_view(S.merge_token_state(parts))


def merge_trader_state(spark: SparkSession, folder: str) -> DataFrame:
    """Trader states built separately over trades and over the feed, merged into one."""
    history, feed = _two_inputs(spark, folder)
    parts = S.build_trader_state(history).unionByName(S.build_trader_state(feed))
    return S.trader_state_view(S.merge_trader_state(parts))


# DuckDB check SQL: the feed counted once, alone or after the trades.
ONCE_COUNTED_FEED_SQL = """
SELECT * EXCLUDE (batch_id, arrived_at) FROM trade_feed f
WHERE arrived_at = (SELECT min(arrived_at) FROM trade_feed g WHERE g.batch_id = f.batch_id)
"""
FEED_STAGED_CTE = f"feed_rows AS ({ONCE_COUNTED_FEED_SQL}), staged AS ({staged_sql('feed_rows')})"
ALL_STAGED_CTE = (
    f"feed_rows AS ({ONCE_COUNTED_FEED_SQL}), all_rows AS (SELECT * FROM trades UNION ALL SELECT * FROM feed_rows), "
    f"staged AS ({staged_sql('all_rows')})"
)
STREAM_MARKET_STATE_ORACLE = with_ctes(FEED_STAGED_CTE, S.MARKET_STATE_SQL)
STREAM_TOKEN_STATE_ORACLE = with_ctes(FEED_STAGED_CTE, S.TOKEN_STATE_SQL)
STREAM_TRADER_STATE_ORACLE = with_ctes(FEED_STAGED_CTE, S.TRADER_STATE_SQL)
STREAM_HOURLY_MARKET_VOLUME_ORACLE = with_ctes(
    FEED_STAGED_CTE,
    "SELECT market, date_trunc('hour', block_timestamp) AS hour, count(*) AS swaps, "
    "CAST(sum(volume_usd) AS DECIMAL(38,18)) AS volume_usd FROM staged GROUP BY ALL",
)
MERGE_MARKET_STATE_ORACLE = with_ctes(ALL_STAGED_CTE, S.MARKET_STATE_SQL)
MERGE_TOKEN_STATE_ORACLE = with_ctes(ALL_STAGED_CTE, S.TOKEN_STATE_SQL)
MERGE_TRADER_STATE_ORACLE = with_ctes(ALL_STAGED_CTE, S.TRADER_STATE_SQL)
STREAM_TRADER_PNL_ORACLE = with_ctes(
    f"{ALL_STAGED_CTE}, token_state AS ({S.TOKEN_STATE_SQL}), trader_state AS ({S.TRADER_STATE_SQL})", M.TRADER_PNL_SQL
)
STREAM_RESTART_RECOVERY_ORACLE = with_ctes(f"{ALL_STAGED_CTE}, market_state AS ({S.MARKET_STATE_SQL})", M.MARKET_PRICES_SQL)
BACKFILL_STATE_ORACLE = MERGE_TRADER_STATE_ORACLE
STATE_ROLLUP_ORACLE = MERGE_MARKET_STATE_ORACLE
LATE_TRADE_MERGE_ORACLE = MERGE_TOKEN_STATE_ORACLE
STATE_CLEANUP_SQL = (
    f"WITH feed_rows AS ({ONCE_COUNTED_FEED_SQL}), early_rows AS ({ONCE_COUNTED_FEED_SQL} AND batch_id <= 4800) "
    f"SELECT 'early' AS reader, * FROM (WITH staged AS ({staged_sql('early_rows')}) {S.TRADER_STATE_SQL}) "
    f"UNION ALL SELECT 'late', * FROM (WITH staged AS ({staged_sql('feed_rows')}) {S.TRADER_STATE_SQL})"
)
