"""A finished build kept in step with its trades: new swaps are merged in, withdrawn ones are taken out.

Every change writes new tables beside the present ones and publishes them with one small write, so readers
see all old tables or all new ones.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.operators import marts as M
from dexlens.operators import quality as Q
from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades
from dexlens.plans.build import FULL_REFRESH_SQL, LAYERS, _layer_counts_select, _layers_sql, _quality_select, anchor_mint_list
from dexlens.plans.streams import ONCE_COUNTED_FEED_SQL
from dexlens.session import work_dir
from dexlens.sources.tables import read_anchors, read_feed, read_trades
from dexlens.sources.versions import TradeHistory, VersionedTable
from dexlens.streaming.feed import first_deliveries
from dexlens.streaming.maintain import KEYS

BUILD = {"market": S.build_market_state, "token": S.build_token_state, "trader": S.build_trader_state}
MERGE = {"market": S.merge_market_state, "token": S.merge_token_state, "trader": S.merge_trader_state}
VIEW = {"market": S.market_state_view, "token": S.token_state_view, "trader": S.trader_state_view}
NEWEST = {"staged_trades": "block_timestamp", "trader_state": "last_trade", "trader_pnl": "last_trade"}


#: Keys are withdrawn by groups of equal hash; their number bounds what is sent to every task.
KEY_GROUPS = 1 << 22


def key_group(kind: str) -> Column:
    """The group of a state's key, from the columns of the state or of named swaps."""
    return F.pmod(F.xxhash64(*KEYS[kind]), F.lit(KEY_GROUPS))


def mended(kind: str, state: DataFrame, gone: DataFrame, remaining: DataFrame) -> DataFrame:
    """A state without the swaps that are ``gone``: keys in a group with one of theirs are built anew from the remaining swaps.

    Building an untouched key anew leaves it as it is.  So neither swaps nor states are shuffled to find the touched keys.
    """
    gone, remaining = (t.withColumn("token_mint", F.col("other_mint")) for t in (gone, remaining))
    touched, same = F.broadcast(gone.select(key_group(kind).alias("_group")).distinct()), key_group(kind) == F.col("_group")
    return state.join(touched, same, "left_anti").unionByName(BUILD[kind](remaining.join(touched, same, "left_semi")))


class StoredBuild:
    """The states, the marts and what is known of each layer (rows, newest time, failed tests), replaced together."""

    def __init__(self, spark: SparkSession, root: str, anchors: DataFrame):
        self.spark, self.root, self.anchors = spark, root, anchors
        self.published = VersionedTable(spark, os.path.join(root, "published"))

    def read(self, table: str, build: str | None = None) -> DataFrame:
        """A table of the published build, or of a given one."""
        return self.spark.read.parquet(os.path.join(self.root, build or self.current(), table))

    def current(self) -> str:
        return self.published.read().first().build

    def publish(self, build: str) -> None:
        self.published.replace(self.spark.createDataFrame([(build,)], "build string"))

    def write(self, states: dict[str, DataFrame], staged: DataFrame, batches: DataFrame, earlier: DataFrame | None = None) -> str:
        """Write the tables of a new build, without publishing it, and return its name.

        ``staged`` are its staged swaps, or those that come on top of the ``earlier`` layers.
        """
        build = uuid.uuid4().hex
        path = lambda table: os.path.join(self.root, build, table)
        for kind, state in states.items():
            S.write_state(state, path(f"{kind}_state"), KEYS[kind])
        market, token, trader = (self.read(f"{kind}_state", build) for kind in BUILD)
        M.market_prices(market, self.anchors).write.parquet(path("market_prices"))
        M.token_prices(token).write.parquet(path("token_prices"))
        M.trader_pnl(trader, token).write.parquet(path("trader_pnl"))
        batches.select("batch_id").write.parquet(path("batches"))
        layers = self._layers(build, staged)
        if earlier is not None:
            before = earlier.where("layer = 'staged_trades'")
            layers = layers.unionByName(before).groupBy("layer").agg(F.sum("rows").alias("rows"), F.max("newest").alias("newest"), F.sum("failures").alias("failures"))
        layers.coalesce(1).write.parquet(path("layers"))
        return build

    def _layers(self, build: str, staged: DataFrame) -> DataFrame:
        tables = {"staged_trades": staged} | {f"{kind}_state": view(self.read(f"{kind}_state", build)) for kind, view in VIEW.items()}
        tables |= {name: self.read(name, build) for name in LAYERS if name not in tables}
        is_count = F.col("test") == Q.ROW_COUNT
        tests = Q.quality_report(tables, anchor_mint_list(self.anchors), with_row_counts=True).groupBy(F.col("relation").alias("layer")).agg(
            F.sum(F.when(is_count, F.col("failures"))).alias("rows"), F.sum(F.when(~is_count, F.col("failures"))).alias("failures")
        )
        newest = reduce(DataFrame.unionByName, [t.agg(F.max(NEWEST.get(n, "last_updated")).alias("newest")).select(F.lit(n).alias("layer"), "newest") for n, t in tables.items()])
        return tests.join(newest, "layer").select("layer", "rows", "newest", "failures")

    def start(self, trades: DataFrame) -> None:
        """Build everything from trades of which none come from the feed, and publish it as it is."""
        staged = stage_trades(trades, self.anchors)
        none = self.spark.range(0).select(F.col("id").alias("batch_id"))
        self.publish(self.write({kind: build(staged) for kind, build in BUILD.items()}, staged, none))

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Merge in the batches that are not in yet, and publish the result if no data test fails; one row per layer."""
        known, before = self.read("batches"), self.read("layers")
        fresh = first_deliveries(feed).join(known, "batch_id", "left_anti")
        staged = stage_trades(fresh, self.anchors)
        states = {kind: MERGE[kind](self.read(f"{kind}_state").unionByName(BUILD[kind](staged))) for kind in BUILD}
        build = self.write(states, staged, known.unionByName(fresh.select("batch_id").distinct()), before)
        after = self.read("layers", build)
        passed = after.where("failures > 0").isEmpty()
        if passed:
            self.publish(build)
        counted = after.join(before.select("layer", F.col("rows").alias("rows_before")), "layer")
        return counted.select("layer", "rows_before", F.col("rows").alias("rows_after"), "newest", "failures", F.lit(passed).alias("published"))

    def withdraw(self, withdrawn: DataFrame, remaining: DataFrame) -> None:
        """Take swaps out again: the keys that they touch are built anew from the remaining trades, the others stay."""
        gone, staged = stage_trades(withdrawn, self.anchors), stage_trades(remaining, self.anchors)
        states = {kind: mended(kind, self.read(f"{kind}_state"), gone, staged) for kind in BUILD}
        self.publish(self.write(states, staged, self.read("batches")))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a stored build of the trades up to date from the feed; per layer its rows before and after, newest time and failed tests."""
    build = StoredBuild(spark, work_dir(spark, "incremental_refresh"), read_anchors(spark, folder))
    build.start(read_trades(spark, folder))
    return build.refresh(read_feed(spark, folder))


def retract_slots(spark: SparkSession, folder: str, first_slot: int | None = None, last_slot: int | None = None) -> DataFrame:
    """Take the swaps of rolled-back blocks out of the stored trades, states and marts; returns the mended P&L mart.

    Both slots are inclusive.  Without them the last 100,000 slots before the newest swap's are taken.
    """
    root, trades = work_dir(spark, "retract_slots"), read_trades(spark, folder)
    if last_slot is None:
        last_slot = trades.agg(F.coalesce(F.max("slot"), F.lit(0))).first()[0]
    first_slot = last_slot - 100_000 if first_slot is None else first_slot
    history, build = TradeHistory(spark, os.path.join(root, "trades")), StoredBuild(spark, root, read_anchors(spark, folder))
    history.start(trades)
    build.start(trades)
    retract(history, build, first_slot, last_slot)
    return build.read("trader_pnl")


def retract(history: TradeHistory, build: StoredBuild, first_slot: int, last_slot: int) -> None:
    """Withdraw a range of slots from the history and the build that belongs to it.

    The build is mended first, from what will remain of the history, so a run that fails midway can be repeated.
    """
    rolled_back = F.coalesce(F.col("slot").between(first_slot, last_slot), F.lit(False))
    withdrawn = history.read().where(rolled_back)
    if not withdrawn.isEmpty():
        build.withdraw(withdrawn, history.read().where(~rolled_back))
        history.withdraw(rolled_back)


# DuckDB check SQL over the raw tables.
_FED = _layers_sql(f"seed_trades AS (SELECT * FROM trades UNION ALL ({ONCE_COUNTED_FEED_SQL}))")
_NEWEST = " UNION ALL ".join(f"SELECT '{n}' AS layer, max({NEWEST.get(n, 'last_updated')}) AS newest FROM {'staged' if n == 'staged_trades' else n}" for n in LAYERS)
INCREMENTAL_REFRESH_SQL = f"""
WITH b AS ({FULL_REFRESH_SQL}), a AS (WITH {_FED} {_layer_counts_select(LAYERS, 'layer')}), n AS (WITH {_FED} {_NEWEST}),
f AS (SELECT relation AS layer, CAST(sum(failures) AS BIGINT) AS failures FROM (WITH {_FED} {_quality_select()}) GROUP BY relation)
SELECT layer, b.rows AS rows_before, a.rows AS rows_after, newest, failures, (SELECT max(failures) = 0 FROM f) AS published
FROM b JOIN a USING (layer) JOIN n USING (layer) JOIN f USING (layer)
"""
RETRACT_SLOTS_SQL = (
    f"WITH {_layers_sql('seed_trades AS (SELECT * FROM trades WHERE slot < (SELECT max(slot) - 100000 FROM trades))')} SELECT * FROM trader_pnl"
)
