"""Keep the market, token and trader states (and hourly volume) current from the trade feed.

Storage layout under one store folder (shared storage):

    parts/<kind>/epoch=E/               partial states, by delivery, of the rows read by micro-batch E
    ledger/epoch=E/                    (batch_id, arrived_at) committed by micro-batch E
    snapshots/<kind>/snapshot=K/        a compacted state
    snapshots/<kind>/_meta/snapshot=K/  the last batch_id and micro-batch that snapshot covers
    snapshots/<kind>/_taken/snapshot=K/ the delivery that snapshot counts for each batch
    readers/                           per open reader, the folders that it reads

Each micro-batch (``foreachBatch``) stages its rows once and writes one partial
state per delivery (batch_id, arrived_at) into its own folder, so a replayed
micro-batch replaces its own output instead of adding to it.  Only then is its
ledger entry written.  Which delivery of a batch counts is decided on reading:
the one that the newest snapshot took, else the earliest committed one.  So it
does not matter over how many files and micro-batches a delivery is spread, or
which delivery is read first.  Trader and token state are read against the same
ledger.  Late rows need no watermark: every state is a
mergeable aggregate, so an old row simply merges in.

``StateStore.clean`` removes what the newest snapshots cover, except what an open reader still uses.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.functions.timeparts import utc_hour
from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades
from dexlens.schema import TRADE_NAMES
from dexlens.streaming.feed import read_feed_stream

KINDS = ("market", "token", "trader", "hourly")
KEYS = {"market": ["market"], "token": ["token_mint"], "trader": ["trader", "token_mint"], "hourly": ["market", "hour"]}


def hourly_partials(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per market and UTC hour: swap count and exact USD volume."""
    rows = staged.withColumn("hour", utc_hour(F.col("block_timestamp")))
    return rows.groupBy(*by, "market", "hour").agg(
        F.count(F.lit(1)).alias("swaps"), F.sum("volume_usd").cast(dec(38, 18)).alias("volume_usd")
    )


def merge_hourly(parts: DataFrame) -> DataFrame:
    return parts.groupBy("market", "hour").agg(
        F.sum("swaps").cast("bigint").alias("swaps"), F.sum("volume_usd").cast(dec(38, 18)).alias("volume_usd")
    )


BUILD = {
    "market": lambda staged, by: S.merge_market_state(S.market_rows(staged, by), by),
    "token": lambda staged, by: S.merge_token_state(S.token_rows(staged, by), by),
    "trader": lambda staged, by: S.trader_partials(staged, by),
    "hourly": hourly_partials,
}
MERGE = {
    "market": S.merge_market_state,
    "token": S.merge_token_state,
    "trader": S.merge_trader_state,
    "hourly": merge_hourly,
}


@dataclass(frozen=True)
class StateStore:
    """Partials, ledger and snapshots of the incrementally maintained states under one folder."""

    root: str
    #: Folders below the root that this process has made; no others are ever removed.
    made: set[str] = field(default_factory=set, compare=False)

    def part_path(self, kind: str) -> str:
        return os.path.join(self.root, "parts", kind)

    @property
    def ledger_path(self) -> str:
        return os.path.join(self.root, "ledger")

    def snapshot_root(self, kind: str) -> str:
        return os.path.join(self.root, "snapshots", kind)

    def _fs(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, spark: SparkSession, path: str) -> bool:
        fs, p = self._fs(spark, path)
        return fs.exists(p)

    def new_folder(self, spark: SparkSession, path: str) -> str:
        """The path, noted as made here unless it is there already."""
        if not self.exists(spark, path):
            self.made.add(os.path.relpath(path, self.root))
        return path

    def _numbers(self, spark: SparkSession, folder: str, name: str) -> list[int]:
        """The numbers N of the finished tables ``name=N`` in a folder, in order."""
        fs, p = self._fs(spark, os.path.join(folder, f"{name}=*", "_SUCCESS"))
        return sorted(int(s.getPath().getParent().getName().split("=", 1)[1]) for s in fs.globStatus(p) or [])

    def _epochs(self, spark: SparkSession, folder: str, after: int | None = None) -> DataFrame | None:
        """What micro-batches have written to a folder, all or those after one; None without any."""
        paths = [os.path.join(folder, f"epoch={e}") for e in self._numbers(spark, folder, "epoch") if after is None or e > after]
        return spark.read.option("basePath", folder).parquet(*paths) if paths else None

    def ledger(self, spark: SparkSession) -> DataFrame:
        ledger = self._epochs(spark, self.ledger_path)
        if ledger is None:
            return spark.range(0).select(
                F.lit(None).cast("bigint").alias("batch_id"),
                F.lit(None).cast("timestamp").alias("arrived_at"),
                F.lit(None).cast("bigint").alias("epoch"),
            )
        return ledger.select("batch_id", "arrived_at", F.col("epoch").cast("bigint").alias("epoch"))

    def snapshot_ids(self, spark: SparkSession, kind: str) -> list[int]:
        return self._numbers(spark, os.path.join(self.snapshot_root(kind), "_meta"), "snapshot")

    def _meta_path(self, kind: str, snapshot: int) -> str:
        return os.path.join(self.snapshot_root(kind), "_meta", f"snapshot={snapshot}")

    def covered(self, spark: SparkSession, kind: str) -> tuple[int, int]:
        """The last batch and the last micro-batch that the newest snapshot covers."""
        ids = self.snapshot_ids(spark, kind)
        if not ids:
            return -1, -(2**62)
        meta = spark.read.parquet(self._meta_path(kind, ids[-1])).first()
        return int(meta.last_batch_id), int(meta.last_epoch)

    def write_snapshot(self, spark: SparkSession, kind: str, state: DataFrame, last_batch_id: int, last_epoch: int, taken: DataFrame | None = None) -> int:
        """Write a new snapshot (never over an existing one) and record the last batch it covers."""
        ids = self.snapshot_ids(spark, kind)
        new_id = (ids[-1] + 1) if ids else 0
        S.write_state(state, self.new_folder(spark, os.path.join(self.snapshot_root(kind), f"snapshot={new_id}")), KEYS[kind])
        meta = spark.range(1).select(
            F.lit(new_id).cast("bigint").alias("snapshot"),
            F.lit(int(last_batch_id)).cast("bigint").alias("last_batch_id"),
            F.lit(int(last_epoch)).cast("bigint").alias("last_epoch"),
        )
        if taken is not None:
            taken.write.parquet(self.new_folder(spark, self._taken_path(kind, new_id)))
        meta.coalesce(1).write.mode("overwrite").parquet(self.new_folder(spark, self._meta_path(kind, new_id)))
        return new_id

    def _taken_path(self, kind: str, snapshot: int) -> str:
        return os.path.join(self.snapshot_root(kind), "_taken", f"snapshot={snapshot}")

    def counted_deliveries(self, spark: SparkSession, kind: str, ledger: DataFrame) -> DataFrame:
        """Per batch the one delivery that counts: as the newest snapshot took it, else the earliest."""
        first = ledger.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
        ids = self.snapshot_ids(spark, kind)
        if not ids or not self.exists(spark, self._taken_path(kind, ids[-1])):
            return first
        taken = spark.read.parquet(self._taken_path(kind, ids[-1]))
        return taken.unionByName(first.join(taken, "batch_id", "left_anti"))

    def latest_snapshot(self, spark: SparkSession, kind: str) -> tuple[DataFrame | None, int]:
        """The newest snapshot and the last micro-batch it covers."""
        ids = self.snapshot_ids(spark, kind)
        if not ids:
            return None, -(2**62)
        k = ids[-1]
        meta = spark.read.parquet(self._meta_path(kind, k)).first()
        return spark.read.parquet(os.path.join(self.snapshot_root(kind), f"snapshot={k}")), int(meta.last_epoch)

    def committed_parts(self, spark: SparkSession, kind: str, ledger: DataFrame, after_epoch: int) -> DataFrame | None:
        parts = self._epochs(spark, self.part_path(kind), after_epoch)
        if parts is None:
            return None
        delivery = ["batch_id", "arrived_at"]
        committed = ledger.where(F.col("epoch") > F.lit(after_epoch)).join(self.counted_deliveries(spark, kind, ledger), delivery, "left_semi")
        return parts.join(committed, [*delivery, "epoch"], "left_semi").drop(*delivery, "epoch")

    def read_state(self, spark: SparkSession, kind: str, ledger: DataFrame | None = None) -> DataFrame:
        """The current state: newest snapshot merged with committed partials of later batches."""
        ledger = ledger if ledger is not None else self.ledger(spark)
        snapshot, last = self.latest_snapshot(spark, kind)
        pieces = [p for p in (snapshot, self.committed_parts(spark, kind, ledger, last)) if p is not None]
        if not pieces:
            raise ValueError(f"no {kind} state stored under {self.root}")
        return MERGE[kind](reduce(lambda a, b: a.unionByName(b), pieces))

    def read_state_as_of(self, spark: SparkSession, kind: str, as_of: str) -> DataFrame:
        """The state as known at a time of arrival (UTC): deliveries that arrived later are left out.

        It starts from the newest snapshot that took nothing else, or from the partials alone; once those are
        removed, an earlier time is refused.
        """
        ledger, ids = self.ledger(spark), self.snapshot_ids(spark, kind)
        arrivals = ledger.select("batch_id", "arrived_at")
        if ids and self.exists(spark, self._taken_path(kind, ids[0])):
            arrivals = arrivals.unionByName(spark.read.parquet(self._taken_path(kind, ids[0])))
        first = arrivals.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
        known = first.where(F.col("arrived_at") <= F.to_timestamp(F.lit(as_of + "Z")))
        pieces, after = [], -(2**62)
        for k in reversed(ids):
            taken = self._taken_path(kind, k)
            if not self.exists(spark, taken) or spark.read.parquet(taken).join(known, ["batch_id", "arrived_at"], "left_anti").isEmpty():
                pieces.append(spark.read.parquet(os.path.join(self.snapshot_root(kind), f"snapshot={k}")))
                after = spark.read.parquet(self._meta_path(kind, k)).first().last_epoch
                break
        if not pieces and ids and ids[0] > 0:
            raise ValueError(f"the {kind} state of {as_of} is no longer stored")
        parts = self._epochs(spark, self.part_path(kind), after)
        if parts is not None:
            committed = ledger.join(known, ["batch_id", "arrived_at"], "left_semi")
            parts = parts.join(committed, ["batch_id", "arrived_at", "epoch"], "left_semi")
            pieces.append(parts.drop("batch_id", "arrived_at", "epoch"))
        return MERGE[kind](reduce(lambda a, b: a.unionByName(b), pieces))

    def bind_checkpoint(self, spark: SparkSession, checkpoint: str) -> None:
        """Record the stream checkpoint feeding this store, or check that it is the recorded one."""
        marker = os.path.join(self.root, "stream_checkpoint")
        if self.exists(spark, marker):
            bound = spark.read.parquet(marker).first().checkpoint
            if bound != checkpoint:
                raise ValueError(f"store {self.root} is fed by checkpoint {bound}, not {checkpoint}")
            return
        spark.range(1).select(F.lit(checkpoint).alias("checkpoint")).write.parquet(marker)

    def last_committed_batch(self, spark: SparkSession) -> int | None:
        newest = self.ledger(spark).agg(F.max("batch_id")).first()[0]
        known = [b for b in (newest, *(self.covered(spark, kind)[0] for kind in KINDS)) if b is not None and b >= 0]
        return max(known, default=None)

    @property
    def reader_path(self) -> str:
        return os.path.join(self.root, "readers")

    def clean(self, spark: SparkSession) -> int:
        """Remove partials and ledger entries that the newest snapshots cover, and older snapshots; returns how many folders.

        What an open reader uses stays until a later call, and so does what another process has made.  The newest
        snapshots are looked up before the readers, so a reader that appears only afterwards uses nothing older.
        """
        old, covered = [], []
        for kind in KINDS:
            if not self._numbers(spark, self.part_path(kind), "epoch") and not self.snapshot_ids(spark, kind):
                continue
            covered.append(self.covered(spark, kind)[1])
            old += [os.path.join(self.part_path(kind), f"epoch={e}") for e in self._numbers(spark, self.part_path(kind), "epoch") if e <= covered[-1]]
            newest = max(self.snapshot_ids(spark, kind), default=0)
            for folder in (os.path.join(self.snapshot_root(kind), part) for part in ("_meta", "_taken", "")):
                old += [os.path.join(folder, f"snapshot={k}") for k in self._numbers(spark, folder, "snapshot") if k < newest]
        old += [os.path.join(self.ledger_path, f"epoch={e}") for e in self._numbers(spark, self.ledger_path, "epoch") if e <= min(covered, default=-1)]
        fs, readers = self._fs(spark, self.reader_path)
        names = [s.getPath().getName() for s in fs.listStatus(readers)] if fs.exists(readers) else []
        if any(n.endswith(OPENING) for n in names):
            return 0
        used = {r.value for r in spark.read.text([os.path.join(self.reader_path, n) for n in names]).collect()} if names else set()
        gone = [p for p in old if os.path.relpath(p, self.root) in self.made - used]
        for path in gone:
            fs.delete(self._fs(spark, path)[1], True)
            self.made.discard(os.path.relpath(path, self.root))
        return len(gone)


OPENING = ".opening"


class StateReader:
    """A state as stored at the time of opening; ``rows`` may be fetched until ``close``, whatever is cleaned meanwhile."""

    def __init__(self, spark: SparkSession, store: StateStore, kind: str):
        self.files, self.note = store._fs(spark, os.path.join(store.reader_path, uuid.uuid4().hex))
        opening = self.note.suffix(OPENING)
        self.files.create(opening).close()
        self.rows = store.read_state(spark, kind)
        below = f"/{os.path.basename(store.root)}/"
        folders = {os.path.dirname(f.rsplit(below, 1)[1]) for f in self.rows.inputFiles()}
        out = self.files.create(opening, True)
        out.writeBytes("\n".join(sorted(folders)))
        out.close()
        self.files.rename(opening, self.note)

    def close(self) -> None:
        self.files.delete(self.note, False)


def process_feed_batch(batch: DataFrame, epoch_id: int, store: StateStore, anchors: DataFrame, kinds: tuple[str, ...]) -> None:
    """Fold one micro-batch of feed rows into partial states by delivery, then commit it in the ledger.

    Only the staged rows are persisted; every partial and the ledger entry
    are computed from them.  A delivery whose rows all fail staging leaves no
    ledger entry, which is harmless: a redelivery of it stages to nothing too.
    """
    staged = stage_trades(batch.select("batch_id", "arrived_at", *TRADE_NAMES), anchors, keep=("batch_id", "arrived_at"))
    staged, spark = staged.persist(), batch.sparkSession
    for kind in kinds:
        partial = BUILD[kind](staged, ("batch_id", "arrived_at"))
        partial.write.mode("overwrite").parquet(store.new_folder(spark, os.path.join(store.part_path(kind), f"epoch={int(epoch_id)}")))
    deliveries = staged.select("batch_id", "arrived_at").distinct()
    deliveries.write.mode("overwrite").parquet(store.new_folder(spark, os.path.join(store.ledger_path, f"epoch={int(epoch_id)}")))
    staged.unpersist()


def run_feed(
    spark: SparkSession,
    landing: str,
    store: StateStore,
    checkpoint: str,
    anchors: DataFrame,
    kinds: tuple[str, ...] = ("market", "token", "trader"),
    files_per_trigger: int | None = None,
) -> None:
    """Process everything in the landing folder (available-now trigger), resuming from `checkpoint`.

    Micro-batch ids number the partials, so a store is tied to one stream
    checkpoint; another checkpoint would restart the numbering and is refused.
    """
    store.bind_checkpoint(spark, checkpoint)
    stream = read_feed_stream(spark, landing, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, eid: process_feed_batch(df, eid, store, anchors, kinds))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def backfill(spark: SparkSession, store: StateStore, trades: DataFrame, anchors: DataFrame, kinds: tuple[str, ...]) -> None:
    """Start states from existing history: written as snapshots covering no feed batch yet."""
    staged = stage_trades(trades, anchors)
    for kind in kinds:
        store.write_snapshot(spark, kind, BUILD[kind](staged, ()), last_batch_id=-1, last_epoch=-1)


def rollup(spark: SparkSession, store: StateStore, kind: str) -> tuple[DataFrame, int]:
    """Compact the newest snapshot and later committed partials into a new snapshot; returns it and its id."""
    ledger = store.ledger(spark).persist()
    state = store.read_state(spark, kind, ledger)
    top = ledger.agg(F.max("batch_id").alias("b"), F.max("epoch").alias("e")).first()
    last_batch, covered = store.covered(spark, kind)
    last_batch = last_batch if top.b is None else max(int(top.b), last_batch)
    last_epoch = covered if top.e is None else max(int(top.e), covered)
    new_id = store.write_snapshot(spark, kind, state, last_batch, last_epoch, store.counted_deliveries(spark, kind, ledger))
    ledger.unpersist()
    return spark.read.parquet(os.path.join(store.snapshot_root(kind), f"snapshot={new_id}")), new_id
