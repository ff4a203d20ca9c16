"""The trade feed: delivery rules and landing of a recorded feed for replay.

Insert batches arrive in batch_id order; after a restart a batch can be
delivered again in full with a later arrived_at.  A batch counts once, in
its earliest delivery, and repeated rows inside one delivery are real rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.schema import FEED_SCHEMA, TRADE_NAMES


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of each batch_id's earliest delivery only.

    The per-batch minimum is a small aggregate (one row per batch); joining it
    back keeps the row-level work a plain equi-join.
    """
    firsts = feed.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
    return feed.join(firsts, ["batch_id", "arrived_at"], "left_semi")


#: Input of one micro-batch; large enough that a backlog takes few of them.
BYTES_PER_TRIGGER = 64 << 30


def once_counted_trades(feed: DataFrame) -> DataFrame:
    """The trade columns of the feed rows that count (earliest delivery of each batch)."""
    return first_deliveries(feed).select(*TRADE_NAMES)


def delivery_boundaries(feed: DataFrame, chunks: int) -> list[int]:
    """Arrival-time cut points (microseconds) splitting deliveries into about `chunks` groups."""
    micros = feed.select(F.unix_micros("arrived_at").cast("double").alias("t"))
    probs = [i / chunks for i in range(1, chunks)]
    cuts = micros.approxQuantile("t", probs, 0.001) if probs else []
    return sorted({int(c) for c in cuts})


def land_deliveries(feed: DataFrame, landing: str, chunks: int = 4, first: int = 0, last: int | None = None) -> int:
    """Write a recorded feed into a landing folder in arrival order, one sub-folder per chunk.

    Chunks are cut on arrived_at, so a delivery never spans two chunks and a
    re-delivery always lands with or after the delivery it repeats.  Chunks
    `first`..`last` are written one after another (file times follow
    arrival), which a file stream then picks up in that order.  Returns the
    number of chunks.
    """
    cuts = delivery_boundaries(feed, chunks)
    edges = [None, *cuts, None]
    count = len(edges) - 1
    last = count - 1 if last is None else min(last, count - 1)
    t = F.unix_micros("arrived_at")
    for i in range(first, last + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(lo))
        if hi is not None:
            cond = cond & (t < F.lit(hi))
        feed.where(cond).write.mode("overwrite").parquet(os.path.join(landing, f"chunk={i:05d}"))
    return count


def land_batches(feed: DataFrame, landing: str, after: int | None, last: int | None) -> None:
    """Write the batches numbered above ``after`` up to ``last`` into a landing folder, with all their deliveries; None is no bound."""
    low = F.lit(True) if after is None else F.col("batch_id") > after
    high = F.lit(True) if last is None else F.col("batch_id") <= last
    feed.where(low & high).write.parquet(os.path.join(landing, f"upto={'end' if last is None else last}"))


def read_feed_stream(spark, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a streaming DataFrame with the declared feed schema.

    A micro-batch takes files up to ``BYTES_PER_TRIGGER``, or a given number of files.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
