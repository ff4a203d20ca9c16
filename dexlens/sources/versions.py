"""Tables that are replaced as a whole, and a trade history merged by date on top of them."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dexlens.schema import TRADE_NAMES, TRADES_SCHEMA
from dexlens.sources.sinks import with_block_date, write_trades
from dexlens.streaming.feed import first_deliveries


@dataclass(frozen=True)
class VersionedTable:
    """A table whose every version is a folder of its own.

    A version counts once it is written to the end, so a failed write changes nothing, and readers keep the
    version that they opened.  One writer at a time.
    """

    spark: SparkSession
    root: str

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"version={version}")

    def versions(self) -> list[int]:
        """The finished versions, oldest first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = files.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "version=*", "_SUCCESS")))
        return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in found or [])

    def read(self) -> DataFrame:
        """The newest version."""
        return self.spark.read.parquet(self._path(self.versions()[-1]))

    def replace(self, table: DataFrame) -> None:
        """Publish a new version; ``table`` may be computed from the present one."""
        taken = self.versions()
        table.write.mode("overwrite").parquet(self._path(taken[-1] + 1 if taken else 0))


class TradeHistory:
    """Trades stored by date, into which feed deliveries merge once each.

    Each merge writes the dates it changes into a new folder and then publishes a list of which folder holds
    which date and which batches are in.  Dates without new trades keep their files, and a merge that fails
    midway leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = os.path.join(root, "data")
        self.contents = VersionedTable(spark, os.path.join(root, "contents"))

    def _write(self, trades: DataFrame) -> str:
        folder = uuid.uuid4().hex
        write_trades(trades, os.path.join(self.data, f"part={folder}"))
        return folder

    def _publish(self, dates: dict, batches: DataFrame) -> None:
        held = self.spark.createDataFrame([(d, f, None) for d, f in sorted(dates.items())], "block_date date, folder string, batch_id long")
        self.contents.replace(held.unionByName(batches.select("batch_id"), allowMissingColumns=True).coalesce(1))

    def dates(self) -> dict:
        """The folder that holds each date."""
        return {r.block_date: r.folder for r in self.contents.read().where("block_date is not null").collect()}

    def start(self, trades: DataFrame) -> None:
        """Store a first set of trades, of which none come from the feed."""
        folder = self._write(trades)
        days = with_block_date(trades).select("block_date").distinct().collect()
        self._publish({r.block_date: folder for r in days}, self.spark.range(0).select(F.col("id").alias("batch_id")))

    def read(self, dates: set | None = None) -> DataFrame:
        """The trades with ``block_date``, of all dates or of those given."""
        paths = [os.path.join(self.data, f"part={f}", f"block_date={d}") for d, f in self.dates().items() if dates is None or d in dates]
        if not paths:
            return with_block_date(self.spark.createDataFrame([], TRADES_SCHEMA))
        schema = StructType([*TRADES_SCHEMA.fields, StructField("block_date", DateType())])
        table = self.spark.read.schema(schema).option("basePath", self.data).parquet(*paths)
        return table.select(*TRADE_NAMES, "block_date")

    def withdraw(self, condition: Column) -> None:
        """Take out the trades for which a condition holds; it must not be null for any.  Other dates keep their files."""
        changed = {r.block_date for r in self.read().where(condition).select("block_date").distinct().collect()}
        if changed:
            kept = self.read(changed).where(~condition)
            left = {r.block_date for r in kept.select("block_date").distinct().collect()}
            folder = self._write(kept.select(*TRADE_NAMES))
            dates = {d: f for d, f in self.dates().items() if d not in changed} | dict.fromkeys(left, folder)
            self._publish(dates, self.contents.read().where("batch_id is not null"))

    def merge(self, feed: DataFrame) -> DataFrame:
        """Add the batches that are not in yet, in their earliest delivery; per date the rows before, added and after."""
        before = self.read().groupBy("block_date").agg(F.count("*").alias("rows_before"))
        known = self.contents.read().where("batch_id is not null").select("batch_id")
        fresh = first_deliveries(feed).join(known, "batch_id", "left_anti")
        trades = with_block_date(fresh.select(*TRADE_NAMES))
        added = trades.groupBy("block_date").agg(F.count("*").alias("rows_added"))
        dates = self.dates()
        changed = {r.block_date for r in added.select("block_date").collect()}
        after = before.withColumnRenamed("rows_before", "rows_after")
        if changed:
            folder = self._write(self.read(changed).select(*TRADE_NAMES).unionByName(trades.select(*TRADE_NAMES)))
            self._publish(dates | dict.fromkeys(changed, folder), known.unionByName(fresh.select("batch_id").distinct()))
            after = self.read().groupBy("block_date").agg(F.count("*").alias("rows_after"))
        joined = after.join(before, "block_date", "left").join(added, "block_date", "left")
        return joined.select("block_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_added", "rows_after")])
