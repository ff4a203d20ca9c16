"""Writers and publishers: partitioned trade tables, JSON-lines answers, SQL views, schema alignment, retention."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dexlens.functions.ordering import utc_time


def with_block_date(trades: DataFrame) -> DataFrame:
    """Add block_date (UTC date of the block time text); a missing time takes the write time."""
    text = F.coalesce(F.col("block_timestamp"), F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return trades.withColumn("block_timestamp", text).withColumn("block_date", F.to_date(F.substring("block_timestamp", 1, 10)))


def write_trades(trades: DataFrame, path: str, mode: str = "append") -> None:
    """Write trades partitioned by block_date, ordered in each partition by hour, trader and market.

    Range partitioning on (date, hour, trader, market, chain position)
    balances the write tasks even when one day, market or wallet dominates
    (the trailing chain fields split a hot prefix), and each task writes
    sorted files for a narrow slice of dates.
    """
    dated = with_block_date(trades).withColumn("_hour", F.substring("block_timestamp", 12, 2))
    keys = ["block_date", "_hour", "trader", "market", "slot", "transaction_index", "instruction_index", "signature"]
    (
        dated.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("_hour")
        .write.mode(mode)
        .partitionBy("block_date")
        .parquet(path)
    )


def write_by_date(df: DataFrame, path: str, date_col: str, order: list[str], mode: str = "overwrite") -> None:
    """Write partitioned by a date column, range-partitioned first so each task writes few, sorted files."""
    keys = [date_col, *order]
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).partitionBy(date_col).parquet(path)


def trades_per_date(table: DataFrame) -> DataFrame:
    """Per stored block_date: rows, distinct markets, least and greatest block time text."""
    return table.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("market").alias("markets"),
        F.min("block_timestamp").alias("first_ts"),
        F.max("block_timestamp").alias("last_ts"),
    )


def json_rows(df: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """One JSON object per row: decimals as plain strings with every digit of their scale, counts as numbers, NULLs kept."""
    fields = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        col = F.col(f.name)
        fields.append((col.cast("string") if isinstance(f.dataType, DecimalType) else col).alias(f.name))
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def write_json_rows(answers: dict[str, DataFrame], folder: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Write one JSON-lines folder per endpoint; returns (endpoint, json) rows read back."""
    parts = []
    for name, df in answers.items():
        path = os.path.join(folder, name)
        json_rows(df, drop).write.mode("overwrite").text(path)
        parts.append(df.sparkSession.read.text(path).select(F.lit(name).alias("endpoint"), F.col("value").alias("json")))
    return reduce(DataFrame.unionByName, parts)


def publish_views(relations: dict[str, DataFrame]) -> None:
    """Register each relation as a named temporary view."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, parts)


def align_schema(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Exactly the given columns in the given types: absent ones as NULL, extra stored ones dropped."""
    present = set(df.columns)
    return df.select(
        *[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in columns]
    )


def sync_stored_schema(spark: SparkSession, stored: str, columns: list[tuple[str, str]], out: str) -> DataFrame:
    """Rewrite a stored table with the current column list into `out` and return it."""
    align_schema(spark.read.parquet(stored), columns).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def retained(df: DataFrame, ts_col: str, as_of: str, days: int) -> DataFrame:
    """Rows whose time is at or after `as_of` minus `days` days."""
    cutoff = F.timestamp_seconds(F.unix_seconds(utc_time(as_of)) - F.lit(days * 86400))
    return df.where(F.col(ts_col) >= cutoff)

