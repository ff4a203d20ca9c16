"""Scans of the swap tables with their declared schemas (never inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dexlens.schema import ANCHOR_SCHEMA, FEED_SCHEMA, TRADE_LINES_SCHEMA, TRADES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRADES_SCHEMA).parquet(table_path(folder, "trades"))


def read_token_pool_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Swaps in pools of two ordinary tokens, apart from those among the trades."""
    return spark.read.schema(TRADES_SCHEMA).parquet(table_path(folder, "token_pool_trades"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "trade_feed"))


def read_trade_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRADE_LINES_SCHEMA).parquet(table_path(folder, "trade_lines"))


def read_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ANCHOR_SCHEMA).parquet(table_path(folder, "anchor_tokens"))


def read_trades_csv(spark: SparkSession, path: str) -> DataFrame:
    """Seed CSV files with a header, every field double-quoted and inner quotes doubled, typed by the declared schema.

    The escape character is the quote itself, so a field written as
    ``\"\"\"pondswap\"\"\"`` reads back as ``"pondswap"``; decimals in E notation
    parse directly into decimal(20,9).  Lines that do not fit the schema are
    dropped here; ``dexlens.sources.csv_lines`` keeps them in a quarantine instead.
    """
    return (
        spark.read.schema(TRADES_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "DROPMALFORMED")
        .csv(path)
    )
