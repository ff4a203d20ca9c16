"""Answers to API requests of all kinds, kept in one table and looked up by key.

Endpoints and their keys: ``market`` (the market), ``token`` (the mint), ``pair`` (the lower and the higher
mint), ``trader`` (the wallet) and ``pnl`` (the wallet and the mint).  A missing second key is empty text.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["endpoint", "key1", "key2"]
QUOTE = ["mint", "market", "priceSol", "priceUsd", "marketCapSol", "marketCapUsd"]
TOTALS = ["buys", "sells", "volumeSol", "volumeUsd"]
PROFIT = ["realizedPnlSol", "realizedPnlUsd"]


def keyed_answers(market: DataFrame, token: DataFrame, pair: DataFrame, trader: DataFrame, pnl: DataFrame) -> DataFrame:
    """The rows of the five answer tables under their keys; columns that a kind lacks are null."""

    def keyed(rows: DataFrame, endpoint: str, key1: str, key2: str | None, values: list[str]) -> DataFrame:
        second = F.col(key2) if key2 else F.lit("")
        return rows.select(F.lit(endpoint).alias("endpoint"), F.col(key1).alias("key1"), second.alias("key2"), *values)

    parts = [
        keyed(market, "market", "market", None, QUOTE),
        keyed(token, "token", "mint", None, QUOTE),
        keyed(pair, "pair", "mint_low", "mint_high", QUOTE),
        keyed(trader, "trader", "trader", None, TOTALS),
        keyed(pnl, "pnl", "trader", "token_mint", PROFIT),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def store_answers(answers: DataFrame, path: str) -> None:
    """Write the answers by endpoint and sorted by key, so that a lookup reads only the row groups around its keys."""
    answers.repartitionByRange(*KEYS).sortWithinPartitions(*KEYS).write.option("parquet.block.size", 16 << 20).partitionBy("endpoint").parquet(path)


def answer_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per distinct request (endpoint, key1, key2) with ``found`` and the answer's values.

    Keys compare exactly.  A request without an answer has nulls, but an unknown trader's totals are zero.
    """
    known = answers.withColumn("found", F.lit(True))
    joined = requests.select(*KEYS).distinct().join(known, KEYS, "left")
    total = lambda c: F.when(F.col("endpoint") == "trader", F.coalesce(c, F.lit(Decimal(0)).cast(answers.schema[c].dataType))).otherwise(F.col(c)).alias(c)
    return joined.select(*KEYS, F.coalesce("found", F.lit(False)).alias("found"), *QUOTE, *map(total, TOTALS), *PROFIT)
