"""What a trading site shows on its token list and on the page of one wallet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.functions.ordering import CHAIN_ORDER
from dexlens.operators.state import write_state

#: Folders over which stored token prices are spread, so that a page opens only those of its tokens.
TOKEN_PARTS = 64


def token_overview(staged: DataFrame, normalized: DataFrame, current: DataFrame) -> DataFrame:
    """Per token of ``current`` its price, the price a day ago in the same market, and the day's trading.

    The day is the 24 hours up to the newest swap.  A market without an earlier swap gives no earlier price and
    no change; a token without swaps that day has zeros.
    """
    start = staged.agg(F.max("block_timestamp") - F.expr("INTERVAL 24 HOURS")).first()[0]
    after = F.col("block_timestamp") > F.lit(start).cast("timestamp")
    latest = F.max(F.struct(*CHAIN_ORDER, "price_usd"))["price_usd"]
    before = normalized.where(F.col("trade_direction").isNotNull() & ~after).groupBy(F.col("other_mint").alias("token_mint"), "market").agg(latest.alias("price_usd_before"))
    # One row per token and trader first, so that a much traded token is counted in many tasks.
    by_trader = staged.where(after).groupBy(F.col("other_mint").alias("token_mint"), "trader").agg(F.count("*").alias("swaps"), F.sum("volume_usd").alias("volume_usd"))
    day = by_trader.groupBy("token_mint").agg(F.sum("swaps").alias("swaps"), F.sum("volume_usd").alias("volume_usd"), F.count("*").alias("traders"))
    price, earlier = F.col("price_usd").cast("double"), F.col("price_usd_before").cast("double")
    return current.join(before, ["token_mint", "market"], "left").join(day, "token_mint", "left").select(
        "token_mint", "market", "price_usd", "price_usd_before",
        F.when(earlier != 0, (price / earlier - 1) * 100).alias("change_percent"),
        "market_cap_usd",
        F.coalesce("swaps", F.lit(0)).alias("swaps"),
        F.coalesce("volume_usd", F.lit(0)).cast(dec(38, 18)).alias("volume_usd"),
        F.coalesce("traders", F.lit(0)).alias("traders"),
    )


def _part() -> Column:
    return F.pmod(F.xxhash64("token_mint"), F.lit(TOKEN_PARTS)).cast("int")


def store_wallet_pages(trader_pnl: DataFrame, token_prices: DataFrame, root: str) -> None:
    """Store both marts for lookups: positions sorted by trader, prices in folders by token."""
    write_state(trader_pnl, os.path.join(root, "trader_pnl"), ["trader", "token_mint"])
    token_prices.withColumn("part", _part()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(os.path.join(root, "token_prices"))


def wallet_page(spark: SparkSession, root: str, trader: str) -> DataFrame:
    """One row per position of a trader, from the stored marts; none for an unknown trader.

    The filter on the sorted positions skips all row groups of other traders.  Of the prices only the folders
    that can hold the trader's tokens are read.
    """
    positions = spark.read.parquet(os.path.join(root, "trader_pnl")).where(F.col("trader") == trader)
    parts = [r.part for r in positions.select(_part().alias("part")).distinct().collect()]
    prices = spark.read.parquet(os.path.join(root, "token_prices")).where(F.col("part").isin(parts))
    value = F.when(F.col("net_tokens") < 0, 0.0).otherwise(F.col("net_tokens").cast("double") * F.col("price_usd").cast("double"))
    return positions.join(prices.select("token_mint", "best_market", "price_sol", "price_usd"), "token_mint", "left").select(
        "token_mint", "trade_count", "net_tokens", "realized_pnl_sol", "realized_pnl_usd", "position_status", "return_percentage",
        "last_trade", "best_market", "price_sol", "price_usd", value.alias("value_usd"),
    )


# DuckDB check SQL; each expects the relations named in it.
TOKEN_OVERVIEW_SQL = """
WITH edge AS (SELECT max(block_timestamp) - INTERVAL 24 HOURS AS start FROM staged),
b AS (SELECT other_mint AS token_mint, market, arg_max(price_usd, struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in, amount_out, price_usd)) AS price_usd_before
      FROM normalized, edge WHERE trade_direction IS NOT NULL AND block_timestamp <= start GROUP BY ALL),
d AS (SELECT other_mint AS token_mint, count(*) AS swaps, sum(volume_usd) AS volume_usd, count(DISTINCT trader) AS traders
      FROM staged, edge WHERE block_timestamp > start GROUP BY ALL)
SELECT c.token_mint, c.market, c.price_usd, b.price_usd_before,
  CASE WHEN b.price_usd_before <> 0 THEN (CAST(c.price_usd AS DOUBLE) / CAST(b.price_usd_before AS DOUBLE) - 1) * 100 END AS change_percent,
  c.market_cap_usd, coalesce(d.swaps, 0) AS swaps, CAST(coalesce(d.volume_usd, 0) AS DECIMAL(38,18)) AS volume_usd, coalesce(d.traders, 0) AS traders
FROM current_prices c LEFT JOIN b ON c.token_mint = b.token_mint AND c.market = b.market LEFT JOIN d ON c.token_mint = d.token_mint
"""

WALLET_PAGE_SQL = """
SELECT p.token_mint, p.trade_count, p.net_tokens, p.realized_pnl_sol, p.realized_pnl_usd, p.position_status, p.return_percentage,
  p.last_trade, t.best_market, t.price_sol, t.price_usd,
  CASE WHEN p.net_tokens < 0 THEN 0 ELSE CAST(p.net_tokens AS DOUBLE) * CAST(t.price_usd AS DOUBLE) END AS value_usd
FROM trader_pnl p LEFT JOIN token_prices t ON p.token_mint = t.token_mint
WHERE p.trader = (SELECT trader FROM trades GROUP BY trader ORDER BY count(*) DESC, trader DESC LIMIT 1)
"""
