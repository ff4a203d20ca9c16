"""Mergeable summary tables per market, per token and per position.

Each state is a plain table of partial aggregates with the rule
``merge(state(x) UNION state(y)) == state(x UNION y)``.  Build and merge are
the same aggregate: a staged row is first shaped like a one-row state, so a
state can be built from raw rows, from stored partials, or from both at once.

"Latest" and "peak" rows are chosen by ``max`` over a struct whose leading
fields are the ordering key and whose trailing fields are the payload, so all
fields come from the same row and full ties resolve deterministically.  That
aggregate has a map-side partial step, so a hot market or token is reduced in
every input task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.functions.ordering import KEY_FIELDS, chain_fields

MARKET_PAYLOAD = ["source_mint", "destination_mint", "price_a_in_b", "price_b_in_a", "sol_usd_price", "total_liquidity"]
MARKET_COLUMNS = ["market", *MARKET_PAYLOAD, "last_updated"]
MARKET_STATE_COLUMNS = MARKET_COLUMNS + KEY_FIELDS

TOKEN_PAYLOAD = ["best_market", "price_in_anchor", "sol_usd_price"]
TOKEN_COLUMNS = ["token_mint", "best_market", "price_in_anchor", "sol_usd_price", "max_liquidity", "last_updated"]
TOKEN_STATE_COLUMNS = TOKEN_COLUMNS + KEY_FIELDS

TRADER_SUMS = ["tokens_bought", "tokens_sold", "anchor_spent", "anchor_received", "buy_price_sum", "sell_price_sum"]
TRADER_STATE_COLUMNS = [
    "trader", "token_mint", "trade_count", "total_volume_usd", *TRADER_SUMS[:4], "buy_count", "sell_count",
    "buy_price_sum", "sell_price_sum", "first_trade", "last_trade",
]
TRADER_COLUMNS = [
    "trader", "token_mint", "trade_count", "total_volume_usd", "tokens_bought", "tokens_sold", "anchor_spent",
    "anchor_received", "buy_count", "sell_count", "avg_buy_price", "avg_sell_price", "first_trade", "last_trade",
]


def _pick_max(order: list[str], payload: list[str]):
    return F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_w")


def _unpack(order: list[str], payload: list[str]) -> list:
    return [F.col(f"_w.{c}").alias(c) for c in order + payload]


# ---------------------------------------------------------------- market state

def market_rows(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each staged row as a one-row market state."""
    return staged.select(
        *by,
        "market",
        "source_mint",
        "destination_mint",
        F.col("spot_price_a_in_b").alias("price_a_in_b"),
        F.col("spot_price_b_in_a").alias("price_b_in_a"),
        "sol_usd_price",
        "total_liquidity",
        F.col("block_timestamp").alias("last_updated"),
        *chain_fields(),
    )


def merge_market_state(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per market (and per `by` columns) from any number of market states or market rows."""
    merged = parts.groupBy(*by, "market").agg(_pick_max(KEY_FIELDS, MARKET_PAYLOAD), F.max("last_updated").alias("last_updated"))
    return merged.select(*by, "market", *_unpack(KEY_FIELDS, MARKET_PAYLOAD), "last_updated").select(*by, *MARKET_STATE_COLUMNS)


def build_market_state(staged: DataFrame) -> DataFrame:
    """Per market, the pool data of its latest staged swap, with its chain position kept for merging."""
    return merge_market_state(market_rows(staged))


# ----------------------------------------------------------------- token state

def token_rows(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each staged row with a token side as a one-row token state."""
    return staged.where(F.col("other_mint").isNotNull()).select(
        *by,
        F.col("other_mint").alias("token_mint"),
        F.col("market").alias("best_market"),
        "price_in_anchor",
        "sol_usd_price",
        F.col("total_liquidity").alias("max_liquidity"),
        F.col("block_timestamp").alias("last_updated"),
        *chain_fields(),
    )


def merge_token_state(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the peak-liquidity row (ties to the latest) and the newest time."""
    order = ["max_liquidity", *KEY_FIELDS]
    merged = parts.groupBy(*by, "token_mint").agg(_pick_max(order, TOKEN_PAYLOAD), F.max("last_updated").alias("last_updated"))
    return merged.select(*by, "token_mint", *_unpack(order, TOKEN_PAYLOAD), "last_updated").select(*by, *TOKEN_STATE_COLUMNS)


def build_token_state(staged: DataFrame) -> DataFrame:
    """Per token, market, price and SOL rate of its all-time highest-liquidity swap."""
    return merge_token_state(token_rows(staged))


# ---------------------------------------------------------------- trader state

def _zero9():
    return F.lit(Decimal("0")).cast(dec(20, 9))


def trader_partials(staged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (trader, token) partial sums over staged rows with a non-empty token side."""
    buy = F.col("trade_direction") == "buy"
    sell = F.col("trade_direction") == "sell"
    rows = staged.where(F.col("other_mint").isNotNull() & (F.col("other_mint") != ""))
    agg = rows.groupBy(*by, "trader", F.col("other_mint").alias("token_mint")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume_usd").alias("total_volume_usd"),
        F.sum(F.when(buy, F.col("token_amount")).otherwise(_zero9())).alias("tokens_bought"),
        F.sum(F.when(sell, F.col("token_amount")).otherwise(_zero9())).alias("tokens_sold"),
        F.sum(F.when(buy, F.col("anchor_amount")).otherwise(_zero9())).alias("anchor_spent"),
        F.sum(F.when(sell, F.col("anchor_amount")).otherwise(_zero9())).alias("anchor_received"),
        F.count_if(buy).alias("buy_count"),
        F.count_if(sell).alias("sell_count"),
        F.sum(F.when(buy, F.col("price_in_anchor"))).alias("buy_price_sum"),
        F.sum(F.when(sell, F.col("price_in_anchor"))).alias("sell_price_sum"),
        F.min("block_timestamp").alias("first_trade"),
        F.max("block_timestamp").alias("last_trade"),
    )
    return _typed_trader_state(agg, by)


def _typed_trader_state(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        *by,
        "trader",
        "token_mint",
        F.col("trade_count").cast("bigint").alias("trade_count"),
        F.col("total_volume_usd").cast(dec(38, 18)).alias("total_volume_usd"),
        *[F.coalesce(F.col(c), F.lit(Decimal(0))).cast(dec(38, 9)).alias(c) for c in TRADER_SUMS[:4]],
        F.col("buy_count").cast("bigint").alias("buy_count"),
        F.col("sell_count").cast("bigint").alias("sell_count"),
        F.col("buy_price_sum").cast(dec(38, 9)).alias("buy_price_sum"),
        F.col("sell_price_sum").cast(dec(38, 9)).alias("sell_price_sum"),
        "first_trade",
        "last_trade",
    )


def merge_trader_state(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per position from partial trader states: counts and sums add, bounds widen."""
    agg = parts.groupBy(*by, "trader", "token_mint").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume_usd").alias("total_volume_usd"),
        *[F.sum(c).alias(c) for c in TRADER_SUMS],
        F.sum("buy_count").alias("buy_count"),
        F.sum("sell_count").alias("sell_count"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )
    return _typed_trader_state(agg, by)


def build_trader_state(staged: DataFrame) -> DataFrame:
    """Per position, counts, volumes, amounts, price sums and time bounds."""
    return trader_partials(staged)


def _mean(total: str, count: str):
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def trader_state_view(state: DataFrame) -> DataFrame:
    """The published columns of a trader state: price sums become plain means."""
    return state.select(
        "trader", "token_mint", "trade_count", "total_volume_usd", "tokens_bought", "tokens_sold", "anchor_spent",
        "anchor_received", "buy_count", "sell_count",
        _mean("buy_price_sum", "buy_count").alias("avg_buy_price"),
        _mean("sell_price_sum", "sell_count").alias("avg_sell_price"),
        "first_trade", "last_trade",
    )


def market_state_view(state: DataFrame) -> DataFrame:
    return state.select(*MARKET_COLUMNS)


def token_state_view(state: DataFrame) -> DataFrame:
    return state.select(*TOKEN_COLUMNS)


def write_state(state: DataFrame, path: str, keys: list[str]) -> None:
    """Store a state table range-partitioned and sorted by its key, replacing earlier output."""
    (
        state.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .parquet(path)
    )


# DuckDB check SQL; each expects a relation named `staged`.
MARKET_STATE_SQL = """
SELECT market, arg_max(source_mint, k) AS source_mint, arg_max(destination_mint, k) AS destination_mint,
  arg_max(spot_price_a_in_b, k) AS price_a_in_b, arg_max(spot_price_b_in_a, k) AS price_b_in_a,
  arg_max(sol_usd_price, k) AS sol_usd_price, arg_max(total_liquidity, k) AS total_liquidity,
  max(block_timestamp) AS last_updated
FROM (SELECT *, struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in, amount_out,
                            source_mint, destination_mint, spot_price_a_in_b, spot_price_b_in_a, sol_usd_price, total_liquidity) AS k
      FROM staged)
GROUP BY market
"""

TOKEN_STATE_SQL = """
SELECT other_mint AS token_mint, arg_max(market, k) AS best_market, arg_max(price_in_anchor, k) AS price_in_anchor,
  arg_max(sol_usd_price, k) AS sol_usd_price, max(total_liquidity) AS max_liquidity, max(block_timestamp) AS last_updated
FROM (SELECT *, struct_pack(total_liquidity, block_timestamp, slot, transaction_index, instruction_index, signature,
                            amount_in, amount_out, market, price_in_anchor, sol_usd_price) AS k
      FROM staged WHERE other_mint IS NOT NULL)
GROUP BY other_mint
"""

TRADER_STATE_SQL = """
SELECT trader, other_mint AS token_mint, count(*) AS trade_count,
  CAST(sum(volume_usd) AS DECIMAL(38,18)) AS total_volume_usd,
  CAST(coalesce(sum(CASE WHEN trade_direction = 'buy' THEN token_amount END), 0) AS DECIMAL(38,9)) AS tokens_bought,
  CAST(coalesce(sum(CASE WHEN trade_direction = 'sell' THEN token_amount END), 0) AS DECIMAL(38,9)) AS tokens_sold,
  CAST(coalesce(sum(CASE WHEN trade_direction = 'buy' THEN anchor_amount END), 0) AS DECIMAL(38,9)) AS anchor_spent,
  CAST(coalesce(sum(CASE WHEN trade_direction = 'sell' THEN anchor_amount END), 0) AS DECIMAL(38,9)) AS anchor_received,
  count(*) FILTER (WHERE trade_direction = 'buy') AS buy_count,
  count(*) FILTER (WHERE trade_direction = 'sell') AS sell_count,
  CAST(sum(CASE WHEN trade_direction = 'buy' THEN price_in_anchor END) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE trade_direction = 'buy'), 0) AS avg_buy_price,
  CAST(sum(CASE WHEN trade_direction = 'sell' THEN price_in_anchor END) AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE trade_direction = 'sell'), 0) AS avg_sell_price,
  min(block_timestamp) AS first_trade, max(block_timestamp) AS last_trade,
  sum(CASE WHEN trade_direction = 'buy' THEN price_in_anchor END) AS buy_price_sum
FROM staged WHERE other_mint IS NOT NULL AND other_mint <> ''
GROUP BY trader, other_mint
"""
