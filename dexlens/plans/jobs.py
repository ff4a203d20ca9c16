"""Core build jobs over a folder of swap tables.

Every job takes ``(spark, folder)``: ``folder`` holds ``trades.parquet``,
``anchor_tokens.parquet`` and the other inputs.  Jobs that must persist a
table write it under a fresh folder below the session's checkpoint folder and
return the table read back, so the caller's action only scans stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dexlens.operators import endpoints as E
from dexlens.operators import marts as M
from dexlens.operators import state as S
from dexlens.operators.staging import STAGE_TRADES_SQL, stage_trades
from dexlens.functions.sqltext import with_ctes
from dexlens.session import work_dir
from dexlens.sources.tables import read_anchors, read_trades


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged swaps of the trades table (a lazy view; nothing is stored)."""
    return stage_trades(read_trades(spark, folder), read_anchors(spark, folder))


def _stored(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    S.write_state(df, path, keys)
    return spark.read.parquet(path)


def market_state_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the market state (with merge keys); returns the stored table."""
    out = out or os.path.join(work_dir(spark, "market_state"), "market_state")
    return _stored(spark, S.build_market_state(staged(spark, folder)), out, ["market"])


def token_state_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the token state (with merge keys); returns the stored table."""
    out = out or os.path.join(work_dir(spark, "token_state"), "token_state")
    return _stored(spark, S.build_token_state(staged(spark, folder)), out, ["token_mint"])


def trader_state_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the trader state (with price sums for exact means); returns the stored table."""
    out = out or os.path.join(work_dir(spark, "trader_state"), "trader_state")
    return _stored(spark, S.build_trader_state(staged(spark, folder)), out, ["trader", "token_mint"])


def build_market_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, the pool data of its latest staged swap, stored sorted by market."""
    return S.market_state_view(market_state_table(spark, folder))


def build_token_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, its all-time peak-liquidity swap's market, price and SOL rate, stored sorted by token."""
    return S.token_state_view(token_state_table(spark, folder))


def build_trader_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per position, counts, volumes, amounts, mean prices and time bounds, stored sorted by key."""
    return S.trader_state_view(trader_state_table(spark, folder))


def _mart(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The market price mart, finished from a stored market state and stored itself."""
    base = work_dir(spark, "market_prices")
    state = market_state_table(spark, folder, os.path.join(base, "market_state"))
    return _mart(spark, M.market_prices(state, read_anchors(spark, folder)), os.path.join(base, "market_prices"))


def token_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The token price mart, finished from a stored token state and stored itself."""
    base = work_dir(spark, "token_prices")
    state = token_state_table(spark, folder, os.path.join(base, "token_state"))
    return _mart(spark, M.token_prices(state), os.path.join(base, "token_prices"))


def trader_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """The trader P&L mart: trader and token state built from the same staged rows, joined and stored."""
    base = work_dir(spark, "trader_pnl")
    trader = trader_state_table(spark, folder, os.path.join(base, "trader_state"))
    token = token_state_table(spark, folder, os.path.join(base, "token_state"))
    return _mart(spark, M.trader_pnl(trader, token), os.path.join(base, "trader_pnl"))


def lazy_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Market price mart straight from staged rows, without storing state."""
    anchors = read_anchors(spark, folder)
    return M.market_prices(S.build_market_state(staged(spark, folder)), anchors)


def lazy_token_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Token price mart straight from staged rows, without storing state."""
    return M.token_prices(S.build_token_state(staged(spark, folder)))


def lazy_trader_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Trader P&L mart straight from staged rows; both states come from the same staged scan plan."""
    st = staged(spark, folder)
    return M.trader_pnl(S.build_trader_state(st), S.build_token_state(st))


def market_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every market's API quote."""
    return E.market_price_quotes(lazy_market_prices(spark, folder), read_anchors(spark, folder))


def token_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every token's API quote from its best market."""
    return E.token_price_quotes(lazy_token_prices(spark, folder))


def pair_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Per unordered anchored mint pair, the quote of its deepest market by latest liquidity."""
    return E.pair_price_quotes(lazy_market_prices(spark, folder), read_anchors(spark, folder))


def trader_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader: buys, sells, anchor volume and USD volume over all staged swaps."""
    return E.trader_summary(staged(spark, folder))


def position_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Every position's realized profit in SOL and USD, as the API returns it."""
    return E.position_pnl(lazy_trader_pnl(spark, folder))


def mart_preview(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """A few rows (n, default 1) of the market price mart for a quick look."""
    return E.mart_preview(lazy_market_prices(spark, folder), n)


def pair_price_lookup(spark: SparkSession, folder: str, mint_a: str, mint_b: str) -> DataFrame:
    """The quote for one pair of mints, in either order, from its deepest market; fails unless one is an anchor."""
    anchors = read_anchors(spark, folder)
    return E.pair_price_lookup(lazy_market_prices(spark, folder), anchors, mint_a, mint_b)


# DuckDB check SQL over the raw tables, registered as views under their own names.
STAGED_CTE = f"staged AS ({STAGE_TRADES_SQL})"
MARKET_STATE_CTE = f"{STAGED_CTE}, market_state AS ({S.MARKET_STATE_SQL})"
TOKEN_STATE_CTE = f"{STAGED_CTE}, token_state AS ({S.TOKEN_STATE_SQL})"
TRADER_STATE_CTE = f"{TOKEN_STATE_CTE}, trader_state AS ({S.TRADER_STATE_SQL})"
MARKET_PRICES_CTE = f"{MARKET_STATE_CTE}, market_prices AS ({M.MARKET_PRICES_SQL})"
TOKEN_PRICES_CTE = f"{TOKEN_STATE_CTE}, token_prices AS ({M.TOKEN_PRICES_SQL})"
TRADER_PNL_CTE = f"{TRADER_STATE_CTE}, trader_pnl AS ({M.TRADER_PNL_SQL})"

MARKET_STATE_ORACLE = with_ctes(STAGED_CTE, S.MARKET_STATE_SQL)
TOKEN_STATE_ORACLE = with_ctes(STAGED_CTE, S.TOKEN_STATE_SQL)
TRADER_STATE_ORACLE = with_ctes(STAGED_CTE, S.TRADER_STATE_SQL)
MARKET_PRICES_ORACLE = with_ctes(MARKET_STATE_CTE, M.MARKET_PRICES_SQL)
TOKEN_PRICES_ORACLE = with_ctes(TOKEN_STATE_CTE, M.TOKEN_PRICES_SQL)
TRADER_PNL_ORACLE = with_ctes(TRADER_STATE_CTE, M.TRADER_PNL_SQL)
MARKET_PRICE_QUOTES_ORACLE = with_ctes(MARKET_PRICES_CTE, E.MARKET_PRICE_QUOTES_SQL)
TOKEN_PRICE_QUOTES_ORACLE = with_ctes(TOKEN_PRICES_CTE, E.TOKEN_PRICE_QUOTES_SQL)
PAIR_PRICE_QUOTES_ORACLE = with_ctes(MARKET_PRICES_CTE, E.PAIR_PRICE_QUOTES_SQL)
TRADER_SUMMARY_ORACLE = with_ctes(STAGED_CTE, E.TRADER_SUMMARY_SQL)
POSITION_PNL_ORACLE = with_ctes(TRADER_PNL_CTE, E.POSITION_PNL_SQL)
