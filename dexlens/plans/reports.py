"""Report, check, publishing and corrected-measure jobs over a folder of swap tables.

Each job takes ``(spark, folder)`` plus optional parameters with defaults.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.operators import analytics as A
from dexlens.operators import corrected as C
from dexlens.operators import endpoints as E
from dexlens.operators import marts as M
from dexlens.operators import quality as Q
from dexlens.operators import state as S
from dexlens.operators import running as R
from dexlens.operators.running import POSITION_RUNNING_BALANCE_SQL
from dexlens.operators.staging import rejected_trades as reject_rows
from dexlens.plans import jobs as J
from dexlens.schema import PUBLISHED_TYPES
from dexlens.session import work_dir
from dexlens.sources import sinks
from dexlens.sources.csv_lines import load_trades_csv as parse_lines
from dexlens.sources.tables import read_anchors, read_feed, read_token_pool_trades, read_trade_lines, read_trades
from dexlens.functions.sqltext import with_ctes
from dexlens.functions.timeparts import utc_day


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = os.path.join(work_dir(spark, name), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- reports on staging

def token_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, its first staged swap on chain: time, market, trader, signature and swap count."""
    return A.token_first_seen(J.staged(spark, folder))


def latest_trade_per_market(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, the chain position of its latest staged swap."""
    return A.latest_trade_per_market(J.staged(spark, folder))


def hourly_market_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and UTC hour, open/high/low/close executed price, swap count and USD volume."""
    return A.hourly_market_candles(J.staged(spark, folder))


def daily_token_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per token and UTC day, swaps, buys, sells, USD volume and distinct traders."""
    return A.daily_token_volume(J.staged(spark, folder))


def dex_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per exchange, staged swaps, USD volume and share of total USD volume."""
    return A.dex_volume_share(J.staged(spark, folder))


def direction_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, buys, sells and anchor-to-anchor swaps."""
    return A.direction_mix(J.staged(spark, folder))


def top_traders_by_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred positions with the highest realized USD profit."""
    return A.top_traders_by_pnl(J.lazy_trader_pnl(spark, folder))


def top_tokens_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty tokens with the largest staged USD volume."""
    return A.top_tokens_by_volume(J.staged(spark, folder))


def positions_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each position with its token's current price and SOL rate from token state."""
    st = J.staged(spark, folder)
    return A.positions_with_prices(S.build_trader_state(st), S.build_token_state(st))


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions still holding a non-zero token balance, with balance, price and realized profit."""
    return A.open_positions(J.lazy_trader_pnl(spark, folder))


def blank_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, staged swaps whose non-anchor mint is NULL or empty (positions skip them)."""
    return A.blank_token_rows(J.staged(spark, folder))


def trades_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Per block second, swaps and distinct markets and traders."""
    return A.trades_per_second(J.staged(spark, folder))


def approx_traders_per_token(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, an approximate distinct-trader count for cheap dashboards."""
    return A.approx_traders_per_token(J.staged(spark, folder))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, approximate median, 90th and 99th percentile of USD volume."""
    return A.approx_trade_size_quantiles(J.staged(spark, folder))


def market_state_as_of(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Market state rebuilt from the staged rows with block time at or before `as_of` (UTC)."""
    rows = A.market_state_as_of(J.staged(spark, folder), as_of)
    return S.market_state_view(S.build_market_state(rows))


def position_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged swap, the trader's running token balance and SOL flow in that token after it."""
    return R.position_running_balance(J.staged(spark, folder))


# ---------------------------------------------------------- reports on raw trades

def mint_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every mint seen in swaps, flagged as anchor or not, with its counts on each side."""
    return A.mint_directory(read_trades(spark, folder), read_anchors(spark, folder))


def dex_names(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange names with quotes stripped, with swap counts and the raw spellings behind each."""
    return A.dex_names(read_trades(spark, folder))


def deduplicate_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trades rows with copy counts, stored as a table."""
    return _store(spark, A.deduplicate_trades(read_trades(spark, folder)), "deduplicated_trades")


def spot_price_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Swaps whose two spot prices are not near reciprocals (product below 0.5 or above 2)."""
    return A.spot_price_sanity(read_trades(spark, folder))


def rejected_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades dropped by staging with the reason, stored as a table."""
    return _store(spark, reject_rows(read_trades(spark, folder), read_anchors(spark, folder)), "rejected_trades")


def feed_replay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed batch, deliveries, first arrival and the rows each way of counting keeps."""
    return A.feed_replay_check(read_feed(spark, folder))


def freshness_check(spark: SparkSession, folder: str, as_of: str, max_age_seconds: int) -> DataFrame:
    """Newest block time of trades and of the feed, its age at `as_of`, and whether it is fresh."""
    tables = {"trades": read_trades(spark, folder), "trade_feed": read_feed(spark, folder)}
    return Q.freshness(tables, as_of, max_age_seconds)


# ----------------------------------------------------------------- checks on marts

def orphan_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Positions whose token has no token-price row (referential integrity)."""
    st = J.staged(spark, folder)
    token_state = S.build_token_state(st)
    pnl = M.trader_pnl(S.build_trader_state(st), token_state)
    return Q.orphan_tokens(pnl, M.token_prices(token_state))


def pnl_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Realized SOL profit of each position against sell proceeds minus buy spend from staging."""
    return Q.pnl_reconciliation(J.staged(spark, folder), J.lazy_trader_pnl(spark, folder))


def _published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "staged_trades": J.staged(spark, folder),
        "market_prices": J.lazy_market_prices(spark, folder),
        "token_prices": J.lazy_token_prices(spark, folder),
        "trader_pnl": J.lazy_trader_pnl(spark, folder),
    }


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of staging and the three marts."""
    return Q.layer_counts(_published(spark, folder))


def column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of staging and the marts as their written files hold them; fails if one drifts from its declaration."""
    written = {name: _store(spark, df, name) for name, df in _published(spark, folder).items()}
    return Q.column_types(written, PUBLISHED_TYPES, spark)


# -------------------------------------------------------------------- publishing

def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register staged_trades and the three marts as SQL views; one row per view with its row count."""
    relations = _published(spark, folder)
    sinks.publish_views(relations)
    return sinks.view_counts(spark, list(relations))


def endpoint_answers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five API answers for every key, by endpoint name."""
    anchors = read_anchors(spark, folder)
    market = J.lazy_market_prices(spark, folder)
    return {
        "market_price_quotes": E.market_price_quotes(market, anchors),
        "token_price_quotes": E.token_price_quotes(J.lazy_token_prices(spark, folder)),
        "pair_price_quotes": E.pair_price_quotes(market, anchors),
        "trader_summary": E.trader_summary(J.staged(spark, folder)),
        "position_pnl": E.position_pnl(J.lazy_trader_pnl(spark, folder)),
    }


def endpoint_json_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every endpoint answer as JSON lines, one folder per endpoint; returns (endpoint, json)."""
    out = out or work_dir(spark, "endpoint_json")
    return sinks.write_json_rows(endpoint_answers(spark, folder), out, drop=("mint_low", "mint_high"))


def ingest_trades(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write trades into a date-partitioned table; per stored date, rows, markets and time range."""
    out = out or os.path.join(work_dir(spark, "ingest"), "trades")
    sinks.write_trades(read_trades(spark, folder), out, mode="append")
    return sinks.trades_per_date(spark.read.parquet(out))


def load_trades_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed trades from the seed CSV lines; the quarantine is stored beside them."""
    out = out or work_dir(spark, "load_trades_csv")
    valid, quarantine = parse_lines(read_trade_lines(spark, folder))
    valid.write.mode("overwrite").parquet(os.path.join(out, "trades"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "trades"))


def _expire_own_partitions(spark: SparkSession, table_path: str, keep_from: str) -> None:
    """Delete block_date partitions before `keep_from` of a staging table this job has just written."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("block_date=") and name.split("=", 1)[1] < keep_from:
            fs.delete(status.getPath(), True)


def retention_purge(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Opt-in retention: 7 days of staging (expired date partitions dropped), 30 days of state input.

    Staging is written partitioned by date into a fresh folder of this run,
    the partitions before the 7-day cutoff date are deleted from it, and the
    rest is read back with the exact cutoff applied.  The market state is
    rebuilt from the 30-day window.
    """
    out = work_dir(spark, "retention")
    staged = J.staged(spark, folder)
    staging_path = os.path.join(out, "staged")
    dated = staged.withColumn("block_date", utc_day(F.col("block_timestamp")))
    order = ["market", "block_timestamp", "slot", "transaction_index", "instruction_index", "signature"]
    sinks.write_by_date(sinks.retained(dated, "block_timestamp", as_of, 30), staging_path, "block_date", order)
    cutoff_date = (datetime.fromisoformat(as_of[:19]) - timedelta(days=7)).date().isoformat()
    _expire_own_partitions(spark, staging_path, cutoff_date)
    state_input = sinks.retained(staged, "block_timestamp", as_of, 30)
    S.write_state(S.build_market_state(state_input), os.path.join(out, "market_state"), ["market"])
    kept = sinks.retained(spark.read.parquet(staging_path), "block_timestamp", as_of, 7)
    return kept.select("signature", "trader", "market", "block_timestamp", "anchor_amount", "volume_usd")


# -------------------------------------------------------------- corrected measures

def normalized_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged swap, executed price and volume in true SOL and USD whatever the anchor."""
    return C.normalized_trades(J.staged(spark, folder), read_anchors(spark, folder))


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize(J.staged(spark, folder), read_anchors(spark, folder))


def oriented_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per market, latest executed token price, anchor reserve in USD and supply-based cap."""
    return C.oriented_market_prices(_normalized(spark, folder))


def current_token_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per token, the quote from its market with the deepest anchor reserve now."""
    return C.current_token_prices(C.oriented_market_prices(_normalized(spark, folder)))


def cost_basis_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Per position, realized and unrealized SOL profit on an average-cost basis."""
    normalized = _normalized(spark, folder)
    return C.cost_basis_pnl(normalized, C.current_token_prices(C.oriented_market_prices(normalized)))


# DuckDB check SQL over the raw tables.
NORMALIZED_CTE = f"{J.STAGED_CTE}, normalized AS ({C.NORMALIZED_SQL})"
ORIENTED_CTE = f"{NORMALIZED_CTE}, oriented AS ({C.ORIENTED_MARKET_PRICES_SQL})"
CURRENT_CTE = f"{ORIENTED_CTE}, current_prices AS ({C.CURRENT_TOKEN_PRICES_SQL})"

TOKEN_FIRST_SEEN_ORACLE = with_ctes(J.STAGED_CTE, A.TOKEN_FIRST_SEEN_SQL)
LATEST_TRADE_PER_MARKET_ORACLE = with_ctes(J.STAGED_CTE, A.LATEST_TRADE_PER_MARKET_SQL)
HOURLY_MARKET_CANDLES_ORACLE = with_ctes(J.STAGED_CTE, A.HOURLY_MARKET_CANDLES_SQL)
DAILY_TOKEN_VOLUME_ORACLE = with_ctes(J.STAGED_CTE, A.DAILY_TOKEN_VOLUME_SQL)
DEX_VOLUME_SHARE_ORACLE = with_ctes(J.STAGED_CTE, A.DEX_VOLUME_SHARE_SQL)
DIRECTION_MIX_ORACLE = with_ctes(J.STAGED_CTE, A.DIRECTION_MIX_SQL)
TOP_TRADERS_BY_PNL_ORACLE = with_ctes(J.TRADER_PNL_CTE, A.TOP_TRADERS_BY_PNL_SQL)
TOP_TOKENS_BY_VOLUME_ORACLE = with_ctes(J.STAGED_CTE, A.TOP_TOKENS_BY_VOLUME_SQL)
POSITIONS_WITH_PRICES_ORACLE = with_ctes(J.TRADER_STATE_CTE, A.POSITIONS_WITH_PRICES_SQL)
OPEN_POSITIONS_ORACLE = with_ctes(J.TRADER_PNL_CTE, A.OPEN_POSITIONS_SQL)
BLANK_TOKEN_ROWS_ORACLE = with_ctes(J.STAGED_CTE, A.BLANK_TOKEN_ROWS_SQL)
TRADES_PER_SECOND_ORACLE = with_ctes(J.STAGED_CTE, A.TRADES_PER_SECOND_SQL)


def market_state_as_of_sql(as_of: str) -> str:
    """Check SQL of market_state_as_of for one `as_of` (UTC, 'YYYY-MM-DD HH:MM:SS')."""
    return (
        f"WITH staged AS (SELECT * FROM ({J.STAGE_TRADES_SQL}) WHERE block_timestamp <= TIMESTAMP '{as_of}') "
        + S.MARKET_STATE_SQL
    )


POSITION_RUNNING_BALANCE_ORACLE = with_ctes(J.STAGED_CTE, POSITION_RUNNING_BALANCE_SQL)
MINT_DIRECTORY_ORACLE = A.MINT_DIRECTORY_SQL
DEX_NAMES_ORACLE = A.DEX_NAMES_SQL
DEDUPLICATE_TRADES_ORACLE = A.DEDUPLICATE_TRADES_SQL
SPOT_PRICE_SANITY_ORACLE = A.SPOT_PRICE_SANITY_SQL
FEED_REPLAY_CHECK_ORACLE = A.FEED_REPLAY_CHECK_SQL
ORPHAN_TOKENS_ORACLE = with_ctes(f"{J.TRADER_PNL_CTE}, token_prices AS ({M.TOKEN_PRICES_SQL})", Q.ORPHAN_TOKENS_SQL)
PNL_RECONCILIATION_ORACLE = with_ctes(J.TRADER_PNL_CTE, Q.PNL_RECONCILIATION_SQL)
NORMALIZED_TRADES_ORACLE = with_ctes(NORMALIZED_CTE, C.NORMALIZED_TRADES_SQL)
ORIENTED_MARKET_PRICES_ORACLE = with_ctes(NORMALIZED_CTE, C.ORIENTED_MARKET_PRICES_SQL)
CURRENT_TOKEN_PRICES_ORACLE = with_ctes(ORIENTED_CTE, C.CURRENT_TOKEN_PRICES_SQL)
COST_BASIS_PNL_ORACLE = with_ctes(CURRENT_CTE, C.COST_BASIS_PNL_SQL)


def freshness_check_sql(as_of: str, max_age_seconds: int) -> str:
    """Check SQL of freshness_check for one `as_of` and age limit."""
    return f"""
SELECT table_name, newest, CAST(epoch(TIMESTAMP '{as_of}') - epoch(newest) AS BIGINT) AS age_seconds,
  epoch(TIMESTAMP '{as_of}') - epoch(newest) <= {int(max_age_seconds)} AS fresh
FROM (SELECT 'trades' AS table_name, max(TRY_CAST(substr(block_timestamp, 1, 19) AS TIMESTAMP)) AS newest FROM trades
      UNION ALL
      SELECT 'trade_feed', max(TRY_CAST(substr(block_timestamp, 1, 19) AS TIMESTAMP)) FROM trade_feed)
"""


def multi_hop_token_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Token prices in SOL reached through chains of token-to-token pools."""
    from dexlens.operators.multihop import multi_hop_token_prices as walk

    trades = read_trades(spark, folder).unionByName(read_token_pool_trades(spark, folder))
    return walk(trades, read_anchors(spark, folder))


def inverted_quote_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Markets whose published SOL price is inverted against the pool-side oriented price."""
    return A.inverted_quote_markets(J.lazy_market_prices(spark, folder), C.oriented_market_prices(_normalized(spark, folder)))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per counted feed delivery: arrival lag behind its newest block time and late-row count."""
    from dexlens.streaming.feed import first_deliveries

    return A.feed_arrival_lag(first_deliveries(read_feed(spark, folder)))


INVERTED_QUOTE_MARKETS_ORACLE = with_ctes(
    f"{J.MARKET_PRICES_CTE}, normalized AS ({C.NORMALIZED_SQL}), oriented AS ({C.ORIENTED_MARKET_PRICES_SQL})",
    A.INVERTED_QUOTE_MARKETS_SQL,
)
FEED_ARRIVAL_LAG_ORACLE = with_ctes(
    "feed_rows_first AS (SELECT * FROM trade_feed f WHERE arrived_at = (SELECT min(arrived_at) FROM trade_feed g WHERE g.batch_id = f.batch_id))",
    A.FEED_ARRIVAL_LAG_SQL,
)


def _json_select(endpoint: str, columns: list[tuple[str, str]], relation: str) -> str:
    pairs = ", ".join(
        f"'{name}', CAST({name} AS VARCHAR)" if kind.startswith("decimal") else f"'{name}', {name}" for name, kind in columns
    )
    return f"SELECT '{endpoint}' AS endpoint, CAST(json_object({pairs}) AS VARCHAR) AS json FROM {relation}"


def _endpoint_json_sql() -> str:
    from dexlens.schema import QUOTE_TYPES, ddl

    summary = ddl("trader string, buys bigint, sells bigint, volumeSol decimal(38,9), volumeUsd decimal(38,18)")
    pnl = ddl("trader string, token_mint string, realizedPnlSol decimal(38,9), realizedPnlUsd decimal(38,18)")
    ctes = (
        f"{J.TRADER_PNL_CTE}, market_state AS ({S.MARKET_STATE_SQL}), market_prices AS ({M.MARKET_PRICES_SQL}), "
        f"token_prices AS ({M.TOKEN_PRICES_SQL}), "
        f"q_market AS ({E.MARKET_PRICE_QUOTES_SQL}), q_token AS ({E.TOKEN_PRICE_QUOTES_SQL}), "
        f"q_pair AS ({E.PAIR_PRICE_QUOTES_SQL}), q_trader AS ({E.TRADER_SUMMARY_SQL}), q_pnl AS ({E.POSITION_PNL_SQL})"
    )
    parts = [
        _json_select("market_price_quotes", QUOTE_TYPES, "q_market"),
        _json_select("token_price_quotes", QUOTE_TYPES, "q_token"),
        _json_select("pair_price_quotes", QUOTE_TYPES, "q_pair"),
        _json_select("trader_summary", summary, "q_trader"),
        _json_select("position_pnl", pnl, "q_pnl"),
    ]
    return f"WITH {ctes} " + " UNION ALL ".join(parts)


ENDPOINT_JSON_ROWS_SQL = _endpoint_json_sql()
COLUMN_TYPES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{rel}', '{name}', '{kind}')" for rel, cols in PUBLISHED_TYPES.items() for name, kind in cols
) + ") AS t(relation, column_name, spark_type)"
