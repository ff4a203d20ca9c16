"""Jobs that keep answers stored for an API, bring them up to date from the feed, and explain them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.functions.sqltext import with_ctes
from dexlens.operators import answers as A
from dexlens.operators import endpoints as E
from dexlens.operators import marts as M
from dexlens.operators import pages
from dexlens.operators import state as S
from dexlens.operators.corrected import current_token_prices, normalize, oriented_market_prices
from dexlens.operators.execution import BEST_EXECUTION_SQL, best_execution
from dexlens.operators.lots import fifo_gains
from dexlens.operators.portfolio import daily_portfolio_value as value_by_day
from dexlens.operators.staging import stage_trades, staged_sql
from dexlens.plans import jobs as J
from dexlens.plans.reports import CURRENT_CTE, NORMALIZED_CTE
from dexlens.plans.streams import ONCE_COUNTED_FEED_SQL, FeedRun
from dexlens.session import work_dir
from dexlens.sources.tables import read_anchors, read_feed, read_trades
from dexlens.sources.versions import TradeHistory, VersionedTable
from dexlens.streaming.feed import once_counted_trades

QUOTE_VALUES = ["mint", "priceSol", "priceUsd", "marketCapSol", "marketCapUsd"]


def fifo_gains_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the purchases it uses up, oldest first: dates, cost, proceeds and gain in SOL."""
    return fifo_gains(normalize(J.staged(spark, folder), read_anchors(spark, folder)))


def best_execution_check(spark: SparkSession, folder: str, max_age_seconds: int = 3600) -> DataFrame:
    """Swaps that another market of their token would have filled at a better price, and the SOL lost by it."""
    return best_execution(normalize(J.staged(spark, folder), read_anchors(spark, folder)), max_age_seconds)


def daily_portfolio_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per trader and day, the value of the tokens held and the net SOL earned so far."""
    return value_by_day(normalize(J.staged(spark, folder), read_anchors(spark, folder)))


def merge_feed_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trades by date, merge the feed into them, and count each date's rows before, added and after."""
    history = TradeHistory(spark, work_dir(spark, "trade_history"))
    history.start(read_trades(spark, folder))
    return history.merge(read_feed(spark, folder))


def store_api_answers(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Build the marts and the totals per trader once and store their rows under their API keys."""
    anchors, markets = read_anchors(spark, folder), J.market_prices(spark, folder)
    answers = A.keyed_answers(
        E.market_price_quotes(markets, anchors),
        E.token_price_quotes(J.token_prices(spark, folder)),
        E.pair_price_quotes(markets, anchors),
        E.trader_summary(J.staged(spark, folder)),
        E.position_pnl(J.trader_pnl(spark, folder)),
    )
    A.store_answers(answers, out)
    return spark.read.schema(answers.schema).parquet(out)


def trader_summary_lookup(spark: SparkSession, folder: str, trader: str | None = None) -> DataFrame:
    """One trader's statistics, zeros for an unknown one; without a name, those of the last trader in string order."""
    if trader is None:
        trader = read_trades(spark, folder).agg(F.max("trader")).first()[0]
    return E.trader_summary_lookup(J.staged(spark, folder), trader)


def token_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The token list: each token's current price, its change over a day, and the day's volume, swaps and traders."""
    staged = J.staged(spark, folder)
    normalized = normalize(staged, read_anchors(spark, folder))
    return pages.token_overview(staged, normalized, current_token_prices(oriented_market_prices(normalized)))


def wallet_page(spark: SparkSession, folder: str, trader: str | None = None) -> DataFrame:
    """One trader's positions with profit, current price and value; without a name, those of the busiest trader.

    Both marts are built and stored first; the page is answered from them.
    """
    root = work_dir(spark, "wallet_pages")
    state = J.token_state_table(spark, folder, os.path.join(root, "token_state"))
    positions = J.trader_state_table(spark, folder, os.path.join(root, "trader_state"))
    pages.store_wallet_pages(M.trader_pnl(positions, state), M.token_prices(state), root)
    if trader is None:
        busiest = read_trades(spark, folder).groupBy("trader").count().agg(F.max(F.struct("count", "trader"))["trader"])
        trader = busiest.first()[0]
    return pages.wallet_page(spark, root, trader)


class QuoteBook:
    """Stored market state and quotes, brought up to date from newly arrived swaps."""

    def __init__(self, spark: SparkSession, root: str, anchors: DataFrame):
        self.anchors = anchors
        self.state = VersionedTable(spark, os.path.join(root, "market_state"))
        self.quotes = VersionedTable(spark, os.path.join(root, "quotes"))

    def _quotes(self, state: DataFrame) -> DataFrame:
        return E.market_price_quotes(M.market_prices(state, self.anchors), self.anchors)

    def start(self, trades: DataFrame) -> None:
        self.state.replace(S.build_market_state(stage_trades(trades, self.anchors)))
        self.quotes.replace(self._quotes(self.state.read()))

    def update(self, trades: DataFrame) -> DataFrame:
        """Merge the swaps in and return the quotes that are new or changed, with their old values.

        The state keeps each market's latest swap, so merging swaps again, as after a failure between the two
        steps, changes nothing.
        """
        old = self.quotes.read()
        arrived = S.build_market_state(stage_trades(trades, self.anchors))
        self.state.replace(S.merge_market_state(self.state.read().unionByName(arrived)))
        self.quotes.replace(self._quotes(self.state.read()))
        before = old.select("market", F.lit(True).alias("known"), *[F.col(c).alias("old" + c[0].upper() + c[1:]) for c in QUOTE_VALUES])
        both = self.quotes.read().join(before, "market", "left")
        same = F.lit(True)
        for c in QUOTE_VALUES:
            same = same & F.col(c).eqNullSafe(F.col("old" + c[0].upper() + c[1:]))
        change = F.when(F.col("known"), F.lit("changed")).otherwise(F.lit("new"))
        return both.where(F.col("known").isNull() | ~same).select("market", change.alias("change"), *QUOTE_VALUES, *before.columns[2:])


def quote_changes_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The market quotes that the feed adds or changes, with old and new values."""
    book = QuoteBook(spark, work_dir(spark, "quote_book"), read_anchors(spark, folder))
    book.start(read_trades(spark, folder))
    return book.update(once_counted_trades(read_feed(spark, folder)))


def market_state_as_of_stream(spark: SparkSession, folder: str, as_of: str = "2025-09-30 12:00:00") -> DataFrame:
    """Per market the state as it was known at a time of arrival (UTC), from the partial states stored meanwhile."""
    run = FeedRun(spark, folder, "market_state_as_of_stream")
    run.backfill(("market",))
    run.land()
    run.run(("market",))
    return S.market_state_view(run.store.read_state_as_of(spark, "market", as_of))


# DuckDB check SQL over the raw tables.
MERGE_FEED_INTO_HISTORY_SQL = f"""
WITH f AS ({ONCE_COUNTED_FEED_SQL}),
a AS (SELECT block_timestamp AS t, 1 AS old FROM trades UNION ALL SELECT block_timestamp, 0 FROM f)
SELECT CAST(t[1:10] AS DATE) AS block_date, CAST(sum(old) AS BIGINT) AS rows_before, CAST(sum(1 - old) AS BIGINT) AS rows_added, count(*) AS rows_after
FROM a GROUP BY 1
"""

TRADER_SUMMARY_LOOKUP_SQL = with_ctes(
    J.STAGED_CTE,
    """SELECT count(*) FILTER (WHERE trade_direction = 'buy') AS buys, count(*) FILTER (WHERE trade_direction = 'sell') AS sells,
  CAST(coalesce(sum(anchor_amount), 0) AS DECIMAL(38,9)) AS volumeSol, CAST(coalesce(sum(volume_usd), 0) AS DECIMAL(38,18)) AS volumeUsd
FROM staged WHERE trader = (SELECT max(trader) FROM trades)""",
)

BEST_EXECUTION_CHECK_SQL = with_ctes(NORMALIZED_CTE, BEST_EXECUTION_SQL)
TOKEN_OVERVIEW_SQL = with_ctes(CURRENT_CTE, pages.TOKEN_OVERVIEW_SQL)
WALLET_PAGE_SQL = with_ctes(f"{J.TRADER_PNL_CTE}, token_prices AS ({M.TOKEN_PRICES_SQL})", pages.WALLET_PAGE_SQL)

MARKET_STATE_AS_OF_STREAM_SQL = with_ctes(
    f"feed_rows AS ({ONCE_COUNTED_FEED_SQL} AND arrived_at <= TIMESTAMPTZ '2025-09-30 12:00:00+00'), "
    f"all_rows AS (SELECT * FROM trades UNION ALL SELECT * FROM feed_rows), staged AS ({staged_sql('all_rows')})",
    S.MARKET_STATE_SQL,
)
