"""Reports over staged swaps and the marts: first sightings, candles, volumes, mixes, rankings.

Every report is a grouped aggregate with a map-side partial step, so hot
markets, tokens or traders are reduced in each input task before the
shuffle.  Ranked reports use Spark's top-k (a bounded sort per task, then a
merge of at most k rows per task); no report collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec, mul_exact
from dexlens.functions.ordering import CHAIN_ORDER, utc_time
from dexlens.functions.timeparts import utc_day, utc_hour
from dexlens.operators.staging import clean_dex
from dexlens.schema import TRADE_NAMES


def _tokens(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("other_mint").isNotNull() & (F.col("other_mint") != ""))


def _chain(*extra: str):
    return F.struct(*[F.col(c) for c in CHAIN_ORDER + list(extra)])


def token_first_seen(staged: DataFrame) -> DataFrame:
    """Per token, its earliest staged swap on chain: when, where, by whom, and its swap count."""
    agg = _tokens(staged).groupBy(F.col("other_mint").alias("token_mint")).agg(
        F.min(_chain("market", "trader")).alias("f"), F.count(F.lit(1)).alias("swaps")
    )
    return agg.select(
        "token_mint",
        F.col("f.block_timestamp").alias("first_seen"),
        F.col("f.market").alias("market"),
        F.col("f.trader").alias("trader"),
        F.col("f.signature").alias("signature"),
        "swaps",
    )


def latest_trade_per_market(staged: DataFrame) -> DataFrame:
    """Each market's latest staged swap by chain position."""
    agg = staged.groupBy("market").agg(F.max(_chain()).alias("l"))
    return agg.select(
        "market",
        *[F.col(f"l.{c}").alias(c) for c in ["block_timestamp", "slot", "transaction_index", "instruction_index", "signature"]],
    )


def hourly_market_candles(staged: DataFrame) -> DataFrame:
    """Per market and UTC hour: open, high, low, close executed price, swap count and USD volume."""
    rows = staged.where(F.col("trade_direction").isNotNull()).withColumn("hour", utc_hour(F.col("block_timestamp")))
    agg = rows.groupBy("market", "hour").agg(
        F.min(_chain("price_in_anchor")).alias("o"),
        F.max(_chain("price_in_anchor")).alias("c"),
        F.max("price_in_anchor").alias("high"),
        F.min("price_in_anchor").alias("low"),
        F.count(F.lit(1)).alias("swaps"),
        F.sum("volume_usd").alias("volume_usd"),
    )
    return agg.select(
        "market", "hour",
        F.col("o.price_in_anchor").alias("open"),
        "high", "low",
        F.col("c.price_in_anchor").alias("close"),
        "swaps",
        F.col("volume_usd").cast(dec(38, 18)).alias("volume_usd"),
    )


def daily_token_volume(staged: DataFrame) -> DataFrame:
    """Per token and UTC day: swaps, buys, sells, USD volume and distinct traders.

    The distinct count is planned as an aggregate on (token, day, trader)
    first, so a hot token-day is spread over traders before it is counted.
    """
    rows = _tokens(staged).withColumn("day", utc_day(F.col("block_timestamp")))
    agg = rows.groupBy(F.col("other_mint").alias("token_mint"), "day").agg(
        F.count(F.lit(1)).alias("swaps"),
        F.count_if(F.col("trade_direction") == "buy").alias("buys"),
        F.count_if(F.col("trade_direction") == "sell").alias("sells"),
        F.sum("volume_usd").cast(dec(38, 18)).alias("volume_usd"),
        F.count_distinct("trader").alias("traders"),
    )
    return agg


def dex_volume_share(staged: DataFrame) -> DataFrame:
    """Per exchange: swaps, USD volume and share of the total USD volume.

    The total sums the exchanges' rows, so trades are read once; there are as many rows as exchange names.
    """
    per_dex = staged.groupBy("dex").agg(
        F.count(F.lit(1)).alias("swaps"), F.sum("volume_usd").cast(dec(38, 18)).alias("volume_usd")
    )
    total = F.sum("volume_usd").over(Window.partitionBy()).cast("double")
    return per_dex.select("dex", "swaps", "volume_usd", (F.col("volume_usd").cast("double") / total).alias("share"))


def direction_mix(staged: DataFrame) -> DataFrame:
    """Per market: buys, sells and anchor-to-anchor swaps."""
    return staged.groupBy("market").agg(
        F.count_if(F.col("trade_direction") == "buy").alias("buys"),
        F.count_if(F.col("trade_direction") == "sell").alias("sells"),
        F.count_if(F.col("trade_direction").isNull()).alias("other"),
    )


def top_traders_by_pnl(trader_pnl: DataFrame, k: int = 100) -> DataFrame:
    """The k positions with the highest realized USD profit, ranked 1..k."""
    order = [F.col("realized_pnl_usd").desc(), F.col("trader").asc(), F.col("token_mint").asc()]
    top = trader_pnl.select("trader", "token_mint", "realized_pnl_usd").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "trader", "token_mint", "realized_pnl_usd")


def top_tokens_by_volume(staged: DataFrame, k: int = 50) -> DataFrame:
    """The k tokens with the largest staged USD volume, ranked 1..k."""
    per = _tokens(staged).groupBy(F.col("other_mint").alias("token_mint")).agg(
        F.sum("volume_usd").cast(dec(38, 18)).alias("volume_usd"), F.count(F.lit(1)).alias("swaps")
    )
    order = [F.col("volume_usd").desc(), F.col("token_mint").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "token_mint", "volume_usd", "swaps")


def positions_with_prices(trader_state: DataFrame, token_state: DataFrame) -> DataFrame:
    """Each position with its token's current price and SOL rate (NULL without token state)."""
    prices = token_state.select("token_mint", F.col("price_in_anchor").alias("current_price"), "sol_usd_price")
    return trader_state.select("trader", "token_mint", "trade_count").join(prices, "token_mint", "left").select(
        "trader", "token_mint", "trade_count", F.col("current_price").cast(dec(38, 9)).alias("current_price"), "sol_usd_price"
    )


def open_positions(trader_pnl: DataFrame) -> DataFrame:
    """Positions still holding a non-zero balance (negative included)."""
    return trader_pnl.where((F.col("trade_count") > 0) & (F.col("position_status") == "OPEN")).select(
        "trader", "token_mint", "net_tokens", "current_price", "realized_pnl_sol"
    )


def blank_token_rows(staged: DataFrame) -> DataFrame:
    """Per market, staged swaps whose non-anchor mint is NULL or empty."""
    rows = staged.where(F.col("other_mint").isNull() | (F.col("other_mint") == ""))
    return rows.groupBy("market").agg(F.count(F.lit(1)).alias("rows"))


def trades_per_second(staged: DataFrame) -> DataFrame:
    """Per block second: swaps and distinct markets and traders."""
    return staged.groupBy(F.col("block_timestamp").alias("second")).agg(
        F.count(F.lit(1)).alias("swaps"),
        F.count_distinct("market").alias("markets"),
        F.count_distinct("trader").alias("traders"),
    )


def approx_traders_per_token(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per token, a HyperLogLog++ estimate of distinct traders (about 1% standard error)."""
    return _tokens(staged).groupBy(F.col("other_mint").alias("token_mint")).agg(
        F.approx_count_distinct("trader", rsd).alias("traders")
    )


def approx_trade_size_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per market, approximate 50th, 90th and 99th percentile of USD volume and the exact row count."""
    agg = staged.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col("volume_usd").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("market", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def market_state_as_of(staged: DataFrame, as_of) -> DataFrame:
    """Staged rows with a block time at or before `as_of`, for rebuilding past state."""
    return staged.where(F.col("block_timestamp") <= utc_time(as_of))


def mint_directory(trades: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every mint seen on either side of a swap, with anchor flag, symbol and side counts."""
    sides = trades.select(
        F.explode(
            F.array(
                F.struct(F.col("source_mint").alias("mint"), F.lit(1).alias("s"), F.lit(0).alias("d")),
                F.struct(F.col("destination_mint").alias("mint"), F.lit(0).alias("s"), F.lit(1).alias("d")),
            )
        ).alias("x")
    ).select("x.*").where(F.col("mint").isNotNull())
    counts = sides.groupBy("mint").agg(F.sum("s").cast("bigint").alias("as_source"), F.sum("d").cast("bigint").alias("as_destination"))
    table = anchors.select("mint", "symbol").where(F.col("mint").isNotNull()).dropDuplicates(["mint"])
    out = counts.join(table, "mint", "left")
    return out.select("mint", F.col("symbol").isNotNull().alias("is_anchor"), "symbol", "as_source", "as_destination")


def dex_names(trades: DataFrame) -> DataFrame:
    """Exchange names with quotes stripped: swaps and the distinct raw spellings behind each."""
    return trades.groupBy(clean_dex(F.col("dex")).alias("dex")).agg(
        F.count(F.lit(1)).alias("swaps"), F.count_distinct("dex").alias("spellings")
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct trades row (all 21 columns) with its number of copies."""
    return trades.groupBy(*TRADE_NAMES).agg(F.count(F.lit(1)).alias("copies"))


def spot_price_sanity(trades: DataFrame) -> DataFrame:
    """Swaps whose two spot prices multiply to less than 0.5 or more than 2 (not near reciprocals).

    The product is exact; only a product beyond decimal(38,18) is left NULL,
    and such a row is flagged from its double-precision product.
    """
    approx = F.col("spot_price_a_in_b").cast("double") * F.col("spot_price_b_in_a").cast("double")
    product = mul_exact("spot_price_a_in_b", "spot_price_b_in_a")
    with_product = trades.select(
        "signature", "slot", "transaction_index", "instruction_index", "market",
        "spot_price_a_in_b", "spot_price_b_in_a", product.cast(dec(38, 18)).alias("product"), approx.alias("_approx"),
    )
    flag = F.when(
        F.col("product").isNotNull(), (F.col("product") < F.lit(0.5)) | (F.col("product") > F.lit(2))
    ).otherwise((F.col("_approx") < 0.5) | (F.col("_approx") > 2.0))
    return with_product.where(flag).drop("_approx")


def feed_replay_check(feed: DataFrame) -> DataFrame:
    """Per feed batch: deliveries, first arrival, rows of the first delivery and rows of all."""
    per_delivery = feed.groupBy("batch_id", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    agg = per_delivery.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("arrived_at", "n")).alias("first"),
        F.sum("n").alias("rows_total"),
    )
    return agg.select(
        "batch_id", "deliveries",
        F.col("first.arrived_at").alias("first_arrival"),
        F.col("first.n").alias("rows_first"),
        F.col("rows_total").cast("bigint").alias("rows_total"),
    )


# DuckDB check SQL; relation names as in the function arguments above.
TOKEN_FIRST_SEEN_SQL = """
SELECT other_mint AS token_mint, min(k).block_timestamp AS first_seen, min(k).market AS market,
  min(k).trader AS trader, min(k).signature AS signature, count(*) AS swaps
FROM (SELECT other_mint, struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in,
                                     amount_out, market, trader) AS k
      FROM staged WHERE other_mint IS NOT NULL AND other_mint <> '')
GROUP BY other_mint
"""

LATEST_TRADE_PER_MARKET_SQL = """
SELECT market, max(k).block_timestamp AS block_timestamp, max(k).slot AS slot,
  max(k).transaction_index AS transaction_index, max(k).instruction_index AS instruction_index,
  max(k).signature AS signature
FROM (SELECT market, struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in,
                                 amount_out) AS k FROM staged)
GROUP BY market
"""

HOURLY_MARKET_CANDLES_SQL = """
SELECT market, date_trunc('hour', block_timestamp) AS hour, min(k).p AS open, max(price_in_anchor) AS high,
  min(price_in_anchor) AS low, max(k).p AS close, count(*) AS swaps, CAST(sum(volume_usd) AS DECIMAL(38,18)) AS volume_usd
FROM (SELECT *, struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in,
                            amount_out, p := price_in_anchor) AS k
      FROM staged WHERE trade_direction IS NOT NULL)
GROUP BY market, date_trunc('hour', block_timestamp)
"""

DAILY_TOKEN_VOLUME_SQL = """
SELECT other_mint AS token_mint, CAST(block_timestamp AS DATE) AS day, count(*) AS swaps,
  count(*) FILTER (WHERE trade_direction = 'buy') AS buys, count(*) FILTER (WHERE trade_direction = 'sell') AS sells,
  CAST(sum(volume_usd) AS DECIMAL(38,18)) AS volume_usd, count(DISTINCT trader) AS traders
FROM staged WHERE other_mint IS NOT NULL AND other_mint <> ''
GROUP BY other_mint, CAST(block_timestamp AS DATE)
"""

DEX_VOLUME_SHARE_SQL = """
SELECT dex, count(*) AS swaps, CAST(sum(volume_usd) AS DECIMAL(38,18)) AS volume_usd,
  CAST(sum(volume_usd) AS DOUBLE) / (SELECT CAST(sum(volume_usd) AS DOUBLE) FROM staged) AS share
FROM staged GROUP BY dex
"""

DIRECTION_MIX_SQL = """
SELECT market, count(*) FILTER (WHERE trade_direction = 'buy') AS buys,
  count(*) FILTER (WHERE trade_direction = 'sell') AS sells, count(*) FILTER (WHERE trade_direction IS NULL) AS other
FROM staged GROUP BY market
"""

TOP_TRADERS_BY_PNL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY realized_pnl_usd DESC, trader, token_mint) AS INTEGER) AS rank,
  trader, token_mint, realized_pnl_usd
FROM trader_pnl ORDER BY realized_pnl_usd DESC, trader, token_mint LIMIT 100
"""

TOP_TOKENS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC, token_mint) AS INTEGER) AS rank, token_mint, v AS volume_usd, swaps
FROM (SELECT other_mint AS token_mint, CAST(sum(volume_usd) AS DECIMAL(38,18)) AS v, count(*) AS swaps
      FROM staged WHERE other_mint IS NOT NULL AND other_mint <> '' GROUP BY other_mint)
ORDER BY v DESC, token_mint LIMIT 50
"""

POSITIONS_WITH_PRICES_SQL = """
SELECT t.trader, t.token_mint, t.trade_count, CAST(k.price_in_anchor AS DECIMAL(38,9)) AS current_price, k.sol_usd_price
FROM trader_state t LEFT JOIN token_state k ON t.token_mint = k.token_mint
"""

OPEN_POSITIONS_SQL = """
SELECT trader, token_mint, net_tokens, current_price, realized_pnl_sol FROM trader_pnl
WHERE trade_count > 0 AND position_status = 'OPEN'
"""

BLANK_TOKEN_ROWS_SQL = """
SELECT market, count(*) AS rows FROM staged WHERE other_mint IS NULL OR other_mint = '' GROUP BY market
"""

TRADES_PER_SECOND_SQL = """
SELECT block_timestamp AS second, count(*) AS swaps, count(DISTINCT market) AS markets, count(DISTINCT trader) AS traders
FROM staged GROUP BY block_timestamp
"""

MINT_DIRECTORY_SQL = """
WITH sides AS (SELECT source_mint AS mint, 1 AS s, 0 AS d FROM trades UNION ALL
               SELECT destination_mint, 0, 1 FROM trades)
SELECT s.mint, a.mint IS NOT NULL AS is_anchor, a.symbol, sum(s.s) AS as_source, sum(s.d) AS as_destination
FROM sides s LEFT JOIN anchor_tokens a ON s.mint = a.mint WHERE s.mint IS NOT NULL
GROUP BY s.mint, a.mint, a.symbol
"""

DEX_NAMES_SQL = """
SELECT replace(dex, '"', '') AS dex, count(*) AS swaps, count(DISTINCT dex) AS spellings FROM trades
GROUP BY replace(dex, '"', '')
"""

DEDUPLICATE_TRADES_SQL = """
SELECT *, count(*) AS copies FROM trades GROUP BY ALL
"""

SPOT_PRICE_SANITY_SQL = """
SELECT signature, slot, transaction_index, instruction_index, market, spot_price_a_in_b, spot_price_b_in_a,
  CAST(spot_price_a_in_b * spot_price_b_in_a AS DECIMAL(38,18)) AS product
FROM trades WHERE spot_price_a_in_b * spot_price_b_in_a < 0.5 OR spot_price_a_in_b * spot_price_b_in_a > 2
"""

FEED_REPLAY_CHECK_SQL = """
WITH d AS (SELECT batch_id, arrived_at, count(*) AS n FROM trade_feed GROUP BY batch_id, arrived_at)
SELECT batch_id, count(*) AS deliveries, min(arrived_at) AS first_arrival, arg_min(n, arrived_at) AS rows_first,
  sum(n) AS rows_total
FROM d GROUP BY batch_id
"""


def inverted_quote_markets(market_prices: DataFrame, oriented: DataFrame) -> DataFrame:
    """Per market: published (direction-based) SOL price against the pool-side oriented one.

    ratio = published / oriented; a market is flagged inverted when the two
    differ by more than a factor of ten either way.  Both inputs are one row
    per market and already partitioned by market, so the join adds no shuffle.
    """
    pub = market_prices.select("market", F.col("price_sol").alias("published_price_sol"))
    ori = oriented.select("market", "token_mint", F.col("price_sol").alias("oriented_price_sol"))
    joined = pub.join(ori, "market")
    ratio = F.when(
        F.col("oriented_price_sol") != 0, F.col("published_price_sol").cast("double") / F.col("oriented_price_sol").cast("double")
    )
    out = joined.select("market", "token_mint", "published_price_sol", "oriented_price_sol", ratio.alias("ratio"))
    inverted = F.coalesce((F.col("ratio") > 10) | (F.col("ratio") < 0.1), F.lit(False))
    return out.withColumn("inverted", inverted)


def feed_arrival_lag(feed_first: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per feed batch (its counted delivery): rows, newest and oldest block time, arrival lag, late rows.

    A row is late when its block time is more than `late_after_seconds`
    before the newest block time of its batch.
    """
    from dexlens.functions.ordering import parse_block_time

    rows = feed_first.select("batch_id", "arrived_at", parse_block_time(F.col("block_timestamp")).alias("t"))
    per = rows.groupBy("batch_id", "arrived_at").agg(
        F.count(F.lit(1)).alias("rows"), F.max("t").alias("newest_block_time"), F.min("t").alias("oldest_block_time")
    )
    late = rows.join(per.select("batch_id", "newest_block_time"), "batch_id").where(
        F.unix_seconds("t") < F.unix_seconds("newest_block_time") - F.lit(late_after_seconds)
    ).groupBy("batch_id").agg(F.count(F.lit(1)).alias("late_rows"))
    return per.join(late, "batch_id", "left").select(
        "batch_id", "arrived_at", "rows", "newest_block_time", "oldest_block_time",
        (F.unix_seconds("arrived_at") - F.unix_seconds("newest_block_time")).cast("bigint").alias("lag_seconds"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


INVERTED_QUOTE_MARKETS_SQL = """
SELECT p.market, o.token_mint, p.price_sol AS published_price_sol, o.price_sol AS oriented_price_sol,
  CASE WHEN o.price_sol <> 0 THEN CAST(p.price_sol AS DOUBLE) / CAST(o.price_sol AS DOUBLE) END AS ratio,
  coalesce(CASE WHEN o.price_sol <> 0 THEN CAST(p.price_sol AS DOUBLE) / CAST(o.price_sol AS DOUBLE) END > 10
        OR CASE WHEN o.price_sol <> 0 THEN CAST(p.price_sol AS DOUBLE) / CAST(o.price_sol AS DOUBLE) END < 0.1, false) AS inverted
FROM market_prices p JOIN oriented o ON p.market = o.market
"""

FEED_ARRIVAL_LAG_SQL = """
WITH r AS (SELECT batch_id, arrived_at, TRY_CAST(substr(block_timestamp, 1, 19) AS TIMESTAMP) AS t FROM feed_rows_first),
p AS (SELECT batch_id, arrived_at, count(*) AS rows, max(t) AS newest_block_time, min(t) AS oldest_block_time
      FROM r GROUP BY batch_id, arrived_at)
SELECT p.batch_id, p.arrived_at, p.rows, p.newest_block_time, p.oldest_block_time,
  CAST(epoch(p.arrived_at) - epoch(p.newest_block_time) AS BIGINT) AS lag_seconds,
  (SELECT count(*) FROM r WHERE r.batch_id = p.batch_id AND epoch(r.t) < epoch(p.newest_block_time) - 3600) AS late_rows
FROM p
"""
