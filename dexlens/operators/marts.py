"""Price and P&L marts, finished from the state tables.

The marts reproduce the published pricing rules, including their known
quirks: market prices follow swap direction rather than pool side, a token's
price comes from its all-time peak-liquidity swap, dollar-anchor amounts
count as SOL, and realized P&L is net cash flow.  Corrected measures live in
``dexlens.operators.corrected`` under their own names.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.anchors import SOL_KIND, USD_KIND, with_anchor_sides
from dexlens.functions.decimals import dec, mean9, mul_exact, mul_round9
from dexlens.functions.sqltext import sql_round9_product
from dexlens.operators.state import MARKET_COLUMNS, TOKEN_COLUMNS


def market_prices(market_state: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per market: latest SOL and USD price of the traded token and liquidity-based caps."""
    sides = with_anchor_sides(market_state.select(*MARKET_COLUMNS), anchors)
    src_sol = F.col("src_kind") == SOL_KIND
    dst_sol = F.col("dst_kind") == SOL_KIND
    zero9 = F.lit(Decimal(0)).cast(dec(20, 9))
    price_sol = (
        F.when(dst_sol, F.col("price_a_in_b")).when(src_sol, F.col("price_b_in_a")).otherwise(zero9).cast(dec(20, 9))
    )
    with_sol = sides.withColumn("price_sol", price_sol)
    price_usd = (
        F.when(F.coalesce(src_sol, F.lit(False)) | F.coalesce(dst_sol, F.lit(False)), mul_exact("price_sol", "sol_usd_price"))
        .when(F.col("src_kind") == USD_KIND, F.col("price_a_in_b").cast(dec(38, 18)))
        .when(F.col("dst_kind") == USD_KIND, F.col("price_b_in_a").cast(dec(38, 18)))
        .otherwise(F.lit(Decimal(0)).cast(dec(38, 18)))
    )
    with_usd = with_sol.withColumn("price_usd", price_usd.cast(dec(38, 18)))
    return with_usd.select(
        *MARKET_COLUMNS,
        "price_sol",
        "price_usd",
        mul_round9("total_liquidity", "price_sol").alias("market_cap_sol"),
        mul_round9(F.col("total_liquidity"), F.col("price_usd")).alias("market_cap_usd"),
    )


def token_prices(token_state: DataFrame) -> DataFrame:
    """Per token: price in SOL and USD and caps, from its all-time peak-liquidity swap."""
    base = token_state.select(*TOKEN_COLUMNS)
    priced = base.select(
        *TOKEN_COLUMNS,
        F.col("price_in_anchor").cast(dec(38, 9)).alias("price_sol"),
        mul_exact("price_in_anchor", "sol_usd_price").alias("price_usd"),
    )
    return priced.select(
        *TOKEN_COLUMNS,
        "price_sol",
        "price_usd",
        mul_round9("max_liquidity", "price_sol").alias("market_cap_sol"),
        mul_round9(F.col("max_liquidity"), F.col("price_usd")).alias("market_cap_usd"),
    )


def _diff(a: str, b: str):
    return (F.col(a).cast(dec(37, 9)) - F.col(b).cast(dec(37, 9))).cast(dec(38, 9))


def positions_with_token_state(trader_state: DataFrame, token_state: DataFrame) -> DataFrame:
    """Positions left-joined to their token's state; every position keeps exactly one row.

    Token state is one row per token, so the join never multiplies rows.  No
    broadcast is forced: adaptive execution broadcasts the token side only
    when its measured size is under the threshold and otherwise keeps a
    sort-merge join, splitting a skewed token's partition.
    """
    prices = token_state.select(
        "token_mint",
        F.col("price_in_anchor").alias("current_price"),
        F.col("sol_usd_price").alias("token_sol_usd_price"),
    )
    return trader_state.join(prices, "token_mint", "left")


def trader_pnl(trader_state: DataFrame, token_state: DataFrame) -> DataFrame:
    """Per position: volumes, net tokens, mean prices, current price, net-cash-flow P&L, status, return."""
    joined = positions_with_token_state(trader_state, token_state)
    avg_buy = F.when(F.col("buy_count") > 0, F.col("buy_price_sum").cast("double") / F.col("buy_count"))
    avg_sell = F.when(F.col("sell_count") > 0, F.col("sell_price_sum").cast("double") / F.col("sell_count"))
    step = joined.select(
        "trader", "token_mint", "trade_count", "total_volume_usd", "tokens_bought", "tokens_sold",
        _diff("tokens_bought", "tokens_sold").alias("net_tokens"),
        avg_buy.alias("avg_buy_price"),
        avg_sell.alias("avg_sell_price"),
        F.col("current_price").cast(dec(38, 9)).alias("current_price"),
        _diff("anchor_received", "anchor_spent").alias("realized_pnl_sol"),
        "token_sol_usd_price", "first_trade", "last_trade",
        mean9("buy_price_sum", "buy_count").alias("_basis"),
    )
    basis = F.col("_basis")
    ret = F.when(
        (F.col("current_price") > 0) & (basis > 0),
        (F.col("current_price").cast("double") - basis.cast("double")) / basis.cast("double") * F.lit(100.0),
    ).otherwise(F.lit(0.0))
    return step.select(
        "trader", "token_mint", "trade_count", "total_volume_usd", "tokens_bought", "tokens_sold", "net_tokens",
        "avg_buy_price", "avg_sell_price", "current_price", "realized_pnl_sol",
        mul_exact("realized_pnl_sol", "token_sol_usd_price").alias("realized_pnl_usd"),
        F.when(F.col("net_tokens") != 0, F.lit("OPEN")).otherwise(F.lit("CLOSED")).alias("position_status"),
        "first_trade", "last_trade",
        F.coalesce(ret, F.lit(0.0)).alias("return_percentage"),
    )


# DuckDB check SQL.  MARKET_PRICES_SQL expects `market_state`, TOKEN_PRICES_SQL `token_state`,
# TRADER_PNL_SQL `trader_state` and `token_state`.
MARKET_PRICES_SQL = f"""
WITH s AS (
  SELECT m.*, sa.kind AS src_kind, da.kind AS dst_kind FROM market_state m
  LEFT JOIN anchor_tokens sa ON m.source_mint = sa.mint
  LEFT JOIN anchor_tokens da ON m.destination_mint = da.mint),
p AS (
  SELECT *, CAST(CASE WHEN dst_kind = 'sol' THEN price_a_in_b WHEN src_kind = 'sol' THEN price_b_in_a ELSE 0 END
                 AS DECIMAL(20,9)) AS price_sol FROM s),
u AS (
  SELECT *, CAST(CASE WHEN src_kind = 'sol' OR dst_kind = 'sol' THEN price_sol * sol_usd_price
                      WHEN src_kind = 'usd' THEN price_a_in_b WHEN dst_kind = 'usd' THEN price_b_in_a ELSE 0 END
                 AS DECIMAL(38,18)) AS price_usd FROM p)
SELECT market, source_mint, destination_mint, price_a_in_b, price_b_in_a, sol_usd_price, total_liquidity,
  last_updated, price_sol, price_usd,
  CAST(round(CAST(total_liquidity AS DECIMAL(38,9)) * price_sol, 9) AS DECIMAL(38,9)) AS market_cap_sol,
  CAST({sql_round9_product('total_liquidity', 'price_usd')} AS DECIMAL(38,9)) AS market_cap_usd
FROM u
"""

TOKEN_PRICES_SQL = f"""
WITH p AS (SELECT *, CAST(price_in_anchor AS DECIMAL(38,9)) AS price_sol,
                  CAST(CAST(price_in_anchor AS DECIMAL(20,9)) * sol_usd_price AS DECIMAL(38,18)) AS price_usd FROM token_state)
SELECT token_mint, best_market, price_in_anchor, sol_usd_price, max_liquidity, last_updated, price_sol, price_usd,
  CAST(round(CAST(max_liquidity AS DECIMAL(38,9)) * CAST(price_sol AS DECIMAL(20,9)), 9) AS DECIMAL(38,9)) AS market_cap_sol,
  CAST({sql_round9_product('max_liquidity', 'price_usd')} AS DECIMAL(38,9)) AS market_cap_usd
FROM p
"""

TRADER_PNL_SQL = """
WITH j AS (
  SELECT t.*, k.price_in_anchor AS current_price, k.sol_usd_price AS token_rate,
    CAST(CAST(CAST(t.buy_price_sum * 1000000000 AS HUGEINT) // NULLIF(t.buy_count, 0) AS DECIMAL(38,0))
         * CAST(0.000000001 AS DECIMAL(9,9)) AS DECIMAL(38,9)) AS basis
  FROM trader_state t LEFT JOIN token_state k ON t.token_mint = k.token_mint)
SELECT trader, token_mint, trade_count, total_volume_usd, tokens_bought, tokens_sold,
  CAST(tokens_bought - tokens_sold AS DECIMAL(38,9)) AS net_tokens, avg_buy_price, avg_sell_price,
  CAST(current_price AS DECIMAL(38,9)) AS current_price,
  CAST(anchor_received - anchor_spent AS DECIMAL(38,9)) AS realized_pnl_sol,
  CAST(CAST(anchor_received - anchor_spent AS DECIMAL(38,9)) * token_rate AS DECIMAL(38,18)) AS realized_pnl_usd,
  CASE WHEN tokens_bought - tokens_sold <> 0 THEN 'OPEN' ELSE 'CLOSED' END AS position_status,
  first_trade, last_trade,
  CASE WHEN current_price > 0 AND basis > 0
       THEN (CAST(current_price AS DOUBLE) - CAST(basis AS DOUBLE)) / CAST(basis AS DOUBLE) * 100 ELSE 0 END
    AS return_percentage
FROM j
"""
