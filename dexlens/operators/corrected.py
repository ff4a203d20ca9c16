"""Corrected measures, kept apart from the published marts and never substituted for them.

* normalized prices and volumes are in true SOL and USD whatever the anchor;
* market prices are oriented by pool side (which side holds the anchor), not
  by swap direction, and caps use token supply instead of summed reserves;
* a token's current price comes from the market with the deepest anchor
  reserve now, not its all-time peak;
* P&L is on an average-cost basis instead of net cash flow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.anchors import SOL_KIND, with_mint_anchor
from dexlens.functions.decimals import dec, div9, div9_wide, mul_exact, mul_round9
from dexlens.functions.ordering import CHAIN_ORDER
from dexlens.functions.sqltext import sql_round9_product

NORMALIZED_COLUMNS = [
    "signature", "slot", "transaction_index", "instruction_index", "trader", "market", "other_mint",
    "anchor_symbol", "price_sol", "price_usd", "volume_sol", "volume_usd",
]


def normalize(staged: DataFrame, anchors: DataFrame) -> DataFrame:
    """Staged rows with anchor_symbol and price and volume in true SOL and USD."""
    tagged = with_mint_anchor(staged.drop("volume_usd"), anchors, "anchor_mint", "_anchor_kind", "anchor_symbol")
    sol = F.col("_anchor_kind") == SOL_KIND
    rate = F.col("sol_usd_price")
    return tagged.select(
        "*",
        F.when(sol, F.col("price_in_anchor")).otherwise(div9_wide("price_in_anchor", rate)).cast(dec(38, 9)).alias("price_sol"),
        F.when(sol, mul_exact("price_in_anchor", rate)).otherwise(F.col("price_in_anchor").cast(dec(38, 18))).cast(dec(38, 18)).alias("price_usd"),
        F.when(sol, F.col("anchor_amount").cast(dec(38, 9))).otherwise(div9("anchor_amount", rate)).cast(dec(38, 9)).alias("volume_sol"),
        F.when(sol, mul_exact("anchor_amount", rate)).otherwise(F.col("anchor_amount").cast(dec(38, 18))).cast(dec(38, 18)).alias("volume_usd"),
    ).drop("_anchor_kind")


def normalized_trades(staged: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per staged swap: executed price and volume in true SOL and USD."""
    return normalize(staged, anchors).select(*NORMALIZED_COLUMNS)


ORIENTED_PAYLOAD = [
    "other_mint", "anchor_symbol", "price_sol", "price_usd", "price_in_anchor", "sol_usd_price",
    "total_liquidity_a", "total_liquidity_b", "total_token_supply_a", "total_token_supply_b",
]


def oriented_market_prices(normalized: DataFrame) -> DataFrame:
    """Per market, from its latest directional swap: token price, anchor reserve in USD, supply-based cap.

    Side a is taken as the anchor side when (liquidity a < liquidity b) equals
    (price in anchor < 1); the rule can err for prices near 1.
    """
    rows = normalized.where(F.col("trade_direction").isNotNull())
    latest = rows.groupBy("market").agg(F.max(F.struct(*[F.col(c) for c in CHAIN_ORDER + ORIENTED_PAYLOAD])).alias("l"))
    flat = latest.select("market", *[F.col(f"l.{c}").alias(c) for c in ["block_timestamp", *ORIENTED_PAYLOAD]])
    a_is_anchor = (F.col("total_liquidity_a") < F.col("total_liquidity_b")) == (F.col("price_in_anchor") < F.lit(1))
    reserve = F.when(a_is_anchor, F.col("total_liquidity_a")).otherwise(F.col("total_liquidity_b"))
    supply = F.when(a_is_anchor, F.col("total_token_supply_b")).otherwise(F.col("total_token_supply_a"))
    wsol = F.col("anchor_symbol") == "WSOL"
    sided = flat.select("*", reserve.alias("_reserve"), supply.cast(dec(20, 9)).alias("token_supply"))
    return sided.select(
        "market",
        F.col("other_mint").alias("token_mint"),
        "anchor_symbol",
        "price_sol",
        "price_usd",
        F.when(wsol, mul_exact("_reserve", "sol_usd_price")).otherwise(F.col("_reserve").cast(dec(38, 18))).cast(dec(38, 18)).alias("anchor_reserve_usd"),
        "token_supply",
        mul_round9(F.col("token_supply"), F.col("price_usd")).alias("market_cap_usd"),
        F.col("block_timestamp").alias("last_updated"),
    )


def current_token_prices(oriented: DataFrame) -> DataFrame:
    """Per token, the quote of its market with the deepest anchor reserve now (ties: latest, then market)."""
    rows = oriented.where(F.col("token_mint").isNotNull() & (F.col("token_mint") != ""))
    pick = rows.groupBy("token_mint").agg(
        F.max(F.struct("anchor_reserve_usd", "last_updated", "market", "price_sol", "price_usd", "market_cap_usd")).alias("b")
    )
    return pick.select(
        "token_mint",
        *[F.col(f"b.{c}").alias(c) for c in ["market", "price_sol", "price_usd", "market_cap_usd", "last_updated"]],
    )


def cost_basis_pnl(normalized: DataFrame, current: DataFrame) -> DataFrame:
    """Per position: average cost and proceeds, realized and unrealized profit in SOL (doubles)."""
    rows = normalized.where(F.col("other_mint").isNotNull() & (F.col("other_mint") != ""))
    buy = F.col("trade_direction") == "buy"
    sell = F.col("trade_direction") == "sell"
    zero = F.lit(Decimal(0))
    agg = rows.groupBy("trader", F.col("other_mint").alias("token_mint")).agg(
        F.sum(F.when(buy, F.col("token_amount")).otherwise(zero)).cast("double").alias("bought"),
        F.sum(F.when(sell, F.col("token_amount")).otherwise(zero)).cast("double").alias("sold"),
        F.sum(F.when(buy, F.col("volume_sol")).otherwise(zero)).cast("double").alias("spend"),
        F.sum(F.when(sell, F.col("volume_sol")).otherwise(zero)).cast("double").alias("proceeds"),
    )
    prices = current.select("token_mint", F.col("price_sol").cast("double").alias("p"))
    joined = agg.join(prices, "token_mint", "left")
    avg_cost = F.when(F.col("bought") != 0, F.col("spend") / F.col("bought"))
    avg_proceeds = F.when(F.col("sold") != 0, F.col("proceeds") / F.col("sold"))
    step = joined.select("*", avg_cost.alias("avg_cost"), avg_proceeds.alias("avg_proceeds"))
    realized = F.when(
        F.col("avg_cost").isNotNull() & F.col("avg_proceeds").isNotNull(),
        F.least("sold", "bought") * (F.col("avg_proceeds") - F.col("avg_cost")),
    ).otherwise(F.lit(0.0))
    held = F.col("bought") - F.col("sold")
    unrealized = F.when(held <= 0, F.lit(0.0)).when(F.col("p").isNotNull(), held * (F.col("p") - F.col("avg_cost")))
    return step.select("trader", "token_mint", "avg_cost", "avg_proceeds", realized.alias("realized_sol"), unrealized.alias("unrealized_sol"))


# DuckDB check SQL; NORMALIZED_SQL expects `staged`, the others the relations named in them.
NORMALIZED_SQL = """
SELECT s.*, a.symbol AS anchor_symbol,
  CAST(CASE WHEN a.kind = 'sol' THEN price_in_anchor
            ELSE CAST(CAST(price_in_anchor * 1000000000 AS HUGEINT) * 1000000000 // CAST(sol_usd_price * 1000000000 AS HUGEINT) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(9,9)) END AS DECIMAL(38,9)) AS price_sol,
  CAST(CASE WHEN a.kind = 'sol' THEN CAST(CAST(price_in_anchor AS DECIMAL(20,9)) * sol_usd_price AS DECIMAL(38,18)) ELSE CAST(price_in_anchor AS DECIMAL(38,18)) END AS DECIMAL(38,18)) AS price_usd,
  CAST(CASE WHEN a.kind = 'sol' THEN anchor_amount
            ELSE CAST(CAST(anchor_amount * 1000000000 AS HUGEINT) * 1000000000 // CAST(sol_usd_price * 1000000000 AS HUGEINT) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(9,9)) END AS DECIMAL(38,9)) AS volume_sol,
  CAST(CASE WHEN a.kind = 'sol' THEN anchor_amount * sol_usd_price ELSE anchor_amount END AS DECIMAL(38,18)) AS volume_usd_n
FROM staged s LEFT JOIN anchor_tokens a ON s.anchor_mint = a.mint
"""

NORMALIZED_TRADES_SQL = """
SELECT signature, slot, transaction_index, instruction_index, trader, market, other_mint, anchor_symbol,
  price_sol, price_usd, volume_sol, volume_usd_n AS volume_usd FROM normalized
"""

ORIENTED_MARKET_PRICES_SQL = """
WITH l AS (
  SELECT market, max(struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in, amount_out,
                                 other_mint, anchor_symbol, price_sol, price_usd, price_in_anchor, sol_usd_price,
                                 total_liquidity_a, total_liquidity_b, total_token_supply_a, total_token_supply_b)) AS r
  FROM normalized WHERE trade_direction IS NOT NULL GROUP BY market),
f AS (SELECT market, r.*, ((r.total_liquidity_a < r.total_liquidity_b) = (r.price_in_anchor < 1)) AS a_anchor FROM l)
SELECT market, other_mint AS token_mint, anchor_symbol, price_sol, price_usd,
  CAST(CASE WHEN anchor_symbol = 'WSOL' THEN (CASE WHEN a_anchor THEN total_liquidity_a ELSE total_liquidity_b END) * sol_usd_price
            ELSE (CASE WHEN a_anchor THEN total_liquidity_a ELSE total_liquidity_b END) END AS DECIMAL(38,18)) AS anchor_reserve_usd,
  CAST(CASE WHEN a_anchor THEN total_token_supply_b ELSE total_token_supply_a END AS DECIMAL(20,9)) AS token_supply,
  CAST({cap} AS DECIMAL(38,9)) AS market_cap_usd,
  block_timestamp AS last_updated
FROM f
"""

CURRENT_TOKEN_PRICES_SQL = """
SELECT token_mint, arg_max(market, k) AS market, arg_max(price_sol, k) AS price_sol, arg_max(price_usd, k) AS price_usd,
  arg_max(market_cap_usd, k) AS market_cap_usd, arg_max(last_updated, k) AS last_updated
FROM (SELECT *, struct_pack(anchor_reserve_usd, last_updated, market) AS k FROM oriented
      WHERE token_mint IS NOT NULL AND token_mint <> '')
GROUP BY token_mint
"""

COST_BASIS_PNL_SQL = """
WITH a AS (
  SELECT trader, other_mint AS token_mint,
    CAST(coalesce(sum(token_amount) FILTER (WHERE trade_direction = 'buy'), 0) AS DOUBLE) AS bought,
    CAST(coalesce(sum(token_amount) FILTER (WHERE trade_direction = 'sell'), 0) AS DOUBLE) AS sold,
    CAST(coalesce(sum(volume_sol) FILTER (WHERE trade_direction = 'buy'), 0) AS DOUBLE) AS spend,
    CAST(coalesce(sum(volume_sol) FILTER (WHERE trade_direction = 'sell'), 0) AS DOUBLE) AS proceeds
  FROM normalized WHERE other_mint IS NOT NULL AND other_mint <> '' GROUP BY trader, other_mint),
b AS (SELECT a.*, CAST(c.price_sol AS DOUBLE) AS p,
        CASE WHEN bought <> 0 THEN spend / bought END AS avg_cost,
        CASE WHEN sold <> 0 THEN proceeds / sold END AS avg_proceeds
      FROM a LEFT JOIN current_prices c ON a.token_mint = c.token_mint)
SELECT trader, token_mint, avg_cost, avg_proceeds,
  CASE WHEN avg_cost IS NOT NULL AND avg_proceeds IS NOT NULL THEN least(sold, bought) * (avg_proceeds - avg_cost) ELSE 0 END AS realized_sol,
  CASE WHEN bought - sold <= 0 THEN 0 WHEN p IS NOT NULL THEN (bought - sold) * (p - avg_cost) END AS unrealized_sol
FROM b
"""

ORIENTED_MARKET_PRICES_SQL = ORIENTED_MARKET_PRICES_SQL.replace(
    "{cap}",
    sql_round9_product("CASE WHEN a_anchor THEN total_token_supply_b ELSE total_token_supply_a END", "price_usd"),
)
