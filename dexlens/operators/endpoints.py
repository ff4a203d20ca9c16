"""The five API answers, computed for every key at once.

A lookup of one key is a filter on these results; Catalyst pushes such a
filter through the marts down to the state scan.  Keys compare exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.anchors import inline_anchors, with_anchor_sides
from dexlens.functions.decimals import dec

QUOTE_COLUMNS = ["mint", "market", "priceSol", "priceUsd", "marketCapSol", "marketCapUsd"]


def _quote(mint, market) -> list:
    return [
        mint.alias("mint"),
        market.alias("market"),
        F.col("price_sol").cast(dec(38, 9)).alias("priceSol"),
        F.col("price_usd").cast(dec(38, 18)).alias("priceUsd"),
        F.col("market_cap_sol").cast(dec(38, 9)).alias("marketCapSol"),
        F.col("market_cap_usd").cast(dec(38, 9)).alias("marketCapUsd"),
    ]


def _traded_mint():
    return F.when(F.col("src_kind").isNotNull(), F.col("destination_mint")).otherwise(F.col("source_mint"))


def market_price_quotes(market_prices: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every market's quote: the traded mint, SOL and USD price and market caps."""
    sides = with_anchor_sides(market_prices, anchors)
    return sides.select(*_quote(_traded_mint(), F.col("market")))


def token_price_quotes(token_prices: DataFrame) -> DataFrame:
    """Every token's quote from its best market."""
    return token_prices.select(*_quote(F.col("token_mint"), F.col("best_market")))


def pair_price_quotes(market_prices: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per unordered mint pair with an anchor: the quote of its deepest market by latest liquidity.

    One aggregate with a map-side partial step; ties go to the greatest market.
    """
    sides = with_anchor_sides(market_prices, anchors).where(
        F.col("src_kind").isNotNull() | F.col("dst_kind").isNotNull()
    )
    keyed = sides.select(
        F.least("source_mint", "destination_mint").alias("mint_low"),
        F.greatest("source_mint", "destination_mint").alias("mint_high"),
        F.struct(
            "total_liquidity", "market", _traded_mint().alias("mint"), "price_sol", "price_usd",
            "market_cap_sol", "market_cap_usd",
        ).alias("q"),
    )
    best = keyed.groupBy("mint_low", "mint_high").agg(F.max("q").alias("q"))
    return best.select(
        "mint_low", "mint_high",
        F.col("q.mint").alias("mint"),
        F.col("q.market").alias("market"),
        F.col("q.price_sol").cast(dec(38, 9)).alias("priceSol"),
        F.col("q.price_usd").cast(dec(38, 18)).alias("priceUsd"),
        F.col("q.market_cap_sol").cast(dec(38, 9)).alias("marketCapSol"),
        F.col("q.market_cap_usd").cast(dec(38, 9)).alias("marketCapUsd"),
    )


def pair_price_lookup(market_prices: DataFrame, anchors: DataFrame, mint_a: str, mint_b: str) -> DataFrame:
    """The quote for one pair of mints, in either order, from its deepest market; at most one row.

    Raises ValueError when neither mint is an anchor.
    """
    inline = inline_anchors(anchors)
    if inline is not None:
        anchored = mint_a in inline.mints or mint_b in inline.mints
    else:
        anchored = anchors.where(F.col("mint").isin([mint_a, mint_b])).limit(1).count() > 0
    if not anchored:
        raise ValueError(f"neither {mint_a!r} nor {mint_b!r} is an anchor mint")
    forward = (F.col("source_mint") == F.lit(mint_a)) & (F.col("destination_mint") == F.lit(mint_b))
    backward = (F.col("source_mint") == F.lit(mint_b)) & (F.col("destination_mint") == F.lit(mint_a))
    matches = with_anchor_sides(market_prices.where(forward | backward), anchors)
    top = matches.orderBy(F.col("total_liquidity").desc(), F.col("market").desc()).limit(1)
    return top.select(*_quote(_traded_mint(), F.col("market")))


def trader_summary(staged: DataFrame) -> DataFrame:
    """Per trader: buys, sells, anchor volume (counted as SOL) and USD volume over all staged swaps."""
    return staged.groupBy("trader").agg(
        F.count_if(F.col("trade_direction") == "buy").alias("buys"),
        F.count_if(F.col("trade_direction") == "sell").alias("sells"),
        F.sum("anchor_amount").cast(dec(38, 9)).alias("volumeSol"),
        F.sum("volume_usd").cast(dec(38, 18)).alias("volumeUsd"),
    )


def trader_summary_lookup(staged: DataFrame, trader: str) -> DataFrame:
    """One trader's summary; an unknown trader answers one row of zeros."""
    rows = staged.where(F.col("trader") == F.lit(trader))
    return rows.agg(
        F.coalesce(F.count_if(F.col("trade_direction") == "buy"), F.lit(0)).cast("bigint").alias("buys"),
        F.coalesce(F.count_if(F.col("trade_direction") == "sell"), F.lit(0)).cast("bigint").alias("sells"),
        F.coalesce(F.sum("anchor_amount"), F.lit(Decimal(0))).cast(dec(38, 9)).alias("volumeSol"),
        F.coalesce(F.sum("volume_usd"), F.lit(Decimal(0))).cast(dec(38, 18)).alias("volumeUsd"),
    )


def position_pnl(trader_pnl: DataFrame) -> DataFrame:
    """Every position's realized profit in SOL and USD."""
    return trader_pnl.select(
        "trader", "token_mint",
        F.col("realized_pnl_sol").alias("realizedPnlSol"),
        F.col("realized_pnl_usd").alias("realizedPnlUsd"),
    )


def mart_preview(market_prices: DataFrame, n: int = 1) -> DataFrame:
    """A few rows of the market price mart; which ones is left open."""
    return market_prices.limit(n)


MARKET_PRICE_QUOTES_SQL = """
SELECT CASE WHEN sa.mint IS NOT NULL THEN m.destination_mint ELSE m.source_mint END AS mint, m.market,
  CAST(price_sol AS DECIMAL(38,9)) AS priceSol, CAST(price_usd AS DECIMAL(38,18)) AS priceUsd,
  market_cap_sol AS marketCapSol, market_cap_usd AS marketCapUsd
FROM market_prices m LEFT JOIN anchor_tokens sa ON m.source_mint = sa.mint
"""

TOKEN_PRICE_QUOTES_SQL = """
SELECT token_mint AS mint, best_market AS market, price_sol AS priceSol, price_usd AS priceUsd,
  market_cap_sol AS marketCapSol, market_cap_usd AS marketCapUsd
FROM token_prices
"""

PAIR_PRICE_QUOTES_SQL = """
WITH c AS (
  SELECT least(source_mint, destination_mint) AS mint_low, greatest(source_mint, destination_mint) AS mint_high,
    CASE WHEN sa.mint IS NOT NULL THEN m.destination_mint ELSE m.source_mint END AS mint, m.*,
    row_number() OVER (PARTITION BY least(source_mint, destination_mint), greatest(source_mint, destination_mint)
                       ORDER BY total_liquidity DESC, market DESC) AS rn
  FROM market_prices m
  LEFT JOIN anchor_tokens sa ON m.source_mint = sa.mint
  LEFT JOIN anchor_tokens da ON m.destination_mint = da.mint
  WHERE sa.mint IS NOT NULL OR da.mint IS NOT NULL)
SELECT mint_low, mint_high, mint, market, CAST(price_sol AS DECIMAL(38,9)) AS priceSol,
  CAST(price_usd AS DECIMAL(38,18)) AS priceUsd, market_cap_sol AS marketCapSol, market_cap_usd AS marketCapUsd
FROM c WHERE rn = 1
"""

TRADER_SUMMARY_SQL = """
SELECT trader, count(*) FILTER (WHERE trade_direction = 'buy') AS buys,
  count(*) FILTER (WHERE trade_direction = 'sell') AS sells,
  CAST(sum(anchor_amount) AS DECIMAL(38,9)) AS volumeSol, CAST(sum(volume_usd) AS DECIMAL(38,18)) AS volumeUsd
FROM staged GROUP BY trader
"""

POSITION_PNL_SQL = """
SELECT trader, token_mint, realized_pnl_sol AS realizedPnlSol, realized_pnl_usd AS realizedPnlUsd FROM trader_pnl
"""
