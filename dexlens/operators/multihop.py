"""Prices for tokens that never trade against an anchor, found by walking swap paths.

Each market contributes one edge: the executed rate of its latest valid swap
(chain order), usable in both directions.  Anchors start priced (WSOL at 1
SOL, dollar anchors at 1 / the SOL rate of their latest swap) and tokens
with an anchored market take their latest anchored price in true SOL.  Each
round prices every unpriced token next to a priced one, through its deepest
such market (ties: fewer hops, then market), and stops when a round adds
nothing.  Only tokens priced in the last
round can reach new ones, so a round joins the edge table (one row per market)
with those alone; each round is checkpointed, so
lineage stays short however long the paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.anchors import SOL_KIND, with_mint_anchor
from dexlens.functions.ordering import CHAIN_ORDER
from dexlens.operators.corrected import normalize
from dexlens.operators.staging import stage_trades


def market_edges(trades: DataFrame) -> DataFrame:
    """Per market and direction, the multiplier taking a price of `from_mint` to one of `to_mint`.

    A swap paying amount_in of the source for amount_out of the destination
    values them equally, so P(destination) = P(source) * amount_in / amount_out.
    """
    valid = trades.where((F.col("amount_in") > 0) & (F.col("amount_out") > 0) & F.col("source_mint").isNotNull()
                         & F.col("destination_mint").isNotNull() & (F.col("source_mint") != "") & (F.col("destination_mint") != ""))
    rows = valid.select(
        "market", "source_mint", "destination_mint",
        F.col("block_timestamp").alias("_ts"),
        *[c for c in CHAIN_ORDER[1:]],
        (F.col("total_liquidity_a") + F.col("total_liquidity_b")).cast("double").alias("liquidity"),
    )
    latest = rows.groupBy("market").agg(
        F.max(F.struct("_ts", *CHAIN_ORDER[1:], "source_mint", "destination_mint", "liquidity")).alias("l")
    )
    one = latest.select(
        "market",
        F.col("l.source_mint").alias("src"),
        F.col("l.destination_mint").alias("dst"),
        (F.col("l.amount_in").cast("double") / F.col("l.amount_out").cast("double")).alias("rate"),
        F.col("l.liquidity").alias("liquidity"),
    )
    forward = one.select("market", F.col("src").alias("from_mint"), F.col("dst").alias("to_mint"),
                         F.col("rate").alias("mult"), "liquidity")
    backward = one.select("market", F.col("dst").alias("from_mint"), F.col("src").alias("to_mint"),
                          (F.lit(1.0) / F.col("rate")).alias("mult"), "liquidity")
    return forward.unionByName(backward)


def seed_prices(trades: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hop-0 anchors and hop-1 tokens with an anchored market, priced in true SOL."""
    staged = stage_trades(trades, anchors)
    normalized = normalize(staged, anchors).where(F.col("trade_direction").isNotNull())
    tokens = normalized.groupBy(F.col("other_mint").alias("token_mint")).agg(
        F.max(F.struct(*CHAIN_ORDER, F.col("price_sol").cast("double").alias("p"), "market")).alias("l")
    ).select("token_mint", F.col("l.p").alias("price_sol"), F.lit(1).alias("hops"), F.col("l.market").alias("via_market"))
    tagged = with_mint_anchor(staged, anchors, "anchor_mint", "_kind", "_symbol")
    anchor_rows = tagged.groupBy(F.col("anchor_mint").alias("token_mint"), "_kind").agg(
        F.max(F.struct(*CHAIN_ORDER, F.col("sol_usd_price").cast("double").alias("r"))).alias("l")
    ).select(
        "token_mint",
        F.when(F.col("_kind") == SOL_KIND, F.lit(1.0)).otherwise(F.lit(1.0) / F.col("l.r")).alias("price_sol"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via_market"),
    )
    seeds = anchor_rows.unionByName(tokens.join(anchor_rows.select("token_mint"), "token_mint", "left_anti"))
    return seeds.where(F.col("token_mint").isNotNull() & (F.col("token_mint") != ""))


def multi_hop_token_prices(trades: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per reachable token: price in SOL, hops from an anchor and the market of the last hop."""
    edges = market_edges(trades).checkpoint()
    priced = seed_prices(trades, anchors).checkpoint()
    newest = priced
    while True:
        reach = edges.join(
            newest.select(F.col("token_mint").alias("from_mint"), F.col("price_sol").alias("from_price"), F.col("hops").alias("from_hops")),
            "from_mint",
        ).join(priced.select(F.col("token_mint").alias("to_mint")), "to_mint", "left_anti")
        best = reach.groupBy("to_mint").agg(
            F.max(F.struct("liquidity", (-F.col("from_hops")).alias("nh"), "market", "from_price", "mult", "from_hops")).alias("b")
        )
        new = best.select(
            F.col("to_mint").alias("token_mint"),
            (F.col("b.from_price") * F.col("b.mult")).alias("price_sol"),
            (F.col("b.from_hops") + 1).alias("hops"),
            F.col("b.market").alias("via_market"),
        ).checkpoint()
        if new.isEmpty():
            break
        newest = new
        priced = priced.unionByName(new).checkpoint()
    return priced.select("token_mint", "price_sol", F.col("hops").cast("int").alias("hops"), "via_market")
