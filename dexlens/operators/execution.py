"""Swaps that another market of the same token would have filled at a better price.

A market's last price is an offer for a while: from the second after its swap to its next swap or its greatest
age.  Each token's swaps are cut into slices of time, and a slice also gets the swaps before it whose prices may
still be offered.  Its swaps are read in order while the offers of the moment are kept ranked, so no swap is ever
paired with all markets of its token, and a task holds no more than one token's current offers.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import OrderedDict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.ordering import CHAIN_ORDER
from dexlens.operators.lots import token_swaps

#: How much better an offer has to be, as a share of the price paid.
LEAST_GAIN = 1e-9
#: Length of a slice in greatest ages of an offer: one swap in so many is read for the next slice too.
SLICE_AGES = 4


class Offers:
    """The last prices of one token's markets, ranked for either side."""

    def __init__(self, max_age_seconds: int):
        self.max_age_seconds = max_age_seconds
        #: Second and price by market, the oldest first.
        self.last: OrderedDict[str, tuple[int, float]] = OrderedDict()
        #: Score and market, the best last.  A higher score is a better offer: a low price for buyers, a high one for sellers.
        self.ranked: dict[str, list[tuple[float, str]]] = {"buy": [], "sell": []}

    def put(self, second: int, market: str, price: float | None) -> None:
        """Replace the market's offer; without a price above 0 it has none."""
        if market in self.last:
            self.drop(market)
        if price and price > 0:
            self.last[market] = second, price
            insort(self.ranked["buy"], (-price, market))
            insort(self.ranked["sell"], (price, market))

    def drop(self, market: str) -> None:
        _, price = self.last.pop(market)
        for side, score in (("buy", -price), ("sell", price)):
            del self.ranked[side][bisect_left(self.ranked[side], (score, market))]

    def best(self, second: int, market: str, side: str) -> tuple[float, str] | None:
        """Score and market of the best offer that another market makes at this second."""
        while self.last and next(iter(self.last.values()))[0] < second - self.max_age_seconds:
            self.drop(next(iter(self.last)))
        return next((offer for offer in reversed(self.ranked[side][-2:]) if offer[1] != market), None)


def time_slices(swaps: DataFrame, max_age_seconds: int) -> DataFrame:
    """The swaps by token and ``slice`` of time, in chain order; ``asked`` is false where only the price still counts."""
    length = SLICE_AGES * max_age_seconds
    first, last = (F.floor((F.col("second") + later) / length) for later in (0, max_age_seconds))
    sliced = swaps.select("*", F.explode(F.sequence(first, last)).alias("slice")).withColumn("asked", F.col("slice") == first)
    return sliced.repartition("token_mint", "slice").sortWithinPartitions("token_mint", "slice", *CHAIN_ORDER, "price_sol")


def with_best_offers(slices: DataFrame, max_age_seconds: int) -> DataFrame:
    """The asked swaps that another market made an offer for, with ``better_market`` and ``better_price_sol``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = second = None
        for batch in batches:
            found = []
            columns = (batch[c].to_pylist() for c in ("token_mint", "slice", "second", "market", "trade_direction", "price_sol", "asked"))
            for row, (token, part, now, market, side, price, asked) in enumerate(zip(*columns)):
                if place != (token, part):
                    place, second, offers, latest = (token, part), now, Offers(max_age_seconds), {}
                elif second != now:
                    # Swaps of one second are no offers to one another.
                    for m, p in latest.items():
                        offers.put(second, m, p)
                    second, latest = now, {}
                best = offers.best(now, market, side) if asked else None
                if best:
                    found.append((row, best[1], abs(best[0])))
                latest[market] = price
            if found:
                rows, markets, prices = zip(*found)
                kept = batch.take(pa.array(rows)).append_column("better_market", pa.array(markets, batch["market"].type))
                yield kept.append_column("better_price_sol", pa.array(prices, pa.float64()))

    return slices.mapInArrow(read, slices.selectExpr("*", "market as better_market", "price_sol as better_price_sol").schema)


def best_execution(normalized: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """One row per swap that another market's last earlier price would have beaten, with the SOL lost by it.

    Prices are SOL per token.  An offer counts for ``max_age_seconds`` (at least 1); the best is the lowest for a
    buy and the highest for a sell, ties to the greatest market.  Repeated swaps count each; fees and the depth
    of pools play no part.
    """
    if max_age_seconds < 1:
        raise ValueError("max_age_seconds must be at least 1")
    price = F.col("volume_sol").cast("double") / F.col("token_amount").cast("double")
    swaps = token_swaps(normalized.withColumn("price_sol", price)).withColumn("second", F.unix_seconds("block_timestamp"))
    shown = ["signature", "trader", "token_mint", "market", "block_timestamp", "trade_direction", "price_sol"]
    slices = time_slices(swaps.select(*dict.fromkeys([*shown, *CHAIN_ORDER, "token_amount", "second"])), max_age_seconds)
    found = with_best_offers(slices.select(*shown, "token_amount", "second", "slice", "asked"), max_age_seconds)
    gain = F.when(F.col("trade_direction") == "buy", F.col("price_sol") - F.col("better_price_sol")).otherwise(F.col("better_price_sol") - F.col("price_sol"))
    return found.where(gain > F.col("price_sol") * LEAST_GAIN).select(*shown, "better_market", "better_price_sol", (gain * F.col("token_amount").cast("double")).alias("loss_sol"))


# DuckDB check SQL; expects a relation named `normalized`.
BEST_EXECUTION_SQL = """
WITH s AS (
  SELECT *, row_number() OVER () AS swap, CAST(volume_sol AS DOUBLE) / CAST(token_amount AS DOUBLE) AS price,
    struct_pack(block_timestamp, slot, transaction_index, instruction_index, signature, amount_in, amount_out) AS place
  FROM (SELECT * EXCLUDE (price_sol) FROM normalized) WHERE trade_direction IS NOT NULL AND other_mint <> ''),
o AS (
  SELECT a.swap, b.market, arg_max(b.price, b.place) AS price
  FROM s a JOIN s b ON a.other_mint = b.other_mint AND a.market <> b.market AND b.block_timestamp < a.block_timestamp
  GROUP BY a.swap, b.market, a.block_timestamp
  HAVING max(b.block_timestamp) >= a.block_timestamp - INTERVAL 3600 SECOND AND arg_max(b.price, b.place) > 0),
r AS (
  SELECT s.*, o.market AS better_market, o.price AS better,
    row_number() OVER (PARTITION BY s.swap ORDER BY CASE trade_direction WHEN 'buy' THEN o.price ELSE -o.price END, o.market DESC) AS n
  FROM s JOIN o USING (swap))
SELECT signature, trader, other_mint AS token_mint, market, block_timestamp, trade_direction, price AS price_sol,
  better_market, better AS better_price_sol, abs(price - better) * CAST(token_amount AS DOUBLE) AS loss_sol
FROM r WHERE n = 1 AND CASE trade_direction WHEN 'buy' THEN price - better ELSE better - price END > price * 1e-9
"""
