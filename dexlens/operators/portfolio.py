"""What traders hold, valued at the end of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.functions.ordering import CHAIN_ORDER
from dexlens.functions.timeparts import utc_day
from dexlens.operators.lots import token_swaps


def _until_next(rows: DataFrame, keys: list[str], last_day) -> DataFrame:
    """Each row of a key once for every day from its own to the one before the key's next row."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = rows.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date")))
    return until.withColumn("day", F.explode(F.sequence("day", "_until"))).drop("_until")


def daily_portfolio_value(normalized: DataFrame) -> DataFrame:
    """Per trader and UTC day, from the trader's first swap to the newest day of all: ``tokens_held``, their
    ``value_sol`` and ``net_flow_sol``, sales minus purchases so far.

    A token counts while more of it was bought than sold, at the price of its latest swap by anyone.  Swaps are
    added up by day before any window, so that a window holds one row a day.
    """
    swaps = token_swaps(normalized).withColumn("day", utc_day(F.col("block_timestamp")))
    last_day = swaps.agg(F.max("day")).first()[0]
    buy, tokens, sol = F.col("trade_direction") == "buy", F.col("token_amount").cast(dec(28, 9)), F.col("volume_sol").cast(dec(28, 9))
    daily = swaps.groupBy("trader", "token_mint", "day").agg(
        F.sum(F.when(buy, tokens).otherwise(-tokens)).alias("tokens"), F.sum(F.when(buy, -sol).otherwise(sol)).alias("flow")
    )
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily.select("trader", "token_mint", "day", F.sum("tokens").over(so_far("trader", "token_mint")).alias("balance"))
    held = _until_next(balances, ["trader", "token_mint"], last_day).where("balance > 0")

    latest = F.max(F.struct(*CHAIN_ORDER, "market", "price_sol"))["price_sol"]
    prices = _until_next(swaps.groupBy("token_mint", "day").agg(latest.alias("price")), ["token_mint"], last_day)
    value = F.col("balance").cast("double") * F.col("price").cast("double")
    values = held.join(prices, ["token_mint", "day"]).groupBy("trader", "day").agg(F.count("*").alias("tokens_held"), F.sum(value).alias("value_sol"))

    flows = daily.groupBy("trader", "day").agg(F.sum("flow").alias("flow"))
    flows = flows.select("trader", "day", F.sum("flow").over(so_far("trader")).cast(dec(38, 9)).alias("net_flow_sol"))
    days = _until_next(flows, ["trader"], last_day)
    return days.join(values, ["trader", "day"], "left").select(
        "trader", "day", F.coalesce("tokens_held", F.lit(0)).alias("tokens_held"), F.coalesce("value_sol", F.lit(0.0)).alias("value_sol"), "net_flow_sol"
    )
