"""Sales matched to the purchases they use up, oldest first.

Laid end to end, the tokens a position bought fill a line, and so do the tokens it sold, except what it sold
beyond its holdings.  A sale draws on the purchases whose stretch of the line it overlaps.  Every overlap
begins where one of the two begins, so carrying the last purchase and the last sale along the line finds all
overlaps without comparing sales with purchases.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.functions.ordering import CHAIN_ORDER
from dexlens.operators.chunked import WHOLE_ROWS, by_size_of_key, cut_into_ranges, with_running

POSITION = ["trader", "token_mint"]
AMOUNT = dec(36, 9)


def token_swaps(normalized: DataFrame) -> DataFrame:
    """Normalized swaps with a direction and a named token, as ``token_mint``."""
    named = normalized.where("trade_direction is not null and other_mint is not null and other_mint <> ''")
    return named.withColumnRenamed("other_mint", "token_mint")


def _on_the_line(swaps: DataFrame, cut: bool, ranges: int | None) -> DataFrame:
    """Each swap with ``low`` and ``high``, its stretch of the position's line, and ``excess``, sold beyond holdings.

    The least balance so far, taken before each swap, is what the position has sold without holding it.
    """
    buy, amount, zero = F.col("trade_direction") == "buy", F.col("token_amount").cast(AMOUNT), F.lit(Decimal(0)).cast(AMOUNT)
    order = [*CHAIN_ORDER, "market", "trade_direction", "volume_sol"]
    rows = swaps.select(*POSITION, *order, "token_amount")
    rows = cut_into_ranges(rows, POSITION, order, ranges) if cut else rows.withColumn("_row", F.monotonically_increasing_id())
    sums = {"bought": ("sum", F.when(buy, amount).otherwise(zero)), "sold": ("sum", F.when(buy, zero).otherwise(amount))}
    rows = with_running(rows, POSITION, order, sums)
    bought, sold = (F.when(is_side, F.col(c).cast(AMOUNT) - amount).otherwise(F.col(c)).cast(AMOUNT) for c, is_side in (("bought", buy), ("sold", ~buy)))
    rows = rows.withColumns({"bought": bought, "sold": sold}).withColumn("balance", (F.col("bought") - F.col("sold")).cast(AMOUNT))
    rows = with_running(rows, POSITION, order, {"least": ("min", F.col("balance"))})
    held = (F.col("balance") - F.col("least")).cast(AMOUNT)
    low = F.when(buy, F.col("bought")).otherwise(F.col("sold") + F.col("least")).cast(AMOUNT)
    used = F.when(buy, amount).otherwise(F.least(amount, held))
    return rows.withColumns({"low": low, "high": (low + used).cast(AMOUNT), "excess": (amount - used).cast(AMOUNT)})


def _matches(swaps: DataFrame, cut: bool, ranges: int | None) -> DataFrame:
    """Per sale and purchase it draws on both swaps and the ``quantity``; without a purchase, what the sale exceeds them by."""
    buy = F.col("trade_direction") == "buy"
    swap = F.struct("low", "high", "signature", F.col("block_timestamp").alias("at"), "volume_sol", "token_amount")
    lines = _on_the_line(swaps, cut, ranges).withColumn("swap", swap)
    laid = F.col("high") > F.col("low")
    points = lines.select(*POSITION, "_row", "low", F.when(buy & laid, F.col("swap")).alias("buy"), F.when(~buy & laid, F.col("swap")).alias("sell"), F.when(F.col("excess") > 0, F.struct("swap", "excess")).alias("beyond"))
    if cut:
        points = cut_into_ranges(points.drop("_row"), POSITION, ["low"], ranges)
    met = with_running(points, POSITION, ["low"], {"last_buy": ("max", F.col("buy")), "last_sell": ("max", F.col("sell"))})
    overlap = F.least("last_buy.high", "last_sell.high") - F.greatest("last_buy.low", "last_sell.low")
    both = F.col("last_buy").isNotNull() & F.col("last_sell").isNotNull() & (overlap > 0) & (F.col("buy").isNotNull() | F.col("sell").isNotNull())
    match = lambda sell, bought, quantity: F.struct(sell.alias("sell"), bought.alias("buy"), quantity.cast(dec(38, 9)).alias("quantity"))
    found = F.array(
        F.when(both, match(F.col("last_sell"), F.col("last_buy"), overlap)),
        F.when(F.col("beyond").isNotNull(), match(F.col("beyond.swap"), F.lit(None).cast(met.schema["last_buy"].dataType), F.col("beyond.excess"))),
    )
    return met.select(*POSITION, F.explode(F.filter(found, lambda m: m.isNotNull())).alias("m")).select(*POSITION, "m.*")


def fifo_gains(normalized: DataFrame, ranges: int | None = None, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """One row per sale and purchase it draws on, with quantity, cost, proceeds and gain in SOL.

    What a sale exceeds all earlier purchases by is one more row without a purchase, cost or gain.  The
    quantities of a sale add up to its amount.  Repeated swaps count each.  Positions of over ``whole_rows`` swaps
    are cut into ranges, or all of them into so many ``ranges`` as given.
    """
    swaps = token_swaps(normalized)
    matched = _matches(swaps, True, ranges) if ranges else by_size_of_key(swaps, POSITION, lambda rows, cut: _matches(rows, cut, None), whole_rows)
    share = lambda side: F.col(f"{side}.volume_sol").cast("double") * F.col("quantity").cast("double") / F.col(f"{side}.token_amount").cast("double")
    return matched.select(
        *POSITION,
        F.col("sell.signature").alias("sell_signature"),
        F.col("sell.at").alias("sold_at"),
        F.col("buy.signature").alias("buy_signature"),
        F.col("buy.at").alias("bought_at"),
        "quantity",
        share("buy").alias("cost_sol"),
        share("sell").alias("proceeds_sol"),
    ).withColumn("gain_sol", F.col("proceeds_sol") - F.col("cost_sol"))
