"""Running per-position balances that stay balanced when one position is huge.

A window partitioned by position alone would put every swap of a hot
position into one task.  Instead rows are range-partitioned on
(position, chain order), which cuts a hot position into contiguous chunks of
bounded size.  Each chunk computes its own prefix sums; a small table of
per-chunk totals gives every chunk the sum of the chunks before it, and that
offset is added back.  The chunked rows are checkpointed to the shared
checkpoint folder, which fixes the chunk assignment and cuts lineage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.functions.ordering import CHAIN_ORDER


def running_sums(rows: DataFrame, keys: list[str], order: list[str], deltas: dict[str, str], chunks: int | None = None) -> DataFrame:
    """Add, for each delta column, its running sum over rows of the same key in `order` (ties one by one)."""
    spark = rows.sparkSession
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(chunks, *keys, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_chunk", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(src).over(local_w).alias(f"_run_{name}") for name, src in deltas.items()])
    totals = ranged.groupBy("_chunk", *keys).agg(*[F.sum(src).alias(f"_tot_{name}") for name, src in deltas.items()])
    before_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_chunk", *keys,
        *[F.coalesce(F.sum(f"_tot_{name}").over(before_w), F.lit(Decimal(0))).alias(f"_off_{name}") for name in deltas],
    )
    joined = local.join(offsets, ["_chunk", *keys])
    return joined.select(
        *rows.columns,
        *[
            (F.col(f"_run_{name}").cast(dec(37, 9)) + F.col(f"_off_{name}").cast(dec(37, 9))).cast(dec(38, 9)).alias(name)
            for name in deltas
        ],
    )


def position_running_balance(staged: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per staged swap with a token side: the trader's token balance and SOL flow in that token after it."""
    buy = F.col("trade_direction") == "buy"
    sell = F.col("trade_direction") == "sell"
    zero = F.lit(Decimal(0)).cast(dec(21, 9))
    rows = staged.where(F.col("other_mint").isNotNull() & (F.col("other_mint") != "")).select(
        "trader",
        F.col("other_mint").alias("token_mint"),
        *CHAIN_ORDER[:5],
        "amount_in",
        "amount_out",
        "market",
        "trade_direction",
        F.when(buy, F.col("token_amount")).when(sell, -F.col("token_amount")).otherwise(zero).cast(dec(21, 9)).alias("_dt"),
        F.when(sell, F.col("anchor_amount")).when(buy, -F.col("anchor_amount")).otherwise(zero).cast(dec(21, 9)).alias("_da"),
    )
    order = CHAIN_ORDER + ["market", "trade_direction", "_dt", "_da"]
    out = running_sums(rows, ["trader", "token_mint"], order, {"net_tokens_after": "_dt", "net_anchor_after": "_da"}, chunks)
    return out.select("trader", "token_mint", "block_timestamp", "signature", "market", "net_tokens_after", "net_anchor_after")


POSITION_RUNNING_BALANCE_SQL = """
SELECT trader, other_mint AS token_mint, block_timestamp, signature, market,
  CAST(sum(CASE WHEN trade_direction = 'buy' THEN token_amount WHEN trade_direction = 'sell' THEN -token_amount ELSE 0 END)
       OVER w AS DECIMAL(38,9)) AS net_tokens_after,
  CAST(sum(CASE WHEN trade_direction = 'sell' THEN anchor_amount WHEN trade_direction = 'buy' THEN -anchor_amount ELSE 0 END)
       OVER w AS DECIMAL(38,9)) AS net_anchor_after
FROM staged WHERE other_mint IS NOT NULL AND other_mint <> ''
WINDOW w AS (PARTITION BY trader, other_mint
             ORDER BY block_timestamp, slot, transaction_index, instruction_index, signature, amount_in, amount_out,
                      market, trade_direction
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
