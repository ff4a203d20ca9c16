"""Staging: keep valid anchored swaps and derive per-swap measures.

One narrow, shuffle-free projection over the trades scan.  The anchor test is
inlined as ``IN`` literals so that it, and the positive-amount test, reach the
Parquet reader as pushed filters.  Repeated rows are kept, as the source
keeps them; deduplication is a separate, explicit operator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.anchors import SOL_KIND, USD_KIND, anchored_filter, with_anchor_sides
from dexlens.functions.decimals import dec, div9, mul_exact
from dexlens.functions.ordering import parse_block_time
from dexlens.functions.sqltext import sql_div9
from dexlens.schema import TRADE_NAMES

PASSTHROUGH = [
    "signature", "trader", "slot", "transaction_index", "instruction_index", "market",
]
AFTER_DEX = [
    "source_mint", "destination_mint", "amount_in", "amount_out", "spot_price_a_in_b",
    "spot_price_b_in_a", "sol_usd_price", "total_liquidity_a", "total_liquidity_b",
    "total_token_supply_a", "total_token_supply_b",
]


def clean_dex(col):
    """Exchange name with every double quote removed; case and spaces are kept."""
    return F.translate(col, '"', "")


_STAGED_COLUMNS: dict[int, list] = {}


def _staged_columns() -> list:
    """The staged projection over a frame carrying src_kind and dst_kind.

    The expressions depend on column names only, so they are built once per
    Spark context and reused by every staging plan.
    """
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    if key in _STAGED_COLUMNS:
        return _STAGED_COLUMNS[key]
    src_anchor = F.col("src_kind").isNotNull()
    dst_anchor = F.col("dst_kind").isNotNull()
    direction = F.when(src_anchor & ~dst_anchor, F.lit("buy")).when(dst_anchor & ~src_anchor, F.lit("sell"))
    anchor_kind = F.when(src_anchor, F.col("src_kind")).otherwise(F.col("dst_kind"))
    anchor_amount = F.when(src_anchor, F.col("amount_in")).otherwise(F.col("amount_out"))
    token_amount = F.when(src_anchor, F.col("amount_out")).otherwise(F.col("amount_in"))
    zero9 = F.lit(Decimal("0")).cast(dec(38, 9))
    price = (
        F.when(direction == "buy", div9("amount_in", "amount_out"))
        .when(direction == "sell", div9("amount_out", "amount_in"))
        .otherwise(zero9)
    )
    volume = (
        F.when(anchor_kind == SOL_KIND, mul_exact(anchor_amount, F.col("sol_usd_price")))
        .when(anchor_kind == USD_KIND, anchor_amount.cast(dec(38, 18)))
        .otherwise(F.lit(Decimal("0")).cast(dec(38, 18)))
    )
    cols = [
        *[F.col(c) for c in PASSTHROUGH],
        clean_dex(F.col("dex")).alias("dex"),
        *[F.col(c) for c in AFTER_DEX],
        parse_block_time(F.col("block_timestamp")).alias("block_timestamp"),
        F.when(src_anchor, F.col("source_mint")).otherwise(F.col("destination_mint")).alias("anchor_mint"),
        F.when(src_anchor, F.col("destination_mint")).otherwise(F.col("source_mint")).alias("other_mint"),
        direction.alias("trade_direction"),
        anchor_amount.cast(dec(20, 9)).alias("anchor_amount"),
        token_amount.cast(dec(20, 9)).alias("token_amount"),
        price.cast(dec(38, 9)).alias("price_in_anchor"),
        volume.cast(dec(38, 18)).alias("volume_usd"),
        (F.col("total_liquidity_a") + F.col("total_liquidity_b")).cast(dec(38, 9)).alias("total_liquidity"),
    ]
    _STAGED_COLUMNS.clear()
    _STAGED_COLUMNS[key] = cols
    return cols


def stage_trades(trades: DataFrame, anchors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid anchored swaps with direction, anchor and token amounts, price, USD volume and liquidity.

    Columns named in `keep` (such as a feed's batch_id) are carried through in front.
    """
    pushed = anchored_filter(anchors)
    valid = trades.where((F.col("amount_in") > 0) & (F.col("amount_out") > 0))
    if pushed is not None:
        valid = valid.where(pushed)
    sides = with_anchor_sides(valid, anchors).where(
        F.col("src_kind").isNotNull() | F.col("dst_kind").isNotNull()
    )
    return sides.select(*[F.col(c) for c in keep], *_staged_columns())


def rejected_trades(trades: DataFrame, anchors: DataFrame) -> DataFrame:
    """Trades that staging drops, unchanged, with the reason: zero_amount or no_anchor.

    A NULL amount fails the positive test as well and is reported as zero_amount.
    """
    sides = with_anchor_sides(trades, anchors)
    positive = (F.col("amount_in") > 0) & (F.col("amount_out") > 0)
    anchored = F.col("src_kind").isNotNull() | F.col("dst_kind").isNotNull()
    reason = F.when(~F.coalesce(positive, F.lit(False)), F.lit("zero_amount")).when(~anchored, F.lit("no_anchor"))
    return sides.select(*TRADE_NAMES, reason.alias("reason")).where(F.col("reason").isNotNull())


def staged_sql(source: str = "trades") -> str:
    """DuckDB check SQL of staging over a table named `source`."""
    buy = "(sa.mint IS NOT NULL AND da.mint IS NULL)"
    sell = "(da.mint IS NOT NULL AND sa.mint IS NULL)"
    return f"""
SELECT t.signature, t.trader, t.slot, t.transaction_index, t.instruction_index, t.market,
  replace(t.dex, '"', '') AS dex, t.source_mint, t.destination_mint, t.amount_in, t.amount_out,
  t.spot_price_a_in_b, t.spot_price_b_in_a, t.sol_usd_price, t.total_liquidity_a, t.total_liquidity_b,
  t.total_token_supply_a, t.total_token_supply_b,
  TRY_CAST(substr(t.block_timestamp, 1, 19) AS TIMESTAMP) AS block_timestamp,
  CASE WHEN sa.mint IS NOT NULL THEN t.source_mint ELSE t.destination_mint END AS anchor_mint,
  CASE WHEN sa.mint IS NOT NULL THEN t.destination_mint ELSE t.source_mint END AS other_mint,
  CASE WHEN {buy} THEN 'buy' WHEN {sell} THEN 'sell' END AS trade_direction,
  CASE WHEN sa.mint IS NOT NULL THEN t.amount_in ELSE t.amount_out END AS anchor_amount,
  CASE WHEN sa.mint IS NOT NULL THEN t.amount_out ELSE t.amount_in END AS token_amount,
  CAST(CASE WHEN {buy} THEN {sql_div9('t.amount_in', 't.amount_out')}
            WHEN {sell} THEN {sql_div9('t.amount_out', 't.amount_in')}
            ELSE 0 END AS DECIMAL(38,9)) AS price_in_anchor,
  CAST(CASE WHEN coalesce(sa.kind, da.kind) = 'sol'
            THEN (CASE WHEN sa.mint IS NOT NULL THEN t.amount_in ELSE t.amount_out END) * t.sol_usd_price
            WHEN coalesce(sa.kind, da.kind) = 'usd'
            THEN (CASE WHEN sa.mint IS NOT NULL THEN t.amount_in ELSE t.amount_out END)
            ELSE 0 END AS DECIMAL(38,18)) AS volume_usd,
  CAST(t.total_liquidity_a + t.total_liquidity_b AS DECIMAL(38,9)) AS total_liquidity
FROM {source} t
LEFT JOIN anchor_tokens sa ON t.source_mint = sa.mint
LEFT JOIN anchor_tokens da ON t.destination_mint = da.mint
WHERE t.amount_in > 0 AND t.amount_out > 0 AND (sa.mint IS NOT NULL OR da.mint IS NOT NULL)
"""


STAGE_TRADES_SQL = staged_sql()

REJECTED_TRADES_SQL = """
SELECT t.*, CASE WHEN NOT coalesce(t.amount_in > 0 AND t.amount_out > 0, false) THEN 'zero_amount'
                 ELSE 'no_anchor' END AS reason
FROM trades t
LEFT JOIN anchor_tokens sa ON t.source_mint = sa.mint
LEFT JOIN anchor_tokens da ON t.destination_mint = da.mint
WHERE NOT coalesce(t.amount_in > 0 AND t.amount_out > 0, false) OR (sa.mint IS NULL AND da.mint IS NULL)
"""
