"""Declared schemas of the swap tables and the column types of every published relation."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(20, 9)

# The 21 trade columns in their source order.
TRADE_COLUMNS = [
    ("signature", T.StringType()),
    ("trader", T.StringType()),
    ("slot", T.LongType()),
    ("transaction_index", T.LongType()),
    ("instruction_index", T.LongType()),
    ("market", T.StringType()),
    ("dex", T.StringType()),
    ("source_mint", T.StringType()),
    ("destination_mint", T.StringType()),
    ("source_vault", T.StringType()),
    ("destination_vault", T.StringType()),
    ("amount_in", DEC),
    ("amount_out", DEC),
    ("spot_price_a_in_b", DEC),
    ("spot_price_b_in_a", DEC),
    ("sol_usd_price", DEC),
    ("total_liquidity_a", DEC),
    ("total_liquidity_b", DEC),
    ("total_token_supply_a", DEC),
    ("total_token_supply_b", DEC),
    ("block_timestamp", T.StringType()),
]
TRADE_NAMES = [name for name, _ in TRADE_COLUMNS]
DECIMAL_NAMES = [name for name, dtype in TRADE_COLUMNS if isinstance(dtype, T.DecimalType)]
INTEGER_NAMES = ["slot", "transaction_index", "instruction_index"]

TRADES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRADE_COLUMNS])

FEED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), True), T.StructField("arrived_at", T.TimestampType(), True)]
    + list(TRADES_SCHEMA.fields)
)

TRADE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

ANCHOR_SCHEMA = T.StructType(
    [
        T.StructField("mint", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
    ]
)


def ddl(spec: str) -> list[tuple[str, str]]:
    """Split 'a string, b decimal(20,9)' into [(name, type)], commas inside parentheses kept."""
    out, depth, cur = [], 0, ""
    for ch in spec:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return [tuple(item.split(" ", 1)) for item in out]


# Declared output columns of the four published relations, checked by column_types.
STAGED_TYPES = ddl(
    "signature string, trader string, slot bigint, transaction_index bigint, instruction_index bigint, "
    "market string, dex string, source_mint string, destination_mint string, amount_in decimal(20,9), "
    "amount_out decimal(20,9), spot_price_a_in_b decimal(20,9), spot_price_b_in_a decimal(20,9), "
    "sol_usd_price decimal(20,9), total_liquidity_a decimal(20,9), total_liquidity_b decimal(20,9), "
    "total_token_supply_a decimal(20,9), total_token_supply_b decimal(20,9), block_timestamp timestamp, "
    "anchor_mint string, other_mint string, trade_direction string, anchor_amount decimal(20,9), "
    "token_amount decimal(20,9), price_in_anchor decimal(38,9), volume_usd decimal(38,18), "
    "total_liquidity decimal(38,9)"
)
MARKET_STATE_TYPES = ddl(
    "market string, source_mint string, destination_mint string, price_a_in_b decimal(20,9), "
    "price_b_in_a decimal(20,9), sol_usd_price decimal(20,9), total_liquidity decimal(38,9), "
    "last_updated timestamp"
)
TOKEN_STATE_TYPES = ddl(
    "token_mint string, best_market string, price_in_anchor decimal(38,9), sol_usd_price decimal(20,9), "
    "max_liquidity decimal(38,9), last_updated timestamp"
)
TRADER_STATE_TYPES = ddl(
    "trader string, token_mint string, trade_count bigint, total_volume_usd decimal(38,18), "
    "tokens_bought decimal(38,9), tokens_sold decimal(38,9), anchor_spent decimal(38,9), "
    "anchor_received decimal(38,9), buy_count bigint, sell_count bigint, avg_buy_price double, "
    "avg_sell_price double, first_trade timestamp, last_trade timestamp"
)
MARKET_PRICES_TYPES = MARKET_STATE_TYPES + ddl(
    "price_sol decimal(20,9), price_usd decimal(38,18), market_cap_sol decimal(38,9), market_cap_usd decimal(38,9)"
)
TOKEN_PRICES_TYPES = TOKEN_STATE_TYPES + ddl(
    "price_sol decimal(38,9), price_usd decimal(38,18), market_cap_sol decimal(38,9), market_cap_usd decimal(38,9)"
)
TRADER_PNL_TYPES = ddl(
    "trader string, token_mint string, trade_count bigint, total_volume_usd decimal(38,18), "
    "tokens_bought decimal(38,9), tokens_sold decimal(38,9), net_tokens decimal(38,9), "
    "avg_buy_price double, avg_sell_price double, current_price decimal(38,9), "
    "realized_pnl_sol decimal(38,9), realized_pnl_usd decimal(38,18), position_status string, "
    "first_trade timestamp, last_trade timestamp, return_percentage double"
)
QUOTE_TYPES = ddl(
    "mint string, market string, priceSol decimal(38,9), priceUsd decimal(38,18), "
    "marketCapSol decimal(38,9), marketCapUsd decimal(38,9)"
)

PUBLISHED_TYPES = {
    "staged_trades": STAGED_TYPES,
    "market_prices": MARKET_PRICES_TYPES,
    "token_prices": TOKEN_PRICES_TYPES,
    "trader_pnl": TRADER_PNL_TYPES,
}
