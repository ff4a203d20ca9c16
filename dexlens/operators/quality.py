"""Data tests and integrity checks over staging, states and marts.

Each relation is scanned once for all its NULL and accepted-value tests (one
aggregate of conditional counts); each uniqueness test is one grouped count
with a map-side partial step.  Results are counts, never the failing rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.functions.ordering import parse_block_time, utc_time

NOT_NULL = {
    "staged_trades": ["signature", "trader", "market", "anchor_mint", "other_mint", "volume_usd", "block_timestamp"],
    "trader_state": ["trader", "token_mint"],
    "market_state": ["market"],
    "token_state": ["token_mint", "last_updated"],
    "trader_pnl": ["trader", "token_mint"],
    "market_prices": ["market", "price_usd"],
    "token_prices": ["token_mint", "price_usd"],
}
UNIQUE = {"market_state": "market", "token_state": "token_mint", "market_prices": "market", "token_prices": "token_mint"}
POSITION_STATUSES = ["OPEN", "CLOSED"]
REPORT_ORDER = ["staged_trades", "trader_state", "market_state", "token_state", "trader_pnl", "market_prices", "token_prices"]


def _unique_failures(df: DataFrame, col: str) -> DataFrame:
    dup = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures"))


ROW_COUNT = "row_count"


def quality_report(relations: dict[str, DataFrame], anchor_mints: list[str], with_row_counts: bool = False) -> DataFrame:
    """The 24 declared tests: relation, column_name, test, failures (rows or duplicated values).

    With `with_row_counts`, the same single pass over each relation also
    yields a (relation, '*', 'row_count', rows) row, so a build can report
    its layer sizes without scanning again.
    """
    parts = []
    for rel in REPORT_ORDER:
        df = relations[rel]
        checks = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in NOT_NULL[rel]]
        if with_row_counts:
            checks.append(("*", ROW_COUNT, F.count(F.lit(1))))
        if rel == "staged_trades":
            bad = F.col("anchor_mint").isNotNull() & ~F.col("anchor_mint").isin(anchor_mints)
            checks.append(("anchor_mint", "accepted_values", F.count_if(bad)))
        if rel == "trader_pnl":
            bad = F.col("position_status").isNotNull() & ~F.col("position_status").isin(POSITION_STATUSES)
            checks.append(("position_status", "accepted_values", F.count_if(bad)))
        one = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
        stacked = one.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(col).alias("column_name"), F.lit(test).alias("test"), F.col(f"c{i}").cast("bigint").alias("failures"))
                    for i, (col, test, _) in enumerate(checks)
                ])
            ).alias("t")
        ).select(F.lit(rel).alias("relation"), "t.*")
        parts.append(stacked)
        if rel in UNIQUE:
            col = UNIQUE[rel]
            parts.append(
                _unique_failures(df, col).select(
                    F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), F.lit("unique").alias("test"), "failures"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def orphan_tokens(trader_pnl: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Positions whose token has no token-price row."""
    return trader_pnl.select("trader", "token_mint").join(token_prices.select("token_mint"), "token_mint", "left_anti").select(
        "trader", "token_mint"
    )


def pnl_reconciliation(staged: DataFrame, trader_pnl: DataFrame) -> DataFrame:
    """Mart realized SOL P&L against sell proceeds minus buy spend recomputed from staged swaps."""
    rows = staged.where(F.col("other_mint").isNotNull() & (F.col("other_mint") != ""))
    zero = F.lit(Decimal(0)).cast("decimal(20,9)")
    flows = rows.groupBy("trader", F.col("other_mint").alias("token_mint")).agg(
        (
            F.sum(F.when(F.col("trade_direction") == "sell", F.col("anchor_amount")).otherwise(zero)).cast("decimal(37,9)")
            - F.sum(F.when(F.col("trade_direction") == "buy", F.col("anchor_amount")).otherwise(zero)).cast("decimal(37,9)")
        ).cast("decimal(38,9)").alias("flow_pnl_sol")
    )
    mart = trader_pnl.select("trader", "token_mint", F.col("realized_pnl_sol").alias("mart_pnl_sol"))
    joined = mart.join(flows, ["trader", "token_mint"], "full_outer")
    matches = F.coalesce(F.col("mart_pnl_sol") == F.col("flow_pnl_sol"), F.lit(False))
    return joined.select("trader", "token_mint", "mart_pnl_sol", "flow_pnl_sol", matches.alias("matches"))


def freshness(tables: dict[str, DataFrame], as_of: str, max_age_seconds: int) -> DataFrame:
    """Per table: newest block time, its age at `as_of` in whole seconds, and whether it is fresh."""
    as_of_ts = utc_time(as_of)
    parts = []
    for name, df in tables.items():
        newest = df.agg(F.max(parse_block_time(F.col("block_timestamp"))).alias("newest"))
        parts.append(newest.select(F.lit(name).alias("table_name"), "newest"))
    out = reduce(DataFrame.unionByName, parts)
    age = (F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("newest"))).cast("bigint")
    return out.select("table_name", "newest", age.alias("age_seconds"), (age <= F.lit(max_age_seconds)).alias("fresh"))


def layer_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """Row counts per relation."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("relation"), "rows") for name, df in relations.items()]
    return reduce(DataFrame.unionByName, parts)


def column_types(relations: dict[str, DataFrame], declared: dict[str, list[tuple[str, str]]], spark) -> DataFrame:
    """Declared column types per relation; raises if a produced column's type differs or is missing."""
    rows = []
    for rel, cols in declared.items():
        produced = {f.name: f.dataType.simpleString() for f in relations[rel].schema.fields}
        for name, typ in cols:
            if produced.get(name) != typ:
                raise TypeError(f"{rel}.{name}: produced {produced.get(name)!r}, declared {typ!r}")
            rows.append((rel, name, typ))
    return spark.createDataFrame(rows, "relation string, column_name string, spark_type string")


ORPHAN_TOKENS_SQL = """
SELECT p.trader, p.token_mint FROM trader_pnl p WHERE NOT EXISTS (SELECT 1 FROM token_prices t WHERE t.token_mint = p.token_mint)
"""

PNL_RECONCILIATION_SQL = """
WITH f AS (
  SELECT trader, other_mint AS token_mint,
    CAST(coalesce(sum(anchor_amount) FILTER (WHERE trade_direction = 'sell'), 0)
         - coalesce(sum(anchor_amount) FILTER (WHERE trade_direction = 'buy'), 0) AS DECIMAL(38,9)) AS flow_pnl_sol
  FROM staged WHERE other_mint IS NOT NULL AND other_mint <> '' GROUP BY trader, other_mint)
SELECT coalesce(m.trader, f.trader) AS trader, coalesce(m.token_mint, f.token_mint) AS token_mint,
  m.realized_pnl_sol AS mart_pnl_sol, f.flow_pnl_sol, coalesce(m.realized_pnl_sol = f.flow_pnl_sol, false) AS matches
FROM trader_pnl m FULL OUTER JOIN f ON m.trader = f.trader AND m.token_mint = f.token_mint
"""


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values (non-NULL) that occur more than once, with their count."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL rows whose `col` is outside `values`."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))


def relationships(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
