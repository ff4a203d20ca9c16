"""Whole builds: staging, three state tables, three marts and their data tests.

The three states are each built from a lazy staging projection, so every
state scan reads only the trade columns it needs.  Marts are finished from
the stored states, so the P&L join always sees trader and token state built
from the same rows.  Output folders are overwritten, never appended to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.operators import marts as M
from dexlens.operators import quality as Q
from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades
from dexlens.session import work_dir
from dexlens.sources.csv_lines import load_trades_csv
from dexlens.sources.tables import read_anchors, read_trade_lines, read_trades

LAYERS = ["staged_trades", "market_state", "token_state", "trader_state", "market_prices", "token_prices", "trader_pnl"]


def anchor_mint_list(anchors: DataFrame) -> list[str]:
    """The anchor mints as a list, for accepted-value tests."""
    return sorted(r.mint for r in anchors.select("mint").where("mint IS NOT NULL").distinct().collect())


def refresh(spark: SparkSession, trades: DataFrame, anchors: DataFrame, out: str) -> dict[str, DataFrame]:
    """Build and store the states, marts and quality report under `out`; returns the stored relations."""
    staged = stage_trades(trades, anchors)
    paths = {name: os.path.join(out, name) for name in LAYERS[1:] + ["quality_report"]}
    S.write_state(S.build_market_state(staged), paths["market_state"], ["market"])
    S.write_state(S.build_token_state(staged), paths["token_state"], ["token_mint"])
    S.write_state(S.build_trader_state(staged), paths["trader_state"], ["trader", "token_mint"])
    market_state = spark.read.parquet(paths["market_state"])
    token_state = spark.read.parquet(paths["token_state"])
    trader_state = spark.read.parquet(paths["trader_state"])
    M.market_prices(market_state, anchors).write.mode("overwrite").parquet(paths["market_prices"])
    M.token_prices(token_state).write.mode("overwrite").parquet(paths["token_prices"])
    M.trader_pnl(trader_state, token_state).write.mode("overwrite").parquet(paths["trader_pnl"])
    relations = {
        "staged_trades": staged,
        "market_state": S.market_state_view(market_state),
        "token_state": S.token_state_view(token_state),
        "trader_state": S.trader_state_view(trader_state),
        "market_prices": spark.read.parquet(paths["market_prices"]),
        "token_prices": spark.read.parquet(paths["token_prices"]),
        "trader_pnl": spark.read.parquet(paths["trader_pnl"]),
    }
    checks_path = os.path.join(out, "checks_and_counts")
    Q.quality_report(relations, anchor_mint_list(anchors), with_row_counts=True).coalesce(1).write.mode(
        "overwrite"
    ).parquet(checks_path)
    checks = spark.read.parquet(checks_path)
    checks.where(F.col("test") != Q.ROW_COUNT).write.mode("overwrite").parquet(paths["quality_report"])
    relations["quality_report"] = spark.read.parquet(paths["quality_report"])
    relations["layer_counts"] = checks.where(F.col("test") == Q.ROW_COUNT).select(
        F.col("relation").alias("layer"), F.col("failures").alias("rows")
    )
    return relations


def layer_rows(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per build layer with its row count (from the quality pass when the build made one)."""
    if "layer_counts" in relations:
        return relations["layer_counts"]
    return Q.layer_counts({name: relations[name] for name in LAYERS}).withColumnRenamed("relation", "layer")


def full_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild everything from the trades table; one row per layer with its row count."""
    out = out or work_dir(spark, "full_refresh")
    relations = refresh(spark, read_trades(spark, folder), read_anchors(spark, folder), out)
    return layer_rows(relations)


def seed_and_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the seed CSV lines, store the typed seed table and quarantine, then run the whole build on them."""
    out = out or work_dir(spark, "seed_and_build")
    valid, quarantine = load_trades_csv(read_trade_lines(spark, folder))
    valid.write.mode("overwrite").parquet(os.path.join(out, "seed"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    seed = spark.read.parquet(os.path.join(out, "seed")).drop("file_name", "line_no")
    relations = refresh(spark, seed, read_anchors(spark, folder), os.path.join(out, "build"))
    seed_rows = seed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("seed_rows").alias("layer"), "rows")
    return layer_rows(relations).unionByName(seed_rows)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 declared data tests over a fresh build, as a stored report."""
    relations = refresh(spark, read_trades(spark, folder), read_anchors(spark, folder), work_dir(spark, "quality_report"))
    return relations["quality_report"]


def _layers_sql(trades_cte: str = "") -> str:
    """Check SQL CTEs for every layer, over `trades` or over a CTE replacing it."""
    from dexlens.operators.staging import staged_sql

    source = "seed_trades" if trades_cte else "trades"
    head = f"{trades_cte}, " if trades_cte else ""
    return (
        f"{head}staged AS ({staged_sql(source)}), market_state AS ({S.MARKET_STATE_SQL}), "
        f"token_state AS ({S.TOKEN_STATE_SQL}), trader_state AS ({S.TRADER_STATE_SQL}), "
        f"market_prices AS ({M.MARKET_PRICES_SQL}), token_prices AS ({M.TOKEN_PRICES_SQL}), trader_pnl AS ({M.TRADER_PNL_SQL})"
    )


def _layer_counts_select(names: list[str], label: str) -> str:
    source = {"staged_trades": "staged"}
    return " UNION ALL ".join(f"SELECT '{n}' AS {label}, count(*) AS rows FROM {source.get(n, n)}" for n in names)


def _quality_select() -> str:
    source = {"staged_trades": "staged"}
    parts = []
    for rel in Q.REPORT_ORDER:
        table = source.get(rel, rel)
        for col in Q.NOT_NULL[rel]:
            parts.append(f"SELECT '{rel}' AS relation, '{col}' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {table}")
        if rel in Q.UNIQUE:
            col = Q.UNIQUE[rel]
            parts.append(
                f"SELECT '{rel}', '{col}', 'unique', (SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
            )
    parts.append("SELECT 'staged_trades', 'anchor_mint', 'accepted_values', count(*) FILTER (WHERE anchor_mint IS NOT NULL AND anchor_mint NOT IN (SELECT mint FROM anchor_tokens)) FROM staged")
    parts.append("SELECT 'trader_pnl', 'position_status', 'accepted_values', count(*) FILTER (WHERE position_status IS NOT NULL AND position_status NOT IN ('OPEN', 'CLOSED')) FROM trader_pnl")
    return " UNION ALL ".join(parts)


FULL_REFRESH_SQL = f"WITH {_layers_sql()} {_layer_counts_select(LAYERS, 'layer')}"
QUALITY_REPORT_SQL = f"WITH {_layers_sql()} {_quality_select()}"


def _seed_sql() -> str:
    from dexlens.schema import TRADE_NAMES
    from dexlens.sources.csv_lines import LOAD_TRADES_CSV_SQL

    return f"seed_trades AS (SELECT {', '.join(TRADE_NAMES)} FROM ({LOAD_TRADES_CSV_SQL}))"


SEED_AND_BUILD_SQL = (
    f"WITH {_layers_sql(_seed_sql())} {_layer_counts_select(LAYERS, 'layer')} "
    "UNION ALL SELECT 'seed_rows', count(*) FROM seed_trades"
)
LAYER_COUNTS_SQL = f"WITH {_layers_sql()} " + _layer_counts_select(["staged_trades", "market_prices", "token_prices", "trader_pnl"], "relation")
SQL_VIEWS_SQL = f"WITH {_layers_sql()} " + _layer_counts_select(["staged_trades", "market_prices", "token_prices", "trader_pnl"], "view_name")
INGEST_TRADES_SQL = """
SELECT CAST(substr(block_timestamp, 1, 10) AS DATE) AS block_date, count(*) AS rows, count(DISTINCT market) AS markets,
  min(block_timestamp) AS first_ts, max(block_timestamp) AS last_ts
FROM trades GROUP BY 1
"""
