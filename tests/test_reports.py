"""Reports, checks and corrected measures against DuckDB check SQL on clean and odd tables."""

import pytest

from dexlens.plans import reports as R
from dexlens.sources.csv_lines import LOAD_TRADES_CSV_SQL
from tests.helpers import assert_same, duck

CASES = [
    ("token_first_seen", R.TOKEN_FIRST_SEEN_ORACLE),
    ("latest_trade_per_market", R.LATEST_TRADE_PER_MARKET_ORACLE),
    ("hourly_market_candles", R.HOURLY_MARKET_CANDLES_ORACLE),
    ("daily_token_volume", R.DAILY_TOKEN_VOLUME_ORACLE),
    ("dex_volume_share", R.DEX_VOLUME_SHARE_ORACLE),
    ("direction_mix", R.DIRECTION_MIX_ORACLE),
    ("top_traders_by_pnl", R.TOP_TRADERS_BY_PNL_ORACLE),
    ("top_tokens_by_volume", R.TOP_TOKENS_BY_VOLUME_ORACLE),
    ("positions_with_prices", R.POSITIONS_WITH_PRICES_ORACLE),
    ("open_positions", R.OPEN_POSITIONS_ORACLE),
    ("blank_token_rows", R.BLANK_TOKEN_ROWS_ORACLE),
    ("trades_per_second", R.TRADES_PER_SECOND_ORACLE),
    ("position_running_balance", R.POSITION_RUNNING_BALANCE_ORACLE),
    ("mint_directory", R.MINT_DIRECTORY_ORACLE),
    ("dex_names", R.DEX_NAMES_ORACLE),
    ("deduplicate_trades", R.DEDUPLICATE_TRADES_ORACLE),
    ("spot_price_sanity", R.SPOT_PRICE_SANITY_ORACLE),
    ("feed_replay_check", R.FEED_REPLAY_CHECK_ORACLE),
    ("orphan_tokens", R.ORPHAN_TOKENS_ORACLE),
    ("pnl_reconciliation", R.PNL_RECONCILIATION_ORACLE),
    ("normalized_trades", R.NORMALIZED_TRADES_ORACLE),
    ("oriented_market_prices", R.ORIENTED_MARKET_PRICES_ORACLE),
    ("current_token_prices", R.CURRENT_TOKEN_PRICES_ORACLE),
    ("cost_basis_pnl", R.COST_BASIS_PNL_ORACLE),
    ("load_trades_csv", LOAD_TRADES_CSV_SQL),
    ("inverted_quote_markets", R.INVERTED_QUOTE_MARKETS_ORACLE),
    ("feed_arrival_lag", R.FEED_ARRIVAL_LAG_ORACLE),
    ("endpoint_json_rows", R.ENDPOINT_JSON_ROWS_SQL),
    ("column_types", R.COLUMN_TYPES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_check_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(R, name)(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("as_of", ["2025-09-16 00:00:00", "2025-09-01 00:30:00", "2030-01-01 00:00:00"])
def test_market_state_as_of(spark, sf, as_of):
    assert_same(R.market_state_as_of(spark, sf, as_of), duck(sf), R.market_state_as_of_sql(as_of))


@pytest.mark.parametrize("as_of,max_age", [("2025-10-03 00:00:00", 86400), ("2025-09-30 12:00:00", 3600)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_freshness_check(spark, request, which, as_of, max_age):
    folder = request.getfixturevalue(which)
    assert_same(R.freshness_check(spark, folder, as_of, max_age), duck(folder), R.freshness_check_sql(as_of, max_age))


def test_token_pools_are_priced_to_the_end_of_the_chain(spark, sf):
    pools = duck(sf).execute(f"""
        SELECT DISTINCT source_mint, destination_mint FROM (SELECT * FROM trades UNION ALL SELECT * FROM '{sf}/token_pool_trades.parquet')
        WHERE amount_in > 0 AND amount_out > 0 AND source_mint != '' AND destination_mint != ''""").fetchall()
    hops = {mint: 0 for (mint,) in duck(sf).execute("SELECT mint FROM anchor_tokens").fetchall()}
    while new := {b for pair in pools for a, b in (pair, pair[::-1]) if a in hops and b not in hops}:
        hops |= dict.fromkeys(new, max(hops.values()) + 1)
    assert max(hops.values()) > 10
    assert {r.token_mint: r.hops for r in R.multi_hop_token_prices(spark, sf).where("price_sol > 0").collect()} == hops
