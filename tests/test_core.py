"""Staging, state, marts and endpoints against DuckDB check SQL, on clean and odd tables."""

import pytest

from dexlens.operators.staging import REJECTED_TRADES_SQL, STAGE_TRADES_SQL, rejected_trades
from dexlens.plans import jobs as J
from dexlens.sources.tables import read_anchors, read_trades
from tests.helpers import assert_same, duck

CASES = [
    ("staged", STAGE_TRADES_SQL),
    ("build_market_state", J.MARKET_STATE_ORACLE),
    ("build_token_state", J.TOKEN_STATE_ORACLE),
    ("build_trader_state", J.TRADER_STATE_ORACLE),
    ("market_prices", J.MARKET_PRICES_ORACLE),
    ("token_prices", J.TOKEN_PRICES_ORACLE),
    ("trader_pnl", J.TRADER_PNL_ORACLE),
    ("market_price_quotes", J.MARKET_PRICE_QUOTES_ORACLE),
    ("token_price_quotes", J.TOKEN_PRICE_QUOTES_ORACLE),
    ("pair_price_quotes", J.PAIR_PRICE_QUOTES_ORACLE),
    ("trader_summary", J.TRADER_SUMMARY_ORACLE),
    ("position_pnl", J.POSITION_PNL_ORACLE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_check_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(J, name)(spark, folder), duck(folder), sql)


def test_rejected_rows_complete_staging(spark, odd):
    trades = read_trades(spark, odd)
    rejected = rejected_trades(trades, read_anchors(spark, odd))
    assert_same(rejected, duck(odd), REJECTED_TRADES_SQL)
    assert rejected.count() + J.staged(spark, odd).count() == trades.count()
