"""Streaming and incremental maintenance equal batch builds over history plus the once-counted feed."""

import pytest

from dexlens.plans import streams as T
from tests.helpers import assert_same, duck

CASES = [
    ("stream_market_state", T.STREAM_MARKET_STATE_ORACLE),
    ("stream_token_state", T.STREAM_TOKEN_STATE_ORACLE),
    ("stream_trader_state", T.STREAM_TRADER_STATE_ORACLE),
    ("stream_hourly_market_volume", T.STREAM_HOURLY_MARKET_VOLUME_ORACLE),
    ("stream_trader_pnl", T.STREAM_TRADER_PNL_ORACLE),
    ("backfill_state", T.BACKFILL_STATE_ORACLE),
    ("state_rollup", T.STATE_ROLLUP_ORACLE),
    ("stream_restart_recovery", T.STREAM_RESTART_RECOVERY_ORACLE),
    ("late_trade_merge", T.LATE_TRADE_MERGE_ORACLE),
    ("merge_market_state", T.MERGE_MARKET_STATE_ORACLE),
    ("merge_token_state", T.MERGE_TOKEN_STATE_ORACLE),
    ("merge_trader_state", T.MERGE_TRADER_STATE_ORACLE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_check_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(T, name)(spark, folder), duck(folder), sql)


def test_backfill_without_history_counts_the_feed_only(spark, sf):
    got = T.backfill_state(spark, sf, include_history=False)
    assert_same(got, duck(sf), T.STREAM_TRADER_STATE_ORACLE)
