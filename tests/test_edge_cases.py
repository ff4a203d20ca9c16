"""The hand-worked edge-case table: staging, marts, P&L and endpoints give the worked-out figures."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dexlens.operators import endpoints as E
from dexlens.operators import marts as M
from dexlens.operators import state as S
from dexlens.operators.staging import rejected_trades, stage_trades
from tests import fixtures as X


@pytest.fixture(scope="module")
def built(spark):
    anchors = X.anchors(spark)
    staged = stage_trades(X.edge_trades(spark), anchors)
    market = S.build_market_state(staged)
    token = S.build_token_state(staged)
    trader = S.build_trader_state(staged)
    return {
        "anchors": anchors,
        "staged": staged,
        "market_prices": M.market_prices(market, anchors),
        "token_prices": M.token_prices(token),
        "trader_pnl": M.trader_pnl(trader, token),
    }


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_staged_rows(built):
    rows = by(built["staged"], "slot")
    assert sorted(rows) == [1, 2, 3, 4, 5, 8, 9]
    expect = {
        1: ("buy", "2", "200", "0.01", "200", "1010"),
        2: ("sell", "3", "200", "0.015", "330", "812"),
        3: ("buy", "1", "50", "0.02", "110", "714"),
        4: ("buy", "40", "20", "2", "40", "900"),
        5: (None, "50", "0.5", "0", "50", "505"),
        8: ("sell", "2", "3", "0.666666666", "200", "50"),
        9: ("sell", "1", "1", "1", "100", "8"),
    }
    for slot, (direction, anchor_amt, token_amt, price, vol, liq) in expect.items():
        r = rows[slot]
        assert r.trade_direction == direction
        assert r.anchor_amount == Decimal(anchor_amt)
        assert r.token_amount == Decimal(token_amt)
        assert r.price_in_anchor == Decimal(price)
        assert r.volume_usd == Decimal(vol)
        assert r.total_liquidity == Decimal(liq)
    assert rows[1].dex == "pond"


def test_rejects_have_reasons(spark, built):
    rej = by(rejected_trades(X.edge_trades(spark), built["anchors"]), "slot")
    assert {k: v.reason for k, v in rej.items()} == {6: "no_anchor", 7: "zero_amount"}


def test_market_prices(built):
    rows = by(built["market_prices"], "market")
    expect = {
        "m1": ("50", "5500", "35700", "3927000"),
        "m2": ("0", "2", "0", "1800"),
        "m3": ("0.01", "1", "5.05", "505"),
        "m5": ("1.5", "150", "75", "7500"),
        "m6": ("1", "100", "8", "800"),
    }
    assert sorted(rows) == sorted(expect)
    for market, values in expect.items():
        r = rows[market]
        assert (r.price_sol, r.price_usd, r.market_cap_sol, r.market_cap_usd) == tuple(Decimal(v) for v in values)


def test_token_prices(built):
    rows = by(built["token_prices"], "token_mint")
    expect = {
        X.X: ("m1", "0.01", "1", "10.1", "1010"),
        X.WSOL: ("m3", "0", "0", "0", "0"),
        X.Y: ("m5", "0.666666666", "66.6666666", "33.3333333", "3333.33333"),
    }
    for mint, (market, *values) in expect.items():
        r = rows[mint]
        assert r.best_market == market
        assert (r.price_sol, r.price_usd, r.market_cap_sol, r.market_cap_usd) == tuple(Decimal(v) for v in values)


def test_trader_pnl_and_summary(built):
    pnl = {(r.trader, r.token_mint): r for r in built["trader_pnl"].collect()}
    summary = by(E.trader_summary(built["staged"]), "trader")
    expect = {
        ("t1", X.X): ("0", "CLOSED", 0.01, "1", "100", 0.0, 1, 1, "5", "530"),
        ("t2", X.X): ("70", "OPEN", 1.01, "-41", "-4100", -99.00990099009901, 2, 0, "41", "150"),
        ("t3", X.WSOL): ("0", "CLOSED", None, "0", "0", 0.0, 0, 0, "50", "50"),
        ("t4", X.Y): ("-4", "OPEN", None, "3", "300", 0.0, 0, 2, "3", "300"),
    }
    for key, (net, status, avg_buy, sol, usd, ret, buys, sells, vsol, vusd) in expect.items():
        r = pnl[key]
        assert r.net_tokens == Decimal(net) and r.position_status == status
        assert (r.avg_buy_price is None) if avg_buy is None else abs(r.avg_buy_price - avg_buy) < 1e-12
        assert r.realized_pnl_sol == Decimal(sol) and r.realized_pnl_usd == Decimal(usd)
        assert abs(r.return_percentage - ret) < 1e-9
        s = summary[key[0]]
        assert (s.buys, s.sells, s.volumeSol, s.volumeUsd) == (buys, sells, Decimal(vsol), Decimal(vusd))


def test_pair_lookup_either_order_and_guard(built):
    mp, anchors = built["market_prices"], built["anchors"]
    one = E.pair_price_lookup(mp, anchors, X.WSOL, X.Y).collect()
    other = E.pair_price_lookup(mp, anchors, X.Y, X.WSOL).collect()
    assert [r.market for r in one] == ["m5"] and one == other
    with pytest.raises(ValueError):
        E.pair_price_lookup(mp, anchors, X.X, X.Y)
    assert E.pair_price_lookup(mp, anchors, X.WSOL, "NoSuchMint").count() == 0


def test_unknown_trader_lookup_gives_zeros(built):
    row = E.trader_summary_lookup(built["staged"], "nobody").collect()
    assert [tuple(r) for r in row] == [(0, 0, Decimal(0), Decimal(0))]


def test_late_rows_do_not_change_marts(spark, built):
    late_first = X.EDGE_ROWS[2:] + X.EDGE_ROWS[:2]
    staged = stage_trades(X.edge_trades(spark, late_first).repartition(3), built["anchors"])
    assert sorted(M.market_prices(S.build_market_state(staged), built["anchors"]).collect()) == sorted(
        built["market_prices"].collect()
    )
    assert sorted(M.token_prices(S.build_token_state(staged)).collect()) == sorted(built["token_prices"].collect())


def test_join_fallback_for_large_anchor_tables(spark, built, monkeypatch):
    from dexlens.functions import anchors as A

    monkeypatch.setattr(A, "MAX_INLINE_ANCHORS", 1)
    staged = stage_trades(X.edge_trades(spark), built["anchors"])
    assert "In(" not in staged._jdf.queryExecution().executedPlan().toString()
    assert sorted(staged.collect()) == sorted(built["staged"].collect())


def test_edge_rows_quality_is_clean(spark, built):
    from dexlens.operators.quality import quality_report

    rel = {
        "staged_trades": built["staged"],
        "market_state": S.market_state_view(S.build_market_state(built["staged"])),
        "token_state": S.token_state_view(S.build_token_state(built["staged"])),
        "trader_state": S.trader_state_view(S.build_trader_state(built["staged"])),
        "market_prices": built["market_prices"],
        "token_prices": built["token_prices"],
        "trader_pnl": built["trader_pnl"],
    }
    report = quality_report(rel, [X.WSOL, X.USDC, X.USDT])
    assert report.count() == 24
    assert report.agg(F.sum("failures")).first()[0] == 0


def test_row_level_data_tests(spark, built):
    from dexlens.operators import quality as Q

    staged = built["staged"]
    assert Q.not_null(staged, "trade_direction").count() == 1
    doubled = built["market_prices"].unionByName(built["market_prices"].where(F.col("market") == "m1"))
    assert [r.market for r in Q.unique(doubled, ["market"]).collect()] == ["m1"]
    assert Q.accepted_values(staged, "anchor_mint", [X.WSOL]).count() == 2
    orphans = Q.relationships(built["trader_pnl"], built["token_prices"].where(F.col("token_mint") != X.Y), "token_mint")
    assert [r.trader for r in orphans.collect()] == ["t4"]


def test_read_trades_csv_files(spark, tmp_path):
    from dexlens.schema import TRADE_NAMES
    from dexlens.sources.tables import read_trades_csv

    header = ",".join(f'"{n}"' for n in TRADE_NAMES)
    values = list(X.EDGE_ROWS[0])
    values[6] = '"pond"'
    line = ",".join('"' + str(v).replace('"', '""') + '"' for v in values)
    (tmp_path / "seed.csv").write_text(header + "\n" + line + "\n")
    rows = read_trades_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0].dex == '"pond"' and rows[0].amount_in == Decimal(2)


def test_anchor_of_another_kind_is_still_an_anchor(spark):
    from dexlens.schema import ANCHOR_SCHEMA

    # A made-up fourth anchor with a kind outside sol/usd.
    anchors = X.anchors(spark).unionByName(spark.createDataFrame([("EurcMadeUp", "EURC", "eur")], ANCHOR_SCHEMA))
    rows = [X.trade(1, 1, "u", "me", "EurcMadeUp", X.X, 5, 10, 1, 1, 100, 10, 10)]
    staged = stage_trades(X.edge_trades(spark, rows), anchors).collect()
    assert len(staged) == 1 and staged[0].trade_direction == "buy" and staged[0].volume_usd == Decimal(0)
