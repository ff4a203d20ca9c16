"""Stored history, answers and quotes: what they hold after the feed, after repeats and after failures."""

import os
from collections import Counter
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from dexlens.functions.decimals import mul_exact
from dexlens.operators import answers as A
from dexlens.operators import state as S
from dexlens.operators.marts import token_prices
from dexlens.operators.staging import stage_trades
from dexlens.plans import jobs as J
from dexlens.plans import serving as V
from dexlens.plans.streams import FeedRun
from dexlens.schema import TRADE_NAMES
from dexlens.session import work_dir
from dexlens.sources.tables import read_anchors, read_feed, read_trades
from dexlens.sources.versions import TradeHistory
from dexlens.streaming.feed import first_deliveries, once_counted_trades
from dexlens.streaming.maintain import rollup
from tests.helpers import assert_same, duck


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_holds_trades_and_feed_once(spark, small):
    assert_same(V.merge_feed_into_history(spark, small), duck(small), V.MERGE_FEED_INTO_HISTORY_SQL)
    trades, feed = read_trades(spark, small), read_feed(spark, small)
    history = TradeHistory(spark, work_dir(spark, "test_history"))
    history.start(trades)
    early = feed.where("batch_id % 3 = 0")
    history.merge(early)
    before = history.dates()
    history.merge(feed)
    expected = rows(trades) + rows(once_counted_trades(feed))
    assert rows(history.read().select(*TRADE_NAMES)) == expected
    again = history.merge(feed).agg(F.sum("rows_added"), F.sum("rows_after") - F.sum("rows_before")).first()
    assert tuple(again) == (0, 0)
    untouched = {str(d) for d in before} - {r[0] for r in feed.where("batch_id % 3 <> 0").selectExpr("substr(block_timestamp, 1, 10)").distinct().collect()}
    assert untouched and all(folder == history.dates()[d] for d, folder in before.items() if str(d) in untouched)


def test_a_failed_merge_leaves_the_history_readable(spark, small, monkeypatch):
    history = TradeHistory(spark, work_dir(spark, "test_history"))
    history.start(read_trades(spark, small))

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(history, "_publish", fail)
        with pytest.raises(OSError):
            history.merge(read_feed(spark, small))
    assert history.read().count() == read_trades(spark, small).count()
    history.merge(read_feed(spark, small))
    assert history.read().count() == read_trades(spark, small).count() + once_counted_trades(read_feed(spark, small)).count()


def test_answers_come_from_the_stored_table(spark, small):
    path = work_dir(spark, "test_answers") + "/answers"
    stored = V.store_api_answers(spark, small, path)
    quote, pair, pnl = J.token_price_quotes(spark, small).first(), J.pair_price_quotes(spark, small).first(), J.position_pnl(spark, small).first()
    total = J.trader_summary(spark, small).first()
    asked = [("token", quote.mint, ""), ("pair", pair.mint_low, pair.mint_high), ("pnl", pnl.trader, pnl.token_mint), ("trader", total.trader, "")]
    asked += [("trader", "nobody", ""), ("market", "nowhere", ""), ("market", "nowhere", ""), ("token", None, "")]
    answered = A.answer_requests(spark.createDataFrame(asked, "endpoint string, key1 string, key2 string"), stored)
    got = {r.endpoint + str(r.found): r for r in answered.collect()}
    for key, row in {"tokenTrue": quote, "pairTrue": pair, "pnlTrue": pnl, "traderTrue": total}.items():
        shown = set(row.asDict()) & set(A.QUOTE + A.TOTALS + A.PROFIT)
        assert shown and all(got[key][c] == row[c] for c in shown)
        assert all(got[key][c] is None for c in set(A.QUOTE + A.TOTALS + A.PROFIT) - shown)
    assert tuple(got["traderFalse"][c] for c in A.TOTALS) == (0, 0, 0, 0)
    assert all(got["marketFalse"][c] is None for c in A.QUOTE + A.TOTALS + A.PROFIT)
    assert answered.count() == len(asked) - 1
    assert all("answers" in f for f in answered.inputFiles())


def test_one_trader(spark, small):
    assert_same(V.trader_summary_lookup(spark, small), duck(small), V.TRADER_SUMMARY_LOOKUP_SQL)
    assert tuple(V.trader_summary_lookup(spark, small, "nobody").first()) == (0, 0, 0, 0)


def test_quotes_change_once(spark, small):
    anchors, trades, feed = read_anchors(spark, small), read_trades(spark, small), once_counted_trades(read_feed(spark, small))
    book = V.QuoteBook(spark, work_dir(spark, "test_quotes"), anchors)
    book.start(trades)
    old = {r.market: r for r in book.quotes.read().collect()}
    changes = {r.market: r for r in book.update(feed).collect()}
    new = {r.market: r for r in J.E.market_price_quotes(J.M.market_prices(S.build_market_state(stage_trades(trades.unionByName(feed), anchors)), anchors), anchors).collect()}
    assert changes.keys() == {m for m, r in new.items() if old.get(m) != r}
    for market, r in changes.items():
        assert r.change == ("changed" if market in old else "new") and r.priceSol == new[market].priceSol
        assert r.oldPriceUsd == (old[market].priceUsd if market in old else None)
    assert book.update(feed).count() == 0


def test_state_as_known_at_an_arrival(spark, small):
    run = FeedRun(spark, small, "test_as_of")
    run.backfill(("market",))
    trades, first = read_trades(spark, small), first_deliveries(read_feed(spark, small))
    times = sorted(r[0] for r in first.selectExpr("date_format(arrived_at, 'yyyy-MM-dd HH:mm:ss')").distinct().collect())
    moments = ["2025-01-01 00:00:00", times[len(times) // 3], times[-2]]

    def check():
        for moment in moments:
            past = first.where(F.col("arrived_at") <= F.to_timestamp(F.lit(moment + "Z"))).select(*TRADE_NAMES)
            expected = S.build_market_state(stage_trades(trades.unionByName(past), run.anchors))
            assert rows(S.market_state_view(run.store.read_state_as_of(spark, "market", moment))) == rows(S.market_state_view(expected))

    chunks = run.land(0, 1)
    run.run(("market",))
    rollup(spark, run.store, "market")
    run.land(2, chunks - 1)
    run.run(("market",))
    check()
    rollup(spark, run.store, "market")
    check()


def test_products_over_the_whole_type(spark):
    pairs = [("200000000000000000", "100"), ("5000000000", "5000000000"), ("99999999999.999999999", "999999999.999999999"), ("-123456789012345678.123456789", "123.987654321"), ("1e15", "1e9")]
    table = spark.createDataFrame(pairs, "a string, b string").selectExpr("cast(a as decimal(38,9)) a", "cast(b as decimal(20,9)) b")
    with localcontext(prec=60):
        for r in table.select("a", "b", mul_exact("a", "b").alias("p")).collect():
            assert r.p == (r.a * r.b if abs(r.a * r.b) < 10**20 else None)


def test_a_dust_swap_is_priced(spark, small):
    """A swap of much SOL for the smallest amount of a token, made up for the test."""
    anchors = read_anchors(spark, small)
    row = stage_trades(read_trades(spark, small), anchors).where("other_mint is not null").limit(1)
    state = S.build_token_state(row).withColumn("price_in_anchor", F.lit(Decimal("200000000000000000")).cast("decimal(38,9)")).withColumn("sol_usd_price", F.lit(Decimal(100)).cast("decimal(20,9)"))
    assert token_prices(state).first().price_usd == 2 * 10**19
