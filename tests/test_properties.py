"""Properties: splits merge to the whole, exact decimals, skew-safe running sums, multi-hop paths, round trips."""

import json
import os
import random
import tempfile
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, getcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dexlens.functions import decimals as D
from dexlens.operators import state as S
from dexlens.operators.multihop import multi_hop_token_prices
from dexlens.operators.running import position_running_balance, running_sums
from dexlens.operators.staging import stage_trades
from dexlens.plans import build as B
from dexlens.plans import jobs as J
from dexlens.plans import reports as R
from dexlens.sources import sinks
from dexlens.sources.tables import read_anchors, read_trades
from tests import fixtures as X

getcontext().prec = 100


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_any_split_merges_to_the_whole(spark, small):
    staged = J.staged(spark, small)
    for seed, parts in [(1, 2), (7, 5)]:
        tagged = staged.withColumn("_p", (F.rand(seed) * parts).cast("int"))
        pieces = [tagged.where(F.col("_p") == i).drop("_p") for i in range(parts)]
        market = S.merge_market_state(_union([S.build_market_state(p) for p in pieces]))
        token = S.merge_token_state(_union([S.build_token_state(p) for p in pieces]))
        trader = S.merge_trader_state(_union([S.build_trader_state(p) for p in pieces]))
        assert sorted(market.collect()) == sorted(S.build_market_state(staged).collect())
        assert sorted(token.collect()) == sorted(S.build_token_state(staged).collect())
        assert sorted(trader.collect()) == sorted(S.build_trader_state(staged).collect())


def _union(dfs):
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def test_merge_with_empty_state_is_identity(spark, small):
    state = S.build_market_state(J.staged(spark, small))
    assert sorted(S.merge_market_state(state.unionByName(state.limit(0))).collect()) == sorted(state.collect())


def _rand9(rng, top):
    return Decimal(rng.randint(0, top * 10**9)) / Decimal(10**9)


def test_decimal_helpers_match_python_decimal(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        a = _rand9(rng, rng.choice([1, 1000, 10**10]))
        b = _rand9(rng, rng.choice([1, 1000, 10**10])) or Decimal("0.000000001")
        y18 = Decimal(rng.randint(0, 10**26)) / Decimal(10**18)
        rows.append((a, b, y18, rng.randint(1, 50)))
    rows.append((Decimal("9999999999.999999999"), Decimal("10000000000"), Decimal("0.5"), 3))
    schema = "a decimal(20,9), b decimal(20,9), y decimal(38,18), n bigint"
    df = spark.createDataFrame(rows, schema)
    out = df.select(
        "a", "b", "y", "n",
        D.div9("a", "b").alias("q"), D.mul9("a", "b").alias("m"),
        D.mul_round9(F.col("a"), F.col("y")).alias("r"), D.mean9("a", "n").alias("mean"),
        D.mul_exact("a", F.col("b") % 1000).alias("e"),
    ).collect()
    for r in out:
        assert r.q == (r.a / r.b).quantize(Decimal("1e-9"), ROUND_DOWN)
        assert r.m == (r.a * r.b).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        assert r.r == (r.a * r.y).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        assert r.mean == (r.a / r.n).quantize(Decimal("1e-9"), ROUND_DOWN)
        assert r.e == r.a * (r.b % 1000)


def test_running_balance_splits_a_hot_position(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        trader = "hot" if i % 10 else f"w{i % 7}"
        src, dst = (X.WSOL, X.X) if rng.random() < 0.6 else (X.X, X.WSOL)
        rows.append(X.trade(i + 1, (i % 50) + 0.5, trader, "m1", src, dst, rng.randint(1, 9), rng.randint(1, 99), 1, 1, 100, 10, 10))
    rows += rows[:5]
    staged = stage_trades(X.edge_trades(spark, rows), X.anchors(spark))
    got = position_running_balance(staged, chunks=6).collect()
    brute = {}
    expected = []
    for r in sorted(staged.collect(), key=lambda r: (r.trader, r.other_mint, r.block_timestamp, r.slot, r.transaction_index,
                                                       r.instruction_index, r.signature, r.amount_in, r.amount_out)):
        key = (r.trader, r.other_mint)
        t, a = brute.get(key, (Decimal(0), Decimal(0)))
        sign = 1 if r.trade_direction == "buy" else -1
        t += sign * r.token_amount
        a -= sign * r.anchor_amount
        brute[key] = (t, a)
        expected.append((r.trader, r.signature, t, a))
    assert sorted((g.trader, g.signature, g.net_tokens_after, g.net_anchor_after) for g in got) == sorted(expected)


def test_running_sums_chunk_boundaries(spark):
    df = spark.createDataFrame([("k", i, Decimal(i)) for i in range(100)], "k string, o int, d decimal(20,9)")
    out = running_sums(df, ["k"], ["o"], {"s": "d"}, chunks=7).orderBy("o").collect()
    assert [r.s for r in out] == [Decimal(i * (i + 1) // 2) for i in range(100)]


def test_multi_hop_walks_token_pools(spark):
    a, b, c = "TokA", "TokB", "TokC"
    rows = [
        X.trade(1, 1, "u", "pa", X.WSOL, a, 1, 100, 1, 1, 100, 10, 10),
        X.trade(2, 2, "u", "pab", a, b, 10, 5, 1, 1, 100, 10, 10),
        X.trade(3, 3, "u", "pbc", c, b, 8, 2, 1, 1, 100, 10, 10),
        X.trade(4, 4, "u", "pq", "TokQ", "TokR", 1, 1, 1, 1, 100, 1, 1),
    ]
    prices = {r.token_mint: r for r in multi_hop_token_prices(X.edge_trades(spark, rows), X.anchors(spark)).collect()}
    assert prices[X.WSOL].hops == 0 and prices[a].hops == 1
    assert abs(prices[a].price_sol - 0.01) < 1e-12
    assert prices[b].hops == 2 and abs(prices[b].price_sol - 0.02) < 1e-12
    assert prices[c].hops == 3 and abs(prices[c].price_sol - 0.005) < 1e-12
    assert "TokQ" not in prices and "TokR" not in prices


def test_json_rows_round_trip(spark, small):
    answers = R.endpoint_answers(spark, small)
    out = tempfile.mkdtemp(prefix="json-rows-")
    rows = sinks.write_json_rows(answers, out, drop=("mint_low", "mint_high"))
    for name, df in answers.items():
        want = sorted(tuple(r) for r in df.drop("mint_low", "mint_high").collect())
        schema = df.drop("mint_low", "mint_high").schema
        parsed = []
        for r in rows.where(F.col("endpoint") == name).collect():
            obj = json.loads(r.json)
            assert list(obj) == schema.names
            vals = []
            for f in schema.fields:
                v = obj[f.name]
                if isinstance(f.dataType, T.DecimalType) and v is not None:
                    assert isinstance(v, str) and "E" not in v and len(v.split(".")[1]) == f.dataType.scale
                    v = Decimal(v)
                vals.append(v)
            parsed.append(tuple(vals))
        assert sorted(parsed) == want


def test_ingest_round_trip_and_layout(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "trades")
    trades = read_trades(spark, small)
    sinks.write_trades(trades, out)
    back = spark.read.parquet(out)
    assert sorted(back.drop("block_date").select(*trades.columns).collect()) == sorted(trades.collect())
    assert back.where(F.col("block_date") != F.to_date(F.substring("block_timestamp", 1, 10))).count() == 0
    assert any(name.startswith("block_date=") for name in os.listdir(out))


def test_full_refresh_replaces_output(spark, small):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = sorted(B.full_refresh(spark, small, out).collect())
    second = sorted(B.full_refresh(spark, small, out).collect())
    assert first == second
    assert dict((r.layer, r.rows) for r in first)["market_state"] == spark.read.parquet(os.path.join(out, "market_state")).count()


def test_quality_report_catches_planted_faults(spark, small):
    staged = J.staged(spark, small)
    market = S.market_state_view(S.build_market_state(staged))
    token = S.token_state_view(S.build_token_state(staged))
    rel = {
        "staged_trades": staged.withColumn("anchor_mint", F.when(F.col("slot") % 5 == 0, F.lit("bogus")).otherwise(F.col("anchor_mint"))),
        "market_state": market.unionByName(market.limit(2)),
        "token_state": token.withColumn("last_updated", F.lit(None).cast("timestamp")),
        "trader_state": S.trader_state_view(S.build_trader_state(staged)),
        "market_prices": J.lazy_market_prices(spark, small),
        "token_prices": J.lazy_token_prices(spark, small),
        "trader_pnl": J.lazy_trader_pnl(spark, small).withColumn("position_status", F.lit("HALF")),
    }
    from dexlens.operators.quality import quality_report

    anchors = [r.mint for r in read_anchors(spark, small).collect()]
    got = {(r.relation, r.column_name, r.test): r.failures for r in quality_report(rel, anchors).collect()}
    assert got[("staged_trades", "anchor_mint", "accepted_values")] > 0
    assert got[("market_state", "market", "unique")] == 2
    assert got[("token_state", "last_updated", "not_null")] == token.count()
    assert got[("trader_pnl", "position_status", "accepted_values")] > 0
    assert got[("staged_trades", "signature", "not_null")] == 0


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plans_push_filters_and_stay_in_the_jvm(spark, small):
    staged_plan = _plan(J.staged(spark, small))
    assert "PushedFilters: [IsNotNull(amount_in)" in staged_plan and "In(source_mint" in staged_plan
    lookup = J.market_price_quotes(spark, small).where(F.col("market") == "nope")
    plan = _plan(lookup)
    assert "EqualTo(market,nope)" in plan
    for df in [J.lazy_trader_pnl(spark, small), J.market_price_quotes(spark, small), R.hourly_market_candles(spark, small)]:
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_output_types_are_pinned(spark, small):
    assert R.column_types(spark, small).count() == 27 + 12 + 10 + 16


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    def plans():
        return [
            R.market_state_as_of(spark, small, "2025-09-16 00:00:00"),
            R.freshness_check(spark, small, "2025-10-03 00:00:00", 86400),
            R.daily_token_volume(spark, small),
            R.hourly_market_candles(spark, small),
        ]

    def rows(frames):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return [sorted(map(tuple, df.collect()), key=repr) for df in frames]

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = rows(plans())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = plans()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows(other) == utc


def test_approximate_distinct_traders_are_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    staged = J.staged(spark, folder).where(F.col("other_mint").isNotNull() & (F.col("other_mint") != ""))
    exact = {r[0]: r[1] for r in staged.groupBy("other_mint").agg(F.count_distinct("trader")).collect()}
    approx = {r.token_mint: r.traders for r in R.approx_traders_per_token(spark, folder).collect()}
    assert set(approx) == set(exact)
    errors = sorted(abs(approx[k] - exact[k]) / exact[k] for k in exact)
    assert errors[-1] <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_quantiles_have_close_ranks(spark, small):
    import math

    values = {}
    for r in J.staged(spark, small).select("market", F.col("volume_usd").cast("double").alias("v")).collect():
        values.setdefault(r.market, []).append(r.v)
    for r in R.approx_trade_size_quantiles(spark, small).collect():
        vs = sorted(values[r.market])
        n = len(vs)
        assert r.rows == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_missing_block_time_takes_the_write_time(spark):
    from datetime import datetime, timezone

    row = list(X.EDGE_ROWS[0])
    row[-1] = None
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-null-"), "trades")
    sinks.write_trades(X.edge_trades(spark, [tuple(row), X.EDGE_ROWS[1]]), out)
    back = {r.signature: r for r in spark.read.parquet(out).collect()}
    today = datetime.now(timezone.utc).date()
    assert back["sig1"].block_timestamp.startswith(today.isoformat())
    assert back["sig1"].block_date == today
    assert back["sig2"].block_timestamp == X.EDGE_ROWS[1][-1]


@pytest.mark.parametrize("n", [1, 5, 10000])
def test_mart_preview_rows_come_from_the_mart(spark, small, n):
    mart = {tuple(r) for r in J.lazy_market_prices(spark, small).collect()}
    rows = [tuple(r) for r in J.mart_preview(spark, small, n).collect()]
    assert len(rows) == min(n, len(mart))
    assert len({r[0] for r in rows}) == len(rows)
    assert set(rows) <= mart
