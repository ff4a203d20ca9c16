"""Purchase matching and daily values against plain loops over made-up positions."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from dexlens.operators.lots import fifo_gains
from dexlens.operators.portfolio import daily_portfolio_value

SWAPS = (
    "trader string, other_mint string, block_timestamp timestamp, slot long, transaction_index long, instruction_index long, signature string, "
    "amount_in decimal(20,9), amount_out decimal(20,9), market string, trade_direction string, volume_sol decimal(38,9), "
    "token_amount decimal(20,9), price_sol decimal(38,9)"
)
START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def swaps(rng, n):
    rows = []
    for i in range(n):
        trader = rng.choice(["bot"] * 6 + ["ann", "bob"])
        mint = rng.choice(["hot"] * 5 + ["cat", "", None])
        at = START + dt.timedelta(hours=rng.randrange(300))
        amount, volume = Decimal(rng.randrange(1, 10**rng.choice([1, 11]))).scaleb(-9), Decimal(rng.randrange(10**9)).scaleb(-9)
        side = rng.choice(["buy", "sell", "sell", None])
        rows.append((trader, mint, at, rng.randrange(9), 0, 0, f"s{i}", amount, amount, "m", side, volume, amount, volume))
    return rows + rows[: n // 10]


def positions(rows):
    found = defaultdict(list)
    for r in sorted((r for r in rows if r[1] and r[10]), key=lambda r: r[2:9]):
        found[r[0], r[1]].append(r)
    return found


def slow_gains(rows):
    result = []
    for (trader, mint), swaps in positions(rows).items():
        lots = []
        for r in swaps:
            if r[10] == "buy":
                lots.append([r[12], r])
                continue
            left = r[12]
            while left and lots:
                taken = min(left, lots[0][0])
                buy = lots[0][1]
                cost, proceeds = (float(s[11]) * float(taken) / float(s[12]) for s in (buy, r))
                result.append((trader, mint, r[6], r[2], buy[6], buy[2], taken, cost, proceeds, proceeds - cost))
                left -= taken
                lots[0][0] -= taken
                if not lots[0][0]:
                    lots.pop(0)
            if left:
                result.append((trader, mint, r[6], r[2], None, None, left, None, float(r[11]) * float(left) / float(r[12]), None))
    return result


def rounded(rows):
    plain = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(map(plain, r)) for r in rows), key=str)


@pytest.mark.parametrize("ranges", [1, 17])
def test_sales_use_up_purchases_oldest_first(spark, ranges):
    rows = swaps(random.Random(ranges), 600)
    got = [tuple(r) for r in fifo_gains(spark.createDataFrame(rows, SWAPS), ranges).collect()]
    expected = slow_gains(rows)
    assert len(expected) > 300 and rounded(got) == rounded(expected)


@pytest.mark.parametrize("whole_rows", [0, 60, 10_000])
def test_large_and_small_positions_agree(spark, whole_rows):
    rows = swaps(random.Random(5), 600)
    got = [tuple(r) for r in fifo_gains(spark.createDataFrame(rows, SWAPS), whole_rows=whole_rows).collect()]
    assert rounded(got) == rounded(slow_gains(rows))


def test_small_positions_are_shuffled_once(spark):
    gains = fifo_gains(spark.createDataFrame(swaps(random.Random(6), 100), SWAPS))
    plan = gains._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_no_swaps_no_gains(spark):
    assert fifo_gains(spark.createDataFrame([], SWAPS)).count() == 0


def test_daily_values(spark):
    rows = swaps(random.Random(3), 300)
    found, days = positions(rows), sorted({r[2].date() for r in rows if r[1] and r[10]})
    traders, prices = defaultdict(list), defaultdict(list)
    for (trader, mint), own in found.items():
        traders[trader] += own
        prices[mint] += own
    expected = []
    for trader, own in traders.items():
        day = min(r[2] for r in own).date()
        while day <= days[-1]:
            value, held = 0.0, 0
            for mint in prices:
                past = [r for r in found.get((trader, mint), []) if r[2].date() <= day]
                balance = sum(r[12] if r[10] == "buy" else -r[12] for r in past)
                if balance > 0:
                    latest = max((r for r in prices[mint] if r[2].date() <= day), key=lambda r: r[2:10])
                    value, held = value + float(balance) * float(latest[13]), held + 1
            flow = sum(r[11] if r[10] == "sell" else -r[11] for r in own if r[2].date() <= day)
            expected.append((trader, day, held, value, flow))
            day += dt.timedelta(days=1)
    got = [tuple(r) for r in daily_portfolio_value(spark.createDataFrame(rows, SWAPS)).collect()]
    assert rounded(got) == rounded(expected)
