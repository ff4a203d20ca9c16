"""Better offers of other markets against a search through all earlier swaps."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dexlens.operators.execution import best_execution, time_slices
from dexlens.plans import serving as V
from tests.helpers import assert_same, duck
from tests.test_lots import START, SWAPS


def slow_offers(swaps, age):
    """Per swap that a better offer existed for: its signature, the market and the offer."""
    found = []
    price = lambda r: float(r[11]) / float(r[12])
    for r in swaps:
        last = {}
        for o in sorted((o for o in swaps if o[1] == r[1] and o[9] != r[9] and o[2] < r[2]), key=lambda o: o[2:9]):
            last[o[9]] = o
        offers = [(price(o), m) for m, o in last.items() if (r[2] - o[2]).total_seconds() <= age and price(o) > 0]
        if not offers:
            continue
        buy = r[10] == "buy"
        best = max(offers, key=lambda o: (-o[0] if buy else o[0], o[1]))
        if (price(r) - best[0] if buy else best[0] - price(r)) > price(r) * 1e-9:
            found.append((r[6], best[1], best[0]))
    return sorted(found)


@pytest.mark.parametrize("age", [1, 7, 64, 100])
def test_offers_equal_a_full_search(spark, age):
    """Swaps made up for the test: few prices, so that ties and zero prices are common."""
    rng = random.Random(age)
    swaps = []
    for i in range(400):
        mint, market, side = rng.choice(["hot", "hot", "cat", "", None]), rng.choice("abcde"), rng.choice(["buy", "sell", None])
        amount, volume = Decimal(rng.choice([1, 2])), Decimal(rng.choice([0, 1, 2, 3]))
        at = START + dt.timedelta(seconds=rng.randrange(600))
        swaps.append(("t", mint, at, rng.randrange(3), 0, 0, f"s{i}", amount, amount, market, side, volume, amount, volume))
    swaps += swaps[:30]
    got = best_execution(spark.createDataFrame(swaps, SWAPS), age).collect()
    assert sorted((r.signature, r.better_market, r.better_price_sol) for r in got) == slow_offers([s for s in swaps if s[1] and s[10]], age)
    assert all(r.loss_sol > 0 for r in got)


def test_swaps_are_shuffled_once_and_not_multiplied(spark, capsys):
    """Markets that swap once a minute, so that every price is long on offer; made up for the test."""
    one = Decimal(1)
    rows = [("t", "hot", START + dt.timedelta(seconds=60 * i + m), 0, 0, 0, f"s{i}-{m}", one, one, f"m{m}", "buy", one, one, one) for i in range(200) for m in range(10)]
    swaps = spark.createDataFrame(rows, SWAPS)
    best_execution(swaps).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    sliced = time_slices(swaps.withColumnRenamed("other_mint", "token_mint").withColumn("second", F.unix_seconds("block_timestamp")), 3600)
    assert sliced.where("asked").count() == len(rows) and sliced.count() < 1.5 * len(rows)


def test_no_swaps(spark):
    assert best_execution(spark.createDataFrame([], SWAPS)).count() == 0


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_trades(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(V.best_execution_check(spark, folder), duck(folder), V.BEST_EXECUTION_CHECK_SQL)
