"""The token list and the page of one wallet."""

import os

import pytest

from dexlens.operators import pages
from dexlens.plans import jobs as J
from dexlens.plans import serving as V
from dexlens.session import work_dir
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_token_overview(spark, small):
    assert_same(V.token_overview(spark, small), duck(small), V.TOKEN_OVERVIEW_SQL)


def test_wallet_page(spark, small):
    assert_same(V.wallet_page(spark, small), duck(small), V.WALLET_PAGE_SQL)


def test_a_page_reads_only_what_can_hold_its_keys(spark, small):
    root = work_dir(spark, "test_pages")
    marts = J.lazy_trader_pnl(spark, small), J.lazy_token_prices(spark, small)
    pages.store_wallet_pages(*marts, root)
    fewest = marts[0].groupBy("trader").count().orderBy("count", "trader").first()
    page = pages.wallet_page(spark, root, fewest.trader)
    assert page.count() == fewest["count"]
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(trader," in plan
    assert any("part#" in scan.split("]")[0] for scan in plan.split("PartitionFilters: [")[1:])
    assert pages.wallet_page(spark, root, "nobody").count() == 0
    assert pages.wallet_page(spark, root, fewest.trader + " ").count() == 0
