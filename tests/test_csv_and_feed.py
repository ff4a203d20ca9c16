"""CSV dirt goes to quarantine with a reason; feed replays and redeliveries never count twice."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from dexlens.operators import state as S
from dexlens.operators.staging import stage_trades
from dexlens.schema import TRADE_LINES_SCHEMA, TRADE_NAMES
from dexlens.sources.csv_lines import HEADER, load_trades_csv
from dexlens.streaming.feed import first_deliveries, land_deliveries
from dexlens.streaming.maintain import StateStore, process_feed_batch, run_feed
from tests import fixtures as X


def _line(values):
    return ",".join('"' + str(v).replace('"', '""') + '"' for v in values)


GOOD = ["sigA", "walletA", "361000700", "597", "4", "poolA", '"pondswap"', X.WSOL, X.X, "vaultA", "vaultB",
        "0.278079371", "117039.428658853", "2.345E-06", "426472.45919507", "153.013747597", "1777.049061234",
        "757862483.25482944", "0", "1000000000", "2025-09-01 00:04:40.275051"]


def test_csv_lines(spark):
    # Lines made up for the test, covering the dirt the seed files carry.
    bad_amount = GOOD[:11] + ["abc"] + GOOD[12:]
    too_precise = GOOD[:11] + ["0.0000000001"] + GOOD[12:]
    too_large = GOOD[:11] + ["123456789012.5"] + GOOD[12:]
    bad_slot = GOOD[:2] + ["12x"] + GOOD[3:]
    lines = [
        ("f1", 1, HEADER + "\r"),
        ("f1", 2, _line(GOOD) + "\r"),
        ("f1", 3, _line(GOOD)),
        ("f1", 4, ""),
        ("f1", 5, HEADER),
        ("f1", 6, _line(GOOD[:-1])),
        ("f1", 7, _line(GOOD + ["extra"])),
        ("f1", 8, _line(GOOD)[:-30]),
        ("f1", 9, _line(bad_amount)),
        ("f1", 10, _line(too_precise)),
        ("f1", 11, _line(too_large)),
        ("f1", 12, _line(bad_slot)),
        ("f2", 1, "not a header at all"),
        ("f2", 2, _line(GOOD[:11] + ["2.455E-06"] + GOOD[12:])),
    ]
    valid, quarantine = load_trades_csv(spark.createDataFrame(lines, TRADE_LINES_SCHEMA))
    got = {(r.file_name, r.line_no): r for r in valid.collect()}
    assert sorted(got) == [("f1", 2), ("f1", 3), ("f2", 2)]
    row = got[("f1", 2)]
    assert row.dex == '"pondswap"' and row.spot_price_a_in_b == Decimal("0.000002345")
    assert row.block_timestamp == "2025-09-01 00:04:40.275051" and row.slot == 361000700
    assert got[("f2", 2)].amount_in == Decimal("0.000002455")
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {6: "wrong_field_count", 7: "wrong_field_count", 8: "malformed_quotes", 9: "bad_decimal",
                       10: "bad_decimal", 11: "bad_decimal", 12: "bad_integer"}
    assert valid.columns == ["file_name", "line_no", *TRADE_NAMES]


def _feed(spark):
    rows = X.EDGE_ROWS
    return X.feed_of(spark, [
        (1, "2025-01-02 00:00:00", rows[0:3]),
        (2, "2025-01-02 00:01:00", rows[3:6] + rows[3:4]),
        (1, "2025-01-02 00:05:00", rows[0:3]),
        (3, "2025-01-02 00:06:00", rows[6:9]),
    ])


def _expected_market_state(spark):
    rows = X.EDGE_ROWS[0:3] + X.EDGE_ROWS[3:6] + X.EDGE_ROWS[3:4] + X.EDGE_ROWS[6:9]
    return sorted(S.market_state_view(S.build_market_state(stage_trades(X.edge_trades(spark, rows), X.anchors(spark)))).collect())


def test_first_deliveries_keep_repeats_inside_a_delivery(spark):
    kept = first_deliveries(_feed(spark))
    assert kept.count() == 3 + 4 + 3
    assert kept.where(F.col("batch_id") == 1).select("arrived_at").distinct().count() == 1


def test_replayed_micro_batch_and_redelivery_count_once(spark):
    feed = _feed(spark)
    store = StateStore(tempfile.mkdtemp(prefix="store-"))
    anchors = X.anchors(spark)
    early = feed.where(F.col("arrived_at") <= F.lit("2025-01-02 00:01:00").cast("timestamp"))
    late = feed.where(F.col("arrived_at") > F.lit("2025-01-02 00:01:00").cast("timestamp"))
    process_feed_batch(early, 0, store, anchors, ("market", "trader"))
    process_feed_batch(early, 0, store, anchors, ("market", "trader"))
    process_feed_batch(late, 1, store, anchors, ("market", "trader"))
    assert sorted(S.market_state_view(store.read_state(spark, "market")).collect()) == _expected_market_state(spark)
    trader = {(r.trader, r.token_mint): r.trade_count for r in store.read_state(spark, "trader").collect()}
    assert trader[("t2", X.X)] == 3


def test_stream_resumes_from_checkpoint(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    store = StateStore(os.path.join(root, "store"))
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    anchors = X.anchors(spark)
    n = land_deliveries(feed, landing, chunks=4, first=0, last=1)
    run_feed(spark, landing, store, ckpt, anchors, ("market",))
    land_deliveries(feed, landing, chunks=4, first=2, last=n - 1)
    run_feed(spark, landing, store, ckpt, anchors, ("market",))
    run_feed(spark, landing, store, ckpt, anchors, ("market",))
    assert sorted(S.market_state_view(store.read_state(spark, "market")).collect()) == _expected_market_state(spark)


def test_store_refuses_a_second_checkpoint(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="bind-")
    store = StateStore(os.path.join(root, "store"))
    store.bind_checkpoint(spark, os.path.join(root, "ckpt-a"))
    store.bind_checkpoint(spark, os.path.join(root, "ckpt-a"))
    with pytest.raises(ValueError):
        store.bind_checkpoint(spark, os.path.join(root, "ckpt-b"))
