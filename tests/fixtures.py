"""Small hand-built swap tables for tests.  All addresses, traders and amounts are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from dexlens.schema import ANCHOR_SCHEMA, FEED_SCHEMA, TRADES_SCHEMA

WSOL = "So1WrappedMadeUpForTests000000000000000000"
USDC = "UsdcMadeUpForTests00000000000000000000000"
USDT = "UsdtMadeUpForTests00000000000000000000000"
X = "TokenXMadeUp"
Y = "TokenYMadeUp"
MINTS = {"WSOL": WSOL, "USDC": USDC, "USDT": USDT, "X": X, "Y": Y}


def anchors(spark):
    return spark.createDataFrame([(WSOL, "WSOL", "sol"), (USDC, "USDC", "usd"), (USDT, "USDT", "usd")], ANCHOR_SCHEMA)


def trade(row, seconds, trader, market, src, dst, amt_in, amt_out, a_in_b, b_in_a, rate, liq_a, liq_b, signature=None):
    whole = int(seconds)
    frac = round((seconds - whole) * 1000)
    ts = f"2025-01-01 00:00:{whole:02d}.{frac:03d}"
    supply = lambda m: Decimal(0) if m == WSOL else Decimal(5000)
    return (
        signature or f"sig{row}", trader, row, 0, 0, market, '"pond"', src, dst, f"{market}:{src}", f"{market}:{dst}",
        Decimal(str(amt_in)), Decimal(str(amt_out)), Decimal(str(a_in_b)), Decimal(str(b_in_a)), Decimal(str(rate)),
        Decimal(str(liq_a)), Decimal(str(liq_b)), supply(src), supply(dst), ts,
    )


# The edge-case table: nine swaps covering ties, inversions, dollar anchors, anchor-to-anchor and drops.
EDGE_ROWS = [
    trade(1, 1.1, "t1", "m1", WSOL, X, 2, 200, "0.01", 100, 100, 10, 1000),
    trade(2, 2.1, "t1", "m1", X, WSOL, 200, 3, "0.015", "66.666666667", 110, 12, 800),
    trade(3, 2.9, "t2", "m1", WSOL, X, 1, 50, "0.02", 50, 110, 14, 700),
    trade(4, 3, "t2", "m2", USDC, X, 40, 20, 2, "0.5", 100, 600, 300),
    trade(5, 4, "t3", "m3", USDT, WSOL, 50, "0.5", "0.01", 100, 100, 5, 500),
    trade(6, 5, "t3", "m4", X, Y, 1, 1, 1, 1, 100, 1, 1),
    trade(7, 6, "t3", "m1", WSOL, X, 1, 0, 1, 1, 100, 1, 1),
    trade(8, 7, "t4", "m5", Y, WSOL, 3, 2, "1.5", "0.666666667", 100, 30, 20),
    trade(9, 8, "t4", "m6", Y, WSOL, 1, 1, 1, 1, 100, 4, 4),
]


def edge_trades(spark, rows=None):
    return spark.createDataFrame(rows or EDGE_ROWS, TRADES_SCHEMA)


def feed_of(spark, deliveries):
    """deliveries: list of (batch_id, arrived_at as UTC text, [trade rows])."""
    import datetime as dt

    stamp = lambda at: dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)
    rows = [(b, stamp(at), *r) for b, at, trades in deliveries for r in trades]
    return spark.createDataFrame(rows, FEED_SCHEMA)
