"""Inputs beyond former limits: dust swaps, long and odd CSV lines, long swap paths."""

from decimal import ROUND_DOWN, Decimal, localcontext

from pyspark.sql import functions as F

from dexlens.functions.decimals import div9_wide, mul_round9
from dexlens.schema import TRADE_COLUMNS
from dexlens.sources.csv_lines import load_trades_csv


def test_prices_of_dust_swaps(spark):
    pairs = [("200000000000", "187.123456789"), ("99999999999.999999999", "0.000000003"), ("-5", "3"), ("7", "0")]
    rows = spark.createDataFrame(pairs, "a string, b string").selectExpr("cast(a as decimal(38,9)) a", "cast(b as decimal(20,9)) b")
    got = rows.select("a", "b", div9_wide("a", "b").alias("q"), mul_round9("b", "a").alias("m")).collect()
    with localcontext(prec=60):
        for r in got:
            want = None if r.b == 0 else (r.a / r.b).quantize(Decimal("1e-9"), ROUND_DOWN)
            assert r.q == want and r.m == (r.a * r.b).quantize(Decimal("1e-9"), "ROUND_HALF_UP")


def test_any_csv_line_loads_or_is_set_aside(spark):
    def line(**changed):
        plain = {n: "x" if str(t) in ("string", "StringType()") else "1" for n, t in TRADE_COLUMNS}
        return ",".join('"' + v.replace('"', '""') + '"' for v in (plain | changed).values())

    long = 'say "hi" ' * 12_000
    lines = [line(), line(dex=long), line() + "\r", line() + "\r\r", line(amount_in="1E99999999999"), line(amount_in="1E-3")]
    table = spark.createDataFrame([("f", i + 2, text) for i, text in enumerate(lines)], "file_name string, line_no long, line string")
    valid, aside = load_trades_csv(table)
    assert {r.line_no: len(r.dex) for r in valid.select("line_no", "dex").collect()} == {2: 1, 3: len(long), 4: 1, 7: 1}
    assert {r.line_no for r in aside.select("line_no").collect()} == {5, 6}
