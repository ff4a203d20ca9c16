"""Anchor mints (the SOL and dollar tokens that prices are quoted against).

The anchor table is tiny by nature, so it is read once and inlined into the
plan as literals: ``source_mint IN (...)`` then reaches the Parquet scan as a
pushed filter.  The read is capped at ``MAX_INLINE_ANCHORS + 1`` rows; a
larger table is never pulled to the driver and is instead joined, which needs
no size assumption at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_ANCHORS = 64

SOL_KIND = "sol"
USD_KIND = "usd"
OTHER_KIND = "other"


@dataclass(frozen=True)
class AnchorSet:
    """Anchor mints with their symbol and kind, small enough to inline as literals."""

    rows: tuple[tuple[str, str, str], ...]

    @property
    def mints(self) -> list[str]:
        return [m for m, _, _ in self.rows]

    def of_kind(self, kind: str) -> list[str]:
        return [m for m, _, k in self.rows if k == kind]

    def is_anchor(self, col: Column) -> Column:
        return col.isin(self.mints)

    def kind(self, col: Column) -> Column:
        """'sol', 'usd', or 'other' for an anchor of any other kind; NULL when not an anchor."""
        others = [m for m, _, k in self.rows if k not in (SOL_KIND, USD_KIND)]
        expr = F.when(col.isin(self.of_kind(SOL_KIND)), F.lit(SOL_KIND))
        expr = expr.when(col.isin(self.of_kind(USD_KIND)), F.lit(USD_KIND))
        return expr.when(col.isin(others), F.lit(OTHER_KIND)) if others else expr

    def symbol(self, col: Column) -> Column:
        expr = None
        for mint, symbol, _ in self.rows:
            expr = (F.when if expr is None else expr.when)(col == F.lit(mint), F.lit(symbol))
        return expr if expr is not None else F.lit(None).cast("string")


def inline_anchors(anchors: DataFrame) -> AnchorSet | None:
    """Read a bounded anchor table into an AnchorSet, or None when it exceeds the inline bound.

    It is read anew each time, since the table may have been replaced.
    """
    rows = (
        anchors.where(F.col("mint").isNotNull())
        .select("mint", "symbol", "kind")
        .dropDuplicates(["mint"])
        .limit(MAX_INLINE_ANCHORS + 1)
        .collect()
    )
    if len(rows) > MAX_INLINE_ANCHORS:
        return None
    return AnchorSet(tuple(sorted((r.mint, r.symbol, r.kind) for r in rows)))


_SIDE_COLUMNS: dict[tuple, list[Column]] = {}


def _side_columns(inline: AnchorSet) -> list[Column]:
    """Kind and symbol expressions of both sides, built once per Spark context and anchor set."""
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), inline)
    if key not in _SIDE_COLUMNS:
        if len(_SIDE_COLUMNS) > 64:
            _SIDE_COLUMNS.clear()
        _SIDE_COLUMNS[key] = [
            inline.kind(F.col("source_mint")).alias("src_kind"),
            inline.kind(F.col("destination_mint")).alias("dst_kind"),
            inline.symbol(F.col("source_mint")).alias("src_symbol"),
            inline.symbol(F.col("destination_mint")).alias("dst_symbol"),
        ]
    return _SIDE_COLUMNS[key]


def with_anchor_sides(trades: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add src_kind, dst_kind, src_symbol, dst_symbol (NULL when the side is not an anchor)."""
    inline = inline_anchors(anchors)
    if inline is not None:
        return trades.select("*", *_side_columns(inline))
    table = anchors.select(
        "mint", "symbol",
        F.when(F.col("kind").isin(SOL_KIND, USD_KIND), F.col("kind")).otherwise(F.lit(OTHER_KIND)).alias("kind"),
    ).where(F.col("mint").isNotNull()).dropDuplicates(["mint"])
    src = table.select(F.col("mint").alias("_src_mint"), F.col("kind").alias("src_kind"), F.col("symbol").alias("src_symbol"))
    dst = table.select(F.col("mint").alias("_dst_mint"), F.col("kind").alias("dst_kind"), F.col("symbol").alias("dst_symbol"))
    out = trades.join(src, trades["source_mint"] == src["_src_mint"], "left")
    out = out.join(dst, out["destination_mint"] == dst["_dst_mint"], "left")
    return out.drop("_src_mint", "_dst_mint")


def anchored_filter(anchors: DataFrame) -> Column | None:
    """A scan-pushable predicate keeping rows with an anchor side, when anchors can be inlined."""
    inline = inline_anchors(anchors)
    if inline is None:
        return None
    return inline.is_anchor(F.col("source_mint")) | inline.is_anchor(F.col("destination_mint"))


def with_mint_anchor(df: DataFrame, anchors: DataFrame, col: str, kind_name: str, symbol_name: str) -> DataFrame:
    """Add the anchor kind and symbol of one mint column (NULL when it is not an anchor)."""
    inline = inline_anchors(anchors)
    if inline is not None:
        return df.select("*", inline.kind(F.col(col)).alias(kind_name), inline.symbol(F.col(col)).alias(symbol_name))
    kind = F.when(F.col("kind").isin(SOL_KIND, USD_KIND), F.col("kind")).otherwise(F.lit(OTHER_KIND))
    table = anchors.select(
        F.col("mint").alias("_am"), kind.alias(kind_name), F.col("symbol").alias(symbol_name)
    ).where(F.col("_am").isNotNull()).dropDuplicates(["_am"])
    return df.join(table, df[col] == table["_am"], "left").drop("_am")
