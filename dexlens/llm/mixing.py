"""Mixing sources to target weights by balanced (cube-method) sampling.

A source whose target is r times its words takes every document floor(r) times and a balanced
sample of its documents once more.  The sample starts from equal fractional inclusion
probabilities, which move along directions that keep both the expected number of words and the
number of documents (the null space of the two constraints) until each is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
#: Documents whose probabilities move together in one task.
CHUNK = 4_096


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources by code point, null last, weigh ``weights`` in turn and share all words; a target stops
    at ``max_repeats`` times its source's size, and the excess is shared again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ranked = numbered(stored(sources, "source_sizes"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(ranked.withColumn("weight", F.get(table, (F.col("number") % len(weights)).cast("int"))), "source_weights")
    most = F.col("source_size") * float(max_repeats)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        capped = most <= F.col("weight") * level
        held, weight = ranked.agg(F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))).first()
        risen = (total - (held or 0.0)) / weight if weight else level
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return ranked.select("source", "source_size", "documents", F.least(most, F.col("weight") * level).alias("target"))


def numbered(sources: DataFrame) -> DataFrame:
    """The rows with ``number``: their place from 0 by ``source``, null last, counted range by range."""
    order = F.col("source").asc_nulls_last()
    ordered = stored(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "source_order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this window stays small however many sources there are.
    before = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return ordered.withColumn("within", within).join(before, "part").select(
        *sources.columns, (F.col("within") + F.col("before")).alias("number")
    )


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the expected words.

    Three fractional documents at a time move along the one direction that keeps both totals, a
    random way of the two, until one of them lands.  At most two stay fractional, the last in order.
    """
    chances = chances.copy()
    waiting: list[int] = []
    for unit in np.flatnonzero((chances > 0) & (chances < 1)).tolist():
        waiting.append(unit)
        if len(waiting) < 3:
            continue
        x, p = sizes[waiting], chances[waiting]
        move = np.array([x[1] - x[2], x[2] - x[0], x[0] - x[1]], dtype=float)
        if not move.any():
            move = np.array([1.0, -1.0, 0.0])
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.min(np.where(move > 0, (1 - p) / move, np.where(move < 0, -p / move, np.inf)))
            down = np.min(np.where(move > 0, p / move, np.where(move < 0, (p - 1) / move, np.inf)))
        p = p + up * move if rng.random() * (up + down) < down else p - down * move
        p[p < 1e-9], p[p > 1 - 1e-9] = 0, 1
        chances[waiting] = p
        waiting = [u for u in waiting if 0 < chances[u] < 1]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round the last two fractional documents so that the words taken come nearest to expected.

    One exchange of a document taken for another that is not then mends what a large one left.
    """
    open_units = np.flatnonzero((chances > 0) & (chances < 1))
    wanted = float(sizes @ chances)
    chances = chances.copy()
    choices = [[c >> i & 1 for i in range(len(open_units))] for c in range(1 << len(open_units))]
    held = float(sizes @ np.where((chances > 0) & (chances < 1), 0, chances))
    chances[open_units] = min(choices, key=lambda c: abs(held + float(sizes[open_units] @ np.array(c, dtype=float)) - wanted))
    missing = wanted - float(sizes @ chances)
    taken, left = np.flatnonzero(chances == 1), np.flatnonzero(chances == 0)
    if len(taken) and len(left):
        left = left[np.argsort(sizes[left], kind="stable")]
        after = np.searchsorted(sizes[left], sizes[taken] + missing)
        partners = np.stack([left[np.clip(after - 1, 0, None)], left[np.clip(after, None, len(left) - 1)]])
        errors = np.abs(sizes[partners] - sizes[taken] - missing)
        side, place = np.unravel_index(errors.argmin(), errors.shape)
        if errors[side, place] < abs(missing):
            chances[taken[place]], chances[partners[side, place]] = 0, 1
    return chances


def _balancer(columns: list[str], final: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def balance(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents move first, so that what stays fractional is small.
        group = group.sort_values(["size", "id"], ascending=[False, True])[columns]
        sizes = group["size"].to_numpy(dtype=float)
        rng = np.random.default_rng([len(group), int(sizes.sum()) % (1 << 32)])
        chances = flight(sizes, group["chance"].to_numpy(), rng)
        return group.assign(chance=land(sizes, chances) if final else chances)

    return balance


def balanced_sample(units: DataFrame) -> DataFrame:
    """``units`` with ``chance`` moved to 0 or 1; ``id`` (string), ``source`` and ``size`` are read too.

    Documents move in chunks of bounded size, however many a source has; the at most two that stay
    fractional in a chunk go on to the next round, until one chunk per source is left to land.
    """
    landed = F.col("chance").isin(0.0, 1.0)
    done, waiting = units.where(landed), units.where(~landed)
    while True:
        chunks = waiting.groupBy("source").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
        most = chunks.agg(F.max("chunks")).first()[0]
        if not most:
            return done
        chunk = F.expr("pmod(xxhash64(id, size), chunks)")
        dealt = waiting.join(chunks.withColumnRenamed("source", "_source"), F.expr("source <=> _source")).withColumn("chunk", chunk)
        moved = dealt.groupBy("source", "chunk").applyInPandas(_balancer(units.columns, final=most == 1), units.schema)
        moved = stored(moved, "balanced")
        done, waiting = done.unionByName(moved.where(landed)), moved.where(~landed)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = MAX_REPEATS,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Per document: its id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size x copies).

    Null and empty texts have size 0; they are taken as often as others of their source but add no
    words.  A null source is a source of its own.  Repeated rows are documents of their own.  The
    same table always gives the same mix.
    """
    sizes = docs.select(
        F.col(id_column).cast("string").alias("id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")
    )
    sizes = stored(sizes, "sizes")
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sizes.join(targets, F.expr("source <=> _source")).withColumn("rate", rate)
    units = units.withColumn("copies", F.floor(F.col("rate") + 1e-9))
    units = units.withColumn("chance", F.greatest(F.col("rate") - F.col("copies"), F.lit(0.0)))
    mixed = balanced_sample(stored(units.select("id", "source", "size", "source_size", "target", "copies", "chance"), "chances"))
    copies = (F.col("copies") + F.col("chance")).cast("long")
    return mixed.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def apply_mix(docs: DataFrame, **parameters) -> DataFrame:
    """The documents as often as the mix takes them, by ``doc_id``; those it does not take are left out."""
    copies = mix_sources(docs, **parameters).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.withColumnRenamed("doc_id", "_mixed_id")
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
