"""Running totals, minima and last values that no single key can hold up.

A window per key would put all rows of a hot key into one task.  Here the rows are cut into ranges of
(key, order); each range folds its own rows, and a range that begins in the middle of a key also takes what the
ranges before it hold of that key.  At most one key continues into a range, so those carried values are one
small row per range.  Keys with few rows need no ranges: they fit a window each, and all their steps share one
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.functions.decimals import dec
from dexlens.session import work_dir

#: How a fold aggregates rows, and how two of its results combine when neither is missing.
FOLDS: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, lambda a, b: a.cast(dec(37, 9)) + b.cast(dec(37, 9))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


#: A key with more rows than this is cut into ranges.
WHOLE_ROWS = 200_000


def by_size_of_key(rows: DataFrame, keys: list[str], step: Callable[[DataFrame, bool], DataFrame], most: int = WHOLE_ROWS) -> DataFrame:
    """``step`` over the rows of keys with up to ``most`` rows, and apart from them, told to cut, over those of all others."""
    large = rows.groupBy(*keys).count().where(F.col("count") > most).select(*[F.col(k).alias(f"_{k}") for k in keys])
    found = large.collect()  # one in every `most` rows at the very most
    if not found:
        return step(rows, False)
    large = F.broadcast(rows.sparkSession.createDataFrame(found, large.schema))
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return step(rows.join(large, same, "left_anti"), False).unionByName(step(rows.join(large, same, "left_semi"), True))


def cut_into_ranges(rows: DataFrame, keys: list[str], order: list[str], ranges: int | None = None) -> DataFrame:
    """The rows stored with ``_range``, the number of their range in the order of (keys, order), and a unique ``_row``."""
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "ranges") + "/rows"
    rows.repartitionByRange(ranges, *keys, *order).select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    return spark.read.parquet(path)


def with_running(rows: DataFrame, keys: list[str], order: list[str], folds: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add per name the fold of a column over this row and all earlier ones of its key.

    ``rows`` come from ``cut_into_ranges`` with the same keys and order, or have a unique ``_row`` alone and few
    rows a key; rows equal in keys and order keep one order.
    Each fold is (``sum``, ``min`` or ``max``, column); missing values are skipped, and sums are of amounts
    with nine decimals.
    """
    cut = ["_range"] if "_range" in rows.columns else []
    here = Window.partitionBy(*cut, *keys).orderBy(*order, "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", *[FOLDS[fold][0](column).over(here).alias(name) for name, (fold, column) in folds.items()])
    if not cut:
        return local
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("_range", *keys).agg(*[FOLDS[fold][0](column).alias(name) for name, (fold, column) in folds.items()])
    carried = whole.select(
        "_range", *keys, F.count("*").over(earlier).alias("_n"), *[FOLDS[fold][0](name).over(earlier).alias(f"_{name}") for name, (fold, _) in folds.items()]
    )
    carried = F.broadcast(carried.where("_n > 0").drop("_n"))
    result = local.join(carried, ["_range", *keys], "left")
    for name, (fold, _) in folds.items():
        both = FOLDS[fold][1](F.col(name), F.col(f"_{name}"))
        result = result.withColumn(name, F.coalesce(both, name, f"_{name}")).drop(f"_{name}")
    return result
