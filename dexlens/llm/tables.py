"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    path = work_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fold_of(id_column: str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the identifier's text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
