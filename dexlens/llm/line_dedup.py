"""Removal of lines that a site repeats across its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.llm.tables import stored


def _digest(line: Column) -> Column:
    """The strong digest of a line without outer white space; null for a blank line."""
    bare = F.trim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.unhex(F.sha2(bare, 256)))


def site_boilerplate(docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site, the digests of the lines found on over ``max_ratio`` of its pages and on ``min_pages`` at least.

    Equal texts of a site are one page.  A site has at most (lines per page / ``max_ratio``) such
    lines, however many pages it has.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.unhex(F.sha2(text, 256)).alias("page"), F.col(text).alias("text"))
    pages = texts.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _digest))
    found = texts.select("site", "page", F.explode(lines).alias("line")).where("line IS NOT NULL").distinct()
    shares = found.groupBy("site", "line").agg(F.count("*").alias("with_line")).alias("f")
    common = shares.where(F.col("with_line") >= min_pages).join(pages.alias("p"), F.expr("f.site <=> p.site"))
    common = common.where(F.col("with_line") > F.col("pages") * max_ratio)
    return common.groupBy("f.site").agg(F.collect_set("line").alias("boilerplate"))


def drop_boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """The documents with ``text`` freed of the lines on over ``max_ratio`` of their site's pages.

    ``lines_dropped`` counts them (a column of that name is replaced).  Lines are compared
    without outer white space; blank lines are never boilerplate.  A line counts once per page, and
    equal texts of a site count as one page, so that copies do not make their own lines boilerplate.
    Lines on fewer than ``min_pages`` pages stay, so that two pages of a small site may share a passage.
    Pages without a site form one site.  Null texts stay null; a text of boilerplate alone stays
    whole, since nothing would be left of it.
    """
    common = stored(site_boilerplate(docs, site, text, max_ratio, min_pages), "boilerplate")
    common = common.select(F.col("site").alias("_site"), F.col("boilerplate").alias("_boilerplate"))
    joined = docs.drop("lines_dropped").join(common, F.col(site).eqNullSafe(F.col("_site")), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_boilerplate", _digest(line)), F.lit(False)))
    joined = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    left = F.exists("_kept", lambda line: line.rlike(r"\S"))
    joined = joined.withColumn("_kept", F.when(left, F.col("_kept")).otherwise(lines))
    return joined.withColumns(
        {"lines_dropped": F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)), text: F.array_join("_kept", "\n")}
    ).drop("_site", "_boilerplate", "_kept")
