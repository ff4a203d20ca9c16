"""License notices found by diagonal voting over word k-grams.

Every k-gram of a text is joined to the places where it stands in a set of notice templates.  Each
match votes for a diagonal: the offset of the template within the text.  Neighbouring diagonals
merge, so that a notice with a word more or less is still one span, and a span counts when enough of
its template's words stand in their places there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most this far apart belong to one span.
MAX_SHIFT = 2

#: Short phrases, counted at each place where their words stand consecutively.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Opening words of common notices, recognised with small changes too.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-sa": "licensed under a creative commons attribution sharealike",
}

#: The word of a notice that tells its license from its nearest relatives, and so never changes.
DECISIVE = {"apache-2": "2", "gpl-3": "3", "mpl-2": "2", "cc-by-sa": "sharealike"}


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    exact: bool

    @property
    def decisive(self) -> int | None:
        """The place of the word that has to stand in every span."""
        return None if self.exact or self.label not in DECISIVE else self.words.index(DECISIVE[self.label])


def templates(phrases: dict[str, str], notices: dict[str, str]) -> list[Template]:
    found = [Template(k, tuple(v.split()), True) for k, v in phrases.items()] + [Template(k, tuple(v.split()), False) for k, v in notices.items()]
    if short := [t.label for t in found if len(t.words) < K]:
        raise ValueError(f"templates need at least {K} words: {short}")
    return found


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case.

    Two capitals whose lower-case forms hold ASCII letters are first replaced by letters that have none.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def votes(docs: DataFrame, known: list[Template]) -> DataFrame:
    """Per document, template and diagonal with a matching k-gram, the template places whose words match.

    The join is on the k-gram's hash and then on its words, so no chance hit votes.
    """
    spark: SparkSession = docs.sparkSession
    places = [(n, i, list(t.words), *t.words[i : i + K]) for n, t in enumerate(known) for i in range(len(t.words) - K + 1)]
    names = [f"w{j}" for j in range(K)]
    table = spark.createDataFrame(places, ["template", "place", "wanted", *names]).withColumn("gram", F.xxhash64(*names))
    last = F.size("words") - K
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(K)]))
    rolling = docs.where(last >= 0).select("id", "words", F.posexplode(grams).alias("at", "gram"))
    same = [F.get("words", F.col("at") + j) == F.col(n) for j, n in enumerate(names)]
    # The templates' few k-grams come from the caller, never from the documents.
    hits = rolling.join(F.broadcast(table), [rolling.gram == table.gram, *same])
    diagonal = F.col("at") - F.col("place")
    every = F.sequence(F.lit(0), F.size("wanted") - 1)
    # A place before the text's first word has no word there.
    stands = F.filter(every, lambda i: (diagonal + i >= 0) & (F.get("words", diagonal + i) == F.get("wanted", i)))
    return hits.select("id", "template", diagonal.alias("diagonal"), stands.alias("places")).distinct()


def license_spans(docs: DataFrame, known: list[Template], min_share: float) -> DataFrame:
    """``id``, ``label``, ``exact``, ``first_word``, ``last_word`` and ``share`` of every span found."""
    spark = docs.sparkSession
    facts = [(n, t.label, t.exact, len(t.words), t.decisive) for n, t in enumerate(known)]
    facts = spark.createDataFrame(facts, "template long, label string, exact boolean, size int, decisive int")
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    starts = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT), F.lit(True))
    runs = votes(docs, known).join(facts, "template").withColumn("run", F.sum(starts.cast("int")).over(order))
    spans = runs.groupBy("id", "template", "label", "exact", "size", "decisive", "run").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("places")).alias("last_word"),
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"),
    )
    spans = spans.where(F.col("decisive").isNull() | F.array_contains("found", F.col("decisive")))
    spans = spans.withColumn("share", F.size("found") / F.col("size"))
    return spans.where((F.col("share") == 1) | (~F.col("exact") & (F.col("share") >= min_share))).drop("template", "size", "decisive", "run", "found")


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    min_share: float = 0.7,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document: ``n_words``, the places of phrases, and the labels found.

    ``n_base`` counts the places where a phrase stands word by word, ``first_word`` and ``last_word``
    are their smallest and largest starts (null without any).  ``base_labels`` and ``labels`` (phrases
    and notices) are sorted and comma-joined, empty without any; ``score`` is the largest share of a
    template found.  Null and empty texts have no words.  Ids are expected to be unique: rows that
    repeat an id and its text get the same result each.
    """
    read = docs.select(F.col(id_column).alias("id"), words_of(F.col(text)).alias("words"))
    spans = license_spans(read, templates(phrases, notices), min_share)
    start = F.when(F.col("exact"), F.col("first_word"))
    found = spans.groupBy("id").agg(
        F.count(start).alias("n_base"),
        F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    ).withColumnRenamed("id", "_id")
    sizes = read.select("id", F.size("words").cast("long").alias("n_words"))
    joined = sizes.join(found, F.col("id").eqNullSafe(F.col("_id")), "left")
    return joined.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
