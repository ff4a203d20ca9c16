"""Near-duplicate texts by min-max hashing.

Each permutation of the shingle hashes gives two signature values, the smallest and the largest, each equal in
two texts as often as their sets overlap.  Texts that agree on a whole band of values meet in a bucket.  There
one leader is compared with the others first, on the full sets, so that large groups of copies grow together
without comparing all pairs.  What is still apart in a bucket is compared too, except where a link is ruled out:
by the shingles that only one text holds, or by the parities of two sets, which differ in at most as many bits as
the sets differ in shingles.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.llm.components import connected_components
from dexlens.llm.tables import stored

#: With 40 bands of 5 values, one pair in eight million of similarity 0.8 shares no band.
BANDS, ROWS = 40, 5
FACTORS = np.random.default_rng(1).integers(1, 1 << 63, size=BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0xFF51AFD7ED558CCD)
#: The parity of a set: so many numbers of 64 bits.
PARITY = [f"p{i}" for i in range(16)]
#: Hashes of distinct words that a task remembers at a time.
REMEMBERED = 500_000


class WordHashes(dict):
    """64-bit hashes of words, computed on first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, length: int) -> set[bytes]:
    """The distinct word shingles, A-Z in lower case; fewer words are one shingle, none give an empty set."""
    words = text.encode().lower().split()
    if len(words) < length:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(length)))))


def shingle_hashes(text: str, length: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles as sorted 64-bit hashes."""
    words = text.encode().lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    length = min(length, len(words)) or 1
    mixed = np.full(len(words) + 1 - length, length, dtype=np.uint64) if words else values
    for i in range(length if words else 0):
        mixed = (mixed ^ values[i : len(values) + 1 - length + i]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def bands(hashes: np.ndarray) -> np.ndarray:
    """One number per band from the smallest and largest product with each factor."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    most = np.zeros(len(FACTORS), dtype=np.uint64)
    for start in range(0, len(hashes), 2048):
        products = np.multiply.outer(FACTORS, hashes[start : start + 2048])
        np.minimum(least, products.min(axis=1), out=least)
        np.maximum(most, products.max(axis=1), out=most)
    keys = np.arange(BANDS, dtype=np.uint64)
    for values in np.concatenate([least, most]).reshape(ROWS, BANDS):
        keys = (keys ^ values) * MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def signature_of(text: Column, length: int) -> Column:
    """A struct of the set's size, a 128-bit digest of it and its bands (null without words)."""

    @F.pandas_udf("size long, digest binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        hashes, rows = WordHashes(), []
        for text in texts:
            found = shingle_hashes(text, length, hashes)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands(found)) if len(found) else (0, None, None))
        return pd.DataFrame(rows, columns=["size", "digest", "bands"])

    return sign(text)


def parity(hashes: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of shingles falls on them, as 64-bit numbers."""
    odd = np.bincount((hashes % np.uint64(64 * len(PARITY))).astype(np.int64), minlength=64 * len(PARITY)) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def parity_of(text: Column, length: int) -> Column:
    """A struct of the numbers of the set's parity."""

    @F.pandas_udf(", ".join(f"{name} long" for name in PARITY))
    def find(texts: pd.Series) -> pd.DataFrame:
        hashes = WordHashes()
        found = [parity(shingle_hashes(t, length, hashes)) for t in texts]
        return pd.DataFrame(np.array(found, dtype=np.int64).reshape(-1, len(PARITY)), columns=PARITY)

    return find(text)


def _similar(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap in at least ``percent`` per cent of their union."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=16)(lambda text: shingles(text, length))
        found = []
        for a, b in zip(left, right):
            one, other = known(a), shingles(b, length)
            common = len(one & other)
            found.append(100 * common >= percent * (len(one) + len(other) - common))
        return pd.Series(found, dtype=bool)

    texts = texts.select("row", "text")
    full = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return full.where(alike("text_a", "text_b")).select("a", "b")


def _meetings(signed: DataFrame, sets: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets where several sets meet, with their size and how many shingles they may share, and their texts.

    A shingle that no other of these sets holds is in no overlap.  The texts are kept apart, so that comparisons
    move only those that meet another.
    """

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([shingle_hashes(t, length, hashes).view(np.int64) for t in texts], dtype=object)

    buckets = sets.select("row", F.explode("bands").alias("bucket"))
    several = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    met = stored(buckets.join(several, "bucket"), "minmax_buckets")
    texts = stored(signed.select("row", "size", "text").join(met.select("row").distinct(), "row", "left_semi"), "minmax_texts")
    owners = texts.select("row", F.explode(hashed("text")).alias("shingle")).groupBy("shingle")
    alone = owners.agg(F.count("*").alias("n"), F.min("row").alias("row")).where("n = 1").groupBy("row").agg(F.count("*").alias("alone"))
    sizes = texts.select("row", "size").join(alone, "row", "left").select("row", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))
    return stored(met.join(sizes, "row").withColumn("root", F.col("row")), "minmax_meetings"), texts


def _pairs(chosen: DataFrame, meetings: DataFrame, percent: int, allowed: Column | None = None) -> DataFrame:
    """Pairs of a chosen member and another of its bucket that are apart and may overlap enough."""
    one, other = chosen.alias("one"), meetings.alias("other")
    common = F.least("one.shared", "other.shared")
    possible = 100 * common >= percent * (F.col("one.size") + F.col("other.size") - common)
    possible = possible if allowed is None else possible & allowed
    met = one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.root") != F.col("other.root")) & possible)
    return met.select(F.least("one.row", "other.row").alias("a"), F.greatest("one.row", "other.row").alias("b")).distinct()


def _pairs_apart(named: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs of a bucket that the first links left apart and whose parities allow a link."""
    several = named.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    apart = named.join(several, "bucket")
    parities = texts.join(apart.select("row").distinct(), "row", "left_semi").select("row", parity_of(F.col("text"), length).alias("parity"))
    apart = stored(apart.join(parities, "row"), "minmax_apart")
    differing = reduce(add, (F.bit_count(F.col(f"one.parity.{p}").bitwiseXOR(F.col(f"other.parity.{p}"))) for p in PARITY))
    return _pairs(_outsiders(apart), apart, percent, (100 + percent) * differing <= (100 - percent) * (F.col("one.size") + F.col("other.size")))


def _leaders(meetings: DataFrame) -> DataFrame:
    """Of each bucket the member with the least share of shingles of its own, which most others resemble."""
    order = F.struct((-F.col("shared") / F.col("size")).alias("order"), "row", "root", "size", "shared")
    return meetings.groupBy("bucket").agg(F.min(order).alias("first")).select("bucket", "first.*")


def _outsiders(meetings: DataFrame) -> DataFrame:
    """Members that do not belong to the largest component of their bucket."""
    parts = meetings.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"))
    return meetings.join(largest.select("bucket", F.col("largest.root").alias("main")), "bucket").where("root != main")


def _links(signed: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """Columns ``node`` and ``root``: linked sets with the smallest row number they reach."""
    meetings, texts = _meetings(signed, sets, length)
    first = stored(_pairs(_leaders(meetings), meetings, percent), "minmax_pairs")
    links = stored(_similar(first, texts, length, percent), "minmax_links")
    roots = connected_components(links, "a", "b")
    named = meetings.drop("root").join(roots.withColumnRenamed("node", "row"), "row", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "row")), "minmax_meetings")
    rest = _pairs_apart(named, texts, length, percent).join(first, ["a", "b"], "left_anti")
    more = stored(_similar(rest, texts, length, percent), "minmax_links")
    return connected_components(links.unionByName(more), "a", "b")


def near_duplicate_groups(
    docs: DataFrame, shingle_length: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two texts link when their sets of word shingles overlap in at least ``percent`` (80 or more) per cent of
    their union.  A text with fewer words than a shingle is one shingle.  Null texts and texts without words
    have no shingles and link with nothing.  A repeated row gets a row each time; a null id never names a
    component unless all its ids are null.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    signed = docs.select(F.col(id_column).alias("id"), text.alias("text"), signature_of(text, shingle_length).alias("sign"))
    signed = stored(signed.select("id", "text", "sign.*", F.monotonically_increasing_id().alias("row")), "minmax_signatures")
    first = stored(signed.where("size > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("id").alias("id")), "minmax_sets")
    sets = signed.select("row", "bands").join(first.select("row"), "row", "left_semi")
    roots = _links(signed, sets, shingle_length, percent)
    joined = first.join(roots.withColumnRenamed("node", "row"), "row")
    lowest = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    first = first.join(joined.join(lowest, "root").select("row", "component_id"), "row", "left")
    first = first.select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return signed.select("id", "size", "digest").join(first, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
