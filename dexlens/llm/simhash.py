"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.llm.components import connected_components
from dexlens.llm.tables import stored

SEED = 42
BITS = 64


def simhash(text: bytes, shingle_length: int) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_length:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_length))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_length: int) -> Column:
    """The fingerprint of a text column as a signed long; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t.encode(), shingle_length) for t in texts], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` agree on at least one.

    The bits are cut into twice as many blocks as may differ; the differing bits spoil at most
    half of them, so some choice of the other half is equal.  Keys of half the bits keep chance
    meetings rare in large tables.
    """
    blocks = max(2 * max_bits, 1)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_masks(max_bits)]
    masks = F.array(*[F.lit(m).cast("long") for m in signed])
    blocks = fingerprints.select("fingerprint", F.posexplode(masks).alias("block", "mask")).select(
        "block", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint"
    )
    pairs = blocks.withColumnRenamed("fingerprint", "a").join(blocks.withColumnRenamed("fingerprint", "b"), ["block", "part"])
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b")


def simhash_groups(
    docs: DataFrame, shingle_length: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed long) and ``component_id``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that links lead to.  Equal fingerprints are joined as one, so copies add no pairs.
    Null and empty texts have fingerprint zero and link like others.  A repeated row gets a row
    each time; a null id never names a component unless all its ids are null.  Other columns are
    not read.
    """
    prints = stored(
        docs.select(F.col(id_column).alias("id"), fingerprint_of(F.col(text_column), shingle_length).alias("fingerprint")), "simhash"
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash_distinct")
    roots = connected_components(close_pairs(distinct, max_bits), "a", "b")
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_length: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents whose ``doc_id`` names their group; of rows repeating that id one stays."""
    groups = simhash_groups(docs, shingle_length, max_bits)
    kept = groups.select(F.struct(F.col("component_id").alias("doc_id")).alias("_kept")).distinct()
    named = docs.withColumn("_kept", F.struct("doc_id")).join(kept, "_kept", "left_semi")
    return named.dropDuplicates(["_kept"]).drop("_kept")
