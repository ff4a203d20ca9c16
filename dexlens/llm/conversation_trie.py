"""Which beginnings conversations share, and how many words a cache of shared prefixes saves.

The distinct turn sequences, sorted, are cut into shards.  Each shard's part of the prefix trie is written as
balanced parentheses: one opens where a node begins and closes after the last of its subtree.  The closing
place, found through the least excess of blocks of growing size, turns every subtree sum into a difference of
two cumulative sums.  Nodes on the spine between two shards appear in both; their sums are made to add up.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.llm.tables import stored

#: Turns of distinct sequences that one task holds, unless a single conversation is longer.
TURNS_PER_SHARD = 200_000
KEY = 32
WORD = r"[^\x20\x09-\x0D]+"
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART = (
    "spine_key string, parent_key string, conv_id long, depth long, parent_conv_id long, end_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


class Parentheses:
    """A tree's shape as balanced parentheses, from the depths of its nodes in preorder."""

    def __init__(self, depths: np.ndarray):
        self.opens = 2 * np.arange(len(depths)) - depths
        self.bits = np.zeros(2 * len(depths), dtype=np.int64)
        self.bits[self.opens] = 1
        self.least = [np.cumsum(2 * self.bits - 1)]
        while len(self.least[-1]) > 1:
            blocks = self.least[-1]
            if len(blocks) % 2:
                blocks = np.append(blocks, blocks[-1])
            self.least.append(blocks.reshape(-1, 2).min(axis=1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where each parenthesis closes: the first later place whose excess is below its own.

        All searches climb to the first block that holds such a place, then descend into it.
        """
        below = self.least[0][opens]
        block, found_at = opens + 1, np.full(len(opens), -1)
        for level, least in enumerate(self.least):
            looking = found_at < 0
            right = looking & ((block % 2 == 1) | (len(least) == 1))
            hit = right & (least[np.minimum(block, len(least) - 1)] < below)
            found_at[hit] = level
            block = np.where(found_at < 0, (block + 1) // 2, block)
        for level in range(len(self.least) - 2, -1, -1):
            down = found_at > level
            left = 2 * block
            inside = self.least[level][np.minimum(left, len(self.least[level]) - 1)] < below
            block = np.where(down, np.where(inside, left, left + 1), block)
        return block

    def leaf_pairs(self) -> np.ndarray:
        """Whether each place opens a node that closes at once."""
        return (self.bits == 1) & (np.append(self.bits[1:], 1) == 0)


def _shared_depth(one: str | None, other: str | None) -> int:
    """How many turns two sequences share, or -1 if one is missing."""
    if one is None or other is None:
        return -1
    depth, most = 0, min(len(one), len(other)) // KEY
    while depth < most and one[depth * KEY : (depth + 1) * KEY] == other[depth * KEY : (depth + 1) * KEY]:
        depth += 1
    return depth


def _spine_keys(path: str, depth: int) -> list[str]:
    """A name for each node down to a depth, equal in every shard."""
    digest, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(digest.hexdigest())
        digest.update(path[d * KEY : (d + 1) * KEY].encode())
    return keys


def _least_of_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    result, sizes = np.empty(len(first), dtype=values.dtype), last - first + 1
    for level, least in enumerate(table):
        here = (sizes >= 2**level) & (sizes < 2 ** (level + 1))
        result[here] = np.minimum(least[first[here]], least[last[here] + 1 - 2**level])
    return result


def _shard_nodes(sequences: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The trie nodes of one shard, with sums that add up over the shards that share a node."""
    rows = sequences.sort_values("path", ignore_index=True)
    paths = rows["path"].tolist()
    before, after = (edges[c].iloc[0] for c in ("before", "after"))
    turns = np.array([len(p) // KEY for p in paths])

    row = np.repeat(np.arange(len(rows)), turns + 1)
    starts = np.concatenate([[0], np.cumsum(turns + 1)])[:-1]
    depth = np.arange(len(row)) - starts[row]
    keys = np.array([k for p in paths for k in ("", *(p[i : i + KEY] for i in range(0, len(p), KEY)))], dtype=f"S{KEY}")
    previous = np.maximum(row - 1, 0)
    same = (row > 0) & (depth <= turns[previous]) & (keys == keys[np.minimum(starts[previous] + depth, len(keys) - 1)])
    shared = np.minimum.reduceat(np.where(same, np.iinfo(np.int64).max, depth), starts)
    new = depth >= np.minimum(shared, turns)[row]

    words = np.concatenate([part for w in rows["words"] for part in ([0], w)]).astype(np.int64)[new]
    row, depth, ends = row[new], depth[new], (depth == turns[row])[new]
    nodes = np.arange(len(row))
    tree = Parentheses(depth)
    close = tree.find_close(tree.opens)
    last = nodes + (close - tree.opens) // 2

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[last + 1] - total[nodes]

    by_depth = np.lexsort((nodes, depth))
    places = (depth * len(nodes) + nodes)[by_depth]
    parent = by_depth[np.maximum(np.searchsorted(places, (depth - 1) * len(nodes) + nodes) - 1, 0)]

    first_shared, last_shared = _shared_depth(paths[0], before), _shared_depth(paths[-1], after)
    owned = np.ones(len(nodes), dtype=np.int64)
    owned[: first_shared + 1] = 0
    spine = np.full(len(nodes), None, dtype=object)
    spine[: first_shared + 1] = _spine_keys(paths[0], first_shared)
    last_path = by_depth[np.searchsorted(places, np.arange(1, last_shared + 2) * len(nodes)) - 1]
    spine[last_path] = _spine_keys(paths[-1], last_shared)

    pairs = tree.leaf_pairs()
    if last_shared == turns[-1]:
        pairs[tree.opens[-1]] = False
    leaves = np.concatenate([[0], np.cumsum(pairs)])
    members = np.zeros(len(nodes), dtype=np.int64)
    members[ends] = rows["copies"].to_numpy()[row[ends]]
    n_convs = below(members)
    last_row = row[last]
    conv_id = _least_of_ranges(rows["conv_id"].to_numpy(), row, last_row)
    root = depth == 0
    inner = ~root & pd.isna(spine[parent])
    return pd.DataFrame(
        {
            "spine_key": spine,
            "parent_key": np.where(root, None, spine[parent]),
            "conv_id": conv_id,
            "depth": depth,
            "parent_conv_id": pd.Series(conv_id[parent], dtype="Int64").where(inner),
            "end_id": pd.Series(rows["conv_id"].to_numpy()[row], dtype="Int64").where(ends),
            "n_convs": n_convs,
            "n_children": np.bincount(parent[~root], weights=owned[~root], minlength=len(nodes)).astype(np.int64),
            "n_leaves": leaves[close + 1] - leaves[tree.opens],
            "saved_tokens": below((n_convs - owned) * words),
        }
    )


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of equal sequences, joined by commas, one piece per batch."""
    for batch in batches:
        text = batch["conv_id"].astype(str).groupby(batch["path_key"], sort=False).agg(",".join)
        yield pd.DataFrame({"path_key": text.index, "conv_id": batch.groupby("path_key", sort=False)["conv_id"].first().to_numpy(), "ids": text.to_numpy()})


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each sequence's ids, carried on from piece to piece."""
    key = first = digest = None
    for batch in batches:
        done = []
        for path_key, conv_id, ids in batch.itertuples(index=False):
            if path_key != key:
                if digest:
                    done.append((first, digest.hexdigest()))
                key, first, digest = path_key, conv_id, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["end_id", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(first, digest.hexdigest())], columns=["end_id", "ends_sha256"])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation ``path``, the joined keys of its turns in order, and their ``words``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.words").alias("words"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (``depth`` 0) included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conv_ids, which have no turns.
    Columns: ``conv_id``, the smallest conversation that begins so; ``depth`` in turns; ``parent_conv_id``, the
    ``conv_id`` of the beginning one turn shorter; ``n_convs`` that begin so; ``n_children``; ``n_leaves``, the
    beginnings below (or this one) that nobody continues; ``saved_tokens``, the words that need no second
    reading below and here if each turn is read once; ``ends_sha256``, the SHA-256 of the ascending ids of the
    conversations that end here, joined by commas.

    Turns are ordered by ``turn``, null first; ties by role and then the digest of the turn.  A null role or
    text is empty.  Repeated rows are turns of their own.  Rows without conv_id belong to no conversation.
    Empty tables give no rows, and other columns are not read.  A task holds the turn digests of one shard
    and of any one conversation, never their texts.
    """
    sequences = stored(_sequences(turns, conversations), "conversation_sequences")
    distinct = sequences.groupBy("path", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    total = distinct.agg(F.sum(F.size("words") + 1)).first()[0] or 1
    ranges = distinct.repartitionByRange(math.ceil(total / turns_per_shard), "path")
    shards = stored(ranges.withColumn("shard", F.spark_partition_id()), "conversation_shards")
    in_order = Window.orderBy("shard")
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    parts = shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInPandas(_shard_nodes, PART)
    parts = stored(parts, "conversation_nodes")

    spines = parts.where("spine_key is not null").groupBy("spine_key").agg(
        F.max("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("end_id").alias("end_id"),
        *[F.sum(c).alias(c) for c in SUMS],
    )
    nodes = parts.where("spine_key is null").unionByName(spines)
    parents = spines.select(F.col("spine_key").alias("parent_key"), F.col("conv_id").alias("spine_parent"))

    members = sequences.select(F.md5(F.col("path").cast("binary")).alias("path_key"), "conv_id")
    pieces = members.repartitionByRange("path_key", "conv_id").sortWithinPartitions("path_key", "conv_id")
    pieces = pieces.mapInPandas(_joined_ids, "path_key string, conv_id long, ids string")
    pieces = pieces.repartition("path_key").sortWithinPartitions("path_key", "conv_id")
    ends = pieces.mapInPandas(_digested, "end_id long, ends_sha256 string")
    return nodes.join(parents, "parent_key", "left").join(ends, "end_id", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "spine_parent").alias("parent_conv_id"),
        *SUMS,
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )
