"""Approximate nearest neighbours by inner product over an NN-descent graph.

Each distinct vector keeps links to its nearest ones found so far.  The graph starts from exact
searches within slices along random directions.  Then neighbours of neighbours are compared: a join
brings the vectors that one vector links to together, and every pair of them may improve each
other's links.  A query walks the finished graph greedily from its own vector.

Joins carry vectors as one byte per component; the results are ranked by the original ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dexlens.llm.tables import stored

LINKS = 48
SLICE = 4096
DIRECTIONS = 8
LINKS_PER_SLICE = 24
ROUNDS = 3
POOL = 64
BEAM = 32
LINK = "node long, other long, likeness float"


@dataclass
class NeighbourIndex:
    """``members``: id and node of every row; ``nodes``: the distinct vectors; ``graph``: their links."""

    members: DataFrame
    nodes: DataFrame
    graph: DataFrame


def pack(vectors: np.ndarray) -> list[bytes]:
    """A float32 scale and one signed byte per component."""
    scale = np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-30).astype("<f4") / 127
    small = np.rint(vectors / scale).astype(np.int8)
    return [s.tobytes() + v.tobytes() for s, v in zip(scale, small)]


def unpack(packed: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), dtype=np.int8).reshape(len(packed), -1)
    return rows[:, 4:].astype(np.float32) * np.ascontiguousarray(rows[:, :4]).view("<f4")


def usable(embedding: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0)


def dot(left: Column, right: Column) -> Column:
    """The inner product in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def nearest(links: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` best rows of each key, each pair once."""
    pairs = links.groupBy(key, "other").agg(F.max("likeness").alias("likeness"))
    order = Window.partitionBy(key).orderBy(F.desc("likeness"), "other")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)


def _first_links(nodes: DataFrame, count: int, dimension: int) -> DataFrame:
    """Exact searches among vectors that lie side by side along random directions."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"node": [], "along": [], "packed": []}), *batches]).sort_values("along")
        for start in range(0, len(rows), SLICE):
            ids = rows["node"].to_numpy(dtype=np.int64)[start : start + SLICE]
            vectors = unpack(rows["packed"].tolist()[start : start + SLICE])
            likeness = vectors @ vectors.T
            np.fill_diagonal(likeness, -np.inf)
            kept = min(LINKS_PER_SLICE, len(ids) - 1)
            if kept > 0:
                best = np.argpartition(-likeness, kept - 1, axis=1)[:, :kept]
                found = np.take_along_axis(likeness, best, axis=1)
                yield pd.DataFrame({"node": np.repeat(ids, kept), "other": ids[best.ravel()], "likeness": found.ravel()})

    found = None
    slices = max(1, -(-count // SLICE))
    for direction in np.random.default_rng(0).normal(size=(DIRECTIONS, dimension)):
        weights = F.array(*[F.lit(float(w)) for w in direction])
        placed = nodes.select("node", dot(F.col("embedding"), weights).alias("along"), "packed")
        links = placed.repartitionByRange(slices, "along").mapInPandas(search, LINK)
        found = links if found is None else found.unionByName(links)
    return found


def _stars(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node with the ids, packed vectors and weakest likenesses of the nodes it links to."""
    weakest = graph.groupBy("node").agg(F.when(F.count("*") >= LINKS, F.min("likeness")).otherwise(float("-inf")).alias("weakest"))
    ends = nodes.join(weakest, "node", "left").select(F.col("node").alias("other"), "packed", "weakest")
    return graph.select("node", "other").join(ends, "other").groupBy("node").agg(F.collect_list(F.struct("other", "weakest", "packed")).alias("star"))


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the members of a star that beat the weakest link one of them has."""
    for batch in batches:
        found = []
        for star in batch["star"]:
            ids = np.array([s["other"] for s in star], dtype=np.int64)
            weakest = np.array([-np.inf if s["weakest"] is None else s["weakest"] for s in star], dtype=np.float32)
            vectors = unpack([s["packed"] for s in star])
            likeness = vectors @ vectors.T
            np.fill_diagonal(likeness, -np.inf)
            one, two = np.nonzero(likeness > weakest[:, None])
            found.append((ids[one], ids[two], likeness[one, two]))
            if len(found) == 500:
                yield _links(found)
                found = []
        if found:
            yield _links(found)


def _links(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("node", "other", "likeness"), map(np.concatenate, zip(*found)))))


def build_index(vectors: DataFrame, id_column: str = "vec_id", embedding: str = "embedding") -> NeighbourIndex:
    """Index every usable vector; equal vectors share a node, named by their smallest id.

    Vectors that are null, zero, hold a null or non-finite component, or differ in length from most
    take no part.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(embedding).alias("embedding"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("embedding")))
    dimension = rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    rows = rows.where(F.size("embedding") == dimension)
    distinct = rows.groupBy("embedding").agg(F.min("id").alias("node"))

    @F.pandas_udf("binary")
    def packed(embeddings: pd.Series) -> pd.Series:
        return pd.Series(pack(np.stack(embeddings.to_numpy()))) if len(embeddings) else pd.Series([], dtype=object)

    nodes = stored(distinct.select("node", "embedding", packed("embedding").alias("packed")), "neighbour_nodes")
    graph = stored(nearest(_first_links(nodes, nodes.count(), dimension), "node", LINKS).drop("place"), "neighbour_graph")
    for _ in range(ROUNDS):
        better = _stars(graph, nodes).select("star").mapInPandas(_compare_neighbours, LINK)
        graph = stored(nearest(graph.unionByName(better), "node", LINKS).drop("place"), "neighbour_graph")
    members = rows.join(nodes, "embedding").select("id", "node")
    return NeighbourIndex(stored(members, "neighbour_members"), nodes, graph)


def _score_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The likeness of each query to the members of a star it has reached."""
    for batch in batches:
        queries = unpack(batch["query_packed"].tolist())
        found = []
        for query, vector, star in zip(batch["query"], queries, batch["star"]):
            ids = np.array([s["other"] for s in star], dtype=np.int64)
            found.append((np.full(len(ids), query), ids, unpack([s["packed"] for s in star]) @ vector))
        if found:
            yield _links(found).rename(columns={"node": "query"})


def _walk(index: NeighbourIndex, queries: DataFrame) -> DataFrame:
    """Columns ``query`` and ``other``: the best nodes that a greedy walk from each query node meets.

    Every round opens the best unopened nodes of each query's pool, until the pool holds none.
    """
    spark = index.graph.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stars = _stars(index.graph, index.nodes).repartition(partitions, "node").persist()
    vectors = index.nodes.select(F.col("node").alias("query"), F.col("packed").alias("query_packed"))
    pool = queries.select("query", F.col("query").alias("other"), F.lit(float("inf")).cast("float").alias("likeness"), F.lit(False).alias("opened"))
    best = Window.partitionBy("query").orderBy(F.desc("likeness"), "other")
    while True:
        front = pool.where("NOT opened").withColumn("place", F.row_number().over(best)).where(F.col("place") <= BEAM)
        front = stored(front.select("query", "other", "likeness"), "neighbour_front")
        if front.isEmpty():
            stars.unpersist()
            return pool.select("query", "other")
        reached = front.join(vectors, "query").withColumnRenamed("other", "node").join(stars, "node")
        met = reached.select("query", "query_packed", "star").mapInPandas(_score_stars, "query long, other long, likeness float")
        rows = pool.unionByName(front.withColumn("opened", F.lit(True))).unionByName(met.withColumn("opened", F.lit(False)))
        rows = rows.groupBy("query", "other").agg(F.max("likeness").alias("likeness"), F.max("opened").alias("opened"))
        pool = rows.withColumn("place", F.row_number().over(best)).where(F.col("place") <= POOL).drop("place")
        pool = stored(pool, "neighbour_pool")


def nearest_neighbours(index: NeighbourIndex, queries: DataFrame, id_column: str = "vec_id", limit: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the rows nearest to indexed rows.

    ``queries`` holds ids; those without a usable vector have no rows.  The score is the inner
    product of the original vectors; ties go to the smaller id.  A row is no neighbour of itself.
    """
    asked = queries.select(F.col(id_column).cast("long").alias("id")).distinct().join(index.members, "id")
    asked = stored(asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")), "neighbour_queries")
    pairs = _walk(index, asked.select("query").distinct())
    vectors = index.nodes.select("node", "embedding")
    pairs = pairs.join(vectors.toDF("query", "query_embedding"), "query").join(vectors.toDF("other", "other_embedding"), "other")
    scored = pairs.select("query", "other", dot(F.col("query_embedding"), F.col("other_embedding")).alias("score"))
    # Equal vectors tie, so of each node's rows only the smallest ids can be among the nearest.
    first = Window.partitionBy("node").orderBy("id")
    members = index.members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= limit + 1)
    found = scored.join(members.select(F.col("node").alias("other"), F.col("id").alias("vec_id")), "other").join(asked, "query")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("query_id", "rank", "vec_id", "score")
