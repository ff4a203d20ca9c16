"""Exact deduplication as a stateful stream.

The stream keeps, per text digest and without expiry, the identifier of the text that stays, the
place where its content lies and the number of copies.  The state lives on disk (RocksDB) and in the
stream's checkpoint, so new files only add to it.  A digest seen twice counts as a copy only once
the full bytes have been compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm.tables import stored

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every state partition reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def digested(docs: DataFrame, id_column: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """``id``, ``digest``, ``text`` (null as empty) and the content's ``place``: file and row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return docs.select(F.col(id_column).alias("id"), digest(whole).alias("digest"), whole.alias("text"), place.alias("place"))


def update_index(stream: DataFrame, folder: str, id_column: str, text: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take the new files of a Parquet stream into the index under ``folder``, then stop.

    Copies are combined in every task before they reach the state, so a text repeated millions of
    times sends one row per task.  A restarted batch replaces its own output.
    """
    rows = digested(stream, id_column, text, digest)
    newest = F.max(F.struct("id", "place"))
    state = rows.groupBy("digest").agg(newest.alias("keeper"), F.count("*").alias("copies"))

    def publish(changes: DataFrame, batch: int) -> None:
        changes.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        writer = state.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{folder}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``digest``, ``keeper`` (id and place) and ``copies`` as of the last batch."""
    changes = spark.read.parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(F.max_by(F.struct("keeper", "copies"), "copies").alias("last")).select("digest", "last.*")


def exact_duplicates(
    docs: DataFrame, index: DataFrame, id_column: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Per row of the indexed files: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``docs`` reads the files that the index has taken in.  Of equal texts the row with the largest
    id stays (of rows repeating it, one).  Null counts as empty.  Where texts differ under one
    digest, they are grouped by their full bytes instead.
    """
    rows = digested(docs, id_column, text, digest)
    index = stored(index, "text_index")
    # All texts under a digest are equal if the smallest and the largest are; copies combine in each task.
    hits = rows.join(index.where("copies > 1").select("digest"), "digest", "left_semi")
    differing = hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high").select("digest")
    differing = stored(differing, "differing_texts")
    found = rows.select("id", "digest", "place").join(index, "digest")
    if not differing.isEmpty():
        shared = rows.join(differing, "digest", "left_semi")
        by_text = shared.groupBy("digest", "text").agg(F.max(F.struct("id", "place")).alias("keeper"), F.count("*").alias("copies"))
        apart = shared.join(by_text, ["digest", "text"]).select("digest", "id", "place", "keeper", "copies")
        found = found.join(differing, "digest", "left_anti").unionByName(apart)
    return found.select(
        F.col("id").alias(id_column),
        F.col("keeper.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.expr("place = keeper.place").alias("kept"),
        "digest",
    )


def deduplicate_files(spark: SparkSession, path: str, folder: str, **columns) -> DataFrame:
    """Index the Parquet files at ``path`` and return their rows as ``exact_duplicates`` does."""
    docs = spark.read.parquet(path)
    names = {"id_column": "doc_id", "text": "text"} | columns
    parent, _, name = path.rpartition("/")
    # In braces the path is a pattern, which may name a single file as well as a folder.
    update_index(spark.readStream.schema(docs.schema).parquet(f"{parent}/{{{name}}}"), folder, **names)
    return exact_duplicates(docs, read_index(spark, folder), **names)
