"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; ``run`` applies them
in order to the ``documents`` table of a folder, writing each stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm import bpe, language, line_dedup, mixing, simhash
from dexlens.llm.jobs import rank_file
from dexlens.llm.tables import read_table, stored


#: Documents that a Python worker takes at a time; texts may be long.
BATCH = 1000


def with_small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers, which stay alive from stage to stage."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a learned language, with ``lang`` as recognised; texts without a letter go."""
    with_small_batches(spark)
    found = language.label_languages(docs, language.fit_language_model(docs))
    known = found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred"))
    return known.select(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; ``n_chars`` follows the new text."""
    cleaned = line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link within three bits."""
    with_small_batches(spark)
    return simhash.keep_one_per_group(docs, shingle_length=3, max_bits=3)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    with_small_batches(spark)
    return mixing.apply_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document its token ids (little-endian unsigned 32-bit integers) and their number."""
    with_small_batches(spark)
    ids = docs.select("doc_id", "lang", "source", bpe.encoded(spark, F.col("text"), bpe.read_ranks(spark, rank_file())).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("site boilerplate", drop_site_boilerplate),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix_to_target_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline_" + name.replace(" ", "_"))
    return docs
