"""The operators over whole tables: functions of ``(spark, folder)`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlens.llm import bpe, exact_dedup, language, licenses, line_dedup, lm_scoring, minmax_dedup, mixing, neighbours, simhash, warc
from dexlens.llm.tables import fold_of, read_table
from dexlens.session import work_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
HELD_OUT_LANGUAGE_FOLDS = 5
HELD_OUT_SCORING_FOLDS = 10


def rank_file() -> str:
    """The rank table in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", HELD_OUT_LANGUAGE_FOLDS) == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = language.label_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that over a tenth of its source's documents share."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.drop_boilerplate_lines(docs).select("doc_id", "source", "text", "lines_dropped")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix whose sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and the digests of its token ids and of their decoding."""
    ranks = bpe.read_ranks(spark, rank_file())
    docs = read_table(spark, folder, "documents")
    ids = docs.select("doc_id", bpe.encoded(spark, F.col("text"), ranks).alias("ids"))
    texts = ids.select("doc_id", "ids", bpe.decoded(spark, F.col("ids"), ranks).alias("bytes"))
    return texts.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group within three bits."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"), shingle_length=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts whose two-word shingles overlap by four fifths."""
    groups = minmax_dedup.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_length=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    found = exact_dedup.deduplicate_files(spark, f"{folder}/documents.parquet", work_dir(spark, "exact_copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each record."""
    archive = work_dir(spark, "page_archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    record = warc.read_archive(spark, archive)
    refers_to = F.regexp_extract(warc.header_value(F.col("header"), "WARC-Refers-To"), r"page:(-?\d+)", 1)
    return record.select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.header_value(F.col("header"), "WARC-Type").alias("record_type"),
        refers_to.cast("long").alias("refers_to"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under models learned from nine tenths of the documents."""
    held_out = fold_of("doc_id", HELD_OUT_SCORING_FOLDS) == 0
    found = lm_scoring.score_texts(read_table(spark, folder, "documents"), ~held_out, bpe.read_ranks(spark, rank_file()))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
