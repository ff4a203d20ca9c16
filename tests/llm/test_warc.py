"""The archive as an exact round trip of records."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dexlens.llm.warc import header_value, read_archive, record_bytes, write_archive

SCHEMA = "page_id long, url string, html string, digest string"


def test_records_come_back_whole(spark, tmp_path):
    long, short = "<p>é</p>" * 300, "<p>short</p>"
    pages = [(1, "http://a/1", long), (7, "http://a/7", long), (3, None, long), (4, "http://a/\r\nX: y", short), (5, "http://a/5", short), (6, "u", None), (8, "u", "")]
    write_archive(spark.createDataFrame([(*p, "extra") for p in pages], SCHEMA), f"{tmp_path}/a")
    records = read_archive(spark, f"{tmp_path}/a")
    got = {r.id: r for r in records.select("*", record_bytes(F.col("header"), F.col("payload")).alias("record")).collect()}
    assert len(got) == len(pages)
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3
    for page, url, html in pages:
        body = (html or "").encode()
        assert bytes(got[page].payload) == body
        head, _, block = bytes(got[page].record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        revisit = page in (1, 3)
        assert fields["WARC-Type"] == ("revisit" if revisit else "response")
        assert fields.get("WARC-Refers-To") == ("<urn:page:7>" if revisit else None)
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(body).hexdigest()
        assert block == (b"" if revisit else body) + b"\r\n\r\n" and int(fields["Content-Length"]) == len(block) - 4
        assert fields.get("WARC-Target-URI") == (url and url.replace("\r", "%0D").replace("\n", "%0A"))
    kinds = records.select("id", header_value(F.col("header"), "WARC-Type").alias("kind")).collect()
    assert {r.id for r in kinds if r.kind == "revisit"} == {1, 3}


def test_damaged_payload_is_noticed(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "text", "")], SCHEMA), f"{tmp_path}/a")
    damaged = spark.read.parquet(f"{tmp_path}/a/payloads").withColumn("payload", F.lit(b"other")).cache()
    damaged.count()
    damaged.write.mode("append").parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/headers").write.parquet(f"{tmp_path}/b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{tmp_path}/b").collect()


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a")
    assert read_archive(spark, f"{tmp_path}/a").count() == 0
