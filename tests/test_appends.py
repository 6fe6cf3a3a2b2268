"""Repeated writes add to what is there, and only a named batch is replaced."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinloom.functions.keys import is_valid_key
from pinloom.operators.validation import check_contract
from pinloom.plans.intake import intake_validate_publish
from pinloom.sinks.object_archive import archive_records
from pinloom.sinks.topic_sink import TopicSink, publish
from pinloom.storage import path_exists


def test_appends_keep_earlier_messages(spark, tmp_path):
    sink = TopicSink.files(str(tmp_path / "topic"), "t")
    values = lambda *v: spark.createDataFrame([(x,) for x in v], "value string")
    publish(spark.range(7000, numPartitions=2500).select(F.col("id").cast("string").alias("value")), sink, "value", None)
    publish(values("a"), sink, "value", None)
    publish(values("b"), sink, "value", None, batch=2)
    publish(values("b", "c"), sink, "value", None, batch=2)
    topic = spark.read.parquet(sink.folder)
    assert topic.count() == topic.select("partition", "offset").distinct().count() == 7003
    assert topic.select("offset").distinct().count() == 7003


def test_archive_keeps_names_and_the_newest_version(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "k string, value string, o long")
    archive_records(rows(("k1", "five", 5), ("k2", "two", 2)), str(tmp_path / "a"), "k", ["o"])
    archive = archive_records(rows(("k1", "one", 1), ("k3", "three", 3)), str(tmp_path / "a"), "k", ["o"])
    assert {(r.path, r.body) for r in archive.contents().collect()} == {("k1", "five"), ("k2", "two"), ("k3", "three")}


def test_a_batch_reads_only_its_own_days_of_the_archive_index(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "k string, value string, o long")
    name = lambda i, day: f"{i}_2024-01-{day:02}.json"
    root = str(tmp_path / "a")
    archive_records(rows(*[(name(i, d), f"{i} {d}", 5) for i in range(3) for d in range(1, 9)], ("plain", "p", 5)), root, "k", ["o"])
    archive = archive_records(rows((name(1, 2), "older", 4), (name(1, 3), "newer", 6), ("plain", "older", 1), (name(9, 20), "new", 1)), root, "k", ["o"])
    found = {r.path: r.body for r in archive.contents().collect()}
    assert len(found) == 26
    assert [found[x] for x in (name(1, 2), name(1, 3), "plain", name(9, 20))] == ["1 2", "newer", "p", "new"]
    read = archive.index(["2024-01-02", "2024-01-03"], before_batch=1)
    assert read.count() == 6
    plan = read._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan).group(1)
    assert "day" in filters and "batch" in filters
    # The files of other days are not needed at all.
    for other in (tmp_path / "a" / "index" / "batch=0").glob("day=2024-01-0[4-8]/*.parquet"):
        other.write_bytes(b"unreadable")
    archive_records(rows((name(1, 2), "newest", 7)), root, "k", ["o"])
    assert {r.path: r.o for r in archive.index(["2024-01-02"]).collect()} == {name(0, 2): 5, name(1, 2): 7, name(2, 2): 5}


def test_lines_keep_earlier_batches_and_unnamed_rows(spark, tmp_path):
    day = F.timestamp_seconds(F.lit(1_700_000_000))
    rows = lambda *r: spark.createDataFrame(r, "k string, value string").withColumn("ts", day)
    for batch in (("k1", "one"), (None, "unnamed")), (("k2", "two"),):
        out = archive_records(rows(*batch), str(tmp_path), "k", ["ts"], layout="partitioned")
    assert {r.path for r in out.collect()} == {"k1", "k2"}
    assert path_exists(spark, f"{tmp_path}/quarantine")


def test_publishing_again_adds_a_batch(spark, sf001, tmp_path):
    first = intake_validate_publish(spark, sf001, str(tmp_path)).count()
    assert intake_validate_publish(spark, sf001, str(tmp_path)).count() == 2 * first
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 2 * first


def test_a_line_break_ends_no_key_or_number(spark):
    key = "123e4567-e89b-12d3-a456-426614174000"
    keys = spark.createDataFrame([(key,), (key + "\n",)], "k string").select(is_valid_key("k")).collect()
    assert [r[0] for r in keys] == [True, False]
    body = spark.createDataFrame([('{"index": "7\\n", "downloaded": "7"}',)], "b string")
    errors = check_contract(body, "b").first().errors
    assert "type:index" in errors and "type:downloaded" not in errors
