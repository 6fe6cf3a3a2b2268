"""The building blocks under their own names, on small made-up frames and the tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

import pinloom as P
from pinloom.schema import CLEAN_SCHEMA, RECORD_FIELDS


def test_aggregates_and_keyed(spark):
    # Made-up rows: two categories, a NULL category and a NULL count.
    df = spark.createDataFrame(
        [("a", 10, 1), ("a", 2, 2), ("b", None, 3), (None, 1, 4)], "category string, follower_count bigint, seq bigint"
    )
    assert {tuple(r) for r in P.count_by(df, "category").collect()} == {("a", 2), ("b", 1), (None, 1)}
    assert P.global_max(df, "follower_count").first()[0] == 10
    assert {tuple(r) for r in P.avg_by(df, "category", "follower_count").collect()} == {("a", 6.0), ("b", None), (None, 1.0)}
    assert {r[0] for r in P.distinct_values(df, "category").collect()} == {"a", "b", None}
    latest = {r["category"]: r["seq"] for r in P.latest_by_key(df, "category", ["seq"]).collect()}
    assert latest == {"a": 2, "b": 3, None: 4}


def test_validate_split_adds_up(spark, odd):
    reqs = spark.read.parquet(f"{odd}/pin_requests.parquet").persist()
    accepted, rejected = P.validate_records(reqs, "body")
    assert accepted.count() + rejected.count() == reqs.count()
    assert rejected.where(F.size("errors") == 0).count() == 0
    reqs.unpersist()


def test_decode_undoes_encode(spark, odd):
    table = spark.read.parquet(f"{odd}/pin_table.parquet")
    text = table.select(P.encode_json(*RECORD_FIELDS).alias("value"))
    back = P.decode_json(text, "value", CLEAN_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.select(*RECORD_FIELDS).collect()), key=repr)


def test_command_line(spark, sf001, tmp_path):
    from pinloom import cli

    assert "category_summary" in cli.jobs() and "refresh_serving_table" in cli.jobs()
    assert "serving_table" not in cli.jobs()
    out = str(tmp_path / "out")
    cli.main(["category_summary", sf001, out])
    assert spark.read.parquet(out).columns == ["category", "n", "avg_follower_count", "max_follower_count"]


def test_partitioned_archive_layout(spark, tmp_path):
    import datetime as dt

    # Made-up messages: a name written twice on one day, another on a second day, one without a name.
    t = dt.datetime(2024, 1, 1, 12, 0)
    msgs = spark.createDataFrame(
        [("k1", "v1", t), ("k1", "v2", t + dt.timedelta(hours=1)), ("k2", "v3", t + dt.timedelta(days=1)), (None, "v4", t)],
        "k string, value string, ts timestamp",
    )
    out = P.archive_records(msgs, str(tmp_path / "lines"), "k", ["ts"], layout="partitioned")
    assert {(r["path"], r["body"]) for r in out.collect()} == {("k1", "v2"), ("k2", "v3")}
    days = sorted(p.name for p in (tmp_path / "lines" / "lines" / "batch=0").iterdir() if p.name.startswith("ingest_date="))
    assert days == ["ingest_date=2024-01-01", "ingest_date=2024-01-02"]


def test_fanout_supervisor_wait(spark, sf001, tmp_path):
    from pinloom.plans.streams import dataset_topic
    from pinloom.streaming import jobs

    spark.streams.resetTerminated()
    fan = jobs.stream_job(spark, dataset_topic(sf001), str(tmp_path / "fan"))
    assert fan.await_any(spark, 120) is True
    fan.await_all()
    assert all(not q.isActive for q in fan.queries)
    spark.streams.resetTerminated()
