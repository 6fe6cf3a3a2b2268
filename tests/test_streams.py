"""Streams against the same rules applied to the whole topic as a batch, across restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pinloom.functions.keys import is_valid_key, pin_key
from pinloom.operators.cleaning import clean_batch, decode_values
from pinloom.plans import streams as ST
from pinloom.schema import MESSAGE_ID, SERVING_SCHEMA
from pinloom.streaming import jobs
from tests.compare import assert_same_rows, rows_of

COLS = [f.name for f in SERVING_SCHEMA.fields]
PARTS = 4


def _split_topic(folder, out, parts=PARTS):
    """Write the topic table as `parts` files, so a stream sees several micro-batches."""
    table = pq.read_table(f"{folder}/pin_messages.parquet")
    out.mkdir()
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = out.parent / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _release(paths, topic_dir, upto):
    for p in paths[:upto]:
        target = topic_dir / p.name
        if not target.exists():
            p.rename(target)


@pytest.fixture()
def topic(tmp_path, odd):
    topic_dir = tmp_path / "topic"
    paths = _split_topic(odd, topic_dir)
    return topic_dir, paths


def _batch(spark, odd):
    return spark.read.parquet(f"{odd}/pin_messages.parquet")


def _upsert_by_window(spark, odd):
    msgs = clean_batch(decode_values(_batch(spark, odd), keep=(*MESSAGE_ID, "timestamp")))
    msgs = msgs.where(is_valid_key("unique_id")).withColumn("unique_id", pin_key("unique_id"))
    w = Window.partitionBy("unique_id").orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
    winners = msgs.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*COLS)
    base = spark.read.parquet(f"{odd}/pin_table.parquet").select(*COLS)
    return winners.unionByName(base.join(winners.select("unique_id"), "unique_id", "left_anti"))


def test_registered_streams_resume_from_their_root(spark, sf001, tmp_path):
    root = str(tmp_path / "counts")
    first = rows_of(ST.stream_category_counts(spark, sf001, root))
    again = rows_of(ST.stream_category_counts(spark, sf001, root))
    assert_same_rows(again, first)
    batches = {r[0] for r in spark.read.parquet(f"{root}/counts").select("batch").distinct().collect()}
    assert batches == {0}
    root = str(tmp_path / "archive")
    first = rows_of(ST.archive_topic_records(spark, sf001, root))
    assert_same_rows(rows_of(ST.archive_topic_records(spark, sf001, root)), first)


def test_stream_archive_refresh_equals_full_refresh(spark, odd, tmp_path):
    from pinloom.plans import serving as S

    full = rows_of(S.refresh_serving_table(spark, odd, str(tmp_path / "full")).select(*COLS))
    assert_same_rows(rows_of(ST.stream_archive_refresh(spark, odd, str(tmp_path / "stream"))), full)


def test_output_topics_of_a_dataset(spark, odd):
    cleaned = jobs.stream_cleaned(_batch(spark, odd)).withColumn("none", F.lit(None))
    groups = cleaned.groupBy("category").agg(F.count("*").alias("n"), F.avg("follower_count").alias("mean")).collect()
    want = [(name, r.category, r.n, None) for name in ("clean", "counts") for r in groups]
    want += [("averages", r.category, None, r["mean"]) for r in groups]
    want.append(("max", None, None, float(cleaned.agg(F.max("follower_count")).first()[0])))
    norm = lambda rows: [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows]
    assert_same_rows(rows_of(ST.stream_outputs_to_topics(spark, odd)), norm(want))


@pytest.fixture()
def in_folders(tmp_path, odd):
    """The dataset with each streamed table as a folder of two files."""
    for name in ("pin_messages", "pin_archive", "pin_requests", "pin_table"):
        table, out = pq.read_table(f"{odd}/{name}.parquet"), tmp_path / "folders" / f"{name}.parquet"
        out.mkdir(parents=True)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), out / "part-0.parquet")
        pq.write_table(table.slice(half), out / "part-1.parquet")
    return str(tmp_path / "folders")


@pytest.mark.parametrize("run", [ST.stream_clean_records, ST.stream_archive_refresh, ST.ingest_end_to_end])
def test_streams_read_tables_that_are_folders(spark, odd, in_folders, run):
    want = rows_of(run(spark, odd))
    assert want
    assert_same_rows(rows_of(run(spark, in_folders)), want)


def test_fanout_reads_a_topic_that_is_a_folder(spark, odd, in_folders):
    held = lambda folder: {(r.output, r["rows"]) for r in ST.stream_fanout_outputs(spark, folder).collect()}
    want = held(odd)
    assert len(want) == 4 and held(in_folders) == want


def test_output_topics_follow_a_topic_that_is_a_folder(spark, odd, in_folders):
    want = rows_of(ST.stream_outputs_to_topics(spark, odd))
    assert want
    assert_same_rows(rows_of(ST.stream_outputs_to_topics(spark, in_folders)), want)
