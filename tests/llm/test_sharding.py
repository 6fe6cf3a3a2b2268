"""The shuffle is a permutation of all rows, whatever their number and layout."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pinloom.llm.sharding import domain, number_rows, permuted, shard_documents, shard_rows, write_shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 10, 97, 1000, 4099, 30_011])
def test_permutation(spark, n):
    rows = spark.range(n).select("id", permuted(F.col("id"), n, 7).alias("at")).collect()
    assert sorted(r["at"] for r in rows) == list(range(n))
    assert n < 100 or sum(r["id"] == r["at"] for r in rows) < 20


def test_walking_over_many_outside_numbers(spark, monkeypatch):
    monkeypatch.setattr("pinloom.llm.sharding.domain", lambda rows: (60, 50))
    at = [r[0] for r in spark.range(1900).select(permuted(F.col("id"), 1900)).collect()]
    assert sorted(at) == list(range(1900))


def test_domain_fits_closely():
    for n in (0, 1, 10, 12_345, 10**6 + 3, 10**12 + 39):
        a, b = domain(n)
        assert n <= a * b <= max(n + 300, 4)


def test_numbers_follow_the_order_and_not_the_layout(spark):
    made = [(i * 37 % 501, f"t{i}") for i in range(501)] + [(None, "none"), (None, "none")]
    df = spark.createDataFrame(made, "doc_id long, row_number string")
    for parts in (1, 9):
        got = number_rows(df.repartition(parts), ["doc_id", "row_number"], "n").orderBy("n").collect()
        assert [r.n for r in got] == list(range(503))
        assert [r.doc_id for r in got] == [None, None, *range(501)]


def test_shards_are_even_and_gapless(spark, odd, tmp_path):
    got = shard_documents(spark, odd).collect()
    texts = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        texts[r.doc_id].append((r.text or "").encode())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert (r["size"] - 8, r.text_crc32) in [(len(t), zlib.crc32(t)) for t in texts[r.doc_id]]
    assert sorted(slots) == list(range(24)) and len(got) == sum(map(len, texts.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text {i}", "old") for i in range(200)], "doc_id long, text string, slot string")
    write_shards(shard_rows(df, 3, ["doc_id"]), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, f"text {i}") for i in range(200))
    assert sorted(r.slot for r in back if r.shard == 0) == list(range(67))


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long"), 4, ["doc_id"]).count() == 0
