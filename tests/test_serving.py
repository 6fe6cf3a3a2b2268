"""Serving-table loads: SQL statements of the result, laws of repetition, schema checks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pinloom.functions.keys import is_valid_key
from pinloom.plans import serving as S
from pinloom.schema import SERVING_SCHEMA
from tests.compare import assert_same_rows, duck_rows, rows_of
from tests.conftest import duck

COLS = [f.name for f in SERVING_SCHEMA.fields]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_upsert_matches_sql_and_repeats(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    target = str(tmp_path / "t")
    first = rows_of(S.upsert_clean_records(spark, folder, target).select(*COLS))
    assert_same_rows(first, duck_rows(duck(folder), S.UPSERT_CLEAN_RECORDS_SQL))
    again = rows_of(S.upsert_clean_records(spark, folder, target).select(*COLS))
    assert_same_rows(again, first)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    raw = spark.read.parquet(f"{folder}/pin_records.parquet")
    assert quarantine.select("seq").distinct().count() == raw.where(~is_valid_key("unique_id")).count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_refresh_changes_and_table_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    assert_same_rows(rows_of(S.refresh_changes(spark, folder)), duck_rows(con, S.REFRESH_CHANGES_SQL))
    assert_same_rows(rows_of(S.table_category_summary(spark, folder)), duck_rows(con, S.TABLE_CATEGORY_SUMMARY_SQL))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_related_tags(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(S.related_tags(spark, folder)), duck_rows(duck(folder), S.RELATED_TAGS_SQL))


def test_encode_round_trip(spark, odd):
    table = {r["unique_id"]: r for r in spark.read.parquet(f"{odd}/pin_table.parquet").collect()}
    got = S.encode_records_json(spark, odd).collect()
    assert len(got) == len(table)
    for r in got:
        assert r["json"].isascii()
        parsed = json.loads(r["json"])
        assert parsed == table[r["unique_id"]].asDict()
    back = S.encode_records_json(spark, odd).select(F.from_json("json", SERVING_SCHEMA).alias("r")).select("r.*")
    assert_same_rows(rows_of(back.select(*COLS)), rows_of(spark.read.parquet(f"{odd}/pin_table.parquet").select(*COLS)))


def test_compaction_equals_the_table_read_through_its_log(spark, odd, tmp_path):
    target = str(tmp_path / "t")
    folded = rows_of(S.compact_serving_table(spark, odd, target))
    assert_same_rows(folded, rows_of(S.upsert_clean_records(spark, odd, str(tmp_path / "u")).select(*COLS)))
    assert not (tmp_path / "t" / "compacted" / "log").exists()
