"""Properties: the count rule against plain Python, partition independence, whole-row
replacement in upserts, and plan shape (no Python evaluation, no shuffle in cleaning)."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinloom.functions.fields import parse_abbreviated_count
from pinloom.operators.cleaning import clean_batch, clean_stream, decode_values
from pinloom.plans import records as R
from tests import brute

@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789kMBK. +-,\t", max_size=12), min_size=1, max_size=40))
def test_count_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_abbreviated_count("t")).collect()]
    assert got == [brute.count_rule(t) for t in texts]


def test_summary_ignores_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/pin_records.parquet")
    base = sorted(map(tuple, R.category_summary(spark, odd).collect()), key=repr)
    for n in (1, 7):
        parts = clean_batch(raw.repartition(n))
        out = parts.groupBy("category").agg(
            F.count(F.lit(1)), F.avg("follower_count"), F.max("follower_count")
        )
        assert sorted(map(tuple, out.collect()), key=repr) == base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_and_no_python(spark, odd):
    records = spark.read.parquet(f"{odd}/pin_records.parquet")
    messages = spark.read.parquet(f"{odd}/pin_messages.parquet")
    for df in (clean_batch(records), clean_stream(decode_values(messages))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "job",
    [R.category_summary, R.latest_record_per_pin, R.pin_category_summary_latest, R.repeated_pin_versions,
     R.follower_count_quantiles, R.column_null_profile],
)
def test_record_jobs_stay_in_the_jvm(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_summary_reads_only_needed_columns(spark, odd):
    plan = R.category_summary(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<category:string,follower_count:string>" in scan


def test_keyed_reductions_run_in_two_phases(spark):
    from pinloom.operators.aggregates import summarize_by
    from pinloom.operators.keyed import latest_by_key

    # Made-up skewed rows: one key holds a third of them.
    df = spark.range(0, 3000).selectExpr("CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS k", "id AS seq", "id * 2 AS v")
    for out in (latest_by_key(df, "k", ["seq"]), summarize_by(df, "k", "v")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        lines = [ln for ln in plan.splitlines() if "Aggregate" in ln or "Exchange" in ln]
        kinds = ["exchange" if "Exchange" in ln else ("partial" if "partial_" in ln else "final") for ln in lines]
        # Printed top-down: final aggregate, the shuffle, then the partial aggregate below it.
        assert kinds[:3] == ["final", "exchange", "partial"], lines
    rows = {r["k"]: r["seq"] for r in latest_by_key(df, "k", ["seq"]).collect()}
    assert rows[0] == 2997 and len(rows) == 2001
