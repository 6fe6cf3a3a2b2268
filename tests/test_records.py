"""Record-table jobs against their SQL statement of the same result."""

from __future__ import annotations

import pytest

from pinloom.plans import records as R
from tests.compare import assert_same_rows, duck_rows, rows_of
from tests.conftest import duck

CASES = [
    (R.parse_follower_counts, R.PARSE_FOLLOWER_COUNTS_SQL),
    (R.https_image_sources, R.HTTPS_IMAGE_SOURCES_SQL),
    (R.strip_save_location_prefix, R.STRIP_SAVE_LOCATION_PREFIX_SQL),
    (R.null_placeholder_tags, R.NULL_PLACEHOLDER_TAGS_SQL),
    (R.downloaded_to_boolean, R.DOWNLOADED_TO_BOOLEAN_SQL),
    (R.narrow_pin_index, R.NARROW_PIN_INDEX_SQL),
    (R.collapse_multi_media_type, R.COLLAPSE_MULTI_MEDIA_TYPE_SQL),
    (R.blank_strings_to_null, R.BLANK_STRINGS_TO_NULL_SQL),
    (R.clean_records_batch, R.CLEAN_RECORDS_SQL),
    (R.category_counts, R.CATEGORY_COUNTS_SQL),
    (R.max_follower_count, R.MAX_FOLLOWER_COUNT_SQL),
    (R.category_avg_followers, R.CATEGORY_AVG_FOLLOWERS_SQL),
    (R.category_summary, R.CATEGORY_SUMMARY_SQL),
    (R.distinct_media_types, R.DISTINCT_MEDIA_TYPES_SQL),
    (R.media_type_counts, R.MEDIA_TYPE_COUNTS_SQL),
    (R.daily_ingest_category_counts, R.DAILY_INGEST_CATEGORY_COUNTS_SQL),
    (R.latest_record_per_pin, R.LATEST_RECORD_PER_PIN_SQL),
    (R.pin_category_summary_latest, R.PIN_CATEGORY_SUMMARY_LATEST_SQL),
    (R.invalid_unique_id_quarantine, R.INVALID_UNIQUE_ID_QUARANTINE_SQL),
    (R.uuid_case_conflicts, R.UUID_CASE_CONFLICTS_SQL),
    (R.repeated_pin_versions, R.REPEATED_PIN_VERSIONS_SQL),
    (R.follower_count_parse_failures, R.FOLLOWER_COUNT_PARSE_FAILURES_SQL),
    (R.column_null_profile, R.COLUMN_NULL_PROFILE_SQL),
    (R.daily_follower_growth, R.DAILY_FOLLOWER_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, folder)), duck_rows(duck(folder), sql))


def test_preview_is_first_twenty(spark, sf01):
    got = rows_of(R.preview_clean_records(spark, sf01, show=False))
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert_same_rows(got, duck_rows(duck(sf01), R.PREVIEW_CLEAN_RECORDS_SQL))


def test_clean_keeps_row_count(spark, odd):
    raw = spark.read.parquet(f"{odd}/pin_records.parquet")
    assert R.clean_records_batch(spark, odd).count() == raw.count()


def _exact_distinct(spark, folder):
    from pyspark.sql import functions as F

    clean = R.clean_records(spark, folder)
    return {
        r[0]: r[1]
        for r in clean.groupBy("category").agg(F.count_distinct(F.lower("unique_id"))).collect()
    }


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact_distinct(spark, folder)
    got = {r[0]: r[1] for r in R.approx_distinct_pins_per_category(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[k] - n) <= allowed, (k, got[k], n)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_within_rank_bounds(spark, request, which):
    import math

    folder = request.getfixturevalue(which)
    clean = R.clean_records(spark, folder)
    values: dict = {}
    for cat, fc in clean.select("category", "follower_count").collect():
        values.setdefault(cat, [])
        if fc is not None:
            values[cat].append(fc)
    got = {r[0]: r[1:] for r in R.follower_count_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        n, *ps = got[cat]
        assert n == len(vals)
        if n == 0:
            assert ps == [None, None, None]
            continue
        vals.sort()
        slack = max(1, 0.01 * n)
        for q, p in zip((0.5, 0.9, 0.99), ps, strict=True):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (cat, q, p)
