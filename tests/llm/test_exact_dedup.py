"""Exact deduplication against a plain-Python statement of the rule."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from pinloom.llm.exact_dedup import drop_exact_duplicates, exact_groups, frequent_digests, shrink

TEXTS = ["same text", "same\ttext", "same \n text", " same text", "", None, " ", "\n\n", "x" * 50_000, "é é", "é é"]


def rows():
    made = [(i, TEXTS[i % len(TEXTS)], f"s{i % 3}") for i in range(40)]
    hot = [(1000 + i, "copied everywhere", "hot") for i in range(60)]
    return [*made, *hot, (None, "same text", None), (None, "only here", None), (3, " same text", "repeated")]


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_groups_match_brute_force(spark, counters):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, digest string")
    groups = defaultdict(list)
    for i, text, _ in rows():
        groups[normalised(text)].append(i)
    got = exact_groups(docs, counters=counters).collect()
    assert len(got) == len(rows())
    kept = defaultdict(int)
    for r in got:
        text = next(t for t in groups if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert r.doc_id in groups[text]
        ids = [i for i in groups[text] if i is not None]
        assert (r.keep_id, r.group_size) == (min(ids) if ids else None, len(groups[text]))
        kept[text] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1} and len(kept) == len(groups)


@pytest.mark.parametrize("counters", [1, 1000])
def test_dropping_keeps_one_whole_row_of_each_text(spark, counters):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, digest string")
    left = drop_exact_duplicates(docs, counters=counters)
    assert left.columns == docs.columns
    got = [tuple(r) for r in left.collect()]
    assert sorted(map(normalised, (t for _, t, _ in got))) == sorted({normalised(t) for _, t, _ in rows()})
    assert set(got) <= set(rows())
    groups = {g.text_sha256: g.keep_id for g in exact_groups(docs).collect()}
    assert all(groups[hashlib.sha256(normalised(t).encode()).hexdigest()] == i for i, t, _ in got)


def test_frequent_digests_hold_every_heavy_value(spark):
    values = ["a"] * 500 + ["b"] * 300 + [f"v{i}" for i in range(200)]
    df = spark.createDataFrame([(v.encode(),) for v in values], "digest binary").repartition(7)
    found = {bytes(r.digest) for r in frequent_digests(df, 4).collect()}
    assert {b"a", b"b"} <= found and len(found) <= 4


def test_shrink_keeps_at_most_the_given_number():
    assert shrink({"a": 5, "b": 3, "c": 3, "d": 1}, 2) == {"a": 2}
    assert shrink({"a": 1}, 2) == {"a": 1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_groups(docs).count() == 0 and drop_exact_duplicates(docs).count() == 0
