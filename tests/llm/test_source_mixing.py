"""Weights, budgets and repetition of the mix."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from pinloom.llm.source_mixing import mix_sources, mixed_documents

SIZES = {"big": 600, "middle": 150, "small": 40, None: 20}


@pytest.fixture(scope="module")
def docs(spark):
    rows, i = [], 0
    for source, n in SIZES.items():
        for k in range(n):
            rows.append((i, "word " * (1 + k % 7), source, "old"))
            i += 1
    rows += [(9000, "", "empty", "old"), (9001, None, "empty", "old"), (9002, None, None, "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")


def read(df):
    rows = df.collect()
    tokens, times = Counter(), defaultdict(list)
    for r in rows:
        tokens[r.source] += len((r.text or "").split())
        times[r.doc_id].append(r.epoch)
    assert all(sorted(t) == list(range(len(t))) for t in times.values())
    return tokens, times


def naturally(docs):
    tokens = Counter()
    for r in docs.collect():
        tokens[r.source] += len((r.text or "").split())
    return tokens


def test_small_sources_repeat_up_to_the_limit_and_nothing_is_left_out(docs):
    own, (tokens, times) = naturally(docs), read(mix_sources(docs, max_repeat=2.5))
    assert times.keys() == {r.doc_id for r in docs.collect()}
    assert tokens["big"] == own["big"] and len(times[9000]) == len(times[9001]) == 1
    assert 2.5 * own[None] - 8 < tokens[None] <= 2.5 * own[None] + 1e-3
    exponent = 1 - math.log(2.5) / math.log(own["big"] / own[None])
    for s in ("middle", "small"):
        wanted = own["big"] * (own[s] / own["big"]) ** exponent
        assert wanted - 8 < tokens[s] <= wanted + 1e-3


def test_entropy_and_budget(docs):
    own = {k: v for k, v in naturally(docs).items() if v}
    budget, entropy = 1200, 1.1
    tokens, _ = read(mix_sources(docs, max_repeat=50, entropy=entropy, budget=budget))
    got = {s: tokens[s] / sum(tokens.values()) for s in own}
    assert budget - 30 < sum(tokens.values()) <= budget
    assert abs(-sum(p * math.log(p) for p in got.values()) - entropy) < 0.03
    assert sorted(got, key=got.get) == sorted(own, key=own.get)


def test_equal_sources_stay_as_they_are(spark):
    docs = spark.createDataFrame([(i, "a b", f"s{i % 4}") for i in range(40)], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in mix_sources(docs).collect()) == list(range(40))
    assert mix_sources(docs.limit(0)).count() == 0


def test_epochs_have_different_orders_and_runs_agree(docs):
    order = lambda e, seed: [r.doc_id for r in mix_sources(docs, max_repeat=8, seed=seed).where(f"source = 'small' AND epoch = {e}").orderBy("place").collect()]
    assert order(0, 1) == order(0, 1)
    assert sorted(order(0, 1)) == sorted(order(1, 1)) and order(0, 1) != order(1, 1) and order(0, 1) != order(0, 2)


def test_every_document_is_read(spark, odd):
    got = mixed_documents(spark, odd)
    ids = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").distinct()
    assert got.select("doc_id").distinct().exceptAll(ids).count() == 0
    assert got.select("doc_id").distinct().count() == ids.count()
