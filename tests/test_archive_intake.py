"""Archive and intake jobs against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from pinloom.functions.json import record_json
from pinloom.operators.validation import check_contract
from pinloom.plans import intake as I
from pinloom.plans.streams import replay_archive_to_topic
from pinloom.schema import RECORD_FIELDS
from pinloom.sources.tables import pin_archive
from tests import brute


def _utc_day(ts: dt.datetime) -> dt.date:
    return (ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts).date()


def expected_archive_rows(objects):
    """(path, position, corrupt, fields...) per the archive reading rules."""
    out = []
    for o in objects:
        body = o["body"]
        if body is None or re.fullmatch(r"\s*", body):
            continue
        value = brute.first_value(body)
        if isinstance(value, dict):
            items = [value]
        elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
            items = value
        else:
            out.append((o["path"], 0, True) + (None,) * len(brute.FIELDS))
            continue
        for i, item in enumerate(items):
            dec = brute.decode_fields(json.dumps(item), bits=64)
            out.append((o["path"], i, False) + tuple(dec[f] for f in brute.FIELDS))
    return out


def _archive(spark, folder):
    return spark.read.parquet(f"{folder}/pin_archive.parquet").collect()


def _requests(spark, folder):
    return spark.read.parquet(f"{folder}/pin_requests.parquet").collect()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_intake_validation(spark, request, which):
    folder = request.getfixturevalue(which)
    reqs = _requests(spark, folder)
    got = {r["request_id"]: r for r in I.validate_intake_records(spark, folder).collect()}
    assert set(got) == {r["request_id"] for r in reqs}
    reasons: Counter = Counter()
    clients: dict = defaultdict(lambda: [0, 0])
    for r in reqs:
        want = brute.contract_errors(r["body"])
        g = got[r["request_id"]]
        assert sorted(g["errors"]) == sorted(want), r["body"]
        assert g["accepted"] == (not want)
        reasons.update(set(want))
        clients[r["client"]][0] += 1
        clients[r["client"]][1] += bool(want)
    assert {r["reason"]: r["n"] for r in I.rejection_reason_counts(spark, folder).collect()} == dict(reasons)
    rates = {r["client"]: (r["n_requests"], r["n_rejected"], r["rejected_share"]) for r in I.client_rejection_rates(spark, folder).collect()}
    assert rates == {c: (n, k, k / n) for c, (n, k) in clients.items()}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_duplicate_requests(spark, request, which):
    folder = request.getfixturevalue(which)
    groups: dict = defaultdict(list)
    for r in _requests(spark, folder):
        if r["body"] is not None:
            groups[r["body"]].append(r)
    want = {
        (min(x["request_id"] for x in g), len(g), min(x["received_at"] for x in g), max(x["received_at"] for x in g))
        for g in groups.values()
        if len(g) > 1
    }
    assert {tuple(r) for r in I.duplicate_intake_requests(spark, folder).collect()} == want


def test_publish_accepted_requests(spark, odd, tmp_path):
    target = str(tmp_path / "intake")
    got = {r["request_id"]: r for r in I.intake_validate_publish(spark, odd, target).collect()}
    reqs = {r["request_id"]: r for r in _requests(spark, odd)}
    accepted = {k for k, r in reqs.items() if not brute.contract_errors(r["body"])}
    assert set(got) == accepted
    for k, g in got.items():
        assert g["value"].isascii()
        parsed = json.loads(g["value"])
        assert parsed == brute.normalised_record(reqs[k]["body"])
        assert type(parsed["index"]) is int and type(parsed["downloaded"]) is int
        assert brute.contract_errors(g["value"]) == []
        assert g["timestamp"] == reqs[k]["received_at"]
    topic = spark.read.parquet(f"{target}/topic")
    assert topic.count() == len(accepted)
    assert topic.where("key IS NOT NULL").count() == 0
    assert topic.select("partition", "offset").distinct().count() == len(accepted)
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.count() == len(reqs) - len(accepted)


def test_ingest_end_to_end(spark, odd, tmp_path):
    from pinloom.plans import streams as ST

    winners: dict = {}
    for r in _requests(spark, odd):
        if brute.contract_errors(r["body"]):
            continue
        rec = brute.normalised_record(r["body"])
        path = f"{rec['index']}_{_utc_day(r['received_at']).isoformat()}.json"
        rank = (r["received_at"], r["request_id"])
        if path not in winners or rank > winners[path][0]:
            winners[path] = (rank, r["request_id"], rec)
    got = {r["path"]: r for r in ST.ingest_end_to_end(spark, odd, str(tmp_path / "ingest")).collect()}
    assert set(got) == set(winners)
    for path, (_, request_id, rec) in winners.items():
        assert got[path]["request_id"] == request_id
        assert json.loads(got[path]["body"]) == rec
    objects = {p.name for p in (tmp_path / "ingest" / "archive" / "objects").iterdir()}
    assert objects == set(winners)


def test_integers_of_any_length_are_accepted(spark):
    long = "9" * 40
    fields = {f: '"x"' for f in RECORD_FIELDS} | {"title": '"\\"index\\":\\"5\\""'}
    cases = [(long, "0"), (f'"-{long}"', '"+007"'), ('"-0"', "1"), ("1e45", "1"), ("2.0", "1")]
    bodies = ["{" + ",".join(f'"{k}":{v}' for k, v in (fields | {"index": i, "downloaded": d}).items()) + "}" for i, d in cases]
    rows = check_contract(spark.createDataFrame([(b,) for b in bodies], "body string"), "body").select("errors", record_json("record").alias("json")).collect()
    assert [r.errors for r in rows] == [[], [], [], ["type:index"], ["type:index"]]
    sent = [json.loads(r.json) for r in rows[:3]]
    assert [(r["index"], r["downloaded"]) for r in sent] == [(int(long), 0), (-int(long), 7), (0, 1)]
    assert all(r["title"] == '"index":"5"' for r in sent)
