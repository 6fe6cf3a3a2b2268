"""Token alignment and corpus counts against a plain version over whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pinloom.llm import token_alignment as alignment
from pinloom.llm.common import tokenizer_file

FILES = tokenizer_file(alignment.BYTE_LEVEL), tokenizer_file(alignment.MODEL)
# Made-up texts with odd white space, markers, special tokens and signs outside the vocabularies.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \n\nb\tc \x0b", "x▁y z", "▁", "<|endoftext|> <s> <0x0A> it's we'll", "no\xa0break　wide",
    "é́ 漢字漢字 😀😀 \x00 \x1c a\x1c b", "hello world hello World", "loop " * 20_000, "unbroken" * 4_000, "🏳️‍🌈" * 300, " " * 99 + "end",
]


def plain_rows(docs: list[tuple]) -> Counter:
    tokenizer, first_bytes = alignment.load_byte_level(FILES[0])
    model, second_bytes = alignment.load_model(FILES[1]), alignment.piece_bytes(FILES[1])
    found, holders = [], Counter()
    for i, text in docs:
        raw = f" {text}".encode() if text else b""
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text or "")
        if b"".join(first_bytes[t] for t in a) != raw or b"".join(second_bytes[t] for t in b) != raw:
            a = b = []
        groups, x, y, done = [], 0, 0, 0
        while x < len(a):  # take tokens of the side that is behind until both end at one byte
            left, right, ends = [], [], [done, done]
            while not left or ends[0] != ends[1]:
                if ends[0] <= ends[1]:
                    left.append(a[x])
                    ends[0], x = ends[0] + len(first_bytes[a[x]]), x + 1
                else:
                    right.append(b[y])
                    ends[1], y = ends[1] + len(second_bytes[b[y]]), y + 1
            groups.append((left, right))
            done = ends[0]
        links = Counter((p, q) for left, right in groups for p in left for q in right)
        holders.update(links.keys())
        found.append((i, len(a), len(b), groups, links))
    best = Counter()
    for (p, _), n in holders.items():
        best[p] = max(best[p], n)
    rows = Counter()
    for i, n, m, groups, links in found:
        shown = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if shown else ""
        usual = sum(times for pair, times in links.items() if holders[pair] == best[pair[0]])
        rows[i, n, m, len(groups), links.total(), usual, sum(times * holders[pair] for pair, times in links.items()), digest] += 1
    return rows


def aligned(docs) -> Counter:
    return Counter(map(tuple, alignment.align_tokens(docs, *FILES).collect()))


def test_rows_equal_a_plain_version(spark, monkeypatch):
    pick = random.Random(8)
    parts = ["the", "cat", " ", " ", "\n", "ing", "é", "字", "▁", "1", "!", "\t", "'s", "😀"]
    docs = list(enumerate(TEXTS + ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(400)]))
    docs += [(3, "repeated id"), (None, "no id"), (None, "no id")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS run").repartition(6)
    want = plain_rows(docs)
    assert aligned(table) == want
    assert aligned(table.limit(0)) == Counter()


def test_small_runs_buckets_and_tables_change_nothing(monkeypatch):
    import pyarrow as pa

    pick = random.Random(9)
    docs = [(i, " ".join(pick.choices(["alpha", "beta gamma", "delta,", "x\ny", "epsilons"], k=12))) for i in range(60)]
    monkeypatch.setattr(alignment, "RUN_BYTES", 400)
    monkeypatch.setattr(alignment, "TABLE_WORDS", 3)
    batch = pa.RecordBatch.from_pylist([{"id": i, "text": t} for i, t in docs])
    runs = [r for b in alignment._runs(iter([batch]), *FILES) for r in b.to_pylist()]
    assert len(runs) > 5
    for at, run in enumerate(runs):
        run["run"] = at
    table = pa.Table.from_pylist([{k: r[k] for k in ("run", "pairs", "holders")} for r in runs])
    split = pa.Table.from_batches(alignment._split(iter(table.to_batches()), 7)).to_pylist()
    merged = [r for b in range(7) if (own := [s for s in split if s["bucket"] == b]) for r in alignment._merge(pa.Table.from_pylist(own)).to_pylist()]
    for run in runs:
        run["found"] = [m for m in merged if m["run"] == run["run"]]
    rows = [tuple(r.values()) for b in alignment._add_up(iter([pa.RecordBatch.from_pylist(runs)]), 7) for r in b.to_pylist()]
    assert Counter(rows) == plain_rows(docs)


def test_documents(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, alignment.document_token_links(spark, odd).collect())) == plain_rows(docs)
