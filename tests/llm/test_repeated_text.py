"""Repeated lines and passages in made-up texts."""

from __future__ import annotations

import random

from pinloom.llm import repeated_lines
from pinloom.llm.repeated_lines import documents_without_repeated_lines, drop_repeated_lines
from pinloom.llm.repeated_passages import chains, repeated_passages

PICK = random.Random(4)
VOCABULARY = [f"w{i}" for i in range(5000)]


def words(n):
    return PICK.choices(VOCABULARY, k=n)


def test_later_runs_of_lines_go_and_first_ones_stay(spark):
    a, b, c, d = "line a", "line b", "line c", "line d"
    rows = [
        (1, f"{a}\n{b}"),
        (5, f"own 5\n{a}\n{b}\n{c}\n{d}\nend 5"),
        (9, f"own 9\n  {a}\n{b}\n{c}\n{d}\nend 9"),
        (10, f"own 10\n{c}\nend 10"),
        (11, "x\ny\nmiddle\nx\n\ny\nx\ny"),
        (12, None),
        (13, ""),
        (None, "no id\nsecond\nthird\nlast"),
        (14, "no id\nsecond\nthird\nfifth"),
    ]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, n_lines string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs, window=1).collect()}
    assert got[1] == (rows[0][1], 2, 0)
    assert got[5] == (f"own 5\n{c}\n{d}\nend 5", 6, 2)
    assert got[9] == ("own 9\nend 9", 6, 4)
    assert got[10][2] == 0 and got[12] == (None, 0, 0) and got[13] == ("", 1, 0)
    assert got[11] == ("x\ny\nmiddle\nx\n\ny", 8, 2)
    assert got[14] == ("fifth", 4, 3) and got[None][2] == 0
    # With windows of several words, only the short lines of text 11 are too few for one.
    chosen = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert chosen == got | {11: (rows[4][1], 8, 0)}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_every_line_stays_somewhere(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    lines = lambda rows: {x.strip() for r in rows for x in (r.text or "").split("\n")} - {""}
    got = drop_repeated_lines(docs).collect()
    assert len(got) == docs.count() and sum(r.n_removed for r in got) > 0
    assert lines(got) == lines(docs.collect())


def places_left(rows):
    """The lines that stay if each goes that has an earlier place; a plain model for texts without blank lines."""
    seen, left = set(), {}
    for i, text in sorted(rows):
        left[i] = []
        for line in text.split("\n"):
            left[i] += [line] if line not in seen else []
            seen.add(line)
    return {i: "\n".join(lines) for i, lines in left.items()}


def test_single_lines_go_where_every_line_counts(spark, sf01):
    rows = [(1, "a\nshared\nb"), (2, "c\n\n shared\n\nd"), (3, "shared"), (4, "e\ne\nf")]
    drop = lambda docs: drop_repeated_lines(docs, min_run=1, window=1)
    got = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {1: (rows[0][1], 0), 2: ("c\n\nd", 2), 3: ("", 1), 4: ("e\nf", 1)}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").distinct()
    left = [x.strip() for r in drop(docs).collect() for x in (r.text or "").split("\n")]
    left = [x for x in left if x]
    assert len(left) == len(set(left)) and set(left) == {x.strip() for r in docs.collect() for x in (r.text or "").split("\n")} - {""}


def test_windows_find_nearly_all_repeated_lines(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").distinct()
    size = lambda rows: (sum(r.n_removed for r in rows), sum(len((r.text or "").split()) for r in rows))
    whole = sum(len((r.text or "").split()) for r in docs.collect())
    every, every_words = size(drop_repeated_lines(docs, min_run=1, window=1).collect())
    found, found_words = size(documents_without_repeated_lines(spark, sf01).distinct().collect())
    assert 0.9 * every <= found <= every
    assert 0.98 * (whole - every_words) <= whole - found_words <= whole - every_words


def test_matches_are_extended_to_whole_runs(spark):
    # Short made-up lines: most are no fingerprint and go only because their neighbours match.
    block = [f"s{i}" for i in range(40)]
    rows = [(1, "\n".join(["first one here now", *block, "first end here now"]))]
    rows += [(i, "\n".join([f"own {i} here now", *block[i : i + 25], f"end {i} here now"])) for i in range(2, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(len(repeated_lines.fingerprints(text, 1, repeated_lines.WINDOW)[0]) < 20 for _, text in rows[1:])
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs, min_run=1).collect()} == places_left(rows)


def test_frequent_lines_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "FREQUENT", 3)
    common = "a line that very many texts have"
    rows = [(i, f"{common}\nonly text {i} has this line\nline of text {i // 2} and its neighbour") for i in range(300)]
    rows += [(500, "\n".join(f"long text line {i % 20000}" for i in range(30000)))]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), min_run=1)
    assert {r.doc_id: r.text for r in got.collect()} == places_left(rows)


def test_every_run_of_two_lines_goes(spark):
    rows = [(0, "\n".join(f"line {i}" for i in range(200)))]
    rows += [(i, f"own {i}\nnew {i}\nline {i}\nline {i + 1}\nlast {i}\nend {i}") for i in range(1, 60)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.n_removed for r in got if r.doc_id} == {2}


def test_best_chain_first():
    line = [(i, i + 100) for i in range(0, 60, 6)]
    noise = [(3, 900), (30, 20), (200, 400)]
    found = chains(line + noise)
    assert found[0] == (0, 54, 100, 154)
    assert len(found) == 4 and {(200, 200, 400, 400), (3, 3, 900, 900)} <= set(found)


def test_passages_with_changed_words_are_found(spark):
    passage = words(120)
    changed = passage[:30] + ["new"] + passage[31:60] + passage[62:90] + ["more", "words"] + passage[90:]
    texts = [
        words(80) + passage + words(40),
        words(10) + passage[:51] + words(90),
        words(30) + changed + words(5),
        words(200),
        words(60) + passage[:20],
        passage + words(20) + passage,
    ]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(90, None), (91, ""), (None, " ".join(passage)), (0, " ".join(texts[0]))]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {1, 2, 5} and {r.source_id for r in got} == {0}
    found = {r.doc_id: r for r in got}
    assert (found[1].start_word, found[1].end_word, found[1].source_start) == (10, 61, 80)
    assert (found[2].start_word, found[2].end_word) == (30, 30 + len(changed)) and found[2].equal_words >= 115
    assert len([r for r in got if r.doc_id == 5]) == 2


def test_looped_text_and_passages_with_one_seed_are_found(spark):
    once = words(60)
    # Every ninth word is changed but for one longer stretch, so the texts share few seeds.
    changed = [w if 24 <= i < 39 or i % 9 else f"new{i}" for i, w in enumerate(once)]
    texts = [
        words(30) + ["la"] * 130 + words(30),
        words(20) + ["la"] * 300 + words(25),
        words(40) + once + words(40),
        words(15) + changed + words(70),
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = repeated_passages(docs).collect()
    looped = {i for r in got if r.doc_id == 1 for i in range(r.start_word, r.end_word)}
    assert looped == set(range(20, 320)) and len([r for r in got if r.doc_id == 1]) < 6
    # The loop of the first text repeats itself, but what follows it does not.
    assert {i for r in got if r.doc_id == 0 for i in range(r.start_word, r.end_word)} == set(range(31, 160))
    (found,) = [r for r in got if r.doc_id == 3]
    assert found.source_id == 2 and found.start_word <= 17 and found.end_word >= 73


def test_passages_with_other_words_between_are_judged_on_their_own(spark):
    a, b = words(100), words(100)
    texts = [a + words(20) + b, words(7) + a + words(60) + b + words(5)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.start_word, r.end_word, r.source_start, r.source_end, r.equal_words) for r in repeated_passages(docs).collect())
    assert got == [(7, 107, 0, 100, 100), (167, 267, 120, 220, 100)]
