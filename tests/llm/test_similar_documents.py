"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pinloom.llm import similar_documents as S
from pinloom.llm.common import stored
from pinloom.llm.components import components
from pinloom.llm.shingles import shingle_hashes, word_hashes


def plain_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def plain_groups(rows, words, percent):
    sets = {i: plain_set(t, words) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {(i, len(sets[i]), root(i)) for i in sets}


def made_up(seed):
    """Texts of all lengths with copies, edited copies, edits of edits, and shared passages."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "ONE two", "é É", "a b c d", "A\tb\x0bc\nd"]
    passage = pick.choices(vocabulary, k=40)
    for n in [3, 5, 6, 8, 12, 20, 30, 60, 120, 400]:
        for _ in range(3):
            base = pick.choices(vocabulary, k=n)
            texts.append(" ".join(base + passage))
            for _ in range(5):
                texts.append(" ".join(base))
                for _ in range(1 + n // 60):
                    at = pick.randrange(len(base))
                    base = base[:at] + pick.choices(vocabulary, k=pick.randrange(3)) + base[at + 1 :]
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent,rows_in_block", [(4, 85, 1500), (5, 80, 4), (1, 50, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, words, percent, rows_in_block):
    monkeypatch.setattr(S, "BLOCK_ROWS", rows_in_block)
    rows = made_up(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {tuple(r) for r in S.similar_groups(docs, words, percent).collect()}
    assert got == plain_groups(rows, words, percent)


def test_similar_sets_always_share_a_part():
    pick = np.random.default_rng(5)
    for percent in (50, 80, 85, 95):
        parts = S.Parts(percent)
        for _ in range(1500):
            size = int(pick.choice([12, 120, 1200])) - int(pick.integers(0, 12))
            one = pick.integers(0, 2**63, size, np.uint64)
            drop = int(pick.integers(0, 1 + size * (100 - percent) // 100))
            two = np.unique(np.concatenate([one[drop:], pick.integers(0, 2**63, int(pick.integers(0, 1 + size // 5)), np.uint64)]))
            both, one = size - drop, np.unique(one)
            if both and len(two) < len(one) + len(two) - both and 100 * both >= percent * (len(one) + len(two) - both):
                # The lowest bit tells whose size class a part is of; one of the two must be in its own.
                first, second = set(parts.signatures(one).tolist()), set(parts.signatures(two).tolist())
                assert {x >> 1 for x in first if x % 2 == 0} & {x >> 1 for x in second} or {x >> 1 for x in first} & {x >> 1 for x in second if x % 2 == 0}


def test_sketches_rule_out_no_similar_sets():
    pick = np.random.default_rng(6)
    sets = []
    for size in pick.choice([1, 3, 8, 30, 64, 65, 120, 260, 500], 120):
        base = pick.integers(0, 2**63, size, np.uint64)
        for _ in range(4):
            changed = pick.integers(0, 2**63, int(pick.integers(0, size // 4 + 1)), np.uint64)
            sets.append(np.unique(np.concatenate([changed, base[len(changed) :]])[int(pick.integers(0, size // 6 + 1)) :]))
            pick.shuffle(base)
    ids, sizes = np.arange(len(sets)), np.array([len(x) for x in sets])
    for percent in (50, 80, 85):
        for side in (ids * 0, pick.integers(0, 2, len(sets))):
            sketches = pa.array([S.sketch(x).tobytes() for x in sets], pa.binary())
            links = S._sketch_links(pa.table({"id": ids, "n": sizes, "side": side, "sketch": sketches}), percent)
            group = ids.copy()
            for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
                group[group == group[b]] = group[a]
            shared = S.overlaps(sets, sets)
            similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
            if side.any():
                similar &= side[:, None] != side[None, :]
            assert (group[:, None] == group[None, :])[similar].all()
            assert len(links) < len(sets)
            assert percent == 50 or len(np.unique(group)) > 100


def test_chance_links_do_not_add_up_to_chains(spark, monkeypatch):
    compared = []

    def kept(df, name):
        table = stored(df, name)
        if name == "cluster-blocks":
            compared.append({r.id for r in table.select("id").collect()})
        return table

    monkeypatch.setattr(S, "stored", kept)
    # Made-up texts: each shares half of its words with the next one, and only the last two are similar.
    passages = [" ".join(f"w{i}-{k}" for k in range(60)) for i in range(41)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:], strict=False)]
    texts.append(texts[-1] + " more")
    cuts = [{x >> 1 for x in S.Parts(80).signatures(S.shingle_set(t.encode(), 5)).tolist()} for t in texts]
    assert sum(bool(a & b) for a, b in zip(cuts, cuts[1:], strict=False)) > 20
    groups = S.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: min(i, 39) for i in range(41)}
    assert compared[-1] == {39, 40}  # whole sets are sent for these only


def test_words_and_shingles():
    same = [word_hashes(t)[0].tolist() for t in (b"ab Cd", b"  AB\ncd ", b"ab cd")]
    assert same[0] == same[1] == same[2] and len(set(same[0])) == 2
    assert len(word_hashes(b"ab ba a b")[0]) == 4 == len(set(word_hashes(b"ab ba a b")[0].tolist()))
    assert word_hashes("ä".encode())[0] != word_hashes("Ä".encode())[0]
    assert len(shingle_hashes(word_hashes(b"a b c")[0], 4)) == 1


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    got = components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_fewer_links_join_the_same_documents(spark):
    pick = random.Random(3)
    group = [(a, b) for b in range(10, 210) for a in pick.sample(range(10), 6)]
    others = [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(60)]
    links = [(a, b) for a, b in group + others if a != b]
    fewer = [tuple(r) for r in S._fewer_links(spark.createDataFrame(links, "a long, b long")).collect()]

    def joined(pairs):
        label = {i: {i} for pair in links for i in pair}
        for a, b in pairs:
            if label[a] is not label[b]:
                label[a] |= label[b]
                for i in label[b]:
                    label[i] = label[a]
        return {frozenset(group) for group in label.values()}

    assert joined(fewer) == joined(links)
    assert len([1 for a, _ in fewer if a < 300]) < 260 < len(group)


def test_dropping_keeps_the_first_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "a"), (1, text + " more", "b"), (2, "another text", "c"), (4, None, "d"), (5, "", "e"), (None, text, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    left = S.drop_similar(docs)
    assert left.columns == docs.columns
    assert sorted((r.digest for r in left.collect())) == ["b", "c", "d", "e", "f"]
    assert S.similar_groups(docs.limit(0)).count() == 0


def test_links_shrink_from_pass_to_pass(spark, monkeypatch):
    left = []

    def counted(df, name):
        table = stored(df, name)
        if name == "links":
            left.append(table.count())
        return table

    monkeypatch.setattr("pinloom.llm.components.stored", counted)
    chain = random.Random(3).sample(range(1000), 200)
    links = [*zip(chain, chain[1:], strict=False), *((2000, i) for i in range(2001, 2200))]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, min(chain)) for i in chain} | {(i, 2000) for i in range(2000, 2200)}
    assert left[-1] == 0 and sum(left) < 3 * left[0]
