"""Near-duplicate classes against all pairs compared in plain Python."""

import random
import re
from collections import Counter

from lakestar.llm import near_links
from lakestar.llm.near_duplicates import keep_one_of_each, near_duplicates
from lakestar.llm.near_links import components


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes(rows, threshold=0.8):
    """The same classes, by comparing all pairs; ids are unique."""
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(parent)
    texts = dict(rows)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            if (texts[i] or "") == (texts[j] or "") or similarity(sets[i], sets[j]) >= threshold:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in ids}


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed%d" % rng.randrange(10**6)
    return " ".join(words)


def test_classes_match_all_pairs(documents, prose):
    rng = random.Random(2)
    rows = []
    for g in range(25):
        base = prose(g, rng.randrange(30, 400))
        rows.append(base)
        rows += [edited(base, rng, rng.randrange(1, 9)) for _ in range(rng.randrange(6))]
        rows += [base, base.upper() + "!"]
    hot = prose(99, 150)
    rows += [edited(hot, rng, 3) for _ in range(60)]
    rows += [None, "", "", "one", "One.", "a b c d", "a b c d e", "x " * 300, "x " * 290, "..."]
    rows = list(enumerate(rows))
    docs = documents(rows)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == classes(rows)
    assert all(r.kept == (r.doc_id == r.class_id) or rows[r.doc_id][1] == rows[r.class_id][1] for r in got)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes(rows).values()))


def test_odd_rows(documents, prose):
    text = prose(1, 50)
    docs = documents([(None, text), (None, text + " more"), (4, text), (4, text), (7, None), (None, None)])
    got = sorted(((r.doc_id, r.class_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(4, 4), (4, 4), (7, 7), (None, 4), (None, 4), (None, 7)]
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [4, 7]
    assert near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (5, 5), (200, 201), (201, 200)]
    got = {r.id: r.group for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200, 201: 200}


def test_buckets_of_many_blocks(documents, prose, monkeypatch):
    """A crowd of texts around the threshold, with so few items in a block that most links cross blocks."""
    monkeypatch.setattr(near_links, "BLOCK_ITEMS", 6)
    rng = random.Random(5)
    hot = prose(7, 150)
    rows = list(enumerate(edited(hot, rng, rng.randrange(1, 6)) for _ in range(50)))
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(rows)).collect()}
    assert got == classes(rows)
    assert 1 < len(set(got.values())) < len(rows)
