"""Repeated substrings against a brute-force search over every window."""

import random

import pytest

from lakestar.llm.substrings import remove_repeated_substrings


def brute_force(rows, length):
    first, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    for i in order:
        data = (rows[i][1] or "").encode()
        for s in range(len(data) - length + 1):
            first.setdefault(data[s : s + length], (rows[i][0], s))
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if first[data[s : s + length]] != (doc, s):
                gone[s : s + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def _check(documents, rows, length):
    got = remove_repeated_substrings(documents(rows), length)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    found = sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=str)
    assert found == brute_force(rows, length)
    return found


def test_matches_brute_force(documents, prose):
    rng = random.Random(5)
    passages = [prose(i, 40) for i in range(6)]
    rows = []
    for i in range(120):
        parts = [prose(1000 + i, rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            parts += [p[a : a + rng.randrange(60, 260)], prose(2000 + i, rng.randrange(20))]
        rows.append((i, " ".join(parts)))
    rows += [(200, rows[3][1]), (201, rows[3][1][:150] + "é" + rows[3][1][150:]), (202, passages[0] * 3)]
    found = _check(documents, rows, 100)
    assert sum(r[2] for r in found) > 5000


@pytest.mark.parametrize("length", [7, 20])
def test_odd_texts(documents, length):
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "a" * 500),
        (5, "ab" * 200 + "c" + "ab" * 30),
        (6, "ünï©ødé " * 12),
        (7, "b" + "a" * 90),
        (8, "The The The The The The The end. The The The The The"),
        (None, "a" * 40 + "zzzzzzzzzzzzzzzzzzzzzzzzzzzzz"),
    ]
    _check(documents, rows, length)


def test_repeated_rows_get_equal_results(documents, prose):
    text = prose(1, 60)
    got = remove_repeated_substrings(documents([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, len(text))]


def test_empty_table(documents):
    assert remove_repeated_substrings(documents([])).count() == 0
