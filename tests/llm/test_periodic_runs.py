"""Runs of words against a search over all periods."""

import random

import numpy as np
import pytest

from lakestar.llm import textbytes as T
from lakestar.llm.periodic_runs import find_runs, periodic_runs, squares


def all_runs(words, exponent, least):
    """Tries every period at every place."""
    found, n = [], len(words)
    for p in range(1, n // exponent + 1):
        start = 0
        while start + p < n:
            stop = start
            while stop + p < n and words[stop] == words[stop + p]:
                stop += 1
            length = stop - start + p
            part = words[start : start + length]
            smallest = not any(part[q:] == part[:-q] for q in range(1, p))
            if length >= max(least, exponent * p) and smallest:
                found.append((start, length, p))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, size):
    """Words with many repeats of all periods side by side."""
    words = []
    while len(words) < size:
        unit = [rng.randrange(rng.choice([1, 2, 3, 9, 50])) for _ in range(rng.randrange(1, 9))]
        words += (unit * 6)[: rng.randrange(1, 5 * len(unit) + 3)]
    return words


@pytest.mark.parametrize("exponent, least", [(4, 6), (3, 1), (3, 9), (5, 2)])
def test_runs_of_many_small_texts(exponent, least):
    rng = random.Random(exponent)
    for _ in range(400):
        texts = [repetitive(rng, rng.randrange(1, 60)) for _ in range(rng.randrange(1, 4))]
        word = T.mixed(np.array([w for t in texts for w in t], np.uint64) + np.uint64(7))
        row = np.array([i for i, t in enumerate(texts) for _ in t])
        first = [sum(map(len, texts[:i])) for i in range(len(texts))]
        expected = [(s + at, n, p) for t, at in zip(texts, first) for s, n, p in all_runs(t, exponent, least)]
        assert find_runs(word, row, exponent, least) == expected


def test_every_primitive_square_is_found():
    rng = random.Random(2)
    for _ in range(300):
        word = [rng.randrange(2) for _ in range(rng.randrange(1, 30))]
        expected = set()
        for end in range(len(word)):
            for p in range(1, (end + 1) // 2 + 1):
                half = word[end - p + 1 : end + 1]
                primitive = not any(p % q == 0 and half == half[:q] * (p // q) for q in range(1, p))
                if primitive and half == word[end - 2 * p + 1 : end - p + 1]:
                    expected.add((end, p))
        assert set(squares(word)) == expected


def test_documents(spark, documents, prose):
    rng = random.Random(3)
    long = prose(1, 150_000)  # about a megabyte
    texts = [None, "", " \t\n", "one", "a b " * 4, "a\tb\n" * 3, "x " * 100_000, long + " ß é" * 9, long]
    texts += [" ".join("w%d" % w for w in repetitive(rng, 200)) for _ in range(20)]
    got = {r.doc_id: r for r in periodic_runs(documents([*enumerate(texts), (4, texts[4])])).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        expected = all_runs(words, 4, 6) if len(words) < 1000 else {6: [(0, 100_000, 1)], 7: [(150_000, 9, 1)], 8: []}[i]
        drop = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == expected, i
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in drop), i
    assert periodic_runs(documents([])).count() == 0
