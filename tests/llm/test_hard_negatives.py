"""Hard negatives against a ranking of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestar.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id long, score double, positive string"


def mined_by_hand(rows, every, positives=5, negatives=5, low=80):
    kept = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[i] = min(kept.get(i, row), row)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in (i for i in kept if i % every == 0):
        ranked = sorted((-dot(kept[a][1], v), i, label) for i, (label, v) in kept.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == kept[a][0]][:positives]:
            near = [(i, -t) for t, i, label in ranked if label != kept[a][0] and low * -s <= 100 * -t <= 100 * -s][:negatives]
            out += [(a, p, n + 1, i, -s, t) for n, (i, t) in enumerate(near)]
    return sorted(out)


@pytest.fixture()
def vectors(spark):
    return lambda rows: spark.createDataFrame([(*r, 1, 0.5, "x") for r in rows], SCHEMA)


def test_ties_odd_rows_and_several_blocks(vectors, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 7)
    rng = random.Random(4)
    few = lambda n: [rng.randrange(-2, 6) / 4 for _ in range(n)]
    rows = [(i, few(4), rng.choice([0, 0, 0, 1, 2, 3])) for i in range(300)]
    rows += [(300, None, 1), (310, few(4), None), (320, [1.0, None, 0.0, 0.0], 0), (330, [math.nan] * 4, 0), (None, few(4), 0)]
    rows += [(340, [math.inf, 0.0, 0.0, 0.0], 0), (350, [], 0), (360, few(2), 0), (370, few(6), 9), rows[10], (20, few(4), 2)]
    df = vectors(rows)
    got = H.mine_hard_negatives(H.usable_vectors(df), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined_by_hand(rows, 10)
    got = H.mine_hard_negatives(H.usable_vectors(df), F.col("id") % 50 == 0, positives=2, negatives=40, share=(30, 100))
    assert sorted(map(tuple, got.collect())) == mined_by_hand(rows, 50, 2, 40, 30)


def test_nothing_to_mine(vectors):
    usable = H.usable_vectors(vectors([]))
    assert H.mine_hard_negatives(usable, F.lit(True)).count() == 0
    alone = H.usable_vectors(vectors([(0, [1.0], 0), (1, [1.0], 1)]))
    assert H.mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_windows_are_read_as_a_stream():
    def candidates():
        yield 1, 10, 4, False
        yield 1, 10, 5, True
        for i in range(100_000):
            yield 1, 9, 10 + i, False

    found = H.open_windows(candidates(), 5, 3, (80, 100))
    assert [r[3] for r in found] == [4, 10, 11]
    assert np.all([r[1] == 5 for r in H.open_windows(candidates(), 5, 3, (80, 100))])
