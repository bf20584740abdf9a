"""The classifier on made-up prose and junk: held-out accuracy, bounds and odd rows."""

from lakestar.llm.quality_classifier import learn_quality, score_quality


def _texts(prose, first, n):
    rows = []
    for i in range(first, first + n):
        words = prose(i, 40 + i % 30).split()
        poor = i % 4 == 0
        text = " ".join(w + "###" for w in words) if i % 8 == 0 else " ".join(w for w in words[:5] for _ in range(9)) if poor else " ".join(words) + "."
        rows.append((i, text, 0 if poor else 1))
    return rows


def test_tells_prose_from_junk(spark, documents, prose):
    rows = _texts(prose, 0, 400)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 200] + [(None, 1), (5000, 1)], "doc_id long, label int")
    docs = documents([(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (1002, "x"), (399, rows[399][1])])
    got = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(got) == 404 and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 200]
    assert sum(right) / len(right) > 0.97
    assert scores[1000] == scores[1001]


def test_without_labels_every_text_scores_alike(spark, documents):
    docs = documents([(1, "a b c"), (2, None)])
    model = learn_quality(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(documents([]), model).count() == 0
