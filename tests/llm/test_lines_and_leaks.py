"""Fuzzy line deduplication and benchmark leaks on small texts built for the test."""

import os
import random

import pytest

from lakestar.llm.decontamination import closest, drop_leaking, find_leaks
from lakestar.llm.line_dedup import _differing, drop_repeated_lines, remove_repeated_lines


def test_keeps_first_of_like_lines(documents, prose):
    long, other = prose(1, 60), prose(2, 40)
    near = long.split()
    near[30] = near[30] + "x"
    texts = [
        f"{long}\n\nunique one here\nEnd.",
        f"start\n{long.upper()}!\nend\n{other}",
        f"{' '.join(near)}\n{other}\n{other}",
        None,
        "",
        "\n\n",
        "...\n...",
        long,
    ]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    docs = documents(rows)
    out = remove_repeated_lines(docs)
    assert out.columns == docs.columns + ["_lines", "_removed"]
    got = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(rows)
    assert got[0].text == texts[0] and got[0]._removed == 0 and got[0]._lines == 4
    assert got[1].text == f"start\n{other}" and got[1]._removed == 2
    assert got[2].text == "" and got[2]._removed == 3
    assert [got[i].text for i in (3, 4, 5, 6)] == texts[3:7]
    assert got[7].text == ""
    kept = drop_repeated_lines(docs.withColumnsRenamed({"size": "_removed", "words": "_lines"})).withColumnsRenamed({"_removed": "size", "_lines": "words"})
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 3, 4, 5, 6]
    assert remove_repeated_lines(documents([])).count() == 0


def test_lines_leave_no_texts_or_buckets_behind(spark, documents, prose, scratch_dir):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch_dir)
    try:
        texts = [prose(1, 20), prose(1, 20) + "x", prose(2, 20)]
        out = remove_repeated_lines(documents(list(enumerate(texts))))
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        assert {name.split("-")[0] for name in os.listdir(f"{folder}/corpus")} <= {"lines", "links", "pairs"}
        assert {r.doc_id: r._removed for r in out.collect()} == {0: 0, 1: 1, 2: 0}
    finally:
        spark.sparkContext.setCheckpointDir(before)


def test_closest_run():
    assert closest("a b c".split(), "x a b c y".split()) == (0, 1, 4)
    assert closest("a b c d".split(), "x a c d y".split())[0] == 1
    assert closest("a".split(), [])[0] == 1


def _edited(words, rng, n):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new"], [words[i], "added"]])
    return words


@pytest.fixture()
def leaky(spark, documents, prose):
    rng = random.Random(4)
    items = [(i, prose(500 + i, rng.randrange(12, 60))) for i in range(40)]
    rows, held = [], set()
    for d in range(200):
        text = prose(d, rng.randrange(20, 300))
        if d % 2:
            item, body = rng.choice(items)
            body = _edited(body.split(), rng, rng.randrange(0, 1 + len(body.split()) // 10))
            text = f"{text} {' '.join(body).upper() if d % 4 == 1 else ', '.join(body)} {prose(1000 + d, 9)}"
            held.add((d, item))
        rows.append((d, text))
    rows += [(900, None), (901, ""), (902, "one"), (1, rows[1][1])]
    benchmark = spark.createDataFrame(items + [(3, items[3][1]), (77, None), (78, "too short")], "item_id long, text string")
    return documents(rows), benchmark, held


def test_finds_edited_items_and_nothing_else(leaky):
    docs, benchmark, held = leaky
    got = [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()]
    assert len(got) == len(set(got)) and set(got) <= held
    assert len(got) >= 0.97 * len(held)


def _slow_closest(item, words):
    """Fewest edits from ``item`` to a run of ``words``, one run's start after the other."""
    best = len(item)
    for start in range(len(words)):
        row = list(range(len(words) - start + 1))
        for i, wanted in enumerate(item, 1):
            above, row = row, [i]
            for j, word in enumerate(words[start:], 1):
                row.append(min(above[j - 1] + (word != wanted), above[j] + 1, row[-1] + 1))
        best = min(best, *row)
    return best


def test_closest_run_has_fewest_edits():
    rng = random.Random(8)
    for _ in range(200):
        item, words = ([rng.choice("abc") for _ in range(rng.randrange(1, top))] for top in (7, 10))
        edits, start, end = closest(item, words)
        assert edits == _slow_closest(item, words)
        assert closest(item, words[start:end])[0] == edits


def test_finds_what_comparing_everything_finds_for_items_of_any_length(spark, documents, prose):
    rng = random.Random(6)
    items = [(i, prose(700 + i, n)) for i, n in enumerate([5, 12, 40, 64, 65, 90, 120, 128, 129, 150, 180, 200, 220, 250, 600])]
    rows = []
    for d in range(90):
        body = items[d % len(items)][1].split()
        share = (0.2, 0.1, 0.2, 0.0, 0.2, 0.2)[d // len(items)]
        rows.append((d, f"{prose(d, rng.randrange(80))} {' '.join(_edited(body, rng, int(share * len(body))))} {prose(2000 + d, rng.randrange(80))}"))
    rows.append((500, " ".join(items[9][1].split()[:60])))  # a part of an item only
    held = {(d, i) for d, text in rows for i, item in items if closest(item.split(), text.split())[0] <= 0.2 * len(item.split())}
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= held and len(held) >= 90
    assert len(got) >= 0.9 * len(held)
    words, texts = dict(items), dict(rows)
    for r in found:
        run = texts[r.doc_id].split()[r.first_word : r.first_word + r.n_words]
        assert closest(words[r.item_id].split(), run)[0] == r.edits


def test_drops_leaking_documents(leaky, documents):
    docs, benchmark, held = leaky
    leaking = {r.doc_id for r in find_leaks(docs, benchmark).collect()}
    kept = drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*range(200), 900, 901, 902} - leaking)
    assert find_leaks(documents([]), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_cutting_shared_ends_keeps_the_edit_distance(spark):
    texts = ["", "a", "aa", "aaa", "abca", "été sur l'eau", "étés sur eau", "x🙂y", "x🙃y", "🙂🙂", "abcabc"]
    rows = [(i, j, 99, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    schema = "a long, b long, most int, text_a string, text_b string"
    pairs = spark.createDataFrame(rows, schema)
    distance = lambda df: {(r.a, r.b): r.d for r in df.selectExpr("a", "b", "levenshtein(text_a, text_b) AS d").collect()}
    assert distance(pairs.mapInArrow(_differing, schema)) == distance(pairs)


def _second_lines_removed(documents, pairs):
    rows = [(i, a) for i, (a, _) in enumerate(pairs)] + [(1000 + i, b) for i, (_, b) in enumerate(pairs)]
    return remove_repeated_lines(documents(rows)).filter("doc_id >= 1000 AND _removed = 1").count()


def test_finds_lines_with_one_other_word_at_any_length(documents, prose):
    pairs = []
    for i in range(104):
        words = prose(3000 + i, 5 + i // 4).split()
        near = list(words)
        near[i % len(words)] = words[i % len(words)][:-1] + "q"
        pairs.append((" ".join(words), " ".join(near)))
    assert _second_lines_removed(documents, pairs) >= 0.9 * len(pairs)


def test_edit_distance_alone_decides(documents):
    # Made up for the test: a scan with a wrong letter in most words, and a table row with one other field.
    pairs = [
        ("several letters scanned wrongly throughout another printed sentence", "sevcral lettcrs scanncd wrong1y throughout anothcr printcd sentencc"),
        ("harbour,lantern,orchard,meadow,granite,willow", "harbour,lantern,orchard,meadow,granite,wilted"),
    ]
    assert _second_lines_removed(documents, pairs) == 2


def test_short_lines_and_lines_without_spaces_can_be_alike(documents):
    pairs = [("Page 12 of 90", "Page 13 of 90"), ("Chapter", "Chaptor"), ("春の朝に古い港の町を静かに歩いていた", "春の朝に古い港の町を静かに歩いている"), ("one", "two")]
    assert _second_lines_removed(documents, pairs) == 3
