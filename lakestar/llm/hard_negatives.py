"""Hard negatives: for each anchor and positive, the closest rows of other labels below the positive.

Blocks of rows are scored against blocks of anchors, first for the anchors' positives and then,
once these are known, for the negatives near them.  A block hands on only the few that can fall into a
positive's window.  One shuffle then brings an anchor's candidates together, sorted by descending
score, and a task reads them as a stream: a positive opens a window, and the negatives that follow
fall into the open windows until these are full.  No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.common import stored

#: Rows and anchors that are scored at a time; a block of each is what one task holds.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024

CANDIDATE = "anchor_id long, score long, id long, positive boolean"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """(id, label, vector) with components as whole numbers, floor(``scale`` * x).

    Rows without id, label or vector, or with a NULL, infinite or NaN component, are left out.  Of
    rows that share an id, the one with the smallest label and vector stays.
    """
    x = F.col(vector).cast("array<double>")
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = rows.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    row = F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"))
    return kept.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; a shorter one counts as 0 where it has no component."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _ranked(anchors: pa.RecordBatch, rows: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor with the ids, labels and scores of all other rows, by falling score and id."""
    width = max(1, *(t.column("vector").value_lengths().to_numpy().max() for t in (anchors, rows)))
    order = np.argsort(rows.column("id").to_numpy())
    ids, labels = rows.column("id").to_numpy()[order], rows.column("label").to_numpy()[order]
    held = _matrix(rows.column("vector"), width)[order].T
    for first in range(0, anchors.num_rows, 128):
        part = anchors.slice(first, 128)
        scores = np.rint(_matrix(part.column("vector"), width) @ held).astype(np.int64)
        for anchor, score in zip(part.drop_columns(["vector"]).to_pylist(), scores):
            rank = np.argsort(-score, kind="stable")
            rank = rank[ids[rank] != anchor["id"]]
            yield anchor, ids[rank], labels[rank], score[rank]


def _candidates(anchors: DataFrame, vectors: DataFrame, chosen: Callable[[dict, np.ndarray, np.ndarray], np.ndarray], positive: bool) -> DataFrame:
    """The rows that ``chosen`` picks for each anchor from each block of ``vectors``, by their ranked labels and scores."""

    def scored(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "score": [], "id": []}
        if anchors.num_rows and rows.num_rows:
            for anchor, ids, labels, score in _ranked(*(t.combine_chunks().to_batches()[0] for t in (anchors, rows))):
                picked = chosen(anchor, labels, score)
                found["anchor_id"].append(np.full(len(picked), anchor["id"]))
                found["score"].append(score[picked])
                found["id"].append(ids[picked])
        columns = {name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()}
        return pa.table(columns | {"positive": np.full(len(columns["id"]), positive)})

    (n_anchors,), (n_rows,) = anchors.agg(F.count("*")).first(), vectors.agg(F.count("*")).first()
    anchor_blocks, row_blocks = max(1, -(-n_anchors // BLOCK_ANCHORS)), max(1, -(-n_rows // BLOCK_ROWS))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("part", block(anchor_blocks)).withColumn("block", every(row_blocks)).groupBy("part", "block")
    right = vectors.withColumn("block", block(row_blocks)).withColumn("part", every(anchor_blocks)).groupBy("part", "block")
    return left.cogroup(right).applyInArrow(scored, CANDIDATE)


def open_windows(ranked: Iterable[tuple[int, int, int, bool]], positives: int, negatives: int, share: tuple[int, int]) -> Iterator[tuple]:
    """Mined rows from candidates (anchor, score, id, positive), sorted by anchor, falling score and id.

    Holds an anchor's open windows and the first negatives of the current score, nothing else.
    """
    low, whole = share
    anchor = level = None
    windows, tied, seen = [], [], 0  # a window: [positive, its score, negatives so far]

    def fill(window: list, negative: int, score: int) -> Iterator[tuple]:
        if window[2] < negatives and low * window[1] <= whole * score <= whole * window[1]:
            window[2] += 1
            yield anchor, window[0], window[2], negative, window[1], score

    for at, score, row, positive in ranked:
        if at != anchor:
            anchor, level, windows, seen = at, None, [], 0
        if score != level:
            level, tied = score, []
            windows = [w for w in windows if w[2] < negatives and low * w[1] <= whole * score]
        if positive and seen < positives:
            seen += 1
            windows.append([row, score, 0])
            for negative in tied:  # as close as the positive, with a smaller id
                yield from fill(windows[-1], negative, score)
        elif not positive:
            if len(tied) < negatives:
                tied.append(row)
            for window in windows:
                yield from fill(window, row, score)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has (id, label, vector) as :func:`usable_vectors` returns it, ``is_anchor`` is a
    condition on it.  A row's score is its inner product with the anchor; rows rank by falling score,
    then id.  The anchor's first ``positives`` other rows of its label are its positives.  For each of them the
    first ``negatives`` rows of other labels are returned whose score lies between the positive's
    and ``share`` of it.  Anchors without positives, positives without such negatives and empty
    tables give no row.  Scores are exact as long as they stay below 2**53.
    """
    low, whole = share
    anchors, vectors = stored(vectors.filter(is_anchor), "anchors"), vectors.select("id", "label", "vector")

    def first_positives(anchor: dict, labels: np.ndarray, score: np.ndarray) -> np.ndarray:
        return np.flatnonzero(labels == anchor["label"])[:positives]

    def first_negatives(anchor: dict, labels: np.ndarray, score: np.ndarray) -> np.ndarray:
        other = np.flatnonzero(labels != anchor["label"])
        near = [other[(score[other] <= s) & (whole * score[other] >= low * s)][:negatives] for s in anchor["levels"]]
        return np.unique(np.concatenate(near))

    by_rank = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = _candidates(anchors, vectors, first_positives, True).withColumn("place", F.row_number().over(by_rank))
    best = stored(found.filter(F.col("place") <= positives).drop("place"), "positives")
    levels = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("levels"))
    candidates = best.unionAll(_candidates(anchors.join(levels, "id"), vectors, first_negatives, False))

    def mined(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(name).to_pylist() for name in ("anchor_id", "score", "id", "positive")))

        out, names = [], [field.split()[0] for field in MINED.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

        def packed():
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for row in open_windows(rows(), positives, negatives, share):
            out.append(row)
            if len(out) == 10_000:
                yield packed()
                out.clear()
        if out:
            yield packed()

    ranked = candidates.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "id")
    return ranked.mapInArrow(mined, MINED)
