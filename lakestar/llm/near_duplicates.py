"""Near-duplicate documents by weighted minhash signatures made of darts.

A document is the multiset of its runs of five words.  Every element of weight w owns a region of
width w, and darts fall on all regions at a constant rate, at places that depend on the element
alone.  Each dart carries one of the signature's coordinates; a coordinate keeps the earliest
dart that hit the document.  Two documents then agree on a coordinate with a probability equal
to their weighted Jaccard similarity.  A large document needs darts from a short while only, so
most of its elements cost a single comparison, whatever the length of the signature.

Coordinates are joined band by band, and every candidate pair is verified on the whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm import textbytes as T
from lakestar.llm.common import identified, stored
from lakestar.llm.near_links import near_groups

WORDS = 5
#: Bands and coordinates per band: a pair at similarity 0.8 shares no band once in 14,000 times.
BANDS, ROWS = 24, 5
#: Darts a coordinate gets on average before a document's time is first up.
DARTS = 8.0
_TURN = np.uint64(0x9E3779B97F4A7C15)


def elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of five words, letters in lower case and marks left out.

    Further occurrences of a run in a text get hashes of their own, so that sets of hashes compare
    as multisets of runs.  A text of one to four words is a single run.
    """
    data, offsets = T.buffer_of(texts)
    data = T.LOWER[data]
    start, end, row = T.word_spans(data, offsets, T.ALPHANUMERIC)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = T.stretch_hash(T.prefix_sums(data), start, end)
    count = np.bincount(row, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    left = first[row] + count[row] - np.arange(len(row))  # words from here to the end of the text
    begins = (left >= WORDS) | ((count[row] < WORDS) & (np.arange(len(row)) == first[row]))
    at = np.flatnonzero(begins)
    run = np.zeros(len(at), np.uint64)
    for j in range(WORDS):
        there = left[at] > j
        run = run * _TURN + np.where(there, word[np.minimum(at + j, len(word) - 1)], np.uint64(j + 1))
    run, row = T.mixed(run), row[at]
    key = run ^ T.mixed((row + 1).astype(np.uint64) * _TURN)
    order = np.argsort(key)
    key, run, row = key[order], run[order], row[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    again = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return row, np.where(again > 0, T.mixed(run + again.astype(np.uint64) * _TURN), run)


def signatures(row: np.ndarray, element: np.ndarray, rows: int) -> np.ndarray:
    """Earliest dart of each coordinate, one line per text; infinite for texts without elements."""
    size = BANDS * ROWS
    least = np.full(rows * size, np.inf)
    weight = np.bincount(row, minlength=rows)
    until = np.where(weight > 0, DARTS * size / np.maximum(weight, 1), 0.0)
    while True:
        # Each element's darts come one after the other, with exponential gaps.
        live, state, time = np.arange(len(row)), element, np.zeros(len(row))
        while len(live):
            state = T.mixed(state + _TURN)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            hit = time < until[row[live]]
            live, state, time = live[hit], state[hit], time[hit]
            np.minimum.at(least, row[live] * size + (T.mixed(state) % np.uint64(size)).astype(np.int64), time)
        short = np.isinf(least).reshape(rows, size).any(axis=1) & (weight > 0)
        if not short.any():
            return least.reshape(rows, size)
        keep = short[row]
        row, element, until = row[keep], element[keep], until * 2


def _bands(batches):
    for batch in batches:
        texts, keys = batch.column("text"), batch.column("text_key")
        _, offsets = T.buffer_of(texts)
        for a, b in T.pieces(offsets, 4 << 20):
            row, element = elements(texts.slice(a, b - a))
            darts = signatures(row, element, b - a).view(np.uint64).reshape(b - a, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS)).copy()
            for k in range(ROWS):
                band = T.mixed(band * _TURN + darts[:, :, k])
            some = np.flatnonzero(np.bincount(row, minlength=b - a))
            ids = np.repeat(keys.slice(a, b - a).to_numpy()[some], BANDS)
            yield pa.record_batch([band[some].reshape(-1).view(np.int64), ids], names=["bucket", "id"])


def _alike(threshold: float):
    def run(batches):
        for batch in batches:
            sides = [elements(batch.column(c)) for c in ("text_a", "text_b")]
            rows = len(batch)
            key = np.concatenate([e ^ T.mixed((r + 1).astype(np.uint64) * _TURN) for r, e in sides])
            row = np.concatenate([r for r, _ in sides])
            order = np.argsort(key)
            key, row = key[order], row[order]
            both = np.bincount(row[1:][key[1:] == key[:-1]], minlength=rows)
            every = np.bincount(row, minlength=rows) - both
            near = pa.array(both >= threshold * every - 1e-9)
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(near)

    return run


def _connect(threshold: float):
    """Finds near duplicates among texts that connect their groups; see :func:`near_groups`."""

    def run(texts: pa.Array, group: np.ndarray) -> list[tuple[int, int]]:
        row, element = elements(texts)
        size = np.bincount(row, minlength=len(texts))
        _, element = np.unique(element, return_inverse=True)
        holders = row[np.argsort(element, kind="stable")]  # the texts that hold each element, end to end
        held = np.bincount(element)
        first = np.cumsum(held) - held
        own = np.split(element[np.argsort(row, kind="stable")], np.cumsum(size)[:-1])
        links = []
        for i in np.flatnonzero(group != np.bincount(group).argmax()):  # one side of any link needed is outside the largest group
            n = held[own[i]]
            at = np.arange(n.sum()) + np.repeat(first[own[i]] - (np.cumsum(n) - n), n)
            both = np.bincount(holders[at], minlength=len(texts))
            for j in np.flatnonzero((both >= threshold * (size[i] + size - both) - 1e-9) & (group != group[i])):
                if group[j] != group[i]:
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        return links

    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Two texts are linked if the weighted Jaccard similarity of their runs of five words is
    ``threshold`` or more; a class is everything that links connect, equal texts included.
    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``class_id``
    (the smallest doc_id in the class), ``n_links`` (different texts that the text was linked to
    directly; copies inside a class needn't all be compared) and ``kept``, true for one text of
    each class, that of its smallest doc_id.

    A text without words has no near duplicates, only equals.  NULL texts count as empty; a class
    whose documents all lack an id has a NULL ``class_id``.  Repeated rows get equal results.
    """
    texts = identified(docs)
    signed = stored(texts.select("text_key", "text").mapInArrow(_bands, "bucket long, id long").distinct(), "bands")
    alike = lambda pairs: pairs.mapInArrow(_alike(threshold), "a long, b long")
    groups, links = near_groups(signed, texts.select(F.col("text_key").alias("id"), "text"), alike, _connect(threshold))
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    rows = texts.select("doc_id", "text_key")
    known = groups.join(ends, "id", "left").withColumnRenamed("id", "text_key")
    grouped = stored(rows.join(known, "text_key", "left").withColumn("group", F.coalesce("group", "text_key")), "groups")
    first = F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    classes = grouped.groupBy("group").agg(first.alias("first"))
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return grouped.join(classes, "group").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), kept.alias("kept")
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class of :func:`near_duplicates`, with all columns of ``docs``."""
    kept = near_duplicates(docs, threshold).filter("kept").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64(text).alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_key"))
    return rows.join(kept.hint("shuffle_hash"), same).dropDuplicates(["_id", "_text"]).select("_row.*")
