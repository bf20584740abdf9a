"""Exact substring removal with a sparse suffix array.

A byte is removed when some string of ``length`` bytes that covers it also starts earlier in the
corpus.  That is a question about suffixes: sort the suffixes that start at every position, and
equal neighbours (over ``length`` bytes) are repeats.  Sorting every suffix of a large corpus is
out of reach, so suffixes are taken in *runs* and settled from coarse to fine:

1. The windows of ``length`` bytes that start next to each other and share the same smallest
   *gram* form a run.  Equal windows have the same smallest gram wherever they stand.
2. Runs are sorted by their leading tokens (the gram, then the whole run): sampled splitters
   deal them into ranges, each range is sorted locally and neighbours are compared.  A gram that
   stands alone proves that none of its windows repeats; a run equal to an earlier one repeats
   as a whole.  Only runs that share a gram but differ stay open, mostly at the ends of copied
   passages.
3. Open runs go through the same steps again with longer grams, and at last window by window,
   where a group that lies across two ranges is settled from the first entries of each range.

Because a group of equal runs is also sorted by position, it may be split over any number of
ranges; no task ever needs a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm import textbytes as T
from lakestar.llm.common import identified, stored

#: One row for each run.  ``doc`` orders documents, ``tag`` tells texts under one doc_id apart.
RUNS = "core long, cover long, doc long, tag int, start int, windows int, settled boolean"
_ARROW = pa.schema(
    [("core", pa.int64()), ("cover", pa.int64()), ("doc", pa.int64()), ("tag", pa.int32()), ("start", pa.int32()), ("windows", pa.int32()), ("settled", pa.bool_())]
)
_SORT = ["core", "cover", "doc", "tag", "start"]
#: Documents without an id come after all others.
_LAST = (1 << 63) - 1
_CHUNK = 1 << 16
_BLOCK = 1 << 20


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if width > done else x


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[0] .. starts[0]+lengths[0]-1, starts[1] ..`` in one array."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def text_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of the windows in each text: core, cover, start in ``data``, windows, settled.

    ``core`` is the hash of a gram that every window of the run holds, ``cover`` that of all its
    bytes.  Where a run holds its gram more than once, windows may repeat inside it; the later
    ones come as runs of their own that are settled: they are repeats whatever else there is.
    """
    width = length - gram + 1
    low = np.uint64((1 << 20) - 1)
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    for at in range(0, len(data) - length + 1, _CHUNK):
        part = data[at : at + _CHUNK + length - 1]
        sums = T.prefix_sums(part)
        grams = np.arange(len(part) - gram + 1)
        hashes = T.stretch_hash(sums, grams, grams + gram)
        place = grams.astype(np.uint64)
        first = _smallest((hashes & ~low) | place, width)
        last = _smallest((hashes & ~low) | (low - place), width)
        count = len(part) - length + 1
        near = ends[(ends > at) & (ends < at + len(part))] - at  # no window crosses the end of a text
        shut = np.zeros(count + 1, np.int32)
        np.add.at(shut, np.clip(near - length + 1, 0, count), 1)
        np.add.at(shut, np.clip(near, 0, count), -1)
        start = np.flatnonzero(np.cumsum(shut[:-1]) == 0)
        if not len(start):
            continue
        value = first[start] | low
        new = np.ones(len(start), bool)
        if width > 1:
            new[1:] = (np.diff(start) != 1) | (value[1:] != value[:-1])
        i = np.flatnonzero(new)
        size = np.diff(np.append(i, len(start)))
        begin = start[i]
        core = hashes[(first[begin] & low).astype(np.int64)]
        once = (first[begin] & low) == low - (last[begin + size - 1] & low)
        out = [core[once], begin[once], size[once], np.zeros(once.sum(), bool)]
        if not once.all():
            run = np.repeat(np.flatnonzero(~once), size[~once])
            window = _ranges(begin[~once], size[~once])
            own = T.stretch_hash(sums, window, window + length)
            order = np.lexsort((window, own, run))
            again = np.zeros(len(run), bool)
            again[order[1:]] = (own[order[1:]] == own[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
            new = np.ones(len(run), bool)
            new[1:] = (run[1:] != run[:-1]) | (again[1:] != again[:-1])
            i = np.flatnonzero(new)
            more = [core[run[i]], window[i], np.diff(np.append(i, len(run))), again[i]]
            out = [np.concatenate(x) for x in zip(out, more)]
        core, begin, size, settled = out
        yield core, T.stretch_hash(sums, begin, begin + size + length - 1), begin + at, size, settled


def _batch(core, cover, doc, tag, start, windows, settled) -> pa.RecordBatch:
    signed = [np.ascontiguousarray(x).view(np.int64) for x in (core, cover)]
    return pa.record_batch([*signed, doc, tag, start.astype(np.int32), windows.astype(np.int32), settled], schema=_ARROW)


def _document_runs(length: int, gram: int):
    def run(batches):
        for batch in batches:
            data, offsets = T.buffer_of(batch.column("text"))
            doc, tag = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
            for core, cover, start, windows, settled in text_runs(data, offsets, length, gram):
                row = np.searchsorted(offsets, start, side="right") - 1
                yield _batch(core, cover, doc[row], tag[row], start - offsets[row], windows, settled)

    return run


def _open_runs(length: int, gram: int):
    """As :func:`_document_runs`, over the bytes of the open runs only."""

    def run(batches):
        for batch in batches:
            data, offsets = T.buffer_of(batch.column("text"))
            doc, tag = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
            lists = batch.column("open")
            spans, row = lists.flatten(), np.repeat(np.arange(len(doc)), lists.value_lengths().to_numpy())
            start = spans.field("start").to_numpy().astype(np.int64)
            size = spans.field("windows").to_numpy().astype(np.int64) + length - 1
            limits = np.concatenate([[0], np.cumsum(size)])
            for first, last in T.pieces(limits):
                part = data[_ranges(offsets[row[first:last]] + start[first:last], size[first:last])]
                edges = limits[first : last + 1] - limits[first]
                for core, cover, at, windows, settled in text_runs(part, edges, length, gram):
                    k = np.searchsorted(edges, at, side="right") - 1
                    yield _batch(core, cover, doc[row[first + k]], tag[row[first + k]], start[first + k] + at - edges[k], windows, settled)

    return run


def _compare(batches):
    """Neighbours of a sorted range: settles what repeats, drops what can't, leaves the rest open.

    Works on blocks of rows.  What an edge of a block cuts off counts as unknown and stays open.
    """

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        core, cover, doc, tag, start, _, settled = (table.column(i).to_numpy() for i in range(7))
        keep = settled.copy()
        rows = np.flatnonzero(~settled)
        again = np.zeros(len(rows), bool)
        if len(rows):
            core, cover, doc, tag, start = core[rows], cover[rows], doc[rows], tag[rows], start[rows]
            new_core = np.concatenate([[True], core[1:] != core[:-1]])
            new_run = new_core | np.concatenate([[True], cover[1:] != cover[:-1]])
            new_doc = new_run | np.concatenate([[True], (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])])
            again = (doc != doc[_heads(new_run)]) | (start > start[_heads(new_doc)])
            group = np.cumsum(new_core) - 1
            unsure = np.bincount(group, new_run) > 1
            unsure[[0, -1]] = True
            keep[rows] = again | unsure[group]
        table = table.set_column(6, "settled", pa.array(_put(settled, rows, again)))
        return table.filter(pa.array(keep)).combine_chunks()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= _BLOCK:
            yield from block(held).to_batches()
            held, size = [], 0
    if size:
        yield from block(held).to_batches()


def _heads(new: np.ndarray) -> np.ndarray:
    """For each row the latest row at which ``new`` is true."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _put(values: np.ndarray, rows: np.ndarray, new: np.ndarray) -> np.ndarray:
    out = values.copy()
    out[rows] = new
    return out


def _sorted_and_compared(runs: DataFrame) -> DataFrame:
    spark = runs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(ranges, *_SORT).sortWithinPartitions(*_SORT).mapInArrow(_compare, RUNS)


def _cut(length: int):
    """Removes the settled windows' bytes from each text."""

    def run(batches):
        for batch in batches:
            data, offsets = T.buffer_of(batch.column("text"))
            lists = batch.column("repeats")
            spans, row = lists.flatten(), np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
            start = offsets[row] + spans.field("start").to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + spans.field("windows").to_numpy() + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept, removed, parts = [], [], []
            for a, b in zip(offsets[:-1], offsets[1:]):
                g = gone[a:b]
                kept.append(data[a:b][~g].tobytes())
                removed.append(int(g.sum()))
                parts.append(int((g[1:] & ~g[:-1]).sum() + (g[0] if b > a else 0)))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(parts, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut out of every text what an earlier text, or an earlier place in it, already holds.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` of the text in UTF-8,
    ``n_removed`` bytes, ``n_spans`` (maximal removed stretches) and ``kept``, the remaining
    bytes end to end (binary, for a cut may fall inside a character).

    A byte is removed if it lies in any string of ``length`` bytes that starts earlier too: in a
    document with a smaller ``doc_id``, or earlier in the same document.  Repeats are judged on
    the texts as given, and no string crosses from one text into another.  A NULL text is empty;
    texts shorter than ``length`` are kept whole; documents without an id count as the last.
    Two rows with the same ``doc_id`` don't precede each other, so an exact repeat of a row
    gets the same result as the row itself.
    """
    grams = sorted({min(16, length), max(1, length * 4 // 5), length})
    texts = identified(docs)
    tag = F.col("text_key").bitwiseAND(0x7FFFFFFF).cast("int")
    ordered = texts.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), tag.alias("tag"), "text")

    def ranges_of(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "windows")).alias(name))

    runs = ordered.mapInArrow(_document_runs(length, grams[0]), RUNS)
    found = stored(_sorted_and_compared(runs), "runs")
    repeats = [found.filter("settled")]
    for gram in grams[1:]:
        still = ranges_of(found.filter("not settled"), "open").hint("shuffle_hash")
        runs = ordered.join(still, ["doc", "tag"]).mapInArrow(_open_runs(length, gram), RUNS)
        found = stored(_sorted_and_compared(runs), "runs")
        repeats.append(found.filter("settled"))
    # What is open now are single windows whose group lies across ranges.
    alike = Window.partitionBy("core")
    edges = (
        found.filter("not settled")
        .withColumn("first_doc", F.min("doc").over(alike))
        .withColumn("first_start", F.min("start").over(Window.partitionBy("core", "doc", "tag")))
        .filter("doc != first_doc or start > first_start")
        .select(*found.columns)
    )
    every = edges
    for more in repeats:
        every = every.unionByName(more)
    gone = ranges_of(every, "repeats").hint("shuffle_hash")
    keyed = texts.withColumns({"doc": F.coalesce("doc_id", F.lit(_LAST)), "tag": tag})
    return (
        keyed.join(gone, ["doc", "tag"], "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
