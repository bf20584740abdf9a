"""Fuzzy line deduplication: one occurrence of every group of like lines stays in the corpus.

Lines with equal words, letter case and marks aside, share a hash.  Lines that differ in a few words
or characters are found by their shingles, the runs of a few characters that each one holds: a
random order of all shingles gives two lines the same first shingle with the chance of their
overlap, so lines that agree on the first shingles of two orders are candidates, and there are many
pairs of orders.  The edit distance of the candidates decides.  Shingles are shorter in short lines,
where one changed character spoils a larger part of them.

Words and shingles are hashed for whole batches of texts at once; everything else is DataFrame
expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm import textbytes as T
from lakestar.llm.common import discard, identified, stored
from lakestar.llm.near_links import near_groups

#: Most characters of a line, and characters of its shingles.
SHINGLES = [(30, 3), (60, 4), (150, 6), (1 << 31, 8)]
#: Pairs of orders in which lines are compared by their first shingles.
PAIRS = 60
#: How many of them are shuffled at a time.
TURN = 10
#: An odd multiplier for each order.
ORDERS = (T.mixed(np.arange(1, 2 * PAIRS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
#: Characters of the runs that are counted before an edit distance is taken, and counters for them.
RUN, COUNTERS = 3, 1024


def _split(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-case bytes; start and end of each line; its row; hash, line and first word of each word."""
    data, offsets = T.buffer_of(texts)
    data = T.LOWER[data]
    breaks = np.flatnonzero(data == 10) + 1
    start = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")  # a row's first line comes before later ones
    row = np.searchsorted(offsets[:-1], start, side="right") - 1
    word, end, _ = T.word_spans(data, offsets, T.ALPHANUMERIC)
    line = np.searchsorted(start, word, side="right") - 1
    return data, start, row, T.stretch_hash(T.prefix_sums(data), word, end), line


def _line_hashes(word: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines that have words, by first word, and the hash of each one's words in order."""
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
    place = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))
    return first, T.mixed(np.add.reduceat(word * T.powers(len(word))[place], first)) if len(first) else np.zeros(0, np.uint64)


def _table(batches):
    for batch in batches:
        _, limits = T.buffer_of(batch.column("text"))
        for a, b in T.pieces(limits):
            _, start, row, word, line = _split(batch.column("text").slice(a, b - a))
            first, key = _line_hashes(word, line)
            if not len(first):
                continue
            rows = row[line[first]]
            at = line[first] - np.searchsorted(row, rows)
            ids = batch.slice(a, b - a).select(["doc_id", "text_key"]).take(pa.array(rows))
            yield pa.record_batch(
                [*ids.columns, pa.array(at, pa.int32()), key.view(np.int64)],
                names=["doc_id", "text_key", "at", "line"],
            )


def _texts(batches):
    for batch in batches:
        _, limits = T.buffer_of(batch.column("text"))
        for a, b in T.pieces(limits):
            data, start, _, word, line = _split(batch.column("text").slice(a, b - a))
            first, key = _line_hashes(word, line)
            every = np.append(start, len(data)).astype(np.int32)
            lines = pa.StringArray.from_buffers(len(start), pa.py_buffer(every), pa.py_buffer(data))
            texts = pc.utf8_rtrim(lines.take(pa.array(line[first])), "\r\n")
            yield pa.record_batch([key.view(np.int64), texts], names=["id", "text"])


def _runs(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``n`` characters, row by row."""
    data, offsets = T.buffer_of(texts)
    start = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    if len(start) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    end = np.append(start, len(data))[n:]
    start = start[: len(end)]
    row = np.searchsorted(offsets, start, side="right") - 1
    whole = end <= offsets[row + 1]
    return T.stretch_hash(T.prefix_sums(data), start[whole], end[whole]), row[whole]


def _first_shingles(similarity: float, first_pair: int, last_pair: int):
    """For every line, a bucket for each of some pairs of orders: lines with the same first shingles share it.

    Lines are compared with those of the same range of lengths; a range reaches down to the shortest
    line that can be like one in it.
    """

    pairs = np.arange(first_pair, last_pair, dtype=np.uint64)[:, None]
    orders = ORDERS[2 * first_pair : 2 * last_pair]

    def buckets(batches):
        for batch in batches:
            texts, length = batch.column("text"), pc.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False)
            shorter = 0
            for k, (most, n) in enumerate(SHINGLES):
                chosen = np.flatnonzero((length >= similarity * shorter) & (length <= most))
                shorter = most
                marked = pc.binary_join_element_wise("\x01\x01", texts.take(pa.array(chosen)), "\x01\x01", "")  # ends count as characters
                for a, b in T.pieces(T.buffer_of(marked)[1], 1 << 16):
                    shingle, row = _runs(marked.slice(a, b - a), n)
                    if not len(row):
                        continue
                    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                    shingle = (shingle >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat(shingle * order, first) for order in orders]).astype(np.uint64)
                    pair = pairs * np.uint64(len(SHINGLES)) + np.uint64(k)
                    bucket = T.mixed(T.mixed(least[::2] << np.uint64(32) | least[1::2]) + pair)
                    ids = batch.column("id").take(pa.array(chosen[a + row[first]])).to_numpy()
                    yield pa.record_batch([bucket.reshape(-1).view(np.int64), np.tile(ids, len(pairs))], names=["bucket", "id"])

    return buckets


def _possible(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs whose edit distance can be ``most`` or less.

    One edit takes away at most ``RUN`` runs of characters and adds as many, so texts whose counts of runs
    differ by more than that for each edit are further apart.  Runs that share a counter only lessen the difference.
    """
    counts = []
    for side in ("text_a", "text_b"):
        run, row = _runs(batch.column(side), RUN)
        counted = np.bincount(row * COUNTERS + (run >> np.uint64(54)).astype(np.int64), minlength=len(batch) * COUNTERS)
        counts.append(counted.reshape(-1, COUNTERS))
    differ = np.abs(counts[0] - counts[1]).sum(axis=1)
    return batch.filter(pa.array(differ <= 2 * RUN * batch.column("most").to_numpy()))


def _differing(batches):
    """Cuts off what both texts of a pair begin and end with, which leaves their edit distance as it is.

    Pairs that are surely more than ``most`` edits apart are left out.
    """
    for batch in (_possible(b.slice(i, 1000)) for b in batches for i in range(0, len(b), 1000)):
        rest = []
        for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
            x, y = (np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in (a, b))
            n = min(len(x), len(y))
            differ = np.flatnonzero(x[:n] != y[:n])
            start = int(differ[0]) if len(differ) else n
            n -= start
            differ = np.flatnonzero(x[len(x) - n :][::-1] != y[len(y) - n :][::-1])
            end = int(differ[0]) if len(differ) else n
            rest.append((a[start : len(a) - end], b[start : len(b) - end]))
        texts = [pa.array([pair[i] for pair in rest], pa.string()) for i in (0, 1)]
        yield pa.record_batch([*batch.select(["a", "b", "most"]).columns, *texts], names=["a", "b", "most", "text_a", "text_b"])


def line_table(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, at, line) for every line with a word.

    ``at`` counts lines from 0 and ``line`` is a hash of the line's words.
    """
    return texts.mapInArrow(_table, "doc_id long, text_key long, at int, line long")


def repeated_lines(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, repeats): the places of all lines that an earlier like line makes superfluous."""
    lines = stored(line_table(texts), "lines")
    items = stored(texts.mapInArrow(_texts, "id long, text string").groupBy("id").agg(F.min("text").alias("text")), "different")
    buckets = [items.mapInArrow(_first_shingles(similarity, p, min(PAIRS, p + TURN)), "bucket long, id long") for p in range(0, PAIRS, TURN)]

    spent = []

    def alike(pairs: DataFrame) -> DataFrame:
        discard(*spent)  # the links found in them are stored by now
        spent.clear()
        longest = F.greatest(F.length("text_a"), F.length("text_b"))
        most = F.floor((1 - similarity) * longest + F.lit(1e-9)).cast("int")
        near = F.abs(F.length("text_a") - F.length("text_b")) <= F.col("most")
        candidates = pairs.withColumn("most", most).filter(near)
        likely = stored(candidates.mapInArrow(_differing, "a long, b long, most int, text_a string, text_b string"), "likely")
        spent.append(likely)
        return likely.filter("levenshtein(text_a, text_b, most) >= 0").select("a", "b")

    groups, _ = near_groups(buckets, items, alike)
    discard(items, *spent)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "at")
    grouped = lines.select("doc_id", "text_key", "at", "line").join(groups.withColumnRenamed("id", "line"), "line", "left")
    grouped = grouped.select("doc_id", "text_key", "at", F.coalesce("group", "line").alias("group"), place.alias("place"))
    first = grouped.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return grouped.join(first, "group").filter("place > first").groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("repeats"))


def _cleaned(docs: DataFrame, similarity: float) -> DataFrame:
    """(row, text, lines, removed): each row of ``docs`` as a struct, its new text, and its lines before and taken out."""
    gone = repeated_lines(identified(docs), similarity).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "repeats")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64(text).alias("_text"))
    joined = rows.join(gone.hint("shuffle_hash"), F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_key")), "left")
    lines = joined.withColumn("_split", F.split("row.text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), F.col("repeats"))
    rest = F.array_join(F.transform(places, lambda i: F.get(F.col("_split"), i)), "\n")
    return lines.select(
        "row",
        F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(rest).alias("text"),
        F.when(F.col("_split").isNull(), 0).otherwise(F.size("_split")).alias("lines"),
        F.when(F.col("repeats").isNull(), 0).otherwise(F.size("repeats")).alias("removed"),
    )


def _columns(docs: DataFrame) -> list:
    return [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The columns of ``docs`` with repeated lines taken out of ``text``, and two more at the end.

    ``_lines`` counts the text's lines and ``_removed`` those taken out.  Lines are alike if their
    words are equal, letter case and marks aside, or if their edit distance in lower case is at most
    ``1 - similarity`` of the longer one's length; whatever such likeness connects is one group, of which the
    first line stays: that of the smallest doc_id (NULL last), and the earliest in its text.  Lines that
    differ are found by chance: nearly always if one word differs, less surely the more of a line's
    characters are changed here and there.
    Lines without words always stay, a NULL text stays NULL, and repeated rows count as one document.
    An empty table gives an empty one, and very long texts are handled whole.
    """
    return _cleaned(docs, similarity).select(*_columns(docs), F.col("lines").alias("_lines"), F.col("removed").alias("_removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """As :func:`remove_repeated_lines` with the columns of ``docs`` only; texts left without a word go."""
    kept = _cleaned(docs, similarity).filter((F.col("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.select(*_columns(docs))
