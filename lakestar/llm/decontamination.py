"""Benchmark passages in documents, exact or with small edits.

Edits shift everything behind them, which defeats comparing place by place.  The random walk of
Chakraborty, Goldenberg and Koucky removes the shift: it reads a word, writes it, and a random
bit that depends on step and word decides whether to move on or to write the word again.  Two
texts that differ by an edit fall back into step soon after it, so a small edit distance becomes
a small Hamming distance.  Sampling a few of the written words then gives keys that near copies
share with good chance, and repeating walk and sample drives that chance up.

Windows as long as the items are read wherever a document has two words in a row that stand near
the start of an item.  Which ones these are, and which keys occur, is told to the tasks in two
filters of fixed size; the keys themselves are joined by Spark, and every candidate is verified
by its edit distance to the item.

Long items are cut into parts, each of which is searched for like an item of its own.  Edits are
spread over the parts, so at least one has no larger share of them than the whole item; where a
part is found, the whole item is compared with the words around it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm import textbytes as T
from lakestar.llm.common import identified, stored

#: Items of fewer words are too short to tell a leak from a phrase.
LEAST_WORDS = 5
#: Items of more words are cut into parts of at most so many.
PART_WORDS = 64
#: Places near an item's start at which a window may begin.
STARTS = 8
#: Walks, and words sampled from each.
WALKS, SAMPLES = 10, 4
#: Bits of the two filters.
FILTER_BITS = 1 << 22
_TURN = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
#: What both steps of verification return.
_PLACE = "first_word long, n_words long, edits long"
_KEYS = "key long, doc_id long, text_key long, start int, stretch string, before int"


def words_in(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Hash, start byte, end byte and row of every word, letters in lower case."""
    data, offsets = T.buffer_of(texts)
    data = T.LOWER[data]
    start, end, row = T.word_spans(data, offsets, T.ALPHANUMERIC)
    return T.stretch_hash(T.prefix_sums(data), start, end), start, end, row


def _sizes(words: np.ndarray) -> np.ndarray:
    """The window size for an item with so many words left: a power of two, 4 at least."""
    return np.maximum(4, 2 ** np.floor(np.log2(np.maximum(words, 1))).astype(np.int64))


def _slot(x: np.ndarray) -> np.ndarray:
    return (T.mixed(x) % np.uint64(FILTER_BITS)).astype(np.int64)


def _pair(word: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the two words at ``at`` together with the window size."""
    return word[at] * _TURN + word[np.minimum(at + 1, len(word) - 1)] + np.uint64(size)


def walk_keys(word: np.ndarray, stop: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One key per walk for the windows of ``size`` words that begin at ``at``; texts end at ``stop``."""
    keys = np.empty((WALKS, len(at)), np.uint64)
    for walk in range(WALKS):
        rng = np.random.default_rng([size, walk])
        turns = rng.integers(1, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        sampled = set(rng.choice(2 * size, min(SAMPLES, 2 * size), replace=False).tolist())
        place, key = at.copy(), np.full(len(at), walk * 1000 + size, np.uint64)
        for step in range(max(sampled) + 1):
            here = np.where(place < stop, word[np.minimum(place, len(word) - 1)], np.uint64(0))
            if step in sampled:
                key = T.mixed(key * _TURN + here)
            place = place + ((here * turns[step]) >> np.uint64(63)).astype(np.int64)
        keys[walk] = key
    return keys


def _parts(batches):
    """The parts of every item: all its words if they are few, else equal shares of them in order."""
    for batch in batches:
        rows = []
        for item, item_id, text in zip(*(batch.column(c).to_pylist() for c in ("item", "item_id", "text"))):
            words = _words(text)
            cuts = np.linspace(0, len(words), max(1, -(-len(words) // PART_WORDS)) + 1).astype(int).tolist()
            rows += [(item, item_id, " ".join(words[a:b]), a, len(words)) for a, b in zip(cuts, cuts[1:])]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()))]
        if columns:
            yield pa.record_batch(columns, names=["item", "item_id", "text", "skipped", "whole"])


def _part_keys(batches):
    for batch in batches:
        word, _, _, row = words_in(batch.column("text"))
        count = np.bincount(row, minlength=len(batch))
        first = np.concatenate([[0], np.cumsum(count)[:-1]])
        for skip in range(STARTS):
            chosen = np.flatnonzero((count >= LEAST_WORDS) & (count - skip >= np.maximum(2, count // 2)))
            sizes = _sizes(count[chosen] - skip)
            for size in np.unique(sizes):
                k = chosen[sizes == size]
                at = first[k] + skip
                keys = walk_keys(word, first[k] + count[k], at, int(size))
                parts = pa.array(np.tile(batch.column("part").to_numpy()[k], WALKS))
                pair = np.tile(_pair(word, at, int(size)), WALKS).view(np.int64)
                yield pa.record_batch(
                    [keys.reshape(-1).view(np.int64), parts, pair, np.full(len(parts), size, np.int32)], names=["key", "part", "pair", "size"]
                )


def _document_keys(sizes: list[int], pairs: np.ndarray, keys_held: np.ndarray):
    """Windows whose first two words and whose key the filters know, with the words around them."""

    def run(batches):
        for batch in batches:
            _, offsets = T.buffer_of(batch.column("text"))
            for a, b in T.pieces(offsets, 1 << 20):
                texts = batch.column("text").slice(a, b - a)
                word, start, end, row = words_in(texts)
                if not len(word):
                    continue
                data, _ = T.buffer_of(texts)
                last = np.cumsum(np.bincount(row, minlength=b - a))
                first = last - np.bincount(row, minlength=b - a)
                for size in sizes:
                    at = np.flatnonzero(pairs[_slot(_pair(word, np.arange(len(word)), size))])
                    keys = walk_keys(word, last[row[at]], at, size)
                    walk, k = np.nonzero(keys_held[_slot(keys)])
                    if not len(k):
                        continue
                    place = at[k]
                    low = np.maximum(first[row[place]], place - 2 * STARTS)
                    high = np.minimum(last[row[place]], place + 3 * size + STARTS) - 1
                    stretch = [data[x:y].tobytes().decode("utf-8", "replace") for x, y in zip(start[low], end[high])]
                    rows = a + row[place]
                    yield pa.record_batch(
                        [
                            keys[walk, k].view(np.int64),
                            batch.column("doc_id").take(pa.array(rows)),
                            batch.column("text_key").take(pa.array(rows)),
                            pa.array(place - first[row[place]], pa.int32()),
                            pa.array(stretch, pa.string()),
                            pa.array(place - low, pa.int32()),
                        ],
                        names=["key", "doc_id", "text_key", "start", "stretch", "before"],
                    )

    return run


def closest(item: list[str], words: list[str]) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into some run of ``words``, with the run's start and end."""
    number = {word: i for i, word in enumerate(item)}
    there = np.array([number.get(word, -1) for word in words], np.int64)
    place = np.arange(len(words) + 1)
    edit = 1 << 32  # edits and start of a run in one number, so that the least has fewest edits, then the first start
    row = place
    for word in item:
        kept = row[:-1] + edit * (there != number[word])
        row = row + edit
        row[1:] = np.minimum(row[1:], kept)
        row = np.minimum.accumulate(row - edit * place) + edit * place  # words that the item lacks
    end = int(np.argmin(row >> 32))
    return int(row[end]) >> 32, int(row[end]) & (edit - 1), end


def _verify(most_edits: float):
    """Parts near the words ``stretch``, of which ``before`` come before the window at ``start``."""

    def run(batches):
        for batch in batches:
            places = []
            for stretch, text, start, before in zip(*(batch.column(c).to_pylist() for c in ("stretch", "text", "start", "before"))):
                part = _words(text)
                edits, a, b = closest(part, _words(stretch))
                places.append((start - before + a, b - a, edits, edits <= most_edits * len(part)))
            yield _with_places(batch.select(["doc_id", "text_key", "item", "item_id", "skipped", "whole"]), places)

    return run


def _verify_whole(most_edits: float):
    """Whole items in the words of ``text`` around the place ``near`` where one of their parts suggests the start."""

    def run(batches):
        for batch in batches:
            for a, b in T.pieces(T.buffer_of(batch.column("text"))[1]):
                places, rows = [], batch.slice(a, b - a)
                word, start, end, row = words_in(rows.column("text"))
                data, first = T.buffer_of(rows.column("text"))[0], np.searchsorted(row, np.arange(b - a + 1))
                for i, (wanted, near) in enumerate(zip(rows.column("wanted").to_pylist(), rows.column("near").to_pylist())):
                    item = _words(wanted)
                    shift = int(most_edits * len(item)) + 1
                    low = min(max(first[i], first[i] + near - shift), first[i + 1])
                    high = max(low, min(first[i + 1], first[i] + near + PART_WORDS + len(item) + 2 * shift))
                    around = data[start[low] : end[high - 1]].tobytes().decode("utf-8", "replace") if low < high else ""
                    edits, x, y = closest(item, _words(around))
                    places.append((int(low - first[i]) + x, y - x, edits, edits <= most_edits * len(item)))
                yield _with_places(rows.select(["doc_id", "text_key", "item_id"]), places)

    return run


def _with_places(batch: pa.RecordBatch, places: list[tuple[int, int, int, bool]]) -> pa.RecordBatch:
    """``batch`` with first word, number of words and edits, for the rows whose last value is true."""
    first, size, edits, kept = (pa.array([p[k] for p in places], pa.bool_() if k == 3 else pa.int64()) for k in range(4))
    return pa.record_batch([*batch.columns, first, size, edits], names=[*batch.schema.names, "first_word", "n_words", "edits"]).filter(kept)


def _words(text: str) -> list[str]:
    """Words as :func:`words_in` sees them: only A-Z are put in lower case."""
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _filter_of(column: str, keys: DataFrame) -> np.ndarray:
    """Marks of all values of ``column``; its size doesn't depend on how many there are."""

    def mark(batches):
        held = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            held[_slot(batch.column(0).to_numpy().view(np.uint64))] = True
        places = np.flatnonzero(held)
        yield pa.record_batch([places], names=["place"])

    out = np.zeros(FILTER_BITS, bool)
    out[keys.select(column).mapInArrow(mark, "place long").distinct().toArrow().column(0).to_numpy()] = True
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2) -> DataFrame:
    """Benchmark items that documents hold.

    ``benchmark`` has (item_id, text).  Returns a row for each document and item it holds: ``doc_id``,
    ``text_key`` (a hash of the text), ``item_id``, and for the closest place ``first_word`` (from 0),
    ``n_words`` and ``edits``, the words to add, drop or change; at most ``most_edits`` of the item's
    words.  Words are runs of letters and digits, letters A-Z in lower case.

    NULL and empty texts hold nothing; items of fewer than ``LEAST_WORDS`` words are not looked for.
    Texts and items of any length are compared whole.
    Repeated rows of documents or of the benchmark are reported once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    parts = items.mapInArrow(_parts, "item long, item_id long, text string, skipped int, whole int")
    parts = stored(parts.withColumn("part", F.xxhash64("item", "skipped")), "parts")
    keys = stored(parts.select("part", "text").mapInArrow(_part_keys, "key long, part long, pair long, size int"), "items")
    sizes = [r["size"] for r in keys.select("size").distinct().orderBy("size").collect()]
    scan = _document_keys(sizes, _filter_of("pair", keys), _filter_of("key", keys))
    windows = identified(docs).mapInArrow(scan, _KEYS).join(keys.select("key", "part").distinct(), "key")
    # Windows of one copy overlap; one for each of its possible places is enough.
    candidates = windows.groupBy("doc_id", "text_key", "part", F.floor(F.col("start") / STARTS)).agg(F.min(F.struct("start", "before", "stretch")).alias("w"))
    found = candidates.select("doc_id", "text_key", "part", "w.*").join(parts, "part").mapInArrow(
        _verify(most_edits), "doc_id long, text_key long, item long, item_id long, skipped int, whole int, " + _PLACE
    )
    place = ["doc_id", "text_key", "item_id", "first_word", "n_words", "edits"]
    if parts.filter(F.col("whole") > PART_WORDS).isEmpty():
        found = found.select(place)
    else:
        found = stored(found, "found")
        found = found.filter(F.col("whole") <= PART_WORDS).select(place).unionAll(_whole_items(docs, items, found.filter(F.col("whole") > PART_WORDS), most_edits))
    closest_place = F.min(F.struct("edits", "first_word", "n_words")).alias("c")
    return found.groupBy("doc_id", "text_key", "item_id").agg(closest_place).select("doc_id", "text_key", "item_id", "c.first_word", "c.n_words", "c.edits")


def _whole_items(docs: DataFrame, items: DataFrame, parts_found: DataFrame, most_edits: float) -> DataFrame:
    """The long items that documents hold where parts of them were found."""
    start = F.col("first_word") - F.col("skipped")
    near = parts_found.groupBy("doc_id", "text_key", "item", F.floor(start / PART_WORDS)).agg(F.min(start).cast("int").alias("near"))
    wanted = near.join(items.select("item", "item_id", F.col("text").alias("wanted")), "item")
    spots = stored(wanted.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "item_id", "wanted", "near"), "spots")
    texts = identified(docs).dropDuplicates(["doc_id", "text_key"])
    there = texts.join(spots, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
    return there.select("doc_id", "text_key", "item_id", "text", "wanted", "near").mapInArrow(
        _verify_whole(most_edits), "doc_id long, text_key long, item_id long, " + _PLACE
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, most_edits).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64(text).alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_key"))
    return rows.join(leaks.hint("shuffle_hash"), same, "left_anti").select("_row.*")
