"""Stretches of text that repeat themselves: every run of words with a short period.

A run is a stretch of consecutive words in which words a period apart are equal and which no
neighbouring word extends.  A suffix automaton of the words knows all repeats of a text.  As each
word is taken in, the path from its state to the root passes through the places where the text's
suffixes were seen last; where a suffix of some length ended no further back than that length, two
equal stretches lie side by side.  Such a square is extended to its run.

Words that can't belong to a run are left out first: every few words in a row that a run holds
occur again within one period.  What remains is packed, so that a long stretch without a choice
of how to go on counts as one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakestar.llm import textbytes as T
from lakestar.llm.common import identified

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of every state, and the state of every prefix; state 0 is the root."""
    length, link, steps, prefixes, last = [0], [-1], [{}], [], 0
    for symbol in symbols:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at != -1 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at != -1:
            target = steps[at][symbol]
            if length[target] > length[at] + 1:  # only its shorter strings end here as well: split it
                part = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                steps.append(dict(steps[target]))
                link[target] = part
                while at != -1 and steps[at].get(symbol) == target:
                    steps[at][symbol] = part
                    at = link[at]
                target = part
            link[new] = target
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastEnds:
    """Link-cut access to a tree of suffix links: where each suffix of a prefix ended last.

    The states that one access passed and no later one has taken over form a path with a single
    last end.  Each path is a splay tree by depth, whose top holds that end.
    """

    def __init__(self, parent: list[int]):
        self.up, self.end = list(parent), [-1] * len(parent)
        self.sides = [[-1, -1] for _ in parent]  # shallower, deeper

    def _top(self, v: int) -> bool:
        return self.up[v] == -1 or v not in self.sides[self.up[v]]

    def _rotate(self, v: int) -> None:
        above, sides = self.up[v], self.sides
        side = sides[above][1] == v
        if not self._top(above):
            over = sides[self.up[above]]
            over[over[1] == above] = v
        self.up[v] = self.up[above]
        inner = sides[v][1 - side]
        sides[above][side], sides[v][1 - side], self.up[above] = inner, above, v
        if inner != -1:
            self.up[inner] = above

    def _splay(self, v: int) -> None:
        top = v
        while not self._top(top):
            top = self.up[top]
        self.end[v] = self.end[top]
        while not self._top(v):
            above = self.up[v]
            if not self._top(above):
                straight = (self.sides[above][1] == v) == (self.sides[self.up[above]][1] == above)
                self._rotate(above if straight else v)
            self._rotate(v)

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """(last end, deepest state) of every path between ``state`` and the root, which then get ``end``."""
        below = -1
        while state != -1:
            self._splay(state)
            deeper = self.sides[state][1]
            if deeper != -1:
                self.end[deeper] = self.end[state]
            self.sides[state][1] = below
            if self.end[state] != -1:
                yield self.end[state], state
            below, state = state, self.up[state]
        self.end[below] = end


def squares(symbols: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of stretches that are directly followed by their equal, by end.

    Every square whose half is no repetition itself is among them.
    """
    length, link, prefixes = suffix_automaton(symbols)
    paths = LastEnds(link)
    for end, state in enumerate(prefixes):
        for before, deepest in paths.access(state, end):
            if end - before <= length[deepest]:
                yield end, end - before


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` are equal."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        different = a[done : min(n, done + step)] != b[done : min(n, done + step)]
        if different.any():
            return done + int(different.argmax())
        done, step = done + step, 2 * step
    return n


def _packed(grams: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Where symbols begin, and the symbols: stretches in which each gram has one successor and one predecessor."""
    kinds, x = np.unique(grams, return_inverse=True)
    pairs = np.unique(x[:-1] * len(kinds) + x[1:])
    after, before = np.bincount(pairs // len(kinds), minlength=len(kinds)), np.bincount(pairs % len(kinds), minlength=len(kinds))
    starts = np.append(0, np.flatnonzero((after[x[:-1]] > 1) | (before[x[1:]] > 1)) + 1)
    if len(starts) == 1:  # a single cycle
        starts = np.flatnonzero(x == x[0])
    sizes = np.diff(starts, append=len(x))
    return starts, (x[starts] * (len(x) + 1) + sizes).tolist()


def _stretches(word: np.ndarray, row: np.ndarray, context: int, exponent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Hashes of ``context`` words in a row, and the ranges of them that may hold runs."""
    if len(word) < context:
        return word[:0], []
    n = len(word) - context + 1
    gram = T.mixed(row[:n].astype(np.uint64) + np.uint64(1))
    for i in range(context):
        gram = T.mixed(gram + word[i : n + i])
    inside = np.flatnonzero(row[:n] == row[context - 1 :])
    order = inside[np.argsort(gram[inside], kind="stable")]
    same = gram[order[1:]] == gram[order[:-1]]
    first, second = order[:-1][same], order[1:][same]
    near = np.full(n, len(word) * exponent + 1)  # distance to the nearest equal one
    near[second] = second - first
    near[first] = np.minimum(near[first], second - first)
    possible, held = near <= len(word), -1
    while held != (held := int(possible.sum())):
        edges = np.flatnonzero(np.diff(possible, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        at = np.flatnonzero(possible)
        possible[at] = near[at] * exponent <= np.repeat(ends - starts, ends - starts) + context - 1
    return gram, list(zip(starts.tolist(), ends.tolist()))


def find_runs(word: np.ndarray, row: np.ndarray, exponent: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words and ``exponent`` periods.

    ``word`` has hashes of the words of several texts end to end, ``row`` the text of each; starts
    count from the first word of all.  The period is a run's smallest; ``exponent`` is 3 or more.
    """
    if exponent < 3:
        raise ValueError("runs of fewer than three periods can't be told by their context")
    # So many words in a row that every run still holds two whole periods of packed symbols.
    context = min(max(least, exponent * q) - 3 * q + 2 for q in range(1, max(2, least + 1)))
    grams, stretches = _stretches(word, row, context, exponent)
    found = []
    for first, last in stretches:
        words, known = word[first : last + context - 1], {}
        starts, symbols = _packed(grams[first:last])
        for end, symbol_period in squares(symbols):
            at, half = int(starts[end - 2 * symbol_period + 1]), int(starts[end - symbol_period + 1])
            period = half - at
            if at + 2 * period <= known.get(period, 0):
                continue
            start = at - _alike(words[:at][::-1], words[:half][::-1])
            stop = half + _alike(words[at:], words[half:])
            known[period] = stop
            if stop - start >= max(least, exponent * period):
                found.append((first + start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs``.

    ``runs`` lists the runs of at least ``least`` words and ``exponent`` periods by start and period, words
    being counted from 0.  ``collapsed`` has the words of the text joined by single spaces,
    without those that a run holds beyond its first period.  A NULL or empty text has no runs and
    collapses to an empty one; repeated rows get equal results, and an empty table gives none.  Texts
    are handled whole, in slices of a megabyte or one text.
    """

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            _, offsets = T.buffer_of(texts)
            for a, b in T.pieces(offsets):
                part = texts.slice(a, b - a)
                data, bounds = T.buffer_of(part)
                start, end, row = T.word_spans(data, bounds, T.NOT_SPACE)
                first = np.searchsorted(row, np.arange(b - a))
                runs, kept = [[] for _ in range(b - a)], np.ones(len(row), bool)
                for at, length, period in find_runs(T.stretch_hash(T.prefix_sums(data), start, end), row, exponent, least):
                    runs[row[at]].append({"start": at - int(first[row[at]]), "length": length, "period": period})
                    kept[at + period : at + length] = False
                collapsed = []
                for i, text in enumerate(part):
                    words = text.as_py().encode().split()
                    if runs[i]:
                        words = [w for w, keep in zip(words, kept[first[i] :].tolist()) if keep]
                    collapsed.append(b" ".join(words).decode())
                columns = [batch.column("doc_id").slice(a, b - a), pa.array(runs, _RUNS), pa.array(collapsed, pa.string())]
                yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    return identified(docs).select("doc_id", "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
