"""Quality rules combined by weak supervision instead of an all-must-pass filter.

Each rule looks at one signal of a text and votes good, bad or abstains.  How far a rule can be
trusted is not set by hand: expectation-maximisation over the votes of all documents estimates
how often each rule votes each way on good and on bad texts, and Bayes' rule turns a document's
votes into the probability that it is good.

The votes of a whole corpus are summed up by their few hundred distinct patterns, so each
round of the estimate is one aggregation over a tiny table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.common import let, stored, words_of

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
#: ASCII characters other than letters, digits and white space.
MARKS = r"[!-/:-@\[-`{-~]"
#: Texts of so many words should vary them.  Repetition grows with length, so longer texts are judged by stretches.
VARIETY_WORDS, STRETCH = 20, 2000
GOOD, BAD, ABSTAIN = 1, -1, 0


def _repeat_words(grams: Column) -> Column:
    """Words that lie in windows found more than once; ``grams`` has the windows' hashes in order."""

    def covered(ordered: Column) -> Column:
        twin = lambda g, i: (F.get(ordered, i - 1)["g"] == g["g"]) | (F.get(ordered, i + 1)["g"] == g["g"])
        places = F.sort_array(F.transform(F.filter(ordered, lambda g, i: F.coalesce(twin(g, i), F.lit(False))), lambda g: g["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        add = lambda a, i: F.struct((a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total"), i.alias("last"))
        return F.aggregate(places, start, add)["total"]

    paired = lambda g: F.sort_array(F.transform(g, lambda h, i: F.struct(h.alias("g"), i.alias("i"))))
    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), let(paired(g), covered)).otherwise(0))


def _windows(words: Column) -> Column:
    """Hashes of all runs of ``WINDOW`` words, in order; runs of 2, 4 and 8 words build on each other."""

    def joined(hashes: Column, step: int) -> Column:
        later = F.slice(hashes, step + 1, F.greatest(F.size(hashes) - step, F.lit(0)))
        return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))

    whole = let(joined(words, 1), lambda pairs: let(joined(pairs, 2), lambda fours: joined(fours, 4)))
    return F.slice(whole, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _distinct(words: Column) -> Column:
    """Different words of each consecutive stretch, summed over the whole text."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda n, i: n + F.size(F.array_distinct(F.slice(words, i, F.lit(STRETCH)))))


def with_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``signals``: counts of words, symbols, repeats and capitals."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    others = F.regexp_replace(text, r"[a-z0-9\s\x{80}-\x{10ffff}]+", "")  # capitals and marks

    def counted(words: Column, rest: Column) -> Column:
        n = F.size(words)
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(rest, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(_windows(words)).cast("long").alias("n_repeat_words"),
            F.regexp_count(rest, F.lit(MARKS)).cast("long").alias("n_marks"),
            F.regexp_count(rest, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.when(n >= VARIETY_WORDS, _distinct(words)).cast("long").alias("n_distinct"),
        )

    return docs.withColumn("signals", let(words_of(text), lambda words: let(others, lambda rest: counted(words, rest))))


def votes(s: Column) -> dict[str, Column]:
    """What each rule says of a text with the signals ``s``.

    A rule that looks for one kind of junk votes bad where it finds it and abstains elsewhere, for
    finding none of its own kind says little about the others.  ``prose`` votes good where a text
    shows everything that ordinary prose does.
    """
    words, chars = F.nullif(s["n_words"], F.lit(0)), F.nullif(s["word_chars"], F.lit(0))
    marks, capitals, repeats, length = s["n_marks"] / chars, s["n_capitals"] / chars, s["n_repeat_words"] / words, chars / words
    found = {
        "symbols": s["n_symbols"] / words > 0.2,
        "marks": marks > 0.1,
        "capitals": capitals > 0.4,
        "repeats": repeats > 0.3,
        "variety": s["n_distinct"] / words < 0.15,
        "repeated_lines": s["n_dup_lines"] > 5,
        "word_length": ~length.between(2, 20),
    }
    prose = (marks < 0.08) & (capitals < 0.15) & (repeats <= 0.3) & length.between(3, 12)
    return {r: F.when(f, BAD).otherwise(ABSTAIN) for r, f in found.items()} | {"prose": F.when(prose, GOOD).otherwise(ABSTAIN)}


RULES = ["symbols", "marks", "capitals", "repeats", "variety", "repeated_lines", "word_length", "prose"]


class RuleModel:
    """How often each rule votes each way on good and on bad texts, and the share of good texts."""

    def __init__(self, share_good: float, rates: dict[tuple[str, int, bool], float]):
        self.share_good = share_good
        self.rates = rates

    def probability(self, vote: dict[str, Column]) -> Column:
        """Probability that a text with these votes is good."""

        def log_ratio(rule: str, v: int) -> Column:
            return F.lit(math.log(self.rates[rule, v, True] / self.rates[rule, v, False]))

        terms = [F.when(vote[r] == GOOD, log_ratio(r, GOOD)).when(vote[r] == BAD, log_ratio(r, BAD)).otherwise(log_ratio(r, ABSTAIN)) for r in vote]
        odds = reduce(Column.__add__, terms, F.lit(math.log(self.share_good / (1 - self.share_good))))
        return 1 / (1 + F.exp(-odds))


def fit_rules(signals: DataFrame, rounds: int = 10) -> RuleModel:
    """Estimate the model from the column ``signals`` of all documents.

    The first guess: a rule finds its kind of junk in 3 of 10 bad texts and in 1 of 50 good ones, and
    9 of 10 good texts look like prose.  Rates are
    smoothed by one vote each way, so an empty table leaves the first guess as it is.
    """
    counted = signals.select(*[v.alias(r) for r, v in votes(F.col("signals")).items()]).groupBy(*RULES).agg(F.count("*").alias("n"))
    patterns = stored(counted.coalesce(1), "votes")
    finder = {(GOOD, True): 0.001, (BAD, True): 0.02, (ABSTAIN, True): 0.979, (GOOD, False): 0.001, (BAD, False): 0.3, (ABSTAIN, False): 0.699}
    prose = {(GOOD, True): 0.9, (BAD, True): 0.001, (ABSTAIN, True): 0.099, (GOOD, False): 0.1, (BAD, False): 0.001, (ABSTAIN, False): 0.899}
    model = RuleModel(0.85, {(r, v, good): p for r in RULES for (v, good), p in (prose if r == "prose" else finder).items()})
    for _ in range(rounds):
        weight = model.probability({r: F.col(r) for r in RULES}) * F.col("n")
        sums = patterns.withColumn("good", weight).agg(
            F.sum("n").alias("n"),
            F.sum("good").alias("good"),
            *[F.sum(F.when(F.col(r) == v, F.col(c))).alias(f"{r}:{v}:{c}") for r in RULES for v in (GOOD, BAD, ABSTAIN) for c in ("n", "good")],
        ).first()
        if not sums["n"]:
            break
        good, bad = sums["good"], sums["n"] - sums["good"]
        rates = {}
        for r in RULES:
            for v in (GOOD, BAD, ABSTAIN):
                votes_good = sums[f"{r}:{v}:good"] or 0.0
                rates[r, v, True] = (votes_good + 1) / (good + 3)
                rates[r, v, False] = ((sums[f"{r}:{v}:n"] or 0) - votes_good + 1) / (bad + 3)
        model = RuleModel((good + 1) / (sums["n"] + 2), rates)
    return model


def _verdict(s: Column, model: RuleModel, least: float) -> tuple[Column, Column, Column]:
    failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
    probability = model.probability(votes(s))
    return failed, probability, ~failed & (probability >= least)


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Signals and verdict of every document.

    Returns one row per row of ``docs``: ``doc_id``, the counts of :func:`with_signals`,
    ``base_failed`` (fewer than 20 words, or over 30% of them in repeated 8-word windows),
    ``probability`` that the text is good, and ``kept``: the base rule holds and the probability
    is ``least`` or more.  A NULL text has no words and fails.  Repeated rows get equal results.
    """
    signals = stored(with_signals(docs.select("doc_id", "text")).select("doc_id", "signals"), "signals")
    failed, probability, kept = _verdict(F.col("signals"), fit_rules(signals), least)
    return signals.select("doc_id", "signals.*", failed.alias("base_failed"), probability.alias("probability"), kept.alias("kept"))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    model = fit_rules(with_signals(docs.select("text")))
    signals = with_signals(docs.select(F.struct("*").alias("row"), "text"))
    return signals.filter(_verdict(F.col("signals"), model, least)[2]).select("row.*")
