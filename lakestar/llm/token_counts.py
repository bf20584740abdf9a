"""Token counts of a unigram tokenizer without building the tokens.

The segmentation a unigram tokenizer picks is the one whose pieces have the highest total score.
An Aho-Corasick automaton finds every vocabulary piece that ends at each character in one pass,
and a Viterbi recurrence keeps just two numbers per character: the best score so far and how
many pieces it took.  Texts are cut before each space first, where no piece can cross, so a word
that was seen before costs one lookup.
"""

from __future__ import annotations

import re
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lakestar.llm.common import identified

SPACE_MARK = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
_NOTHING, _PAST = float("-inf"), (0, 0.0)
#: Counted words that a task remembers, and the longest of them.
REMEMBERED, LONGEST = 1_000_000, 40


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, score) of every ordinary piece in a sentencepiece model file, scores as stored."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()) if not special(i)]


class Counter(dict):
    """Piece counts of words after a space; a missing one is segmented and, if short, remembered.

    Ties follow the tokenizer: of two segmentations with the same score up to a character, the one
    whose last piece is longer stays.  A character that is no piece by itself may stand as
    unknown, which counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        if not any(piece == SPACE_MARK for piece, _ in vocabulary):
            raise ValueError("the vocabulary has no piece for a single space")
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.whole = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece, _ in vocabulary)
        lines = any("\n" in piece for piece, _ in vocabulary)
        cut = rf"{SPACE_MARK}+[^{SPACE_MARK}\n]*|[^{SPACE_MARK}\n]+|\n" if not lines else rf"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+"
        self.cut = re.compile(r"(?s).+" if self.whole else cut)

    def __missing__(self, word: str) -> int:
        count = self._stretches(SPACE_MARK + word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def _stretches(self, marked: str) -> int:
        """Pieces of a text with marked spaces, cut where no piece can cross."""
        return sum(self.segmented(part)[1] for part in self.cut.findall(marked))

    def segmented(self, text: str) -> tuple[float, int]:
        """Best score of ``text`` and the number of pieces that reach it."""
        scores, counts, unknown = [0.0], [0], self.unknown
        best, count, size, done = _NOTHING, 0, 0, 1
        # Matches come by end, the longest first, so a piece of one character is the last of its end.
        for end, (length, score) in chain(self.found.iter(text), [(len(text), _PAST)]):
            while end >= done:  # all pieces that end at the character before are known
                if size != 1 and scores[-1] + unknown > best:
                    best, count = scores[-1] + unknown, counts[-1] + len(text[done - 1].encode())
                scores.append(best)
                counts.append(count)
                best, size, done = _NOTHING, 0, done + 1
            start = end + 1 - length
            if length and scores[start] + score > best:
                best, count = scores[start] + score, counts[start] + 1
            size = length
        return scores[-1], counts[-1]

    def tokens(self, text: str) -> int:
        """Tokens of ``text`` as the tokenizer sees it: spaces marked, and one put before it."""
        if not text:
            return 0
        if self.whole or "  " in text or text[0] == " ":  # a piece may hold several spaces in a row
            return self._stretches(SPACE_MARK + text.replace(" ", SPACE_MARK))
        return sum(map(self.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_chars, n_tokens) for every row of ``docs``.

    ``vocabulary`` is of fixed size and travels with the tasks.  A NULL or empty text has no
    tokens; repeated rows get equal counts.
    """

    def run(batches):
        counter = Counter(vocabulary)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(map(counter.tokens, texts), pa.int64())],
                names=["doc_id", "n_chars", "n_tokens"],
            )

    return identified(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n_chars long, n_tokens long")
