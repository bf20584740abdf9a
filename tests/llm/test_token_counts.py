"""Token counts against the tokenizers library's own unigram model."""

import os
import random

import pytest
from tokenizers import Tokenizer, models

from lakestar.llm.token_counts import SPACE_MARK, Counter, count_tokens, read_vocabulary

SMALL = [("▁", -3.0), ("▁▁", -5.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -3.5), ("▁a", -4.0), ("aba", -6.0), ("bab", -5.5), ("é", -6.0), ("▁ab", -7.0)]


def reference(vocabulary):
    """The library's model with the same pieces, and bytes for unknown characters."""
    pieces = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e12) for b in range(256)], *vocabulary]
    model = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    return lambda text: len(model.encode(SPACE_MARK + text.replace(" ", SPACE_MARK)).tokens) if text else 0


def test_small_vocabulary_with_ties():
    counter, expected, rng = Counter(SMALL), reference(SMALL), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("aabb é \nz") for _ in range(rng.randrange(14)))
        assert counter.tokens(text) == expected(text), repr(text)


def test_public_vocabulary(spark, documents, prose):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    expected = reference(vocabulary)
    texts = [None, "", " ", "  two  spaces ", "line\nbreaks\n\n", "Größe naïve 東京 \U0001f600\x00", "x" * 3000, "The quick brown fox. " * 30, prose(1, 200)]
    got = {r.doc_id: r for r in count_tokens(documents(list(enumerate(texts)) + [(3, texts[3])]), vocabulary).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_chars, got[i].n_tokens) == (len(text or ""), expected(text or "")), i
    assert count_tokens(documents([]), vocabulary).count() == 0


def test_vocabulary_needs_a_space():
    with pytest.raises(ValueError):
        Counter([("a", -1.0)])
