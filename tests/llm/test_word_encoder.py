"""The packing's word encoder must agree with its tokenizer and remember a bounded amount of text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from statemint.llm.packing import WordEncoder


@pytest.fixture
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordEncoder(file.read())


def remembered(encoder):
    return [part for known in (encoder, encoder.pieces) for parts in (known, getattr(known, "older", ())) for part in parts]


def test_many_different_words_are_not_all_remembered(encoder):
    encoder.encode(" ".join(f"word{k}" for k in range(700_000)))
    assert len(remembered(encoder)) < 600_000


def test_long_words_are_not_remembered(encoder):
    encoder.encode(" ".join(f"{k}" + "long" * 2000 for k in range(50)))
    assert sum(map(len, remembered(encoder))) < 10_000


def test_forgotten_words_get_the_same_ids_again(encoder):
    encoder.most = encoder.pieces.most = 5
    pick = random.Random(1)
    words = ["The", "cat's", "Größe", "co-operate", "x" * 100, "слово", "a1b2", "don't!", "naïve", "<|x|>", "end."]
    for _ in range(50):
        text = " ".join(pick.choices(words, k=40))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
