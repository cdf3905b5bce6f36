"""The word-pair model: sums to one, agrees with plain counting, and sees word order."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from statemint.llm.perplexity import CHUNK_WORDS, SLOTS, _count_pairs, discounts, log_perplexities, word_model, word_pairs


def _prose(seed: int, texts: int, order: int = 3) -> list[str]:
    """Invented texts in which each word is followed by one of a few others."""
    pick = random.Random(seed)
    names = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(300)]
    after = {w: pick.sample(names, order) for w in names}
    out = []
    for _ in range(texts):
        words = [pick.choice(names)]
        while len(words) < 120:
            words.append(pick.choice(after[words[-1]]))
        out.append(" ".join(words))
    return out


def _pairs(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_pairs(data, np.array([0, len(data)]))[0].tolist()


def _plain(texts: list[str]) -> list[float | None]:
    """The same model by dictionaries, one pair after the other."""
    count = Counter(p for t in texts for p in _pairs(t))
    total, before, spread = Counter(), Counter(p % SLOTS for p in count), {}
    for p, n in count.items():
        total[p // SLOTS] += n
        spread.setdefault(p // SLOTS, []).append(n)
    times, befores = Counter(count.values()), Counter(before.values())
    off, less = discounts(*(times[k] for k in (1, 2, 3, 4))), discounts(*(befores[k] for k in (1, 2, 3, 4)))
    freed = sum(less[min(n, 3)] for n in before.values()) / SLOTS
    out = []
    for t in texts:
        own, logs = Counter(_pairs(t)), []
        for p in _pairs(t):
            first, n = p // SLOTS, count[p] - own[p]
            alone = (before[p % SLOTS] - less[min(before[p % SLOTS], 3)] + freed) / before.total()
            logs.append(-math.log((n - off[min(n, 3)]) / total[first] + sum(off[min(c, 3)] for c in spread[first]) / total[first] * alone))
        out.append(sum(logs) / len(logs) if logs else None)
    return out


@pytest.mark.parametrize("frequent, bucket_words", [(1 << 18, 1 << 22), (500, 1000), (1, 300)])
def test_equals_plain_counting(spark, frequent, bucket_words):
    texts = [*_prose(1, 30), "", "one", "two words", "Two  words.", "rare " * 400]
    table = spark.createDataFrame(list(enumerate(texts)), "text_id long, text string").repartition(3)
    got = dict(log_perplexities(table, table, frequent, bucket_words).select("text_id", "log_perplexity").collect())
    for k, want in enumerate(_plain(texts)):
        assert got[k] is None if want is None else got[k] == pytest.approx(want, abs=2e-3)


def test_shuffled_words_score_worse(spark):
    texts = _prose(2, 80)
    pick = random.Random(3)
    mixed = [" ".join(pick.sample(t.split(), 120)) for t in texts[:20]]
    training = spark.createDataFrame(list(enumerate(texts)), "text_id long, text string")
    asked = spark.createDataFrame(list(enumerate([*texts, *mixed])), "text_id long, text string")
    got = dict(log_perplexities(asked, training).select("text_id", "log_perplexity").collect())
    assert min(got[80 + k] for k in range(20)) > max(got[k] for k in range(80)) + 1


def test_probabilities_after_a_word_add_up_to_one():
    pick = np.random.default_rng(4)
    pairs, counts = np.unique(pick.integers(0, 40, 3000) * SLOTS + pick.integers(0, 60, 3000) ** 2 // 60, return_counts=True)
    first, second = pairs // SLOTS, pairs % SLOTS
    names = ("once", "twice", "thrice", "four_times")
    figures = {"total": np.bincount(first, counts, 60), "before": np.bincount(second, minlength=60),
               "oftener": np.bincount(first[counts > 4], minlength=60),
               **{name: np.bincount(first[counts == k], minlength=60) for k, name in enumerate(names, 1)}}
    model = word_model(np.arange(60), figures)
    known = np.zeros(SLOTS, np.int64)
    known[second[first == 7]] = counts[first == 7]
    logs = model.logs(np.uint64(7 * SLOTS) + np.arange(SLOTS, dtype=np.uint64), known)
    assert np.exp(-logs / 1024).sum() == pytest.approx(1, abs=2e-3)


def test_counting_needs_few_times_the_memory_of_the_counted_pairs():
    numbers = np.random.default_rng(5).integers(0, 1 << 40, CHUNK_WORDS + 1000)
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(map(str, part)) for part in np.array_split(numbers, 500)]})
    list(_count_pairs(16)(iter([texts.slice(0, 100)])))
    tracemalloc.start()
    for _ in _count_pairs(16)(iter([texts])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7 * 8 * CHUNK_WORDS, peak / 8 / CHUNK_WORDS
