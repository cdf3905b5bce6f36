"""Bands of perplexity where copies of one text abound."""

from __future__ import annotations

import random

from statemint.llm.quality import judge_quality


def test_copies_do_not_narrow_the_band(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(600)]
    texts = [" ".join(pick.choices(words[: 60 + 12 * k], k=500)) for k in range(40)]
    copied = " ".join(pick.choices(words, k=500))
    changed = [f"{copied} {words[k]}" for k in range(60)]
    for copies in ([copied] * 60, changed):
        table = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*texts, *copies])], "doc_id long, text string, lang string")
        kept = {r.doc_id for r in judge_quality(table).where("kept").collect()}
        assert len(kept & set(range(40))) >= 36 and kept >= set(range(40, 100))


def test_near_copies_stay_and_word_salad_goes(spark):
    """Invented prose; one word in forty of the near copies is replaced, about as many as leave texts similar."""
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    after = {w: pick.sample(words, 4) for w in words}

    def prose():
        text = [pick.choice(words)]
        while len(text) < 300:
            text.append(pick.choice(after[text[-1]]))
        return text

    texts = [prose() for _ in range(60)]
    near = [[pick.choice(words) if k % 40 == n else w for k, w in enumerate(texts[0])] for n in range(10)]
    salad = [["".join(pick.choices("abcdefghij", k=9)) for _ in range(300)] for _ in range(5)]
    monotonous = [pick.choices(words[:2], k=300)]
    rows = [(k, " ".join(t), "en") for k, t in enumerate([*texts, *near, *salad, *monotonous])]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(70))
