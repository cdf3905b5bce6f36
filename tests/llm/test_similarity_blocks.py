"""The similarity join over families of near copies, in blocks of any size."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statemint.llm import jaccard_join
from statemint.llm.fingerprints import mix


def _joined(links, size):
    group = list(range(size))
    for a, b in links:
        group = [group[b] if g == group[a] else g for g in group]
    return len(set(group)), group


def _similar(a, b):
    return 100 * len(a & b) >= 75 * len(a | b)


@pytest.mark.parametrize("block", [1024, 3, 1])
def test_links_do_not_depend_on_blocks(spark, monkeypatch, block):
    # Each set lacks some of the shingles of the largest one; a third of them are connected already.
    sets = [set(range(1, 150 - 3 * k)) for k in range(12)] + [set(range(1000, 1100 + k)) for k in range(3)]
    table = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets)], "node long, shingles array<long>")
    members = table.select("node", F.lit(0).cast("long").alias("hub"), F.when(F.col("node") < 5, 0).otherwise(F.col("node")).cast("long").alias("component"))
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    links = [(r.a, r.b) for r in jaccard_join._open_links(members, table, 0.75).collect()]
    assert all(any(_similar(sets[i], sets[j]) for i in ([*range(5)] if a == 0 else [a]) for j in ([*range(5)] if b == 0 else [b])) for a, b in links)
    assert _joined([*((0, k) for k in range(5)), *links], len(sets))[0] == 2
    if block == 1024:
        assert len(links) == len(sets) - 4 - 2


def test_families_give_fewer_links_than_sets(spark):
    """Near copies whose pairs lie on both sides of the threshold: groups equal those of all pairs, links stay few."""
    pick = random.Random(3)
    sets = []
    for changed in range(6, 22, 2):
        base = pick.sample(range(1 << 40), 120)
        sets += [{*pick.sample(base, 120 - changed), *pick.sample(range(1 << 40), changed)} for _ in range(30)]
    table = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets)], "node long, shingles array<long>").cache()
    members = table.select("node", F.lit(0).cast("long").alias("hub"), F.col("node").alias("component"))
    links = [(r.a, r.b) for r in jaccard_join._open_links(members, table, 0.75).collect()]
    want = _joined([(i, j) for i in range(len(sets)) for j in range(i) if _similar(sets[i], sets[j])], len(sets))[0]
    assert _joined(links, len(sets))[0] == want and len(links) == len(sets) - want


@pytest.mark.parametrize("size", [1, 3, 4, 9, 20, 60, 200, 3000])
def test_similar_sets_share_a_needed_chunk(size):
    rng = np.random.default_rng(size)
    for _ in range(40):
        one = mix(rng.integers(0, 1 << 62, size, dtype=np.uint64))
        extra = int(rng.integers(0, size // 3 + 1))
        gone = int(rng.integers(0, size // 3 + 1))
        other = np.concatenate((one[gone:], mix(rng.integers(0, 1 << 62, extra, dtype=np.uint64))))
        if 100 * (size - gone) < 75 * (size + extra):
            continue
        bands = [{jaccard_join.size_class(len(x)), jaccard_join.size_class(int(len(x) / 0.75 + 1e-9))} for x in (one, other)]
        shared = False
        for band in bands[0] & bands[1]:
            kept = []
            for x in (one, other):
                keys, spare = jaccard_join.chunk_keys(x, band, 0.75)
                kept.append(set(np.sort(keys)[spare:].tolist()))
            shared |= bool(kept[0] & kept[1])
        assert shared
