"""Packing must not depend much on how many tasks share the documents."""

from __future__ import annotations

import random
from collections import defaultdict

from statemint.llm.packing import pack_sequences


def sequences(packed):
    found = defaultdict(list)
    for r in packed.collect():
        found[r.sequence_id].append((r.offset, r.length))
    for places in found.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    return found


def test_many_tasks_need_hardly_more_sequences_than_one(spark):
    pick = random.Random(3)
    docs = spark.createDataFrame([(k, " ".join(["word"] * pick.randint(0, 300))) for k in range(600)], "doc_id long, text string")
    one = sequences(pack_sequences(docs.coalesce(1), size=256))
    many = sequences(pack_sequences(docs.repartition(40), size=256))
    assert sum(map(len, one.values())) == sum(map(len, many.values()))
    assert len(many) <= 1.02 * len(one)
