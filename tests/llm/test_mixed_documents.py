"""Whole documents of a mix against the targets of their sources."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from statemint.llm.mixing import mix_sources, mixed_documents


def test_mixed_documents_meet_small_and_large_targets(spark):
    # Long documents: the large source gives a third of its words, the small one three times its words.
    rows = [(k, " ".join([f"w{k}"] * (300 + k)), "large" if k < 200 else "small") for k in range(220)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def weigh(sources):
        return sources.withColumn("weight", F.when(F.col("source") == "large", 1).otherwise(2))

    for options in ({"weigh": weigh, "max_repeats": 8}, {"weigh": weigh}, {}):
        target = {r.source: r.target for r in mix_sources(table, **options).join(table.select("doc_id", "source"), "doc_id").collect()}
        words = Counter()
        for r in mixed_documents(table, **options).collect():
            words[r.source] += len(r.text.split())
        assert all(-64 <= words[s] - target[s] <= 520 + 64 for s in target)
