"""Stages that choose or change documents return every column of theirs as it was."""

from __future__ import annotations

import pytest

from statemint.llm.jaccard_join import first_of_groups
from statemint.llm.mixing import mixed_documents
from statemint.llm.pii import redact_personal_data
from statemint.llm.quality import keep_good_documents


@pytest.mark.parametrize("stage", [keep_good_documents, first_of_groups, redact_personal_data, mixed_documents])
def test_callers_columns_survive(spark, stage):
    texts = [" ".join(f"w{(k * 97 + i * 31) ** 2 % 1009}" for i in range(40 + k)) for k in range(30)] + [None, "", "a b"]
    rows = [(k, t, "en", "a", f"r{k}", f"s{k}", f"i{k}", k, {"k": [k]}) for k, t in enumerate([*texts, *texts[:3]])]
    rows += [(None, texts[1], None, None, "x", "x", "x", 1, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row string, _spans string, row string, copies int, `a b` map<string,array<int>>")
    got = stage(docs)
    assert got.columns == docs.columns
    kept = {repr(r) for r in got.collect()}
    assert kept and kept <= {repr(r) for r in docs.collect()}
    if stage is first_of_groups:
        assert got.where("doc_id = 0").count() == 1 and got.where("doc_id >= 33").count() == 0
