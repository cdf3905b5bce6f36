"""Each operation against a plain version over small invented texts, with null, empty, repeated and clashing rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statemint.llm.jaccard_join import near_duplicate_groups
from statemint.llm.licenses import scan_licenses
from statemint.llm.mixing import mix_sources
from statemint.llm.packing import BestFit, pack_sequences
from statemint.llm.pii import personal_data, redact_personal_data
from statemint.llm.quality import judge_quality
from statemint.llm.sharding import shuffled_shards
from statemint.llm.suffix_dedup import remove_repeated_strings
from statemint.llm.vector_search import scaled, top_inner_products
from statemint.llm.window_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, size string, mark string"


def _texts() -> list[tuple]:
    """Invented documents: random words, copies, near copies, shared passages, and odd rows."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(400)]
    base = [" ".join(pick.choices(words, k=pick.randint(30, 120))) for _ in range(25)]
    passage = " ".join(pick.choices(words, k=60))
    near = []
    for k in range(12):
        some = base[0].split()
        for _ in range(k):
            some[pick.randrange(len(some))] = "changed"
        near.append(" ".join(some))
    texts = [*base, *base[:4], *near, *(f"{t}\n{passage}\t{t[:40]}" for t in base[5:9]), "one two", "one two", "", " \n ", None, None, "ab " * 300]
    rows = [(k, t, ("en", "de", None)[k % 3], ("a", "b", None)[k % 3], None, "x", "y", "z") for k, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[1], "en", "a", 1, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


def _same(got, want):
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs):
    rows, first = _texts(), {}
    for doc, text, *_ in rows:
        words = _words(text)
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, 1 << 64), 1 << 63 if doc is None else doc)
    want = []
    for doc, text, *_ in rows:
        words = _words(text)
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < (1 << 63 if doc is None else doc) for j in range(k, k + 13)}
        want.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    _same(map(tuple, remove_repeated_passages(docs).collect()), want)


def test_repeated_strings(docs):
    rows = [(doc, (text or "").encode()) for doc, text, *_ in _texts()]
    seen = Counter(data[k : k + 80] for _, data in rows for k in range(len(data) - 79))
    want = []
    for doc, data in rows:
        gone = {j for k in range(len(data) - 79) if seen[data[k : k + 80]] > 1 for j in range(k, k + 80)}
        want.append((doc, len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(data) if k not in gone)))
    got = remove_repeated_strings(docs, 80).collect()
    _same([(*r[:4], bytes(r.kept)) for r in got], want)


def test_near_duplicates(docs):
    rows = _texts()
    sets = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := _words((t or "").lower())) else set() for _, t, *_ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    names = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    got = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    _same(map(tuple, got), [(r[0], len(s), names[g]) for r, s, g in zip(rows, sets, group, strict=True)])


def test_nearest_vectors(spark):
    pick = random.Random(3)
    rows = [(k, [pick.uniform(-1, 1) for _ in range(6)]) for k in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 6), (303, [float("nan")] * 6), (None, rows[1][1]), (304, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>")
    whole = [(k, [int(np.floor(float(np.float32(x)) * 1024)) for x in v]) for k, v in rows[:301]]
    want = []
    for q, x in whole:
        if q % 100 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), k) for k, y in whole if k != q)[:10]
            want += [(q, place, k, -score) for place, (score, k) in enumerate(best, 1)]
    _same(map(tuple, top_inner_products(table.select("vec_id", scaled("e").alias("vector")), F.col("vec_id") % 100 == 0).collect()), want)


def test_mix_meets_targets(docs):
    got = mix_sources(docs, block_words=4).collect()
    assert len(got) == len(_texts()) and all(0 <= r.taken <= 3 * r.size for r in got)
    by_source = defaultdict(int)
    for r in got:
        by_source[r.source_size, r.target] += r.taken
    assert sum(target for _, target in by_source) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken - target) <= 12 for (_, target), taken in by_source.items())
    _same(map(tuple, got), map(tuple, mix_sources(docs.repartition(5), block_words=4).collect()))


def test_shards_are_even_and_gapless(docs):
    got = shuffled_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} <= {len(got) // 7, len(got) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    _same([(r.doc_id, r.size, r.text_crc32) for r in got], [(d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, *_ in _texts()])


def test_quality_counts(docs):
    want = []
    for doc, text, *_ in _texts():
        words = _words(text)
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        want.append((doc, len(words), sum(map(len, words)), len(again), len(words) < 20 or 100 * len(again) > 30 * len(words)))
    got = judge_quality(docs).collect()
    _same([(r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) for r in got], want)
    assert not any(r.kept and r.base_failed for r in got)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = pack_sequences(docs, size=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id, r.piece].append(np.frombuffer(r.ids, "<u4").tolist())
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    for doc, text, *_ in _texts():
        if doc not in (3, None):
            pieces = [texts[doc, k][0] for k in range(len([1 for d, _ in texts if d == doc]))]
            assert sum(pieces, []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    bins = BestFit(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]


def test_licence_phrases_and_rules(spark):
    rows = [(1, "Under the MIT License; mit-license."), (2, "GNU General Public License version 3"), (3, "permit licenses"), (4, None)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(d.label, d.first_word) for d in got[1].detections if d.phrase] == [("mit", 2), ("mit", 4)]
    assert {d.label for d in got[2].detections} == {"gpl", "gpl-3"}
    assert not got[3].detections and not got[4].detections and got[4].n_words == 0


def test_personal_data(spark):
    # All personal data here is made up for the test.
    text = "é mail a.b@c.example.org or 10.0.0.255, 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112. call +49 (30) 1234-567; IBAN DE89 3704 0044 0532 0130 00"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = table.select("doc_id", personal_data().alias("s")).collect()
    assert [(s.kind, text[s.start : s.end]) for s in found[0].s] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert not found[1].s and not found[2].s
    clean = redact_personal_data(table).orderBy("doc_id").collect()
    assert clean[0].text.startswith("é mail [EMAIL] or [IP], 10.0.0.256; card [CARD], not") and clean[1].text is None


@pytest.mark.parametrize("operation", [
    remove_repeated_passages, remove_repeated_strings, near_duplicate_groups, mix_sources, shuffled_shards, judge_quality, pack_sequences, scan_licenses])
def test_empty_table(spark, operation):
    assert operation(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_keeps_columns(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
