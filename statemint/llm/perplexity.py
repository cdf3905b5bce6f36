"""Perplexity of texts under a modified Kneser-Ney model of word pairs, counted over the whole corpus.

The pair counts grow with the corpus. They stay in a partitioned table of sorted
hash arrays, one row for each bucket of pairs, and texts are scored by joining
their pairs to it. Only figures of a proven bound reach all tasks: those of the
2**20 slots that words are hashed to, and the counts of pairs so frequent that
there can't be more than FREQUENT of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.fingerprints import LOWER, Words, mix, text_slices
from statemint.session import discard, materialize

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
PAIR_BITS = np.uint64(2 * SLOT_BITS)
PAIR = np.uint64((1 << 2 * SLOT_BITS) - 1)
#: Words counted or scored at a time, and words of the corpus for each bucket of pairs.
CHUNK_WORDS = 1 << 21
BUCKET_WORDS = 1 << 22
#: Pairs worked on at a time where each needs many figures.
BLOCK = 1 << 17
#: A pair is frequent if it makes up at least this share of all words.
FREQUENT = 1 << 18
#: Log probabilities are added up as whole numbers of this fraction, so sums don't depend on their order.
UNIT = 1024

SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FIGURES = ("total", "once", "twice", "thrice", "four_times", "oftener", "before")


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed by their bytes of equal weight."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _steps(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _from_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed), dtype=np.uint64)


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each two neighbouring words of one text as a number, by place, and the text that they stand in."""
    words = Words(LOWER[data], offsets, SEPARATORS)
    slots = words.fingerprints() >> np.uint64(64 - SLOT_BITS)
    text = words.text_of_word()
    inside = text[1:] == text[:-1]
    return (slots[:-1] << np.uint64(SLOT_BITS) | slots[1:])[inside], text[1:][inside]


def _blocks(length: int) -> Iterator[slice]:
    return (slice(at, at + BLOCK) for at in range(0, length, BLOCK))


def _tallied(waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers of all arrays in order, and how often each occurs. Empties the list, so that only one copy is in memory."""
    numbers = np.concatenate(waiting)
    waiting.clear()
    numbers.sort()
    new = np.ones(len(numbers), bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    first = np.flatnonzero(new)
    return numbers[first], np.diff(first, append=len(numbers))


def _by_bucket(pairs: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each bucket's pairs, in their order."""
    bucket = np.empty(len(pairs), np.min_scalar_type(buckets))
    for block in _blocks(len(pairs)):
        bucket[block] = mix(pairs[block]) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
    yield from zip(bucket[np.append(0, first)].tolist(), np.split(order, first), strict=True) if len(order) else ()


def _count_pairs(buckets: int):
    def dealt(waiting: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = _tallied(waiting)
        rows = [(b, _steps(pairs[at]), _packed(n[at])) for b, at in _by_bucket(pairs, buckets)]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                          ["bucket", "pairs", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                waiting.append(word_pairs(data, offsets)[0])
                size += len(waiting[-1])
                if size >= CHUNK_WORDS:
                    yield dealt(waiting)
                    size = 0
        if waiting:
            yield dealt(waiting)
    return count


def _add_up(table: pa.Table) -> pa.Table:
    """One bucket's pairs in order, each with its count in the corpus."""
    pairs = np.concatenate([_from_steps(x.as_py()) for x in table["pairs"]])
    counts = np.concatenate([_unpacked(x.as_py()) for x in table["counts"]])
    order = np.argsort(pairs, kind="stable")
    pairs, first = np.unique(pairs[order], return_index=True)
    return pa.table({"bucket": table["bucket"][:1], "pairs": pa.array([_steps(pairs)], pa.binary()),
                     "counts": pa.array([_packed(np.add.reduceat(counts[order], first))], pa.binary())})


def _word_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word slot: its pairs, how many of them occur once, twice and so on, and how many words stand before it."""
    figures = np.zeros((len(_FIGURES), SLOTS), np.int64)
    for batch in batches:
        for packed, packed_counts in zip(batch["pairs"], batch["counts"], strict=True):
            pairs, counts = _from_steps(packed.as_py()), _unpacked(packed_counts.as_py()).astype(np.int64)
            first, second = (pairs >> np.uint64(SLOT_BITS)).astype(np.int64), (pairs & np.uint64(SLOTS - 1)).astype(np.int64)
            np.add.at(figures[0], first, counts)
            np.add.at(figures, (np.minimum(counts, 5), first), 1)
            np.add.at(figures[6], second, 1)
    slots = np.flatnonzero(figures.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, figures[:, slots])], ["slot", *_FIGURES])


def _frequent(least: int):
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, packed_counts in zip(batch["pairs"], batch["counts"], strict=True):
                counts = _unpacked(packed_counts.as_py()).astype(np.int64)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(_from_steps(packed.as_py())[often].astype(np.int64)), pa.array(counts[often])], ["pair", "n"])
    return frequent


def discounts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many have each count."""
    n1, n2, n3, n4 = (max(int(n), 1) for n in (once, twice, thrice, four_times))
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(np.clip(d, 0.1, k - 0.1) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))])


class WordModel(NamedTuple):
    """What is known of each word slot: pairs that it begins, the share that discounts free, and its own probability."""

    total: np.ndarray
    freed: np.ndarray
    alone: np.ndarray
    off: np.ndarray

    def logs(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability, in whole UNITs, of the second word of each pair after the first."""
        first, second = (pairs >> np.uint64(SLOT_BITS)).astype(np.int64), (pairs & np.uint64(SLOTS - 1)).astype(np.int64)
        likely = (counts - self.off[np.minimum(counts, 3)]) / self.total[first] + self.freed[first] * self.alone[second]
        return np.rint(-UNIT * np.log(likely)).astype(np.int64)

    def logs_alone(self, pairs: np.ndarray) -> np.ndarray:
        """The same for the second words whatever stands before them. Copies of a text hardly change these."""
        return np.rint(-UNIT * np.log(self.alone[(pairs & np.uint64(SLOTS - 1)).astype(np.int64)])).astype(np.int64)


def word_model(slots: np.ndarray, figures: dict[str, np.ndarray]) -> WordModel:
    """The smoothed model of single words; a word counts by how many different words stand before it."""
    full = {name: np.zeros(SLOTS) for name in _FIGURES}
    for name, values in figures.items():
        full[name][slots] = values
    total, before = full["total"], full["before"]
    off = discounts(*(full[name].sum() for name in _FIGURES[1:5]))
    freed = off[1] * full["once"] + off[2] * full["twice"] + off[3] * (full["thrice"] + full["four_times"] + full["oftener"])
    less = discounts(*(np.count_nonzero(before == k) for k in (1, 2, 3, 4)))[np.minimum(before, 3).astype(np.int64)]
    alone = (before - less + max(less.sum(), 1) / SLOTS) / max(before.sum(), 1)
    return WordModel(np.maximum(total, 1).astype(np.float32), np.where(total > 0, freed / np.maximum(total, 1), 1).astype(np.float32),
                     alone.astype(np.float32), off)


def _elsewhere(pairs: np.ndarray, own: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair occurs outside its text, and whether it is among the known ones."""
    if not len(known):
        return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
    at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    found = known[at] == pairs
    return np.where(found, np.maximum(counts[at] - own, 0), 0), found


_ASKED = "chunk long, bucket long, pairs binary, texts binary, own binary, ids binary, sums binary, alone binary, n binary"
_ANSWERED = "chunk long, texts binary, sums binary, ids binary, alone binary, n binary"
_ASKED_TYPES = pa.schema([(part.split()[0], pa.int64() if part.endswith("long") else pa.binary()) for part in _ASKED.split(", ")])
_ANSWERED_TYPES = pa.schema([_ASKED_TYPES.field(part.split()[0]) for part in _ANSWERED.split(", ")])


def _ask(shared, buckets: int):
    """Scores frequent pairs on the spot and sends the others to their buckets, chunk by chunk of texts."""
    def asked(chunk: int, ids: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        model, known, counts = shared.value
        texts = sum(map(len, ids))
        found, own = _tallied(keys)
        sums, alone, n = np.zeros((3, texts), np.int64)
        rare = np.empty(len(found), bool)
        for block in _blocks(len(found)):
            text, pairs, times = (found[block] >> PAIR_BITS).astype(np.int64), found[block] & PAIR, own[block]
            elsewhere, often = _elsewhere(pairs, times, known, counts)
            np.add.at(sums, text[often], times[often] * model.logs(pairs[often], elsewhere[often]))
            np.add.at(alone, text, times * model.logs_alone(pairs))
            np.add.at(n, text, times)
            rare[block] = ~often
        rows = [{"chunk": chunk, "bucket": chunk % buckets, "ids": np.concatenate(ids).tobytes(), "sums": _packed(sums),
                 "alone": _packed(alone), "n": _packed(n)}]
        found, own = found[rare], own[rare]
        for bucket, at in _by_bucket(found & PAIR, buckets):
            at = at[np.argsort(found[at] & PAIR, kind="stable")]
            rows.append({"chunk": chunk, "bucket": bucket, "pairs": _steps(found[at] & PAIR), "texts": _packed(found[at] >> PAIR_BITS), "own": _packed(own[at])})
        return pa.RecordBatch.from_pylist(rows, _ASKED_TYPES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, keys, texts, size = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                pairs, text = word_pairs(data, offsets)
                keys.append((text + texts).astype(np.uint64) << PAIR_BITS | pairs)
                ids.append(batch["text_id"].slice(row, end - row).to_numpy())
                texts, size = texts + end - row, size + len(pairs)
                if size >= CHUNK_WORDS or texts >= SLOTS:
                    yield asked(chunk, ids, keys)
                    chunk, ids, keys, texts, size = chunk + 1, [], [], 0, 0
        if ids:
            yield asked(chunk, ids, keys)
    return ask


def _answer(shared):
    """Scores the pairs that one bucket was sent."""
    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(counted):
            known, counts = _from_steps(counted["pairs"][0].as_py()), _unpacked(counted["counts"][0].as_py()).astype(np.int64)
        rows = []
        for k in range(len(asked)):
            row = {name: asked[name][k].as_py() for name in asked.column_names}
            if row["ids"] is None:
                pairs, text, own = _from_steps(row["pairs"]), _unpacked(row["texts"]).astype(np.int64), _unpacked(row["own"]).astype(np.int64)
                sums = np.bincount(text, own * shared.value[0].logs(pairs, _elsewhere(pairs, own, known, counts)[0]))
                texts = np.flatnonzero(sums)
                row |= {"texts": _steps(texts.astype(np.uint64)), "sums": _packed(sums[texts])}
            rows.append({name: row[name] for name in _ANSWERED_TYPES.names})
        return pa.Table.from_pylist(rows, _ANSWERED_TYPES)
    return answer


def _gather(answers: pa.Table) -> pa.Table:
    """The log perplexities of each text of one chunk."""
    rows = answers.to_pylist()
    own = next(row for row in rows if row["ids"] is not None)
    sums, n = _unpacked(own["sums"]).astype(np.int64), _unpacked(own["n"]).astype(np.int64)
    for row in rows:
        if row["ids"] is None:
            sums[_from_steps(row["texts"]).astype(np.int64)] += _unpacked(row["sums"]).astype(np.int64)
    each = [pa.array(x / UNIT / np.maximum(n, 1), mask=n == 0) for x in (sums, _unpacked(own["alone"]))]
    return pa.table([pa.array(np.frombuffer(own["ids"], np.int64)), *each], ["text_id", "log_perplexity", "word_log_perplexity"])


def log_perplexities(texts: DataFrame, training: DataFrame, frequent: int = FREQUENT, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """text_id, log_perplexity and word_log_perplexity of each of `texts` (text_id, text) under a model of the `training` texts.

    The first judges each word by the one before it, the second by itself.
    A text's own pairs are taken off their counts, so that it is judged by the others
    and rare text can't vouch for itself. Perplexity is null for texts of fewer than
    two words. Rows with one text_id give one row.
    """
    spark = texts.sparkSession
    # A word and its space take about six bytes; the number of buckets needn't be exact.
    size = training.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + size // 6 // bucket_words
    counted = materialize(training.select("text").mapInArrow(_count_pairs(buckets), "bucket long, pairs binary, counts binary")
                          .groupBy("bucket").applyInArrow(_add_up, "bucket long, pairs binary, counts binary"))
    # Written first, so that their shuffle files are gone before texts are scored.
    figures = materialize(counted.mapInArrow(_word_figures, ", ".join(f"{name} long" for name in ("slot", *_FIGURES)))
                          .groupBy("slot").agg(*(F.sum(name).alias(name) for name in _FIGURES)))
    by_slot = figures.toArrow()
    discard(figures)
    model = word_model(by_slot["slot"].to_numpy(), {name: by_slot[name].to_numpy() for name in _FIGURES})
    least = 1 + int(by_slot["total"].to_numpy().sum()) // frequent
    often = counted.mapInArrow(_frequent(least), "pair long, n long").toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast((model, often["pair"].to_numpy().astype(np.uint64), often["n"].to_numpy()))
    asked = texts.select("text_id", "text").mapInArrow(_ask(shared, buckets), _ASKED)
    answered = asked.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(_answer(shared), _ANSWERED)
    scored = materialize(answered.groupBy("chunk").applyInArrow(_gather, "text_id long, log_perplexity double, word_log_perplexity double")
                         .groupBy("text_id").agg(*(F.max(c).alias(c) for c in ("log_perplexity", "word_log_perplexity"))))
    discard(counted)
    return scored
