"""Importance resampling: draw the documents whose words look most like a target collection's.

Words and short runs of words are hashed into buckets. A bucket's gain is the log
ratio of its share in the target texts to its share in the documents. The sum of a
document's gains, with Gumbel noise added, ranks the documents; the highest scores
are a draw without replacement in proportion to the importance weights.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from statemint.llm.fingerprints import LOWER, Words, text_slices
from statemint.session import materialize

# Everything in ASCII but digits and small letters parts words.
SEPARATORS = np.arange(256) < 128
SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False

LONG_WORD = 32
PIVOTS = 15


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch of bytes, going on from the checksum in `before`."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    longest = int(np.count_nonzero(length > LONG_WORD))
    state, at, ordered = ~before[order], start[order], -length[order]
    for k in range(LONG_WORD):
        some = slice(longest, int(np.searchsorted(ordered, -k)))
        if some.start >= some.stop:
            break
        state[some] = _CRC[(state[some] ^ data[at[some] + k]) & 255] ^ (state[some] >> 8)
    out = np.empty_like(before)
    out[order] = ~state
    for k in order[:longest]:
        out[k] = zlib.crc32(data[start[k] : end[k]], int(before[k]))
    return out


def _features(text: pa.Array, run: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: their numbers of words, the bucket of every feature, and the text that it is in."""
    for _, _, data, offsets in text_slices(text):
        data = LOWER[data]
        words = Words(data, offsets, SEPARATORS)
        inside = words.text_of_word()
        state, found, owner = np.zeros(len(inside), np.uint32), [], []
        for n in range(run):
            if n:
                # Runs go on with a space and the next word of the same text.
                state = state[: max(len(inside) - n, 0)]
                space = np.full(1, 32, np.uint8)
                state = crc32_of(space, np.zeros(len(state), np.int64), np.ones(len(state), np.int64), state)
            state = crc32_of(data, words.start[n:], words.end[n:], state)
            whole = inside[: len(state)] == inside[n:]
            found.append(state[whole] % buckets)
            owner.append(inside[n:][whole])
        yield words.count, np.concatenate(found).astype(np.int64), np.concatenate(owner)


def bucket_counts(texts: DataFrame, run: int = 1, buckets: int = 10000) -> np.ndarray:
    """How many features of all whole texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, _ in _features(batch["text"], run, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the documents, rounded down."""
    n, s, t = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(doc_id, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the doc_id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def _scores(gains: np.ndarray, run: int, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 3]
            for count, found, owner in _features(batch["text"], run, len(gains)):
                # Sums of whole numbers far below 2**53 are exact as float64.
                weight = np.bincount(owner, gains[found], len(count)).astype(np.int64)
                parts.append((count, np.bincount(owner, minlength=len(count)), weight))
            words, features, weight = map(np.concatenate, zip(*parts, strict=True))
            noise = np.array([_noise(one, seed) for one in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (words.astype(np.int64), features, weight, weight + noise))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])
    return score


def kth_key(rows: DataFrame, columns: list[str], k: int) -> Row | None:
    """The k-th row (from 1) in ascending order of `columns`, found by counting; None if there are fewer rows.

    Each round draws random pivots among the rows still open, counts exactly how
    many rows come before and how many equal each pivot, and goes on between the two
    pivots around the k-th row. Nothing is sorted or moved but the pivots.
    """
    kinds = dict(rows.dtypes)
    key = F.struct(*columns)

    def fixed(row: Row) -> Column:
        return F.struct(*(F.lit(row[c]).cast(kinds[c]).alias(c) for c in columns))

    while True:
        pivots = rows.select(*columns).orderBy(F.rand()).limit(PIVOTS).distinct().orderBy(*columns).collect()
        if not pivots:
            return None
        counts = rows.agg(*(F.count_if(test).alias(f"{name}{i}") for i, p in enumerate(pivots)
                            for name, test in (("before", key < fixed(p)), ("equal", key == fixed(p))))).first()
        low, high, passed = None, None, 0
        for i, pivot in enumerate(pivots):
            before, equal = counts[f"before{i}"], counts[f"equal{i}"]
            if k <= before:
                high = pivot
                break
            if k <= before + equal:
                return pivot
            low, passed = pivot, before + equal
        k -= passed
        if low:
            rows = rows.where(key > fixed(low))
        if high:
            rows = rows.where(key < fixed(high))


def _ranked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `rank`, from 1 on in ascending order of `columns`: sorted by ranges, so that no task holds all rows."""
    placed = materialize(rows.repartitionByRange(*columns).withColumn("range", F.spark_partition_id()))
    counts = placed.groupBy("range").agg(F.count("*").alias("n"))
    before = counts.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*columns))
    return placed.join(before, "range").withColumn("rank", (F.col("before") + place).cast("long")).drop("range", "before")


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, run: int = 1,
                        buckets: int = 10000, seed: int = 2024) -> DataFrame:
    """Draws `percent` of the documents so that their words come close to those of the target texts.

    Texts are lower-cased in A-Z and cut into words of digits, letters and characters
    beyond ASCII. Features are all runs of 1 to `run` words, repeats counted. Both
    tables need a column `text`, `docs` also a doc_id; other columns are ignored.

    Returns doc_id, n_words, n_features, weight (the sum of the gains of a document's
    features, in thousandths), score (weight and noise) and rank, one row for each
    input row. Of the documents with at least `least_words` words, `percent` in a
    hundred (rounded down) are drawn and ranked from 1 by descending score, ties to the
    smaller doc_id (null first). Others have a null rank. Null and empty texts have no
    words and weigh 0. Repeated rows are drawn each on their own. An empty target
    counts as one that uses all buckets alike.
    """
    gains = bucket_gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets))
    kind = dict(docs.dtypes)["doc_id"]
    scored = materialize(docs.select("doc_id", "text").mapInArrow(
        _scores(gains, run, seed), f"doc_id {kind}, n_words long, n_features long, weight long, score long")
        .withColumn("below", -F.col("score")))
    order = ["below", "doc_id"]
    open_rows = scored.where(F.col("n_words") >= least_words)
    drawn = open_rows.count() * percent // 100
    last = kth_key(open_rows, order, drawn) if drawn else None
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    won = (F.col("n_words") >= least_words) & (
        F.struct(*order) <= F.struct(F.lit(last["below"]).alias("below"), F.lit(last["doc_id"]).cast(kind).alias("doc_id")))
    # Repeated rows may equal the last one drawn; those beyond the number drawn stay without a rank.
    winners = _ranked(scored.where(won), order).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~won).withColumn("rank", F.lit(None).cast("long"))
    return winners.select(*columns, "rank").unionByName(rest.select(*columns, "rank"))
