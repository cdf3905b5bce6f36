"""Removal of word passages that an earlier document already holds, by level-wise doubling.

A long window of words can only repeat if the shorter windows inside it repeat.
So short windows are counted first; those found in one document alone are
dropped, and only the rest are extended to twice their length, up to the wanted one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.fingerprints import Fingerprints, Words, covered, lowest_positions, text_slices
from statemint.session import discard, materialize

LAST = (1 << 63) - 1  # documents without an id come after all others


def _windows(texts: pa.Array, short: int, size: int) -> Iterator[tuple]:
    """For each slice of texts: its first and end row; then, for each window of `size` words, its text, its first
    word in the text and in the slice, and the short window that it chooses; and the fingerprints of the slice."""
    for row, end, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        marks = Fingerprints(words.fingerprints())
        chosen = lowest_positions(marks.every(short), size - short + 1)
        text = words.text_of_word()[: len(chosen)]
        inside = np.flatnonzero(words.first[1:][text] - np.arange(len(chosen)) >= size)
        start = inside - words.first[:-1][text[inside]]
        yield row, end, text[inside], start, marks, inside, chosen[inside]


def _short_windows(short: int, size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row_id"].to_numpy(zero_copy_only=False)
            for row, _, text, _, marks, _, chosen in _windows(batch["text"], short, size):
                if not len(text):
                    continue
                new = np.ones(len(text), bool)
                new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks(chosen[new], short).view(np.int64)), pa.array(row_ids[row + text[new]])], ["mark", "row_id"])
    return find


def _long_windows(short: int, size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row_id"].to_numpy(zero_copy_only=False)
            order = batch["order"].to_numpy(zero_copy_only=False)
            lists = batch["marks"]
            bounds = lists.offsets.to_numpy()
            alive = lists.values.to_numpy(zero_copy_only=False)
            for row, end, text, start, marks, inside, chosen in _windows(batch["text"], short, size):
                if not len(text):
                    continue
                mine = marks(chosen, short).view(np.int64)
                keep = np.isin(mine, alive[bounds[row] : bounds[end]])
                text, start, at = text[keep], start[keep], inside[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks(at, size).view(np.int64)), pa.array(order[row + text]), pa.array(row_ids[row + text]), pa.array(start.astype(np.int32))],
                    ["mark", "order", "row_id", "start"])
    return find


def _keep_words(size: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    at = starts.values.to_numpy(zero_copy_only=False).astype(np.int64)
                    words = list(compress(words, ~covered(len(words), at, at + size)))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return keep


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Each document without the words covered by a window of `size` words that also starts in a document of smaller doc_id.

    Words are runs of anything but ASCII white space, compared as they are.
    Windows are judged on the input, not on what is left. Returns doc_id,
    n_words, n_removed and kept_text (the kept words joined by one space), one
    row for each input row. A null or empty text has no words; shorter texts
    than the window stay whole; rows sharing a doc_id never remove each other's
    words; a null doc_id counts as the largest. Other columns are ignored.

    Short windows are thinned to those that some long window chooses as its
    lowest, which equal long windows do alike, so no repeat is lost.
    """
    short = (size + 1) // 2
    text = F.coalesce(F.col("text"), F.lit(""))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    rows = docs.select("doc_id", order.alias("order"), F.xxhash64(order, text).alias("row_id"), text.alias("text"))
    marks = materialize(rows.select("row_id", "text").mapInArrow(_short_windows(short, size), "mark long, row_id long"))
    repeated = (marks.groupBy("mark").agg(F.min("row_id").alias("low"), F.max("row_id").alias("high"))
                .where("low < high").select("mark"))
    alive = materialize(marks.join(repeated, "mark").groupBy("row_id").agg(F.collect_set("mark").alias("marks")))
    discard(marks)
    longer = materialize(rows.select("row_id", "order", "text").join(alive, "row_id").select("row_id", "order", "text", "marks")
                         .mapInArrow(_long_windows(short, size), "mark long, order long, row_id long, start int"))
    first = longer.groupBy("mark").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last").select("mark", "first")
    starts = (longer.join(first, "mark").where("order > first").groupBy("row_id")
              .agg(F.collect_set("start").alias("starts")))
    starts = materialize(starts)
    discard(alive, longer)
    return (rows.join(starts, "row_id", "left").select("doc_id", "text", "starts")
            .mapInArrow(_keep_words(size), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string"))
