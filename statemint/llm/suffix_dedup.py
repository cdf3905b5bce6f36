"""Removal of every byte string that occurs more than once in a corpus, by distributed prefix doubling.

Positions are ranked by the string that starts there: a position's rank at one
length and the rank of the position an offset further on make its rank at up to
twice that length. Spark groups the pairs, positions whose pair is unique leave,
and the offset grows until the wanted length is reached.

Ranking each byte of a large corpus at every length would move many times its
size, so positions are thinned first, without losing a repeat. Every string of
the wanted length names its lowest short string as its anchor, which equal
strings do alike. Neighbouring positions with one anchor form a run. A run whose
anchor is unique can't repeat, and one that recurs as a whole is settled at once;
the others are cut into short runs and judged once more. Only positions still
open enter the doubling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.fingerprints import BYTE_VALUES, Fingerprints, covered, lowest_positions, mix, ranges, text_slices
from statemint.session import discard, materialize

SHORT_RUN = 8
_RUNS = "whole long, anchor long, text_id long, span long, known boolean"


def _spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return first << 32 | last


def _positions(batch: pa.RecordBatch, size: int, anchor: int) -> Iterator[tuple]:
    """For each slice: fingerprints, offsets, and of each open position its text, place, anchor and whether its string is known to repeat."""
    for row, end, data, offsets in text_slices(batch["text"]):
        marks = Fingerprints(BYTE_VALUES[data])
        chosen = lowest_positions(marks.every(anchor), size - anchor + 1)
        if "spans" in batch.schema.names:
            bounds = batch["spans"].offsets.to_numpy()[row : end + 1]
            spans = batch["spans"].values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
            known = batch["known"].values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
            text = np.repeat(np.arange(end - row), np.diff(bounds))
            first, last = spans >> 32, spans & 0xFFFFFFFF
            count = last - first + 1
            at = ranges(first + offsets[text], count)
            text, known = np.repeat(text, count), np.repeat(known, count)
        else:
            text = np.repeat(np.arange(end - row), np.diff(offsets))[: len(chosen)]
            at = np.flatnonzero(offsets[1:][text] - np.arange(len(chosen)) >= size)
            text, known = text[at], np.zeros(len(at), bool)
        if len(at):
            yield row, marks, offsets, text, at, chosen[at], known


def _runs(size: int, anchor: int, width: int):
    """Runs of neighbouring positions with one anchor, of at most `width` positions at fixed distances from it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["text_id"].to_numpy(zero_copy_only=False)
            for row, marks, offsets, text, at, chosen, known in _positions(batch, size, anchor):
                part = (chosen - at) // width
                new = np.ones(len(at), bool)
                new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (part[1:] != part[:-1]) | (at[1:] != at[:-1] + 1)
                new = np.flatnonzero(new)
                first, last = at[new], at[np.append(new[1:], len(at)) - 1]
                text, chosen, part, known = text[new], chosen[new], part[new], known[new]
                # What all positions of a run have in common: if it is unique, so are they.
                name = marks(chosen, anchor) if width >= size else marks(chosen - width * part, size - width + 1)
                place = ((chosen - first) << 32 | (last - first)).astype(np.uint64)
                whole = mix(marks(first, last - first + size) + mix(place))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole.view(np.int64)), pa.array(name.view(np.int64)), pa.array(ids[row + text]),
                     pa.array(_spans(first - offsets[text], last - offsets[text])), pa.array(known)],
                    ["whole", "anchor", "text_id", "span", "known"])
    return find


def _ranked(size: int, anchor: int, pieces: list[int], piece: int):
    """Open positions with the ranks of the short strings that make up the string at each."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["text_id"].to_numpy(zero_copy_only=False)
            for row, marks, offsets, text, at, _, known in _positions(batch, size, anchor):
                start = at - offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text]), pa.array(_spans(start, start)), pa.array(known),
                     *(pa.array(marks(at + p, piece).view(np.int64)) for p in pieces)],
                    ["text_id", "span", "known", *(f"rank_{k}" for k in range(len(pieces)))])
    return find


def _judge(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uses up a written table of runs; returns two others.

    (text_id, span) of the runs that recur as a whole; and those to look into, one of each kind of run whose anchor also heads a run found once.
    """
    kinds = materialize(runs.groupBy("whole").agg(
        F.count("*").alias("n"), F.first("anchor").alias("anchor"), F.min(F.struct("text_id", "span")).alias("one"), F.max("known").alias("known")))
    again = materialize(runs.where("not known").join(kinds.where("n > 1").select("whole"), "whole").select("text_id", "span").distinct())
    discard(runs)
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max(F.expr("n = 1 and not known")).alias("single")).where("kinds > 1 and single")
    left = materialize(kinds.join(mixed.select("anchor"), "anchor").select("one.text_id", "one.span", F.expr("n > 1 or known").alias("known")))
    discard(kinds)
    return again, left


def _with_spans(texts: DataFrame, left: DataFrame) -> DataFrame:
    pairs = left.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("span", "known"))).alias("p"))
    return texts.join(pairs, "text_id").select("text_id", "text", F.col("p.span").alias("spans"), F.col("p.known").alias("known"))


def _keep_bytes(size: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data = text.as_py().encode()
                total.append(len(data))
                gaps = np.zeros(len(data), bool)
                if spans.is_valid:
                    at = spans.values.to_numpy(zero_copy_only=False)
                    gaps = covered(len(data), at >> 32, (at & 0xFFFFFFFF) + size)
                    data = np.frombuffer(data, np.uint8)[~gaps].tobytes()
                removed.append(total[-1] - len(data))
                runs.append(int(np.count_nonzero(gaps[1:] & ~gaps[:-1])) + int(gaps[:1].sum()))
                kept.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (total, removed, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return keep


def remove_repeated_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """Each document without the bytes covered by a string of `size` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings don't cross documents, may overlap, and are
    judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (removed
    stretches) and kept (the remaining bytes, which may cut a character), one row
    for each input row. A null text is empty; texts shorter than `size` stay
    whole; copies of one text (repeated rows too) all lose what they share. Other
    columns are ignored.
    """
    anchor = size // 4
    half = (size + 1) // 2
    piece = (half + 1) // 2
    pieces = [0, half - piece, size - half, size - piece]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_id"), text.alias("text"))
    runs = materialize(rows.select("text_id", "text").mapInArrow(_runs(size, anchor, size), _RUNS))
    again, left = _judge(runs)
    found = [again]
    some = materialize(_with_spans(rows.select("text_id", "text"), left))
    runs = materialize(some.mapInArrow(_runs(size, anchor, SHORT_RUN), _RUNS))
    again, left = _judge(runs)
    found.append(again)
    ranks = ", ".join(f"rank_{k} long" for k in range(len(pieces)))
    alive = _with_spans(some.select("text_id", "text"), left).mapInArrow(
        _ranked(size, anchor, pieces, piece), f"text_id long, span long, known boolean, {ranks}")
    for pair in (("rank_0", "rank_1"), ("rank_0", "rank_1", "rank_2", "rank_3")):
        alive = materialize(alive.withColumn("rank", F.xxhash64(*pair)))
        shared = alive.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
        alive = alive.join(shared, "rank").drop("rank")
    found.append(alive.where("not known").select("text_id", "span").distinct())
    spans = found[0].unionByName(found[1]).unionByName(found[2]).groupBy("text_id").agg(F.collect_list("span").alias("spans"))
    spans = materialize(spans)
    discard(some, *found[:2])
    return (rows.join(spans, "text_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_keep_bytes(size), f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary"))
