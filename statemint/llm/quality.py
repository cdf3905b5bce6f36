"""Quality rules for documents: repetition and length, and n-gram perplexity within bands of each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.fingerprints import BYTE_VALUES, Fingerprints, Words, mix, text_slices
from statemint.llm.perplexity import log_perplexities
from statemint.llm.rows import named_rows, text_id
from statemint.session import discard, materialize

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = 1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Of each word after the one before it, which rises where words don't belong together, and of
# each word alone, which falls where a text is monotonous. Only the second may reject a text for being
# too likely: by the first, any text with near copies or quotations elsewhere is.
PERPLEXITIES = ("log_perplexity", "word_log_perplexity")
REPEAT_WINDOW = 8
# Bytes of text measured at a time: many arrays of eight bytes each go with every one.
MEASURED_BYTES = 1 << 19
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A document is kept while its log perplexities lie within this many typical
# deviations of its language's medians; chance moves short texts further, so
# they get a margin of SHORT_MARGIN / sqrt(words) more.
DEVIATIONS = 5.0
SHORT_MARGIN = 7.0
# Ordinary prose of one language spreads this far; near copies of one text spread less and would narrow the band.
LEAST_DEVIATION = 0.1


def _by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _copies(marks: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item occurs again in its text, and whether it occurred before."""
    order = np.argsort(mix(marks + mix(text.astype(np.uint64))), kind="stable")
    keys = mix(marks + mix(text.astype(np.uint64)))[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order], before[order] = same[1:] | same[:-1], same[:-1]
    return again, before


def _lowest_windows(words: Words, windows: np.ndarray, text_hash: pa.Array) -> np.ndarray:
    """A mark that copies and most near copies of a text share: its lowest window of words, or its hash if it has none."""
    at = np.arange(len(windows))
    text = words.text_of_word()[: len(windows)]
    at = at[words.first[1:][text] - at >= REPEAT_WINDOW]
    low = np.full(len(words.count), np.iinfo(np.uint64).max)
    np.minimum.at(low, text[at], windows[at])
    return np.where(words.count >= REPEAT_WINDOW, low.view(np.int64), text_hash.to_numpy())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch["text"], MEASURED_BYTES):
            words = Words(data, offsets)
            letters = ~np.isin(data & 0xC0, [0x80])
            in_words = np.zeros(len(data) + 1, np.int64)
            np.add.at(in_words, words.start, 1)
            np.add.at(in_words, words.end, -1)
            marks = Fingerprints(words.fingerprints())
            text = words.text_of_word()
            windows = marks.every(REPEAT_WINDOW)
            at = np.flatnonzero(words.first[1:][text[: len(windows)]] - np.arange(len(windows)) >= REPEAT_WINDOW)
            again, _ = _copies(windows[at], text[at])
            edges = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(edges, at[again], 1)
            np.add.at(edges, at[again] + REPEAT_WINDOW, -1)

            breaks = np.flatnonzero(data == 10)
            start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
            start = start[start < len(data)]
            stop = np.minimum(np.append(start[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, start)])
            filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
            start, stop = start[filled], stop[filled]
            of = np.searchsorted(offsets, start, "right") - 1
            _, before = _copies(mix(Fingerprints(BYTE_VALUES[data])(start, stop - start) + (stop - start).astype(np.uint64)), of)

            columns = [words.count, _by_text(letters & (np.cumsum(in_words[:-1]) > 0), offsets), _by_text(SYMBOLS[data], offsets),
                       np.bincount(of[before], minlength=end - row), _by_text(np.cumsum(edges[:-1]) > 0, words.first)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[x].slice(row, end - row) for x in ("doc_id", "text_id", "lang")),
                 *(pa.array(np.asarray(x, np.int64)) for x in columns),
                 pa.array(_lowest_windows(words, windows, batch["text_hash"].slice(row, end - row)))],
                ["doc_id", "text_id", "lang", *COUNTS, "mark"])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, log perplexity and verdict of each document, one row for each input row.

    Returns doc_id, text_id (a hash that tells rows with one doc_id apart), lang,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, log_perplexity,
    word_log_perplexity, base_failed and kept. A document fails the base rules with
    fewer than 20 words or with over 30% of its words in repeated 8-word windows.
    Others are kept unless their words follow each other too unexpectedly, or are too
    common, for their language: five typical deviations from the median, and a margin
    for short texts. Copies and near copies count as one text in medians. A null or empty
    text has no words and fails; null is a language of its own. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_id().alias("text_id"), F.xxhash64(text).alias("text_hash"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), text.alias("text"))
    scores = log_perplexities(rows, rows)
    kind = dict(docs.dtypes)["doc_id"]
    counted = rows.mapInArrow(_measure, f"doc_id {kind}, text_id long, lang string, {', '.join(f'{c} long' for c in COUNTS)}, mark long")
    measured = materialize(
        counted.join(scores, "text_id", "left").select("doc_id", "text_id", "lang", *COUNTS, *PERPLEXITIES, "mark")
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))))
    good = materialize(measured.where("not base_failed").groupBy("lang", "mark").agg(*(F.min_by(c, "text_id").alias(c) for c in PERPLEXITIES)))
    # Written tables of one row for each language, so Spark knows that they are small and moves no documents to them.
    middle = materialize(good.groupBy("lang").agg(*(F.percentile_approx(c, 0.5, F.lit(10000)).alias(f"median_{c}") for c in PERPLEXITIES)))
    deviations = ((1.4826 * F.percentile_approx(F.abs(F.col(c) - F.col(f"median_{c}")), 0.5, F.lit(10000))).alias(f"width_{c}") for c in PERPLEXITIES)
    width = good.join(middle, "lang").groupBy("lang", *(f"median_{c}" for c in PERPLEXITIES)).agg(*deviations)
    bands = materialize(width.select("lang", *(f"median_{c}" for c in PERPLEXITIES),
                                     *((F.greatest(f"width_{c}", F.lit(LEAST_DEVIATION)) * DEVIATIONS).alias(f"width_{c}") for c in PERPLEXITIES)))
    discard(scores, good, middle)
    margin = SHORT_MARGIN / F.sqrt(F.greatest("n_words", F.lit(1)))
    above, below = (F.col(c) - F.col(f"median_{c}") for c in PERPLEXITIES)
    fits = (above <= F.col("width_log_perplexity") + margin) & (below >= -F.col("width_word_log_perplexity") - margin)
    return measured.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True))).select(*measured.columns, "kept").drop("mark")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return named_rows(docs, judge_quality(docs).where("kept").select("doc_id", "text_id")).select("row.*")
