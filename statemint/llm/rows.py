"""Whole rows of a documents table, chosen by a narrower table without touching the caller's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.session import materialize


def text_id() -> Column:
    """A hash of doc_id and text that tells rows with one doc_id apart."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def chosen_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents named in `chosen` (doc_id, text_id, source, copies), each as often as `copies` says, with all their columns.

    The doc_id itself is part of the key, so no two documents can be mistaken for each other.
    """
    names = ["doc_id", "text_id", "source"]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_id().alias("text_id"), F.col("source").cast("string").alias("source"))
    named = chosen.select(*(F.col(c).alias(f"of_{c}") for c in names), "copies")
    same = [rows["text_id"] == named["of_text_id"], *(rows[c].eqNullSafe(named[f"of_{c}"]) for c in ("doc_id", "source"))]
    return rows.join(named, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def named_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(row, doc_id, text_id) of the documents named in `chosen` (doc_id, text_id)."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_id().alias("text_id"))
    named = chosen.select(F.col("doc_id").alias("of_doc_id"), F.col("text_id").alias("of_text_id"))
    return rows.join(named, [rows["text_id"] == named["of_text_id"], rows["doc_id"].eqNullSafe(named["of_doc_id"])], "left_semi")


def chosen_once(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents named in `chosen` (doc_id, text_id, n), each once, with all their columns; n tells how many rows a name has."""
    chosen = materialize(chosen)
    kept = named_rows(docs, chosen)
    if not chosen.where("n > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_id"])
    return kept.select("row.*")
