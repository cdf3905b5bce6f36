"""The operations over a folder of tables, reported as counts, places and digests that are easy to compare."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.importance import importance_resample
from statemint.llm.jaccard_join import near_duplicate_groups
from statemint.llm.licenses import scan_licenses
from statemint.llm.mixing import mix_sources
from statemint.llm.packing import pack_sequences
from statemint.llm.pii import personal_data
from statemint.llm.quality import judge_quality
from statemint.llm.secrets import PATTERNS, find_secrets
from statemint.llm.sharding import shuffled_shards
from statemint.llm.suffix_dedup import remove_repeated_strings
from statemint.llm.vector_codes import compress_vectors
from statemint.llm.vector_search import scaled, top_inner_products
from statemint.llm.window_dedup import remove_repeated_passages
from statemint.session import materialize


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of five-word shingles and its group at a similarity of 0.75 or more."""
    return near_duplicate_groups(_documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best other vectors, by inner product in 1024ths, for every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", scaled("embedding").alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return remove_repeated_strings(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3 in turn."""
    return mix_sources(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, log perplexity and quality verdict."""
    return judge_quality(_documents(spark, tables_dir)).drop("text_id")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages of documents before it."""
    return remove_repeated_passages(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot among 40 shuffled shards of equal row counts."""
    return shuffled_shards(_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 2048 tokens."""
    return pack_sequences(_documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, with the places of the plain phrases."""
    phrases = F.filter("detections", lambda d: d["phrase"])
    starts = F.transform(phrases, lambda d: d["first_word"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return scan_licenses(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of personal data in each document, and a digest of those of the four plain kinds."""
    plain = ("email", "ip", "card", "phone")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    return _documents(spark, tables_dir).select("doc_id", personal_data().alias("spans")).select(
        "doc_id", *map(count, plain),
        F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"), written(spans).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of secrets in each document, and a digest of those found by their shape alone."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(_documents(spark, tables_dir)).select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding, in 1024ths, as four bytes: the nearest of 256 entries for each quarter, with the squared error."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    codes, codebooks = compress_vectors(vectors, scaled("embedding"), keep=("label",))
    codes = materialize(codes)
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of a tenth of the documents whose words are most like those of the benchmark texts."""
    return importance_resample(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
