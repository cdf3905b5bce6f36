"""Even, shuffled sharding of a table by a Feistel permutation of its row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.session import materialize

BUCKETS = 4096
ROUNDS = 6
MOST_STEPS = 64


def permuted(number: Column, rows: Column, seed: int = 0) -> Column:
    """Where a keyed permutation of 0 to rows - 1 sends `number`.

    The number is split into two digits of about the square root of `rows`; each
    round shifts one digit by a hash of the other, which can be undone, so no two
    numbers meet. The digits span slightly more than `rows` numbers: a result
    beyond the last row is permuted again until it falls inside (cycle walking).
    """
    high = F.ceil(F.sqrt(rows)).cast("long")
    low = F.ceil(rows / high).cast("long")

    def once(value: Column) -> Column:
        start = F.struct(F.floor(value / low).cast("long").alias("h"), F.pmod(value, low).cast("long").alias("l"))

        def shift(digits: Column, k: Column) -> Column:
            h, l = digits["h"], digits["l"]
            even = k % 2 == 0
            return F.struct(
                F.when(even, F.pmod(h + F.pmod(F.xxhash64(F.lit(seed), k, l), high), high)).otherwise(h).alias("h"),
                F.when(even, l).otherwise(F.pmod(l + F.pmod(F.xxhash64(F.lit(seed), k, h), low), low)).alias("l"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, shift, lambda d: d["h"] * low + d["l"])

    first = once(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), first, lambda value, _: F.when(value < rows, value).otherwise(once(value)))
    return F.when(first < rows, first).otherwise(walked)


def shuffled_shards(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Deals all rows into `shards` shards whose row counts differ by one at most, in a reproducible random order.

    Every row gets a number from 0 on (by doc_id within hash buckets), the
    permutation shuffles the numbers, and a permuted number p means shard
    p % shards, slot p // shards. So anyone who knows the row's number, the seed and
    the row count can compute its place. Returns doc_id, size (UTF-8 bytes of the
    text plus 16), text_crc32, row_number, shard and slot, one row for each input
    row. A null text counts as empty; null doc_ids come first in their bucket;
    equal rows get places of their own. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(BUCKETS))))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket")) - F.col("n")
    counts = counts.select("bucket", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("rows"))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id", "text_crc32", "size")) - 1
    placed = (rows.withColumn("row_number", number).join(counts, "bucket")
              .withColumn("row_number", F.col("before") + F.col("row_number"))
              .withColumn("p", permuted(F.col("row_number"), F.col("rows"), seed)))
    return placed.select("doc_id", "size", "text_crc32", "row_number", F.pmod("p", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("p") / shards).cast("long").alias("slot"))
