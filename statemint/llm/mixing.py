"""Mixing of document sources to target weights in words, by Sainte-Laguë apportionment of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemint.llm.rows import chosen_rows, text_id
from statemint.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD_ROWS = 100_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Gives the sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def weighted_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds `target` to (source, source_size, weight): a share of all words by weight, at most `max_repeats` times the source.

    What a full source leaves over goes to the others by weight. Sources fill up
    in order of their room for each unit of weight, so running sums give the
    level at which the rest stand.
    """
    most = F.col("source_size") * max_repeats
    room = most / F.col("weight")
    fill = Window.orderBy(room, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(most).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("place", F.row_number().over(fill)).withColumn(
        "level", (F.sum("source_size").over(everything) - full) / open_weight)
    settled = F.when(F.col("level") <= room, F.struct("place", "level"))
    return (levels.withColumn("settled", F.min(settled).over(everything)["level"])
            .withColumn("target", F.least(most.cast("double"), F.col("settled") * F.col("weight"))).drop("place", "level", "settled"))


def sainte_lague(cells: DataFrame, seats: Column, share: str, *ties: str) -> DataFrame:
    """Adds `quota`: each cell's part of the `seats`, given one by one to the highest quotient share / (2 * seats held + 1).

    Rounding at slightly too few seats gives what each cell surely gets, so only
    the last few seats are ranked, at most about two for each cell.
    """
    everything = Window.partitionBy()
    part = F.col(share) / F.sum(share).over(everything)
    half = F.count("*").over(everything) / 2
    sure = F.floor(part * F.greatest(seats - half, F.lit(0)) + 0.5)
    bounds = cells.withColumn("seats", seats).withColumn("sure", F.coalesce(F.greatest(sure - 1, F.lit(0)), F.lit(0))).withColumn(
        "most", F.coalesce(F.floor(part * (seats + half) + 0.5) + 1, F.lit(0)))
    left = F.col("seats") - F.sum("sure").over(everything)
    ranked = (bounds.withColumn("left", left).where("most > sure and left > 0")
              .select("left", share, *ties, F.explode(F.expr("sequence(sure + 1, most)")).alias("seat"))
              .withColumn("rank", F.row_number().over(Window.orderBy((F.col(share) / (2 * F.col("seat") - 1)).desc(), *ties, "seat")))
              .where("rank <= left").groupBy(*ties).agg(F.count("*").alias("extra")))
    ranked = ranked.withColumnsRenamed({t: f"for_{t}" for t in ties})
    same = [F.col(t).eqNullSafe(F.col(f"for_{t}")) for t in ties]
    return bounds.join(ranked, same, "left").select(*cells.columns, (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("quota"))


def _taken_before(place: Column) -> Column:
    """Words that the mix takes of a shard's first `place` words: whole rounds of its blocks, and evenly spaced blocks once more."""
    def more(block: Column) -> Column:
        return F.expr("0L") + F.floor((block + F.col("offset")) * F.col("extra") / F.col("blocks")) - F.floor(F.col("offset") * F.col("extra") / F.col("blocks"))

    block = F.floor(place / F.col("block_words"))
    times = F.col("rounds") + more(block + 1) - more(block)
    return (block * F.col("rounds") + more(block)) * F.col("block_words") + (place - block * F.col("block_words")) * times


def _placed(docs: DataFrame, max_repeats: int = 3, block_words: int = 32, seed: int = 0, weigh=cycling_weights) -> DataFrame:
    """Each document's size and the `end` of its words in its shard's seeded order, with the shard's `words` and plan of blocks."""
    sizes = materialize(docs.select("doc_id", text_id().alias("text_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
                        .withColumn("place", F.xxhash64(F.lit(seed), "text_id")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    sources = materialize(weighted_targets(weigh(sources), max_repeats))
    other = sources.withColumnRenamed("source", "of")
    spread = (sizes.join(other, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("shard", F.pmod(F.xxhash64("place"), F.col("shards"))))
    keys = ("source", "shard")
    cells = spread.groupBy(*keys).agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    cells = cells.where("words > 0").withColumn("share", F.col("target") * F.col("words") / F.col("source_size")).withColumn(
        "blocks", F.ceil(F.col("words") / block_words))
    seats = F.round(F.sum("share").over(Window.partitionBy()) / block_words)
    quotas = sainte_lague(cells, seats, "share", *keys).withColumn("quota", F.least("quota", F.col("blocks") * max_repeats))
    plan = materialize(quotas.select(
        F.col("source").alias("of"), F.col("shard").alias("part"), "words", "blocks", F.floor(F.col("quota") / F.col("blocks")).alias("rounds"),
        F.pmod("quota", "blocks").alias("extra"), F.pmod(F.xxhash64(F.lit(seed), *keys), F.col("blocks")).alias("offset"),
        F.lit(block_words).cast("long").alias("block_words")))
    end = F.sum("size").over(Window.partitionBy(*keys).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = spread.withColumn("end", end)
    return placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")), "left")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted.

    Options are `max_repeats` (3), `block_words` (32), `seed` (0) and `weigh`,
    which adds a positive `weight` to a table of sources. Each source's target
    is its weighted share of all words, at most `max_repeats` times its size.
    Documents stand in a seeded order, cut into shards and equal blocks of words;
    the highest quotients give each shard its whole number of blocks. A shard
    takes all its blocks equally often, and evenly spaced ones once more, so no
    document is taken more than `max_repeats` times.

    Returns doc_id, text_id (a hash that tells rows with one doc_id apart), size,
    source_size, target and taken, one row for each input row. Null and empty
    texts have size 0 and nothing taken; null is a source of its own. The same
    rows and seed give the same mix. Other columns are ignored.
    """
    return _placed(docs, **options).select(
        "doc_id", "text_id", "size", "source_size", "target",
        F.coalesce(_taken_before(F.col("end")) - _taken_before(F.col("end") - F.col("size")), F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole: each shard gives the words that `mix_sources` takes of it, and at most one document more.

    A shard gives all its documents equally often, and then the first ones of its
    seeded order once more until its words are reached. Rows of one source with
    the same doc_id and text are given equally often. Keeps all columns. A
    document without words is kept once.
    """
    quota = _taken_before(F.col("words"))
    rounds = F.floor(quota / F.col("words"))
    more = F.col("end") - F.col("size") < quota - rounds * F.col("words")
    copies = F.when(F.col("size") > 0, rounds + more.cast("int")).otherwise(1).cast("int")
    takes = _placed(docs, **options).select("doc_id", "text_id", "source", copies.alias("copies"))
    takes = takes.groupBy("doc_id", "text_id", "source").agg(F.max("copies").alias("copies")).where("copies > 0")
    return chosen_rows(docs, takes)
