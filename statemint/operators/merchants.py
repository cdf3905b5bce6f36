"""Merchants across statements: refunds of earlier charges, spellings of one name, and reach over months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import merchant_key, statement_month
from ..session import materialize

TOTAL = "decimal(38,2)"

# Names up to this length meet by deleting characters, longer ones by thirds.
LONG_NAME = 40
MOST_EDITS = 2
CHARACTERS_PER_EDIT = 5
SKETCH_PRECISION = 16


def refund_matches(ledger: DataFrame) -> DataFrame:
    """Every credit with the charge that it gives back: of the same account, merchant and amount, the latest one still free.

    Charges and credits of equal amount match like brackets. The running number of
    open charges gives each line a level, and a credit closes the charge before it on
    its own level. Lines are counted by day first, so the running sum sees at most
    one row for each day; levels then spread even the busiest merchant over all tasks.
    Lines without a merchant are left out by a count, since a filter on the key itself
    would clean up every description once more.
    """
    group = ["account_id", "merchant_key", "amount"]
    signed = F.col("signed_amount")
    days = (ledger.where(F.col("transaction_date").isNotNull() & (signed != 0))
            .select("account_id", merchant_key(F.col("description")).alias("merchant_key"), F.abs(signed).cast("decimal(18,2)").alias("amount"),
                    "transaction_date", signed)
            .groupBy(*group, "transaction_date")
            .agg(F.count_if(signed < 0).alias("charges"), F.count_if(signed > 0).alias("credits"), F.count("merchant_key").alias("named"))
            .where("named > 0").drop("named"))
    whole = Window.partitionBy(*group)
    so_far = whole.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (days.withColumns({"after": F.sum(F.col("charges") - F.col("credits")).over(so_far), "refunded": F.sum("credits").over(whole)})
            .where("refunded > 0").withColumn("peak", F.col("after") + F.col("credits")))

    def levels(count: str, credit: bool) -> Column:
        lowest = F.col("peak") - F.col(count) + 1
        line = F.transform(F.sequence(lowest, F.col("peak")), lambda level: F.struct(level.alias("level"), F.lit(credit).alias("credit")))
        return F.when(F.col(count) > 0, line).otherwise(F.array().cast("array<struct<level:bigint,credit:boolean>>"))

    lines = days.select(*group, "transaction_date", F.inline(F.concat(levels("charges", False), levels("credits", True))))
    on_level = Window.partitionBy(*group, "level").orderBy("transaction_date", "credit")
    before = F.lag(F.when(~F.col("credit"), F.col("transaction_date"))).over(on_level)
    return (lines.withColumn("charge_date", before).where("credit")
            .select("account_id", "merchant_key", "amount", F.col("transaction_date").alias("credit_date"), "charge_date"))


def _edits(length: Column) -> Column:
    return F.least(F.lit(MOST_EDITS), F.floor(length / CHARACTERS_PER_EDIT)).cast("int")


def _shortened(name: Column) -> Column:
    """Hashes of a name with up to its number of allowed edits deleted. Two names within that distance share one."""
    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1))

    def places(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    length = F.length(name)
    once = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(without(name, i)))
    twice = F.flatten(F.transform(F.sequence(F.lit(1), length), lambda i: F.transform(
        places(i, length - 1), lambda j: F.xxhash64(without(without(name, i), j)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), once, F.when(_edits(length) > 1, twice).otherwise(F.array().cast("array<bigint>"))))


def _thirds(name: Column, length: Column, shifts: range) -> Column:
    """Hashes of the stretches where the thirds of a name of the given length would lie, moved by each shift."""
    def stretch(k: int, shift: int) -> Column:
        start = F.floor(length * k / 3).cast("int")
        size = F.floor(length * (k + 1) / 3).cast("int") - start
        fits = (start + shift >= 0) & (start + shift + size <= F.length(name))
        return F.when(fits, F.xxhash64(length, F.lit(k), F.substr(name, start + shift + 1, size)))

    return F.array_compact(F.array(*(stretch(k, shift) for k in range(3) for shift in shifts)))


def _met(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of different names that share a mark and are close enough, each once."""
    a, b = (side.select("mark", F.struct("name", "spend").alias(x)) for side, x in ((left, "a"), (right, "b")))
    shorter = F.least(F.length("a.name"), F.length("b.name"))
    pairs = a.join(b, "mark").where(F.col("a.name") != F.col("b.name")).withColumn("distance", F.levenshtein("a.name", "b.name", MOST_EDITS))
    return pairs.where(F.col("distance").between(1, _edits(shorter))).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")


def merchant_name_variants(txns: DataFrame) -> DataFrame:
    """Pairs of merchant names at most two edits and a fifth of the shorter one apart, the one with the higher spend first.

    Names that close are equal once the right two characters at most are deleted from
    each, so they meet by hashes of their shortened forms; common words bring no others
    together. Two edits leave at least one third of a long name intact (moved by two
    places at most), by which long names meet. The edit distance then decides.
    """
    names = materialize(
        txns.where(F.col("signed_amount") < 0).select(merchant_key(F.col("description")).alias("name"), "signed_amount")
        .groupBy("name").agg(F.sum(-F.col("signed_amount")).cast(TOTAL).alias("spend"))
        .where(F.length("name") >= CHARACTERS_PER_EDIT))
    name, length = F.col("name"), F.length("name")
    short = names.where(length <= LONG_NAME).select("*", F.explode(_shortened(name)).alias("mark"))
    whole = names.where(length > LONG_NAME).select("*", F.explode(_thirds(name, length, range(1))).alias("mark"))
    moved = F.flatten(F.array(*(_thirds(name, length + more, range(-MOST_EDITS, MOST_EDITS + 1)) for more in range(MOST_EDITS + 1))))
    parts = names.where(length > LONG_NAME - MOST_EDITS).select("*", F.explode(F.array_distinct(moved)).alias("mark"))
    pairs = _met(short, short).unionByName(_met(whole, parts)).distinct()
    first = F.col("a.spend") >= F.col("b.spend")

    def pick(when_first: str, otherwise: str) -> Column:
        return F.when(first, F.col(when_first)).otherwise(F.col(otherwise))

    return pairs.select(pick("a.name", "b.name").alias("merchant_key"), pick("b.name", "a.name").alias("variant_key"), "distance",
                        pick("a.spend", "b.spend").alias("merchant_spend"), pick("b.spend", "a.spend").alias("variant_spend"))


def merchant_sketches(txns: DataFrame) -> DataFrame:
    """One HyperLogLog summary of the merchants of each statement month. Summaries of any rows and months can be merged."""
    return (txns.select(statement_month(F.col("file_name")).alias("month"), merchant_key(F.col("description")).alias("merchant_key")).dropna()
            .groupBy("month").agg(F.hll_sketch_agg("merchant_key", F.lit(SKETCH_PRECISION)).alias("merchants")))


def merchant_reach(sketches: DataFrame) -> DataFrame:
    """Estimated number of distinct merchants from each month to each later one, from monthly summaries alone.

    A month may have several summaries. For each first month, the later ones are merged
    in order, so the work grows with the number of spans.
    """
    months = sketches.groupBy("month").agg(F.hll_union_agg("merchants").alias("merchants"))
    spans = months.select(F.col("month").alias("first_month")).join(months.withColumnRenamed("month", "last_month"), F.expr("first_month <= last_month"))
    onwards = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_month", "last_month",
                        F.hll_sketch_estimate(F.hll_union_agg("merchants").over(onwards)).cast("double").alias("distinct_merchants"))
