"""Installment plans: dating each plan from its first installment.

An installment row prints only the day and month of enrollment. The row with
installment number 1 is dated from the billing cycle of the statement that
carries it (the anchor); every row of the plan then takes the anchor's date.
The plan key is (account_id, lowercased merchant, installment count, day-month
text with '-' as separator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import normalize_separator, statement_month
from ..functions.dates import day_month, resolve_day_by_cycle
from .cycles import billing_cycles, cycles_with_previous

STATEMENT_KEY = ["account_id", "file_name"]
PLAN_KEY = ["account_id", "_merchant_key", "total_installments", "enrollment_key"]
INSTALLMENT_COLUMNS = ["account_id", "merchant_name", "enrollment_date", "principal", "interest", "total",
                       "installment_no", "total_installments", "file_name"]


def installment_anchors_from_cycles(lines: DataFrame, cycles_prev: DataFrame) -> DataFrame:
    """First installments joined to their statement's cycle rows, with the enrollment year restored."""
    key = normalize_separator(F.col("enrollment_date"))
    bounds = [F.col("cycle_start"), F.col("payment_due_date"), F.col("prev_cycle_start"),
              F.col("prev_payment_due_date")]
    cyc = cycles_prev.select(*STATEMENT_KEY, "cycle_start", "payment_due_date", "prev_cycle_start",
                             "prev_payment_due_date")
    first = lines.where(F.col("installment_no") == 1).withColumn("enrollment_key", key)
    return (first.withColumn("_day", day_month(F.col("enrollment_key")))
            .join(cyc, STATEMENT_KEY)
            .select("account_id", "merchant_name",
                    resolve_day_by_cycle(F.col("_day"), *bounds).alias("enrollment_date"),
                    "total_installments", "enrollment_key"))


def installment_anchors(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """Date each plan from the statement that carries its first installment."""
    return installment_anchors_from_cycles(lines, cycles_with_previous(billing_cycles(summaries), materialize=True))


def _keyed_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumns({
        "_merchant_key": F.lower("merchant_name"),
        "enrollment_key": normalize_separator(F.col("enrollment_date")),
    })


def _keyed_anchors(anchors: DataFrame) -> DataFrame:
    return anchors.select("account_id", F.lower("merchant_name").alias("_merchant_key"), "total_installments",
                          "enrollment_key", F.col("enrollment_date").alias("_anchor_date"))


def all_installments(lines: DataFrame, summaries: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """Every installment row with its plan's full enrollment date.

    Inner join on the plan key: rows whose plan has no anchor are dropped, and
    rows of a key claimed by two anchors appear twice. `keep_orphans=True`
    keeps unanchored rows once with a NULL date.
    """
    return dated_installments(lines, installment_anchors(lines, summaries), keep_orphans)


def dated_installments(lines: DataFrame, anchors: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """Installment rows joined to plan anchors on the plan key."""
    how = "left" if keep_orphans else "inner"
    return (_keyed_lines(lines).join(_keyed_anchors(anchors), PLAN_KEY, how)
            .withColumn("enrollment_date", F.col("_anchor_date"))
            .select(*INSTALLMENT_COLUMNS))


def orphan_installments(lines: DataFrame, summaries: DataFrame) -> DataFrame:
    """Counted installment rows that no anchor dates, as stored."""
    anchors = installment_anchors(lines, summaries)
    counted = lines.where(F.col("installment_no").isNotNull() & F.col("total_installments").isNotNull())
    return (_keyed_lines(counted).join(_keyed_anchors(anchors).select(*PLAN_KEY), PLAN_KEY, "left_anti")
            .select("account_id", "file_name", "merchant_name", "enrollment_date", "installment_no",
                    "total_installments"))


def shared_plan_keys(lines: DataFrame) -> DataFrame:
    """Plan keys claimed by two or more distinct first-installment rows."""
    firsts = lines.where(F.col("installment_no") == 1).distinct()
    return (firsts.groupBy("account_id", F.lower("merchant_name").alias("merchant_key"), "total_installments",
                           normalize_separator(F.col("enrollment_date")).alias("enrollment_key"))
            .agg(F.count(F.lit(1)).alias("plan_rows"))
            .where(F.col("plan_rows") >= 2))


def installment_plan_status(dated: DataFrame) -> DataFrame:
    """Per dated plan: distinct installments seen, latest number and installments remaining."""
    return (dated.groupBy("account_id", F.lower("merchant_name").alias("merchant_key"), "enrollment_date",
                          "total_installments")
            .agg(F.count_distinct("installment_no").alias("installments_seen"),
                 F.max("installment_no").alias("last_installment_no"))
            .withColumn("remaining_installments",
                        (F.col("total_installments") - F.col("last_installment_no")).cast("int")))


def monthly_installment_obligations(lines: DataFrame) -> DataFrame:
    """Per account and statement month, the total installment amount billed."""
    return (lines.where(F.col("installment_no").isNotNull())
            .groupBy("account_id", statement_month(F.col("file_name")).alias("statement_month"))
            .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("installment_total"),
                 F.count(F.lit(1)).alias("installment_rows")))


def peak_open_installments(status: DataFrame) -> DataFrame:
    """The most plans that each account had open on one day, and the first such day.

    A plan is open from its enrollment date until `total_installments` months later,
    that day excluded. Starts and ends are summed by day before they are added up in order.
    """
    plans = status.where(F.col("enrollment_date").isNotNull() & (F.col("total_installments") >= 1))
    ends = F.add_months("enrollment_date", F.col("total_installments"))
    events = plans.select("account_id", F.inline(F.array(
        F.struct(F.col("enrollment_date").alias("day"), F.lit(1).alias("change")), F.struct(ends.alias("day"), F.lit(-1).alias("change")))))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = events.groupBy("account_id", "day").agg(F.sum("change").alias("change")).withColumn("open", F.sum("change").over(so_far))
    return (opened.groupBy("account_id").agg(F.max("open").alias("peak_plans"), F.min_by("day", F.struct(-F.col("open"), "day")).alias("peak_date")))


def future_installment_obligations(dated: DataFrame) -> DataFrame:
    """Project what each account still owes on its plans into the months it falls due.

    The lines of a plan's latest statement month tell what is left: a line with
    installment n of m has m - n more to come, one a month, each for the line's total.
    Plans that share merchant, enrollment date and count have a line each in that month.
    Where a line fits plans of several years, it counts for the year that its number
    agrees with; lines repeated by loading a statement again count once. Returns one
    row per (account_id, due_month): projected_amount and plans, how many contribute.
    """
    month, number = statement_month(F.col("file_name")), F.col("installment_no")
    lines = dated.where(number.isNotNull() & F.col("total_installments").isNotNull()).withColumns({"month": month, "merchant": F.lower("merchant_name")})
    off = F.abs(F.months_between("month", F.trunc("enrollment_date", "month")) - number + 1)
    once = (lines.where(F.col("month").isNotNull())
            .groupBy("account_id", "file_name", "month", "merchant", "principal", "interest", "total", "installment_no", "total_installments")
            .agg(F.min_by("enrollment_date", F.struct(off, "enrollment_date")).alias("enrollment_date")))
    plan = Window.partitionBy("account_id", "merchant", "enrollment_date", "total_installments")
    remaining = F.col("total_installments") - number
    due = (once.withColumn("latest", F.max("month").over(plan)).where((F.col("month") == F.col("latest")) & (remaining > 0))
           .select("account_id", "month", "total", F.explode(F.sequence(F.lit(1), remaining)).alias("ahead")))
    return (due.groupBy("account_id", F.add_months("month", F.col("ahead")).alias("due_month"))
            .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("projected_amount"),
                 F.count(F.lit(1)).alias("plans")))
