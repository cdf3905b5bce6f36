"""Refunds, name variants, reach, plans and landing volume against plain versions over small invented rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statemint import jobs
from statemint.functions import merchant_key, statement_month
from statemint.operators import installments, merchants, reports
from statemint.plans.repair import statement_load_differences
from statemint.schemas import LANDING_FILES, STATEMENT_TXNS
from statemint.sources.staged import read_table
from statemint.streaming.jobs import stream_landing_volume

LEDGER = "account_id long, file_name string, transaction_date date, value_date date, description string, signed_amount decimal(18,2)"


def _ledger(spark, rows):
    """(account, day number, description, amount) rows as a ledger."""
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(a, "Gold_202401.xls", None if d is None else start + dt.timedelta(d), None, t, None if x is None else Decimal(x))
                                  for a, d, t, x in rows], LEDGER)


def _refunds_by_hand(rows):
    charges, out = defaultdict(list), []
    usable = [(d, x > 0, a, " ".join(t.split()).lower(), abs(x)) for a, d, t, x in rows if d is not None and t and t.strip() and x]
    for day, credit, account, name, amount in sorted(usable):
        free = charges[account, name, amount]
        if credit:
            out.append((account, name, amount, day, max(free) if free else None))
            if free:
                free.remove(max(free))
        else:
            free.append(day)
    return Counter(out)


def test_refunds_take_the_latest_free_charge(spark):
    pick = random.Random(2)
    rows = [(pick.randrange(3), pick.choice([None, *range(12)]), pick.choice(["Cafe  One", " cafe one", "shop", "", None]),
             pick.choice([-5, -5, 5, -7, 7, 0, None])) for _ in range(700)]
    start = dt.date(2024, 1, 1)
    got = Counter((r.account_id, r.merchant_key, int(r.amount), (r.credit_date - start).days, r.charge_date and (r.charge_date - start).days)
                  for r in merchants.refund_matches(_ledger(spark, rows)).collect())
    assert got == _refunds_by_hand(rows)
    assert merchants.refund_matches(_ledger(spark, rows).limit(0)).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_name_variants_match_all_pairs(spark):
    pick = random.Random(4)

    def changed(name):
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(name) + 1)
            name = name[:at] + pick.choice(["", "x", "é", "a"]) + name[at + pick.randrange(2):]
        return name

    lengths = [3, 4, 5, 6, 9, 10, 11, 14, 20, 37, 38, 39, 40, 41, 42, 43, 60, 200]
    base = ["".join(pick.choices("abcdefghijé ", k=n)) for n in lengths for _ in range(2)]
    names = [changed(x) for x in base for _ in range(7)] + base
    rows = [(1, 1, name, -pick.randrange(1, 4)) for name in names] + [(1, 1, None, -1), (1, 1, "  ", -1), (1, 1, base[8] + "q", 5)]
    spend = defaultdict(int)
    for _, _, name, amount in rows:
        key = " ".join((name or "").split()).lower()
        if key and amount < 0:
            spend[key] -= amount
    want = set()
    for a, b in itertools.combinations(sorted(spend), 2):
        most = min(2, min(len(a), len(b)) // 5)
        if abs(len(a) - len(b)) <= most and _distance(a, b) <= most:
            first, second = (a, b) if spend[a] >= spend[b] else (b, a)
            want.add((first, second, _distance(a, b), spend[first], spend[second]))
    got = [tuple(r) for r in merchants.merchant_name_variants(_ledger(spark, rows)).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_reach_from_kept_summaries(spark, sf_small, scratch_dir):
    txns = read_table(spark, sf_small, "statement_txns")
    seen = defaultdict(set)
    for month, key in txns.select(statement_month(F.col("file_name")), merchant_key(F.col("description"))).distinct().collect():
        if month and key:
            seen[month].add(key)
    for _ in range(2):  # summaries added twice change nothing
        got = jobs.merchant_reach(spark, sf_small, scratch_dir).collect()
        assert len(got) == len(seen) * (len(seen) + 1) // 2
        for r in got:
            exact = len(set().union(*(keys for month, keys in seen.items() if r.first_month <= month <= r.last_month)))
            assert abs(r.distinct_merchants - exact) <= 0.05 * exact


def test_open_plans_and_spend_peaks(spark):
    day = dt.date.fromisoformat
    plans = [(1, day("2024-01-31"), 1), (1, day("2024-02-29"), 3), (1, day("2024-03-01"), 12), (1, day("2024-05-29"), 3), (2, None, 3), (3, day("2024-01-01"), 0)]
    got = installments.peak_open_installments(spark.createDataFrame(plans, "account_id long, enrollment_date date, total_installments int"))
    assert [tuple(r) for r in got.collect()] == [(1, 2, day("2024-03-01"))]
    spend = reports.rolling_spend_peak(_ledger(spark, [(1, 0, "a", -5), (1, 89, "a", -5), (1, 90, "a", -5), (1, 300, "a", -10), (1, 5, "a", 99), (2, 7, "a", -1), (2, None, "a", -9)]))
    assert {tuple(r) for r in spend.collect()} == {(1, 10, day("2024-03-30")), (2, 1, day("2024-01-08"))}


def test_rolling_spend_takes_each_day_once(spark):
    pick = random.Random(8)
    charges = [(a, pick.randrange(700), "a", -pick.randint(1, 99)) for a in range(3) for _ in range(400)]
    spend = reports.rolling_spend_peak(_ledger(spark, charges))
    for row in spend.collect():
        by_day = Counter()
        for a, d, _, x in charges:
            by_day[d] -= x * (a == row.account_id)
        peak, day = max((sum(by_day[k] for k in range(d - 89, d + 1)), -d) for d in range(700))
        assert (row.peak_spend, row.last_day) == (peak, dt.date(2024, 1, 1) - dt.timedelta(day))
    frames = spend._jdf.queryExecution().optimizedPlan().toString().split("specifiedwindowframe(")[1:]
    assert frames and all("unboundedpreceding" in frame.split(")")[0] for frame in frames)


def test_rollup_levels_add_up(spark, odd_dir):
    rows = jobs.spend_rollup(spark, odd_dir).collect()
    totals = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        level = totals[r.by_account, r.by_product, r.by_month]
        for k, name in enumerate(("debit_total", "credit_total", "line_count")):
            level[k] += r[name]
    assert len(totals) == 8 and len({tuple(t) for t in totals.values()}) == 1


def _dated(spark, rows):
    return spark.createDataFrame([(1, "Shop", day and dt.date.fromisoformat(day), 90, 10, total, no, count, f"Gold_{month}.xls") for day, total, no, count, month in rows],
                                 "account_id long, merchant_name string, enrollment_date date, principal int, interest int, total int, "
                                 "installment_no int, total_installments int, file_name string")


@pytest.mark.parametrize("turned", [False, True])
def test_future_installments(spark, turned):
    def owed(rows):
        found = installments.future_installment_obligations(_dated(spark, rows[::-1] if turned else rows)).collect()
        return int(sum(r.projected_amount for r in found)), max((r.plans for r in found), default=0)

    one = [("2024-01-05", 100, no, 12, f"20240{no}") for no in (1, 2, 3)]
    # The principal's share of the monthly amount changes as a plan is paid off.
    changing = [(d, t, no, n, m) for d, t, no, n, m in one]
    schedule = _dated(spark, changing).withColumn("principal", F.col("principal") + F.col("installment_no"))
    assert sum(r.projected_amount for r in installments.future_installment_obligations(schedule).collect()) == 900
    assert owed(one) == (900, 1)
    assert owed(one + one) == (900, 1)  # loaded twice
    assert owed(one + [(d, 50, no, n, m) for d, _, no, n, m in one]) == (1350, 2)  # two plans with one key
    # Plans of two years share a key, so each line is dated for both.
    years = [(f"{year}-01-05", 100, no, 12, f"{at}0{no}") for at in (2023, 2024) for no in (1, 2) for year in (2023, 2024)]
    assert owed(years) == (2000, 1)
    assert owed([("2024-01-05", 100, 12, 12, "202412"), (None, 100, None, None, "202412")]) == (0, 0)


def test_copies_that_agree_give_nothing(spark):
    def cells(**at):
        return [at.get(f"c{k}") for k in range(36)]

    def sheet(path, lines):
        rows = [cells(), cells(c15="OPENING BALANCE"), *(cells(c4="01-02", c8=None, c15=t, c33=x) for t, x in lines), cells(c15="CLOSING BALANCE")]
        return [(path, path.rpartition("/")[2], k, row) for k, row in enumerate(rows)]

    files = {"/l/1/Gold_1.xls": [("a", "5"), ("a", "5"), ("b", "1")], "/l/1/Gold_1 (2).xls": [("b", "1"), ("a", "5")], "/l/1/x/Gold_1.xls": [("a", "5"), ("a", "5"), ("b", "1")],
             "/l/2/Gold_1.xls": [("a", "5")], "/l/1/Gold_2.xls": [("a", "5")], "/l/1/Gold_2 (1).xls": [("a", "5")], "/l/1/Gold_1 (3).xls": [("c", "bad")]}
    grid = spark.createDataFrame([r for path, lines in files.items() for r in sheet(path, lines)], "source_path string, file_name string, row_idx int, cells array<string>")
    listing = spark.createDataFrame([(p, p.rpartition("/")[2], int(p.split("/")[2]), 1, dt.datetime(2024, 1, 1)) for p in files], LANDING_FILES)
    got = {(r.statement_name, r.source_path, r.description, r.line_count) for r in statement_load_differences(listing, grid).collect()}
    assert got == {("Gold_1.xls", "/l/1/Gold_1.xls", "a", 2), ("Gold_1.xls", "/l/1/x/Gold_1.xls", "a", 2), ("Gold_1.xls", "/l/1/Gold_1 (2).xls", "a", 1)}


def test_late_files_count_in_their_hour(spark, scratch_dir):
    folder = f"{scratch_dir}/landing_files.parquet"
    hours = [dt.datetime(2024, 5, 1, 10, 0), dt.datetime(2024, 5, 1, 10, 59, 59), dt.datetime(2024, 5, 1, 11), dt.datetime(2022, 1, 1, 3, 30), dt.datetime(2024, 5, 1, 10, 5)]
    want = Counter()
    for k, at in enumerate(hours):
        spark.createDataFrame([(f"/l/{k}", "x", None, 10 + k, at)], LANDING_FILES).coalesce(1).write.mode("append").parquet(folder)
        want[at.replace(minute=0, second=0)] += 10 + k
        if k % 2 == 0:  # each run goes on where the last one stopped
            got = stream_landing_volume(spark, scratch_dir, f"{scratch_dir}/state", 1).collect()
            assert {r.hour: r.total_bytes for r in got} == want and sum(r.file_count for r in got) == k + 1
    assert len(stream_landing_volume(spark, scratch_dir, f"{scratch_dir}/state").collect()) == len(want)


def test_hours_are_counted_and_written_by_several_tasks(spark, scratch_dir):
    listed = [(f"/l/{k}", "x", None, k, dt.datetime(2024, 5, 1) + dt.timedelta(hours=k)) for k in range(100)]
    spark.createDataFrame(listed, LANDING_FILES).write.parquet(f"{scratch_dir}/landing_files.parquet")
    hours = stream_landing_volume(spark, scratch_dir, f"{scratch_dir}/state")
    assert hours.count() == 100 and len(hours.inputFiles()) > 1


def test_sketches_of_empty_tables(spark):
    none = spark.createDataFrame([], STATEMENT_TXNS)
    assert merchants.merchant_reach(merchants.merchant_sketches(none)).count() == 0
    assert merchants.merchant_name_variants(none).count() == 0
