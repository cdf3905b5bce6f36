"""Property tests: the year rule against a brute-force version, and results independent of input order."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import norm, sort_key
from statemint.functions import resolve_year_by_cycle, snap_to_cycle_day
from statemint.operators import ledger, reports
from statemint.sources.staged import read_table


def brute_year(text, start, due, prev_start, prev_due):
    parts = text.split("-") if text else []
    if len(parts) != 2 or not all(p.isdigit() and 1 <= len(p) <= 2 for p in parts):
        return None
    day, month = int(parts[0]), int(parts[1])
    for year_of, lo, hi in ((start, start, due), (due, start, due),
                            (prev_start, prev_start, prev_due), (prev_due, prev_start, prev_due)):
        if year_of is None or lo is None or hi is None:
            continue
        try:
            d = dt.date(year_of.year, month, day)
        except ValueError:
            continue
        if lo <= d <= hi:
            return d
    return None


dates = st.one_of(st.none(), st.dates(min_value=dt.date(1998, 1, 1), max_value=dt.date(2030, 12, 31)))
texts = st.one_of(st.none(), st.builds(lambda d, m: f"{d}-{m}", st.integers(0, 35), st.integers(0, 14)),
                  st.sampled_from(["05/01", "05-Jan", "", "1-1-1", "29-02", "31-04"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, dates, dates, dates, dates), min_size=1, max_size=40))
def test_year_by_cycle_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "t string, a date, b date, c date, d date")
    got = [r[0] for r in df.select(resolve_year_by_cycle(*[F.col(c) for c in "tabcd"])).collect()]
    assert got == [brute_year(*r) for r in rows]


def brute_snap(p, m):
    if p is None or m is None:
        return None
    x = p.day - m
    if abs(x) < 5:
        return p - dt.timedelta(days=x)
    if abs(x) > 25:
        nxt = (p.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return nxt - dt.timedelta(days=1) + dt.timedelta(days=m)
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(dates, st.one_of(st.none(), st.integers(1, 31))), min_size=1, max_size=40))
def test_snap_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "p date, m int")
    got = [r[0] for r in df.select(snap_to_cycle_day(F.col("p"), F.col("m"))).collect()]
    assert got == [brute_snap(*r) for r in rows]


def test_results_ignore_input_order_and_partitioning(spark, sf_tiny):
    def rows(df):
        return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)

    txns, summaries = read_table(spark, sf_tiny, "statement_txns"), read_table(spark, sf_tiny, "statement_summaries")
    seed = random.Random(7).randint(0, 1000)
    shuffled_t = txns.orderBy(F.rand(seed)).repartition(5)
    shuffled_s = summaries.orderBy(F.rand(seed + 1)).repartition(3)
    assert rows(ledger.all_transactions(shuffled_t, shuffled_s)) == rows(ledger.all_transactions(txns, summaries))
    assert rows(reports.monthly_credit_summary(shuffled_s)) == rows(reports.monthly_credit_summary(summaries))
