"""Queries without an exact statement of their result: approximate aggregates and projections.

Approximate aggregates are checked against exact values within their stated
error; the installment projection against a brute-force computation.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from statemint import jobs
from statemint.functions import merchant_key, product_from_name, statement_month
from statemint.operators import installments
from statemint.sources.staged import read_table


def test_distinct_merchants_within_five_percent(spark, sf_small):
    txns = read_table(spark, sf_small, "statement_txns")
    exact = {r[0]: r[1] for r in txns.groupBy(statement_month(F.col("file_name")))
             .agg(F.count_distinct(merchant_key(F.col("description")))).collect()}
    approx = {r.statement_month: r.distinct_merchants
              for r in jobs.approx_distinct_merchants_by_month(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


def test_charge_quantiles_rank_within_one_percent(spark, sf_small):
    txns = read_table(spark, sf_small, "statement_txns").where(F.col("signed_amount") < 0)
    charges = defaultdict(list)
    for r in txns.select(product_from_name(F.col("file_name")).alias("p"), (-F.col("signed_amount")).alias("c")).collect():
        charges[r.p].append(float(r.c))
    got = {r.product: r for r in jobs.approx_charge_quantiles_by_product(spark, sf_small).collect()}
    assert got.keys() == charges.keys()
    for product, values in charges.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[product].p50), (0.9, got[product].p90), (0.99, got[product].p99)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (product, q, v)
            assert min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n), (product, q)


def add_months(d: dt.date, k: int) -> dt.date:
    y, m = divmod(d.month - 1 + k, 12)
    return dt.date(d.year + y, m + 1, 1)


def test_future_obligations_match_brute_force(spark, sf_tiny):
    dated = installments.all_installments(read_table(spark, sf_tiny, "installment_lines"),
                                          read_table(spark, sf_tiny, "statement_summaries"))
    lines = defaultdict(set)
    for r in dated.collect():
        digits = "".join(ch if ch.isdigit() else " " for ch in r.file_name).split()
        if r.installment_no is None or r.total_installments is None or not (digits and len(digits[0]) == 6 and 1 <= int(digits[0][4:]) <= 12):
            continue
        month = dt.date(int(digits[0][:4]), int(digits[0][4:]), 1)
        line = (r.account_id, r.file_name, r.merchant_name.lower(), r.principal, r.interest, r.total, r.installment_no, r.total_installments, month)
        lines[line].add(r.enrollment_date)
    plans = defaultdict(list)
    for line, dates in lines.items():
        account, _, merchant, _, _, total, no, count, month = line
        known = [d for d in dates if d]

        def off(d, month=month, no=no):
            return abs((month.year - d.year) * 12 + month.month - d.month - no + 1), d

        plans[account, merchant, min(known, key=off) if known else None, count].append((month, no, total))
    want = defaultdict(lambda: [Decimal(0), 0])
    for (account, _, _, count), billed in plans.items():
        latest = max(month for month, _, _ in billed)
        for month, last_no, total in billed:
            for ahead in range(1, count - last_no + 1) if month == latest else ():
                cell = want[(account, add_months(month, ahead))]
                cell[0] += total or Decimal(0)
                cell[1] += 1
    got = {(r.account_id, r.due_month): [r.projected_amount, r.plans]
           for r in installments.future_installment_obligations(dated).collect()}
    assert got == dict(want)
