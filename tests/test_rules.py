"""Golden cases for the statement rules, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from statemint.functions import (
    card_type_from_name,
    merchant_key,
    month_name_to_number,
    parse_due_date,
    resolve_year_by_cycle,
    resolve_year_by_file,
    signed_amount,
    snap_to_cycle_day,
    statement_month,
)
from statemint.operators import cycles, extract, ledger, reports
from statemint.schemas import SHEET_ROWS, STATEMENT_SUMMARIES, STATEMENT_TXNS
from statemint.streaming.state import account_bucket

D = dt.date


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,expected", [
    ("12.50", Decimal("-12.50")), ("12.50 CR", Decimal("12.50")), ("12.50 DR", Decimal("12.50")),
    ("-5", Decimal("5.00")), ("1,200.50", None), ("1 200.00", Decimal("1.00")), (" 4.90", Decimal("-4.90")),
    ("  13.64\t", Decimal("-13.64")), ("-", None), ("12.", Decimal("-12.00")),
])
def test_sign_rule(spark, text, expected):
    assert one(spark, signed_amount, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("05-Jan", "05-01"), ("05-JAN", "05-JAN"), ("05-01", "05-01"), (None, None), ("Jan-Jan", "01-01"),
])
def test_month_names(spark, text, expected):
    assert one(spark, month_name_to_number, text) == expected


@pytest.mark.parametrize("name,expected", [
    ("Gold_202401.xls", "Gold"), ("CashBack_202401.xls", "CashBack"), ("202401.xls", "xls"), ("1_2.x", None),
])
def test_card_type_from_name(spark, name, expected):
    assert one(spark, card_type_from_name, name) == expected


@pytest.mark.parametrize("text,expected", [
    ("25/06/98", D(1998, 6, 25)), ("25/06/69", D(2069, 6, 25)), ("2024-06-25 00:00:00", D(2024, 6, 25)),
    ("25.06.24", None), ("31/02/24", None), ("25/06/2024", D(2024, 6, 25)), (None, None), ("2024-02-30", None),
])
def test_due_dates(spark, text, expected):
    assert one(spark, parse_due_date, text) == expected


@pytest.mark.parametrize("name,expected", [
    ("Gold_202401.xls", D(2024, 1, 1)), ("Gold.xls", None), ("Gold_202413.xls", None),
    ("Corporate_202502_0000232.xls", D(2025, 2, 1)),
])
def test_statement_month(spark, name, expected):
    assert one(spark, statement_month, name) == expected


@pytest.mark.parametrize("p,m,expected,wrap", [
    (D(2024, 1, 5), 1, D(2024, 1, 1), "forward"), (D(2024, 1, 6), 1, None, "forward"),
    (D(2024, 1, 26), 1, None, "forward"), (D(2024, 1, 27), 1, D(2024, 2, 1), "forward"),
    (D(2024, 4, 29), 31, D(2024, 5, 1), "forward"), (D(2024, 3, 2), 31, D(2024, 5, 1), "forward"),
    (D(2024, 3, 2), 31, D(2024, 2, 29), "nearest"), (D(2024, 4, 29), 31, D(2024, 5, 1), "nearest"),
])
def test_snap_to_cycle_day(spark, p, m, expected, wrap):
    df = spark.createDataFrame([(p, m)], "p date, m int")
    assert df.select(snap_to_cycle_day(F.col("p"), F.col("m"), wrap=wrap)).first()[0] == expected


@pytest.mark.parametrize("text,bounds,expected", [
    ("01-01", (D(2024, 1, 1), D(2024, 2, 25), D(2023, 12, 1), D(2024, 1, 25)), D(2024, 1, 1)),
    ("25-01", (D(2023, 12, 1), D(2024, 1, 25), D(2023, 11, 1), D(2023, 12, 26)), D(2024, 1, 25)),
    ("30-12", (D(2024, 1, 1), D(2024, 2, 25), D(2023, 12, 1), D(2024, 1, 25)), D(2023, 12, 30)),
    ("10-01", (D(2024, 2, 1), D(2024, 3, 25), D(2023, 12, 1), D(2024, 1, 25)), D(2024, 1, 10)),
    ("29-02", (D(2024, 2, 1), D(2024, 3, 25), D(2024, 1, 1), D(2024, 2, 25)), D(2024, 2, 29)),
    ("29-02", (D(2023, 2, 1), D(2023, 3, 28), D(2023, 1, 1), D(2023, 2, 25)), None),
    ("15-07", (D(2024, 1, 1), D(2024, 2, 25), D(2023, 12, 1), D(2024, 1, 25)), None),
    ("05-Jan", (D(2024, 1, 1), D(2024, 2, 25), D(2023, 12, 1), D(2024, 1, 25)), None),
    ("5-1", (D(2024, 1, 1), D(2024, 2, 25), None, None), D(2024, 1, 5)),
])
def test_year_by_cycle(spark, text, bounds, expected):
    df = spark.createDataFrame([(text, *bounds)], "t string, a date, b date, c date, d date")
    got = df.select(resolve_year_by_cycle(*[F.col(c) for c in "tabcd"])).first()[0]
    assert got == expected


def test_year_by_file(spark):
    df = spark.createDataFrame([("30-12", "Gold_202401.xls")], "t string, f string")
    assert df.select(resolve_year_by_file(F.col("t"), F.col("f"))).first()[0] == D(2024, 12, 30)


def test_merchant_key(spark):
    assert one(spark, merchant_key, "  Alpine   TAXI\t") == "alpine taxi"
    assert one(spark, merchant_key, "   ") is None


def summaries(spark, rows):
    full = [(1, f, t, due, None, None, None, []) for f, t, due in rows]
    return spark.createDataFrame(full, STATEMENT_SUMMARIES)


def test_billing_cycles_of_one_card(spark):
    s = summaries(spark, [("Gold_202312.xls", "Gold", "25/01/24"), ("Gold_202401.xls", "Gold", "25/02/24"),
                          ("Gold_202402.xls", "Gold", "2024-03-25 00:00:00"), ("Gold_202403.xls", "Gold", "28/04/24"),
                          ("Gold_202404.xls", "GOLD", "05/06/24")])
    got = {(r.file_name, r.cycle_start, r.prev_cycle_start, r.prev_payment_due_date)
           for r in cycles.cycles_with_previous(cycles.billing_cycles(s)).collect()}
    assert got == {
        ("Gold_202312.xls", D(2023, 12, 1), None, D(2024, 1, 25)),
        ("Gold_202401.xls", D(2024, 1, 1), D(2023, 12, 1), D(2024, 1, 25)),
        ("Gold_202402.xls", D(2024, 2, 1), D(2024, 1, 1), D(2024, 2, 25)),
        ("Gold_202403.xls", D(2024, 3, 1), D(2024, 2, 1), D(2024, 3, 25)),
        ("Gold_202404.xls", None, None, D(2024, 4, 28)),
    }


CYCLES = "account_id long, file_name string, card_type string, cycle_start date, payment_due_date date"


def test_previous_cycles_are_those_of_the_whole_cards_order(spark):
    """Copies, other spellings of a card, shared dates and missing values, beside a plain window over each card."""
    starts, dues = [None, D(2024, 1, 1), D(2024, 1, 1), D(2024, 2, 1)], [D(2024, 3, 25), None, D(2024, 2, 25)]
    rows = [(account, name, card, start, due) for account in (1, None) for name in ("b.xls", None, "a.xls")
            for card in ("Gold", "GOLD", None) for start in starts for due in dues]
    given = spark.createDataFrame(rows, CYCLES).withColumn("key", F.lower("card_type"))
    # One copy must come first in both orders.
    given = given.withColumn("copy", F.row_number().over(Window.partitionBy(*given.columns).orderBy("file_name")))
    card = Window.partitionBy("account_id", "key")
    by_start = card.orderBy("cycle_start", "file_name", "payment_due_date", "card_type", "copy")
    by_due = card.orderBy("payment_due_date", "file_name", "cycle_start", "card_type", "copy")
    expected = given.select(
        *cycles.CYCLE_COLUMNS,
        F.expr("lag(cycle_start, 1, cycle_start)").over(by_start),
        F.expr("lag(payment_due_date, 1, payment_due_date)").over(by_due))
    got = cycles.cycles_with_previous(given.select(*cycles.CYCLE_COLUMNS), materialize=True)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_both_orders_of_a_card_share_their_shuffles(spark, monkeypatch):
    plans = []
    written = cycles.checkpointed
    monkeypatch.setattr(cycles, "checkpointed", lambda df: plans.append(df) or written(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans.append(cycles.cycles_with_previous(spark.createDataFrame([], CYCLES), materialize=True))
        shuffles = sum(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in plans)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles <= 4  # pairs of dates, cards, and both sides of the join by row id


def test_ledger_comes_in_the_order_of_its_buckets(spark):
    """So that writing it by bucket needs no sort beyond those of the join."""
    t = spark.createDataFrame([(a, f"{a}.xls", "05-01", "06-01", "X", None) for a in (1, 2, 3)], STATEMENT_TXNS)
    before = "account_id long, file_name string, cycle_start date, payment_due_date date, prev_cycle_start date, prev_payment_due_date date"
    c = spark.createDataFrame([(a, f"{a}.xls", *[D(2024, 1, 1), D(2024, 2, 25)] * 2) for a in (1, 2, 2)], before)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dated = ledger.date_lines(t, c, bucket=account_bucket(4))
        plan = dated.sortWithinPartitions("bucket")._jdf.queryExecution().executedPlan().toString()
        assert plan.count(" Sort [") == 2
        assert Counter(map(tuple, dated.drop("bucket").collect())) == Counter(map(tuple, ledger.date_lines(t, c).collect()))
        assert dated.where(F.col("bucket") != account_bucket(4)).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tied_modal_days_multiply_ledger_lines(spark):
    s = summaries(spark, [("Gold_202401.xls", "Gold", "25/02/24"), ("Gold_202403.xls", "Gold", "28/04/24")])
    assert cycles.billing_cycles(s).count() == 4
    assert cycles.billing_cycles(s, ties="min").count() == 2
    t = spark.createDataFrame([(1, "Gold_202401.xls", "05-01", "06-01", "X", Decimal("-1.00"))], STATEMENT_TXNS)
    assert ledger.all_transactions(t, s).count() == 2


def test_due_date_ledger_returns_value_date_unless_fixed(spark):
    s = summaries(spark, [("Gold_202401.xls", "Gold", "2024-02-10")])
    t = spark.createDataFrame([(1, "Gold_202401.xls", "31-12", "02-01", "X", Decimal("-1.00")),
                               (1, "Nope_202401.xls", "31-12", "02-01", "Y", None)], STATEMENT_TXNS)
    rows = {r.file_name: r for r in ledger.transactions_by_due_date(t, s).collect()}
    assert rows["Gold_202401.xls"].updated_value_date == D(2024, 1, 2)
    assert rows["Gold_202401.xls"].updated_transaction_date == D(2023, 1, 2)
    assert rows["Nope_202401.xls"].updated_transaction_date is None and rows["Nope_202401.xls"].card_type is None
    fixed = ledger.transactions_by_due_date(t, s, fix_transaction_date=True).where("file_name like 'Gold%'").first()
    assert fixed.updated_transaction_date == D(2023, 12, 31)


def test_monthly_report_counts_equal_limits_once(spark):
    rows = [(1, "Gold_202401.xls", "Gold", None, Decimal(50000), Decimal(48000), Decimal(2000), []),
            (1, "Silver_202401.xls", "Silver", None, Decimal(50000), Decimal(49000), Decimal(1000), []),
            (1, "Gold_202403.xls", "Gold", None, Decimal(60000), Decimal(59500), Decimal(500), [])]
    got = [tuple(r) for r in reports.monthly_credit_summary(spark.createDataFrame(rows, STATEMENT_SUMMARIES))
           .orderBy("statement_date").collect()]
    assert got == [(1, D(2024, 1, 31), Decimal(50000), Decimal(0), Decimal(97000), Decimal(0), Decimal(3000),
                    Decimal(0)),
                   (1, D(2024, 3, 31), Decimal(60000), Decimal(50000), Decimal(59500), Decimal(97000), Decimal(500),
                    Decimal(3000))]


def sheet(spark, rows, path="/l/1/Gold_202401.xls"):
    out = []
    for idx, cells in rows:
        arr = [None] * 36
        for pos, text in cells.items():
            arr[pos] = text
        out.append((path, path.rsplit("/", 1)[1], idx, arr))
    return spark.createDataFrame(out, SHEET_ROWS)


FIXTURE_SHEET = [
    (0, {}),
    (1, {4: "Type of Credit Card", 11: "Gold"}), (2, {4: "Card Limit", 11: "50000"}),
    (3, {4: "Available Credit Limit", 11: "48000"}), (4, {4: "Total Amount Due", 11: "2000"}),
    (5, {4: "Payment Due Date", 11: "25/02/24"}), (6, {4: "Reward Points", 11: "120"}),
    (7, {15: "OPENING BALANCE", 33: "900.00"}),
    (8, {4: "30-12", 8: "02-01", 15: "GROCER", 33: "120.50"}),
    (9, {4: "05-01", 8: "06-01", 15: "AIRLINE"}), (10, {15: "USD 10.00", 33: "310.00"}), (11, {33: "9.30"}),
    (12, {4: "20-01", 8: "20-01", 15: "PAYMENT", 33: "900.00 CR"}),
    (13, {15: "CLOSING BALANCE", 33: "439.80"}),
    (14, {3: "PHONE SHOP", 6: "15/12", 13: "1000.00", 18: "50.00", 22: "1050.00", 27: "2", 35: "6"}),
]


def test_fixture_sheet_extracts(spark):
    g = sheet(spark, FIXTURE_SHEET)
    txns = [(r.transaction_date, r.value_date, r.description, r.signed_amount)
            for r in extract.extract_transactions(g).orderBy("row_idx").collect()]
    assert txns == [("30-12", "02-01", "GROCER", Decimal("-120.50")), ("05-01", "06-01", "USD 10.00", Decimal("-310.00")),
                    ("05-01", "06-01", "USD 10.00", Decimal("-9.30")), ("20-01", "20-01", "PAYMENT", Decimal("900.00"))]
    s = extract.extract_summaries(g).first()
    assert (s.card_type, s.payment_due_date, s.card_limit, s.available_credit_limit, s.total_amount_due) == (
        "Gold", "25/02/24", Decimal(50000), Decimal(48000), Decimal(2000))
    assert [tuple(x) for x in s.other_labels] == [("Reward_Points", "120")]
    i = extract.extract_installments(g).first()
    assert (i.merchant_name, i.enrollment_date, i.principal, i.installment_no, i.total_installments) == (
        "PHONE SHOP", "15/12", Decimal("1000.00"), 2, 6)


def test_sheet_variants(spark):
    no_lines = [r for r in FIXTURE_SHEET if not 8 <= r[0] <= 12]
    assert extract.extract_transactions(sheet(spark, no_lines)).count() == 0
    assert extract.extract_summaries(sheet(spark, no_lines)).count() == 1
    early_close = [(r[0] + 1, r[1]) for r in FIXTURE_SHEET] + [(0, {15: "CLOSING BALANCE"})]
    assert extract.extract_transactions(sheet(spark, early_close)).count() == 4
    second_block = FIXTURE_SHEET + [(15, {15: "OPENING BALANCE"}), (16, {33: "1.00"}), (17, {15: "CLOSING BALANCE"})]
    assert extract.extract_transactions(sheet(spark, second_block)).count() == 4
    bare = [(i, ({33: c[33]} if i == 8 else c)) for i, c in FIXTURE_SHEET]
    first = extract.extract_transactions(sheet(spark, bare)).orderBy("row_idx").first()
    assert (first.transaction_date, first.value_date, first.description) == (None, None, None)
    heading = FIXTURE_SHEET + [(15, {3: "Merchant Name", 6: "Enrollment Date"})]
    rows = extract.extract_installments(sheet(spark, heading)).orderBy("row_idx").collect()
    assert len(rows) == 2 and rows[1].principal is None and rows[1].installment_no is None
    bad = FIXTURE_SHEET[:9] + [(9, {33: "1,200.50"})] + FIXTURE_SHEET[10:]
    assert extract.extract_transactions(sheet(spark, bad)).count() == 0


def test_fill_down_never_crosses_files(spark):
    a = sheet(spark, FIXTURE_SHEET, "/l/1/A_202401.xls")
    b = sheet(spark, [(7, {15: "OPENING BALANCE"}), (8, {33: "5.00"}), (9, {15: "CLOSING BALANCE"})],
              "/l/1/B_202401.xls")
    row = extract.extract_transactions(a.unionByName(b)).where("source_path like '%B_%'").first()
    assert (row.transaction_date, row.description, row.signed_amount) == (None, None, Decimal("-5.00"))


def test_chunked_fill_down_matches_whole_file_fill(spark, sf_tiny):
    from compare import norm, sort_key
    from statemint.sources.staged import read_table
    grid = read_table(spark, sf_tiny, "sheet_rows")

    def rows(df):
        return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)

    assert rows(extract.transaction_rows(grid, chunk_rows=3)) == rows(extract.transaction_rows(grid))
    assert rows(extract.file_checks(grid, chunk_rows=2)) == rows(extract.file_checks(grid))
    small = sheet(spark, FIXTURE_SHEET)
    assert rows(extract.transaction_rows(small, chunk_rows=1)) == rows(extract.transaction_rows(small))


def test_two_plans_with_one_key_both_count(spark):
    from statemint.operators.installments import future_installment_obligations
    rows = [(1, "Shop", "2025-01-05", p, 0, p, k, 3, f"Gold_20250{k}.xls") for p in (10, 25) for k in (1, 2)]
    dated = spark.createDataFrame(rows, "account_id long, merchant_name string, enrollment_date string, principal int, interest int,"
                                        " total int, installment_no int, total_installments int, file_name string")
    assert [(int(r.projected_amount), r.plans) for r in future_installment_obligations(dated).collect()] == [(35, 2)]
