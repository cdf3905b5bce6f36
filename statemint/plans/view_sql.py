"""The report views as SQL text, so that a catalog can keep them and every query reads the rows staged by then.

The rules are those of `statemint.operators`; the tests hold both to the same
rows. Each function takes the names (or any FROM items) of the staged tables.
"""

from __future__ import annotations

from ..functions.dates import DAY_MONTH, ISO_DATE_PREFIX, SLASH_DATE, TWO_DIGIT_YEAR_PIVOT

CYCLE_COLUMNS = "account_id, file_name, card_type, cycle_start, payment_due_date"


def _due_date(text: str) -> str:
    day, month, year = (f"regexp_extract({text}, r'{SLASH_DATE}', {i})" for i in (1, 2, 3))
    full_year = (f"CASE WHEN length({year}) = 4 THEN {year} WHEN {year} < '{TWO_DIGIT_YEAR_PIVOT}' THEN concat('20', {year}) "
                 f"ELSE concat('19', {year}) END")
    return (f"CASE WHEN {text} LIKE '%/%/%' THEN try_to_date(concat({full_year}, '-', {month}, '-', {day}), 'yyyy-M-d') "
            f"WHEN {text} LIKE '%-%-%' THEN try_to_date(regexp_extract({text}, r'{ISO_DATE_PREFIX}', 0), 'yyyy-M-d') END")


def _date_by_cycle(text: str) -> str:
    """Day-month text in the first year that puts it into the cycle `c` or the one before."""
    tries = []
    for year_of, low, high in (("cycle_start", "cycle_start", "payment_due_date"),
                               ("payment_due_date", "cycle_start", "payment_due_date"),
                               ("prev_cycle_start", "prev_cycle_start", "prev_payment_due_date"),
                               ("prev_payment_due_date", "prev_cycle_start", "prev_payment_due_date")):
        day = f"try_to_date(concat({text}, '-', year(c.{year_of})), 'd-M-yyyy')"
        tries.append(f"CASE WHEN {day} BETWEEN c.{low} AND c.{high} THEN {day} END")
    return f"CASE WHEN {text} RLIKE r'{DAY_MONTH}' THEN coalesce({', '.join(tries)}) END"


def billing_cycles(summaries: str) -> str:
    """Each statement's due date and inferred cycle start."""
    return f"""
WITH candidates AS (
  SELECT account_id, file_name, card_type, lower(card_type) AS card_key, due, date_sub(due, 55) AS p
  FROM (SELECT account_id, file_name, card_type, {_due_date('payment_due_date')} AS due FROM {summaries})),
days AS (SELECT account_id, card_key, dayofmonth(p) AS usual, count(*) AS n FROM candidates GROUP BY ALL),
usual_days AS (
  SELECT account_id, card_key, usual
  FROM (SELECT *, max(n) OVER (PARTITION BY account_id, card_key) AS most FROM days) WHERE n = most),
apart AS (
  SELECT c.account_id, c.file_name, c.p, u.usual, dayofmonth(c.p) - u.usual AS x
  FROM candidates c JOIN usual_days u ON c.account_id = u.account_id AND c.card_key = u.card_key),
starts AS (
  SELECT account_id, file_name,
         CASE WHEN abs(x) < 5 THEN date_sub(p, x) WHEN abs(x) > 25 THEN date_add(last_day(p), usual) END AS cycle_start
  FROM apart)
SELECT s.account_id, s.file_name, c.card_type, s.cycle_start, c.due AS payment_due_date
FROM starts s JOIN candidates c ON s.account_id = c.account_id AND s.file_name = c.file_name"""


def _before(value: str, tiebreak: str) -> str:
    """Per card and distinct value: the first row with it, and the value before."""
    return f"""
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN {value} ELSE lag({value}) OVER w END AS before
  FROM (SELECT account_id, card_key, {value}, min(struct({tiebreak})) AS first_row FROM cycle_rows GROUP BY ALL)
  WINDOW w AS (PARTITION BY account_id, card_key ORDER BY {value} NULLS FIRST)"""


def _cycles_with_previous(summaries: str) -> str:
    """Common table expressions that end in `cycles`: the billing cycles with each card's previous start and due date."""
    by_start, by_due = "file_name, payment_due_date, card_type, copy", "file_name, cycle_start, card_type, copy"

    def previous(value: str, tiebreak: str, of: str) -> str:
        order = ", ".join(f"r.{c}" for c in tiebreak.split(", "))
        return f"CASE WHEN struct({order}) <=> {of}.first_row THEN {of}.before ELSE r.{value} END AS prev_{value}"

    def same(value: str, of: str) -> str:
        return f"r.account_id = {of}.account_id AND r.card_key <=> {of}.card_key AND r.{value} <=> {of}.{value}"

    return f"""
cycle_rows AS (
  SELECT *, lower(card_type) AS card_key, row_number() OVER (PARTITION BY {CYCLE_COLUMNS} ORDER BY file_name) AS copy
  FROM ({billing_cycles(summaries)})),
before_start AS ({_before('cycle_start', by_start)}),
before_due AS ({_before('payment_due_date', by_due)}),
cycles AS (
  SELECT r.account_id, r.file_name, r.cycle_start, r.payment_due_date,
         {previous('cycle_start', by_start, 's')}, {previous('payment_due_date', by_due, 'd')}
  FROM cycle_rows r JOIN before_start s ON {same('cycle_start', 's')} JOIN before_due d ON {same('payment_due_date', 'd')})"""


def all_transactions(txns: str, summaries: str) -> str:
    """Every staged line with its dates placed by billing cycle."""
    return f"""
WITH {_cycles_with_previous(summaries)}
SELECT t.account_id, t.file_name, {_date_by_cycle('t.transaction_date')} AS transaction_date,
       {_date_by_cycle('t.value_date')} AS value_date, t.description, t.signed_amount
FROM {txns} t JOIN cycles c ON t.account_id = c.account_id AND t.file_name = c.file_name"""


def all_installments(lines: str, summaries: str) -> str:
    """Every installment row with its plan's enrollment date."""
    return f"""
WITH {_cycles_with_previous(summaries)},
keyed AS (SELECT *, lower(merchant_name) AS merchant_key, translate(enrollment_date, '/', '-') AS day_month FROM {lines}),
anchors AS (
  SELECT k.account_id, k.merchant_key, k.total_installments, k.day_month, {_date_by_cycle('k.day_month')} AS enrolled
  FROM keyed k JOIN cycles c ON k.account_id = c.account_id AND k.file_name = c.file_name WHERE k.installment_no = 1)
SELECT k.account_id, k.merchant_name, a.enrolled AS enrollment_date, k.principal, k.interest, k.total, k.installment_no,
       k.total_installments, k.file_name
FROM keyed k JOIN anchors a ON k.account_id = a.account_id AND k.merchant_key = a.merchant_key
  AND k.total_installments = a.total_installments AND k.day_month = a.day_month"""


def monthly_credit_summary(summaries: str) -> str:
    """Each account's limits, available credit and amount due by month, beside the month before."""
    def total(value: str, name: str) -> str:
        return f"CAST(sum({value}) AS DECIMAL(38,2)) AS {name}"

    def before(name: str) -> str:
        return f"lag({name}, 1, CAST(0 AS DECIMAL(38,2))) OVER w"

    run = "regexp_substr(file_name, '[0-9]+')"
    return f"""
WITH totals AS (
  SELECT account_id, CASE WHEN length({run}) = 6 THEN last_day(try_to_date(concat({run}, '01'), 'yyyyMMdd')) END AS statement_date,
         {total('DISTINCT card_limit', 'total_credit_limit')},
         {total('DISTINCT available_credit_limit', 'available_credit_limit')}, {total('total_amount_due', 'total_amount_due')}
  FROM {summaries} GROUP BY ALL)
SELECT account_id, statement_date, total_credit_limit, {before('total_credit_limit')} AS prev_month_total_credit_limit,
       available_credit_limit, {before('available_credit_limit')} AS prev_month_available_credit,
       total_amount_due, {before('total_amount_due')} AS prev_month_total_amount_due
FROM totals WINDOW w AS (PARTITION BY account_id ORDER BY statement_date NULLS FIRST)"""
