"""Reference SQL (DuckDB dialect) stating what the statement queries return.

Each constant is a single SELECT over the tables registered as views under
their own names (statement_txns, statement_summaries, installment_lines,
sheet_rows, landing_files). They are written directly from the rules, with
plain window functions and no shared code with the Spark operators, so the
test suite can compare the two on real and hand-made tables.

The helpers below only build repeated SQL fragments.
"""

from __future__ import annotations


def _due(x: str) -> str:
    """Due-date text to DATE: d/m/y with two- or four-digit year, else a leading ISO date."""
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([^0-9].*)?$"
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    year2 = f"CAST(regexp_extract({x}, '{slash}', 3) AS INTEGER)"
    year = (f"CASE WHEN length(regexp_extract({x}, '{slash}', 3)) = 4 THEN {year2} "
            f"WHEN {year2} < 70 THEN {year2} + 2000 ELSE {year2} + 1900 END")
    slash_date = _make_date(year, f"regexp_extract({x}, '{slash}', 2)", f"regexp_extract({x}, '{slash}', 1)")
    iso_date = _make_date(f"regexp_extract({x}, '{iso}', 1)", f"regexp_extract({x}, '{iso}', 2)",
                          f"regexp_extract({x}, '{iso}', 3)")
    return (f"(CASE WHEN {x} LIKE '%/%/%' THEN (CASE WHEN regexp_matches({x}, '{slash}') THEN {slash_date} END) "
            f"WHEN {x} LIKE '%-%-%' THEN (CASE WHEN regexp_matches({x}, '{iso}') THEN {iso_date} END) END)")


def _make_date(y: str, m: str, d: str) -> str:
    return (f"CAST(try_strptime(lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') "
            f"|| '-' || lpad(CAST({d} AS VARCHAR), 2, '0'), '%Y-%m-%d') AS DATE)")


def _dm(t: str, y: str) -> str:
    """Day-month text 'd-M' in year y, NULL when not that form or not a real date."""
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}-[0-9]{{1,2}}$') AND {y} IS NOT NULL THEN "
            f"{_make_date(y, f'split_part({t}, chr(45), 2)', f'split_part({t}, chr(45), 1)')} END)")


def _by_cycle(t: str) -> str:
    cands = [(f"{_dm(t, 'year(c.cycle_start)')}", "c.cycle_start", "c.payment_due_date"),
             (f"{_dm(t, 'year(c.payment_due_date)')}", "c.cycle_start", "c.payment_due_date"),
             (f"{_dm(t, 'year(c.prev_cycle_start)')}", "c.prev_cycle_start", "c.prev_payment_due_date"),
             (f"{_dm(t, 'year(c.prev_payment_due_date)')}", "c.prev_cycle_start", "c.prev_payment_due_date")]
    branches = " ".join(f"WHEN {e} BETWEEN {lo} AND {hi} THEN {e}" for e, lo, hi in cands)
    return f"(CASE {branches} END)"


def _month_of_file(f: str) -> str:
    run = f"regexp_extract({f}, '[0-9]+', 0)"
    return (f"(CASE WHEN length({run}) = 6 THEN CAST(try_strptime({run} || '01', '%Y%m%d') AS DATE) END)")


def _product(f: str) -> str:
    return f"NULLIF(regexp_extract({f}, '[A-Za-z][A-Za-z]+', 0), '')"


def _month_fix(x: str) -> str:
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    branches = " ".join(f"WHEN contains(lower({x}), '{n.lower()}') THEN replace({x}, '{n}', '{i:02d}')"
                        for i, n in enumerate(names, 1))
    return f"(CASE {branches} ELSE {x} END)"


# Characters with the Unicode White_Space property.
_WS = r"[\t\n\x0b\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _merchant(x: str) -> str:
    return f"NULLIF(lower(regexp_replace({_strip(x)}, '{_WS}+', ' ', 'g')), '')"


def _cycles(mode: str = "all", wrap: str = "forward", source: str = "statement_summaries") -> str:
    """CTE text ending in `cycles(account_id, file_name, card_type, cycle_start, payment_due_date)`."""
    if mode == "all":
        modal = "SELECT account_id, card_key, dom FROM ranked WHERE cnt = top"
    else:
        modal = ("SELECT account_id, card_key, CASE WHEN count(dom) > 0 THEN min(dom) END AS dom FROM ranked "
                 "WHERE cnt = top GROUP BY account_id, card_key")
    x = "(day(s.p) - m.dom)"
    back = "last_day(s.p) + CAST(m.dom AS INTEGER)"
    if wrap == "nearest":
        pm = "CAST(date_trunc('month', s.p) - INTERVAL 1 MONTH AS DATE)"
        back = f"({pm} + CAST(least(m.dom, day(last_day({pm}))) AS INTEGER) - 1)"
    return f"""
src AS (SELECT * FROM {source}),
cand AS (
  SELECT account_id, file_name, card_type, lower(card_type) AS card_key,
         {_due('payment_due_date')} AS due
  FROM src),
cand2 AS (SELECT *, due - 55 AS p FROM cand),
counts AS (SELECT account_id, card_key, day(p) AS dom, count(*) AS cnt FROM cand2 GROUP BY ALL),
ranked AS (SELECT *, max(cnt) OVER (PARTITION BY account_id, card_key) AS top FROM counts),
modal AS ({modal}),
starts AS (
  SELECT s.account_id, s.file_name,
    CASE WHEN abs({x}) < 5 THEN s.p - CAST({x} AS INTEGER)
         WHEN {x} > 25 THEN last_day(s.p) + CAST(m.dom AS INTEGER)
         WHEN {x} < -25 THEN {back} END AS cycle_start
  FROM cand2 s JOIN modal m
    ON s.account_id = m.account_id AND s.card_key = m.card_key
  WHERE s.card_type IS NOT NULL),
cycles AS (
  SELECT st.account_id, st.file_name, c.card_type, st.cycle_start, c.due AS payment_due_date
  FROM starts st JOIN cand c ON st.account_id = c.account_id AND st.file_name = c.file_name)"""


def _cycles_prev(**kw) -> str:
    return _cycles(**kw) + """,
cyc_rid AS (SELECT *, row_number() OVER () AS rid FROM cycles),
cyc_prev AS (
  SELECT *,
    CASE WHEN row_number() OVER w1 = 1 THEN cycle_start ELSE lag(cycle_start) OVER w1 END AS prev_cycle_start,
    CASE WHEN row_number() OVER w2 = 1 THEN payment_due_date ELSE lag(payment_due_date) OVER w2 END
      AS prev_payment_due_date
  FROM cyc_rid
  WINDOW w1 AS (PARTITION BY account_id, lower(card_type)
                ORDER BY cycle_start NULLS FIRST, file_name NULLS FIRST, payment_due_date NULLS FIRST,
                         card_type NULLS FIRST, rid),
         w2 AS (PARTITION BY account_id, lower(card_type)
                ORDER BY payment_due_date NULLS FIRST, file_name NULLS FIRST, cycle_start NULLS FIRST,
                         card_type NULLS FIRST, rid))"""


def _ledger(normalize: bool = False, txns: str = "statement_txns", summaries: str = "statement_summaries") -> str:
    t, v = "x.transaction_date", "x.value_date"
    if normalize:
        t, v = _month_fix(f"replace({t}, '/', '-')"), _month_fix(f"replace({v}, '/', '-')")
    return "WITH " + _cycles_prev(source=summaries) + f"""
SELECT x.account_id, x.file_name, {_by_cycle(t)} AS transaction_date, {_by_cycle(v)} AS value_date,
       x.description, x.signed_amount
FROM {txns} x JOIN cyc_prev c ON x.account_id = c.account_id AND x.file_name = c.file_name"""


def _cycles_select(**kw) -> str:
    return "WITH " + _cycles(**kw) + "\nSELECT account_id, file_name, card_type, cycle_start, payment_due_date FROM cycles"


BILLING_CYCLES = _cycles_select()
BILLING_CYCLES_MIN_TIE = _cycles_select(mode="min")
BILLING_CYCLES_NEAREST_WRAP = _cycles_select(wrap="nearest")
BILLING_CYCLES_DISTINCT_STATEMENTS = _cycles_select(source="(SELECT DISTINCT * FROM statement_summaries)")

CYCLES_WITH_PREVIOUS = "WITH " + _cycles_prev() + """
SELECT account_id, file_name, card_type, cycle_start, payment_due_date, prev_cycle_start, prev_payment_due_date
FROM cyc_prev"""

MODAL_CYCLE_DAYS = "WITH " + _cycles() + """
SELECT account_id, card_key, CAST(dom AS INTEGER) AS day_of_month, cnt AS statement_count
FROM ranked WHERE cnt = top"""

UNSNAPPED_CYCLES = "WITH " + _cycles() + """
SELECT DISTINCT s.account_id, s.file_name, s.due AS payment_due_date, s.p AS candidate_start,
       CAST(m.dom AS INTEGER) AS modal_day, CAST(day(s.p) - m.dom AS INTEGER) AS day_distance
FROM cand2 s JOIN modal m ON s.account_id = m.account_id AND s.card_key = m.card_key
WHERE s.card_type IS NOT NULL
  AND NOT coalesce(abs(day(s.p) - m.dom) < 5 OR abs(day(s.p) - m.dom) > 25, false)"""

ALL_TRANSACTIONS = _ledger()
ALL_TRANSACTIONS_NORMALIZED_DATES = _ledger(normalize=True)

_ANCHORS = _cycles_prev() + f""",
anchors AS (
  SELECT i.account_id, i.merchant_name, {_by_cycle("replace(i.enrollment_date, '/', '-')")} AS enrollment_date,
         i.total_installments, replace(i.enrollment_date, '/', '-') AS enrollment_key
  FROM installment_lines i JOIN cyc_prev c ON i.account_id = c.account_id AND i.file_name = c.file_name
  WHERE i.installment_no = 1)"""

INSTALLMENT_ANCHORS = "WITH " + _ANCHORS + "\nSELECT * FROM anchors"


def _installments(join: str) -> str:
    return "WITH " + _ANCHORS + f"""
SELECT i.account_id, i.merchant_name, a.enrollment_date, i.principal, i.interest, i.total, i.installment_no,
       i.total_installments, i.file_name
FROM installment_lines i {join} anchors a
  ON i.account_id = a.account_id AND lower(i.merchant_name) = lower(a.merchant_name)
 AND i.total_installments = a.total_installments AND replace(i.enrollment_date, '/', '-') = a.enrollment_key"""


ALL_INSTALLMENTS = _installments("JOIN")
ALL_INSTALLMENTS_WITH_ORPHANS = _installments("LEFT JOIN")

ORPHAN_INSTALLMENTS = "WITH " + _ANCHORS + """
SELECT i.account_id, i.file_name, i.merchant_name, i.enrollment_date, i.installment_no, i.total_installments
FROM installment_lines i
WHERE i.installment_no IS NOT NULL AND i.total_installments IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM anchors a WHERE i.account_id = a.account_id
      AND lower(i.merchant_name) = lower(a.merchant_name) AND i.total_installments = a.total_installments
      AND replace(i.enrollment_date, '/', '-') = a.enrollment_key)"""

SHARED_PLAN_KEYS = """
SELECT account_id, lower(merchant_name) AS merchant_key, total_installments,
       replace(enrollment_date, '/', '-') AS enrollment_key, count(*) AS plan_rows
FROM (SELECT DISTINCT * FROM installment_lines WHERE installment_no = 1)
GROUP BY ALL HAVING count(*) >= 2"""

INSTALLMENT_PLAN_STATUS = f"""
SELECT account_id, lower(merchant_name) AS merchant_key, enrollment_date, total_installments,
       count(DISTINCT installment_no) AS installments_seen, max(installment_no) AS last_installment_no,
       CAST(total_installments - max(installment_no) AS INTEGER) AS remaining_installments
FROM ({ALL_INSTALLMENTS}) GROUP BY account_id, lower(merchant_name), enrollment_date, total_installments"""

MONTHLY_INSTALLMENT_OBLIGATIONS = f"""
SELECT account_id, {_month_of_file('file_name')} AS statement_month,
       CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS installment_total, count(*) AS installment_rows
FROM installment_lines WHERE installment_no IS NOT NULL GROUP BY ALL"""


def _due_ledger(fixed: bool) -> str:
    due = "s.due"
    d = "(s.due - 55)"
    pv_early, pt_early = _dm("x.value_date", f"year({d})"), _dm("x.transaction_date", f"year({d})")
    pv_late, pt_late = _dm("x.value_date", f"year({due})"), _dm("x.transaction_date", f"year({due})")
    t_hit = pt_early if fixed else pv_early
    return f"""
WITH s AS (SELECT account_id, file_name, card_type, {_due('payment_due_date')} AS due FROM statement_summaries)
SELECT x.account_id, x.file_name,
  CASE WHEN {pv_early} BETWEEN {d} AND {due} THEN {pv_early} ELSE {pv_late} END AS updated_value_date,
  CASE WHEN {pt_early} BETWEEN {d} AND {due} THEN {t_hit} ELSE {pt_late} END AS updated_transaction_date,
  x.description, x.signed_amount, s.card_type
FROM statement_txns x LEFT JOIN s ON x.account_id = s.account_id AND x.file_name = s.file_name"""


TRANSACTIONS_BY_DUE_DATE = _due_ledger(False)
TRANSACTIONS_BY_DUE_DATE_FIXED = _due_ledger(True)

TRANSACTIONS_BY_FILE_YEAR = f"""
SELECT account_id, file_name,
  {_dm('transaction_date', 'year(' + _month_of_file('file_name') + ')')} AS updated_transaction_date,
  {_dm('value_date', 'year(' + _month_of_file('file_name') + ')')} AS updated_value_date,
  description, signed_amount, {_month_of_file('file_name')} AS statement_date, {_product('file_name')} AS card_type
FROM statement_txns"""

STATEMENT_MONTHS = f"""
SELECT DISTINCT {_month_of_file('file_name')} AS statement_date FROM statement_txns
WHERE transaction_date IS NOT NULL"""

VALUE_DATE_SPELLINGS = f"""
SELECT value_date, {_month_fix('value_date')} AS updated_value_date FROM (SELECT DISTINCT value_date FROM statement_txns)"""


def _credit(by_account: bool, distinct: bool, summaries: str = "statement_summaries") -> str:
    acct = "account_id, " if by_account else ""
    part = "PARTITION BY account_id " if by_account else ""
    dist = "DISTINCT " if distinct else ""
    return f"""
WITH m AS (
  SELECT {acct}last_day({_month_of_file('file_name')}) AS statement_date,
    CAST(sum({dist}card_limit) AS DECIMAL(38,2)) AS total_credit_limit,
    CAST(sum({dist}available_credit_limit) AS DECIMAL(38,2)) AS available_credit_limit,
    CAST(sum(total_amount_due) AS DECIMAL(38,2)) AS total_amount_due
  FROM {summaries} GROUP BY ALL)
SELECT {acct}statement_date,
  total_credit_limit,
  CAST(CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(total_credit_limit) OVER w END AS DECIMAL(38,2))
    AS prev_month_total_credit_limit,
  available_credit_limit,
  CAST(CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(available_credit_limit) OVER w END AS DECIMAL(38,2))
    AS prev_month_available_credit,
  total_amount_due,
  CAST(CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(total_amount_due) OVER w END AS DECIMAL(38,2))
    AS prev_month_total_amount_due
FROM m WINDOW w AS ({part}ORDER BY statement_date NULLS FIRST)"""


MONTHLY_CREDIT_SUMMARY = _credit(True, True)
MONTHLY_CREDIT_SUMMARY_PLAIN_SUMS = _credit(True, False)
PORTFOLIO_CREDIT_SUMMARY = _credit(False, True)

CREDIT_UTILIZATION_BY_MONTH = f"""
SELECT account_id, statement_date,
  CASE WHEN total_credit_limit <> 0 THEN CAST(total_credit_limit - available_credit_limit AS DOUBLE)
       / CAST(total_credit_limit AS DOUBLE) END AS utilization
FROM ({MONTHLY_CREDIT_SUMMARY})"""

MONTHLY_SPEND_BY_ACCOUNT = f"""
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(coalesce(sum(CASE WHEN signed_amount < 0 THEN -signed_amount END), 0) AS DECIMAL(38,2)) AS debit_total,
  CAST(coalesce(sum(CASE WHEN signed_amount > 0 THEN signed_amount END), 0) AS DECIMAL(38,2)) AS credit_total,
  count(*) AS line_count
FROM ({ALL_TRANSACTIONS}) GROUP BY ALL"""

MONTHLY_SPEND_BY_PRODUCT = f"""
SELECT lower({_product('file_name')}) AS product, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(coalesce(sum(CASE WHEN signed_amount < 0 THEN -signed_amount END), 0) AS DECIMAL(38,2)) AS debit_total,
  CAST(coalesce(sum(CASE WHEN signed_amount > 0 THEN signed_amount END), 0) AS DECIMAL(38,2)) AS credit_total,
  count(*) AS line_count
FROM ({ALL_TRANSACTIONS}) GROUP BY ALL"""

TOP_MERCHANTS_BY_MONTH = f"""
WITH spend AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_merchant('description')} AS merchant_key,
         CAST(sum(-signed_amount) AS DECIMAL(38,2)) AS spend
  FROM ({ALL_TRANSACTIONS})
  WHERE transaction_date IS NOT NULL AND signed_amount < 0 AND {_merchant('description')} IS NOT NULL
  GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY spend DESC) AS INTEGER) AS rank FROM spend)
SELECT * FROM ranked WHERE rank <= 10"""

STATEMENT_LEVEL_TOTALS = """
SELECT account_id, file_name, count(*) AS line_count,
  CAST(coalesce(sum(CASE WHEN signed_amount < 0 THEN -signed_amount END), 0) AS DECIMAL(38,2)) AS debit_total,
  CAST(coalesce(sum(CASE WHEN signed_amount > 0 THEN signed_amount END), 0) AS DECIMAL(38,2)) AS credit_total,
  CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(38,2)) AS net_total
FROM statement_txns GROUP BY ALL"""

PAYMENT_DUE_SCHEDULE = f"""
SELECT account_id, file_name, card_type, {_due('payment_due_date')} AS payment_due_date, total_amount_due
FROM (SELECT DISTINCT account_id, file_name, card_type, payment_due_date, total_amount_due FROM statement_summaries)"""

DUPLICATE_STATEMENT_LOADS = """
SELECT account_id, file_name, count(*) AS summary_rows FROM statement_summaries GROUP BY ALL HAVING count(*) >= 2"""

TRANSACTIONS_WITHOUT_SUMMARY = """
SELECT account_id, file_name, count(*) AS txn_rows FROM statement_txns x
WHERE NOT EXISTS (SELECT 1 FROM statement_summaries s WHERE s.account_id = x.account_id AND s.file_name = x.file_name)
GROUP BY ALL"""

UNPARSED_DUE_DATES = f"""
SELECT DISTINCT account_id, file_name, payment_due_date FROM statement_summaries
WHERE {_due('payment_due_date')} IS NULL"""

UNKNOWN_SUMMARY_LABELS = """
WITH r AS (SELECT row_number() OVER () AS rid, account_id, other_labels FROM statement_summaries),
l AS (SELECT DISTINCT rid, account_id, unnest(other_labels).label AS label FROM r)
SELECT label, count(*) AS summary_rows, count(DISTINCT account_id) AS accounts FROM l GROUP BY label"""

_KNOWN = """
keys AS (
  SELECT account_id, file_name, 1 AS t, 0 AS s, 0 AS i FROM statement_txns
  UNION ALL SELECT account_id, file_name, 0, 1, 0 FROM statement_summaries
  UNION ALL SELECT account_id, file_name, 0, 0, 1 FROM installment_lines)"""

STATEMENT_CATALOG = "WITH " + _KNOWN + f"""
SELECT account_id, file_name, {_month_of_file('file_name')} AS statement_month,
  lower({_product('file_name')}) AS product,
  CAST(sum(t) AS BIGINT) AS txn_rows, CAST(sum(s) AS BIGINT) AS summary_rows, CAST(sum(i) AS BIGINT) AS installment_rows
FROM keys GROUP BY account_id, file_name"""

STATEMENT_COVERAGE_GAPS = "WITH " + _KNOWN + f""",
known AS (
  SELECT DISTINCT account_id, lower({_product('file_name')}) AS product, {_month_of_file('file_name')} AS month
  FROM keys),
k2 AS (SELECT * FROM known WHERE product IS NOT NULL AND month IS NOT NULL),
spans AS (SELECT account_id, product, min(month) AS lo, max(month) AS hi FROM k2 GROUP BY ALL),
every AS (
  SELECT account_id, product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month
  FROM spans)
SELECT * FROM every e WHERE NOT EXISTS (
  SELECT 1 FROM k2 WHERE k2.account_id = e.account_id AND k2.product = e.product AND k2.month = e.missing_month)"""

UNRESOLVED_TRANSACTION_DATES = f"""
SELECT account_id, file_name, count(*) AS ledger_rows,
  count(*) FILTER (WHERE transaction_date IS NULL) AS null_transaction_dates,
  count(*) FILTER (WHERE value_date IS NULL) AS null_value_dates
FROM ({ALL_TRANSACTIONS}) GROUP BY ALL"""

YEAR_RESOLUTION_DISAGREEMENTS = f"""
SELECT account_id, file_name, count(*) AS dated_rows,
  count(*) FILTER (WHERE year(transaction_date) <> year({_month_of_file('file_name')})) AS cross_year_rows
FROM ({ALL_TRANSACTIONS}) WHERE transaction_date IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE year(transaction_date) <> year({_month_of_file('file_name')})) > 0"""

LIST_STATEMENT_FILES = """
SELECT source_path, file_name, account_id, size_bytes, modified_at FROM landing_files
WHERE NOT (starts_with(file_name, '~$') OR starts_with(file_name, '.') OR starts_with(file_name, '_'))
  AND size_bytes <> 0"""

BASE_NAME_COLLISIONS = f"""
SELECT account_id, file_name, count(*) AS path_count, list_sort(list(source_path)) AS paths
FROM ({LIST_STATEMENT_FILES}) WHERE account_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""


# Sheet extraction -----------------------------------------------------------

def _cell(pos: int) -> str:
    return f"cells[{pos + 1}]"


def _val(pos: int) -> str:
    blanks = "'', 'N/A', 'NA', 'NULL', 'null', 'n/a', 'nan', 'NaN', 'None', '#N/A'"
    return f"(CASE WHEN {_cell(pos)} NOT IN ({blanks}) THEN {_cell(pos)} END)"




_PLAIN = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"


def _money(x: str) -> str:
    return f"(CASE WHEN regexp_matches({_strip(x)}, '{_PLAIN}') THEN TRY_CAST({_strip(x)} AS DECIMAL(18,2)) END)"


_MARKED = f"""
marked AS (
  SELECT *,
    min(CASE WHEN row_idx >= 1 AND {_cell(15)} = 'OPENING BALANCE' THEN row_idx END)
      OVER (PARTITION BY source_path) AS open_row
  FROM sheet_rows),
marked2 AS (
  SELECT *,
    min(CASE WHEN row_idx >= 1 AND {_cell(15)} = 'CLOSING BALANCE' AND row_idx > open_row THEN row_idx END)
      OVER (PARTITION BY source_path) AS close_row
  FROM marked),
block AS (
  SELECT source_path, file_name, row_idx,
    last_value({_val(4)} IGNORE NULLS) OVER w AS transaction_date,
    last_value({_val(8)} IGNORE NULLS) OVER w AS value_date,
    last_value({_val(15)} IGNORE NULLS) OVER w AS description,
    {_val(33)} AS amount_text
  FROM marked2 WHERE row_idx > open_row AND row_idx < close_row
  WINDOW w AS (PARTITION BY source_path ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
amounts AS (
  SELECT *, {_strip('amount_text')} AS stripped,
    split_part({_strip('amount_text')}, ' ', 1) AS number_part
  FROM block WHERE amount_text IS NOT NULL),
checked AS (
  SELECT *, max(CASE WHEN regexp_matches(number_part, '{_PLAIN}') THEN 0 ELSE 1 END)
    OVER (PARTITION BY source_path) AS file_bad
  FROM amounts),
signed AS (
  SELECT *, CAST(CASE WHEN contains(stripped, ' ') THEN TRY_CAST(number_part AS DECIMAL(18,2))
                      ELSE -TRY_CAST(number_part AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS signed_amount
  FROM checked WHERE file_bad = 0)"""

EXTRACT_TRANSACTIONS = "WITH " + _MARKED + """
SELECT source_path, file_name, row_idx, transaction_date, value_date, description, signed_amount FROM signed"""

AMOUNT_SIGN_ANOMALIES = "WITH " + _MARKED + """
SELECT source_path, row_idx, amount_text, signed_amount FROM signed
WHERE (contains(stripped, ' ') AND substr(stripped, strpos(stripped, ' ') + 1) <> 'CR')
   OR starts_with(number_part, '-')"""

STATEMENT_SECTION_BOUNDS = "WITH " + _MARKED + """
SELECT source_path, CAST(any_value(open_row) AS INTEGER) AS opening_row, CAST(any_value(close_row) AS INTEGER) AS closing_row,
  CAST(any_value(close_row) - any_value(open_row) - 1 AS INTEGER) AS block_rows,
  count(*) FILTER (WHERE cells[16] IN ('OPENING BALANCE', 'CLOSING BALANCE')) AS marker_rows
FROM marked2 GROUP BY source_path"""

EXTRACT_INSTALLMENTS = f"""
SELECT source_path, file_name, row_idx, {_val(3)} AS merchant_name, {_val(6)} AS enrollment_date,
  {_money(_val(13))} AS principal, {_money(_val(18))} AS interest, {_money(_val(22))} AS total,
  CASE WHEN regexp_matches({_strip(_val(27))}, '^[0-9]+(\\.0+)?$')
       THEN TRY_CAST(split_part({_strip(_val(27))}, '.', 1) AS INTEGER) END AS installment_no,
  CASE WHEN regexp_matches({_strip(_val(35))}, '^[0-9]+(\\.0+)?$')
       THEN TRY_CAST(split_part({_strip(_val(35))}, '.', 1) AS INTEGER) END AS total_installments
FROM sheet_rows WHERE row_idx >= 1 AND {_val(3)} IS NOT NULL AND {_val(6)} IS NOT NULL"""

_KNOWN_LABELS = {"card_type": "type_of_credit_card", "payment_due_date": "payment_due_date",
                 "card_limit": "card_limit", "available_credit_limit": "available_credit_limit",
                 "total_amount_due": "total_amount_due"}

EXTRACT_SUMMARIES = f"""
WITH pairs AS (
  SELECT source_path, row_idx, replace({_val(4)}, ' ', '_') AS label, {_val(11)} AS value
  FROM sheet_rows WHERE row_idx >= 1 AND {_val(4)} IS NOT NULL AND {_val(11)} IS NOT NULL),
known AS (
  SELECT source_path,
    {", ".join(f"arg_min(value, row_idx) FILTER (WHERE lower(label) = '{v}') AS {k}" for k, v in _KNOWN_LABELS.items())}
  FROM pairs GROUP BY source_path),
firsts AS (
  SELECT source_path, label, arg_min(value, row_idx) AS value, min(row_idx) AS first_row FROM pairs
  WHERE lower(label) NOT IN ({", ".join(f"'{v}'" for v in _KNOWN_LABELS.values())})
  GROUP BY source_path, label),
others AS (
  SELECT source_path, list({{'label': label, 'value': value}} ORDER BY first_row) AS other_labels
  FROM firsts GROUP BY source_path),
files AS (SELECT source_path, any_value(file_name) AS file_name FROM sheet_rows GROUP BY source_path)
SELECT f.source_path, f.file_name, k.card_type, k.payment_due_date,
  {_money('k.card_limit')} AS card_limit, {_money('k.available_credit_limit')} AS available_credit_limit,
  {_money('k.total_amount_due')} AS total_amount_due,
  coalesce(o.other_labels, []) AS other_labels
FROM files f LEFT JOIN known k USING (source_path) LEFT JOIN others o USING (source_path)"""


# Loading --------------------------------------------------------------------

_IGNORED = "(starts_with(l.file_name, '~$') OR starts_with(l.file_name, '.') OR starts_with(l.file_name, '_'))"

LOAD_STATEMENT_DIRECTORY = "WITH " + _MARKED + f""",
facts AS (SELECT source_path, any_value(open_row) AS o, any_value(close_row) AS c FROM marked2 GROUP BY source_path),
amount_facts AS (
  SELECT source_path, count(*) AS n_amounts,
         count(*) FILTER (WHERE NOT regexp_matches(number_part, '{_PLAIN}')) AS n_bad
  FROM amounts GROUP BY source_path),
inst AS (SELECT source_path, count(*) AS n FROM ({EXTRACT_INSTALLMENTS}) GROUP BY source_path),
decided AS (
  SELECT l.source_path, l.account_id,
    CASE WHEN {_IGNORED} THEN NULL
         WHEN f.source_path IS NULL THEN 'undecodable'
         WHEN f.o IS NULL THEN 'no opening marker'
         WHEN f.c IS NULL THEN 'no closing marker'
         WHEN coalesce(a.n_bad, 0) > 0 THEN 'bad amount' END AS reason,
    {_IGNORED} AS ignored, coalesce(a.n_amounts, 0) AS n_amounts, coalesce(i.n, 0) AS n_inst
  FROM landing_files l LEFT JOIN facts f USING (source_path) LEFT JOIN amount_facts a USING (source_path)
  LEFT JOIN inst i USING (source_path))
SELECT source_path, account_id,
  CASE WHEN ignored THEN 'ignored' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status, reason,
  CAST(CASE WHEN NOT ignored AND reason IS NULL THEN n_amounts ELSE 0 END AS BIGINT) AS txn_rows,
  CAST(CASE WHEN NOT ignored AND reason IS NULL THEN 1 ELSE 0 END AS BIGINT) AS summary_rows,
  CAST(CASE WHEN NOT ignored AND reason IS NULL THEN n_inst ELSE 0 END AS BIGINT) AS installment_rows
FROM decided"""

REPLACE_STATEMENT_TABLES = LOAD_STATEMENT_DIRECTORY
INCREMENTAL_STATEMENT_LOAD = LOAD_STATEMENT_DIRECTORY
STREAM_STATEMENT_INGEST = LOAD_STATEMENT_DIRECTORY

QUARANTINE_BAD_STATEMENTS = f"""
SELECT source_path, account_id, reason FROM ({LOAD_STATEMENT_DIRECTORY}) WHERE status = 'rejected'"""

STREAM_LANDING_CATALOG = LIST_STATEMENT_FILES
STREAM_MONTHLY_CREDIT_SUMMARY = MONTHLY_CREDIT_SUMMARY
STREAM_DATED_LEDGER = ALL_TRANSACTIONS


# Loads that change the staged tables ---------------------------------------

_LOADED = f"""(SELECT l.source_path, l.account_id, l.file_name FROM ({LOAD_STATEMENT_DIRECTORY}) d
  JOIN landing_files l USING (source_path) WHERE d.status = 'loaded')"""

_COMBINED_TXNS = f"""(
  SELECT account_id, file_name, transaction_date, value_date, description, signed_amount FROM statement_txns
  UNION ALL
  SELECT k.account_id, k.file_name, e.transaction_date, e.value_date, e.description, e.signed_amount
  FROM ({EXTRACT_TRANSACTIONS}) e JOIN {_LOADED} k USING (source_path))"""

_COMBINED_SUMMARIES = f"""(
  SELECT account_id, file_name, card_type, payment_due_date, card_limit, available_credit_limit, total_amount_due,
         other_labels FROM statement_summaries
  UNION ALL
  SELECT k.account_id, k.file_name, e.card_type, e.payment_due_date, e.card_limit, e.available_credit_limit,
         e.total_amount_due, e.other_labels
  FROM ({EXTRACT_SUMMARIES}) e JOIN {_LOADED} k USING (source_path))"""

STATEMENTS_TO_DATED_LEDGER = _ledger(txns=_COMBINED_TXNS, summaries=_COMBINED_SUMMARIES)
STATEMENTS_TO_MONTHLY_REPORT = _credit(True, True, summaries=_COMBINED_SUMMARIES)

LOAD_SINGLE_STATEMENT = f"""
SELECT * FROM ({LOAD_STATEMENT_DIRECTORY})
WHERE source_path = (SELECT min(source_path) FROM ({LIST_STATEMENT_FILES}))"""

MERGE_STATEMENT_LOADS = f"""
WITH loadable AS (
  SELECT l.source_path, l.account_id, l.file_name, l.modified_at
  FROM ({LOAD_STATEMENT_DIRECTORY}) d JOIN landing_files l USING (source_path) WHERE d.status = 'loaded'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, file_name
                               ORDER BY modified_at DESC NULLS LAST, source_path DESC) AS rn
  FROM loadable),
held AS (
  SELECT account_id, file_name FROM statement_txns UNION SELECT account_id, file_name FROM statement_summaries
  UNION SELECT account_id, file_name FROM installment_lines)
SELECT w.account_id, w.file_name, w.source_path,
  CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.account_id IS NOT DISTINCT FROM w.account_id
                    AND h.file_name IS NOT DISTINCT FROM w.file_name) THEN 'replaced' ELSE 'inserted' END AS action
FROM ranked w WHERE rn = 1"""

MATERIALIZE_REPORT_TABLES = f"""
SELECT 'all_transactions' AS table_name, count(*) AS row_count FROM ({ALL_TRANSACTIONS})
UNION ALL SELECT 'all_installments', count(*) FROM ({ALL_INSTALLMENTS})
UNION ALL SELECT 'monthly_credit_summary', count(*) FROM ({MONTHLY_CREDIT_SUMMARY})"""

EXPORT_LEDGER_BY_MONTH = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS row_count
FROM ({ALL_TRANSACTIONS}) GROUP BY 1"""

REGISTER_STATEMENT_VIEWS = """
SELECT view_name FROM (VALUES ('billing_cycles'), ('all_transactions'), ('all_installments')) AS t(view_name)"""

RECURRING_CHARGES = f"""
WITH monthly AS (
  SELECT account_id, {_merchant('description')} AS merchant_key,
         CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(-signed_amount) AS charged
  FROM ({ALL_TRANSACTIONS})
  WHERE transaction_date IS NOT NULL AND signed_amount < 0 AND {_merchant('description')} IS NOT NULL
  GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS opens
  FROM monthly WINDOW w AS (PARTITION BY account_id, merchant_key ORDER BY month)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY account_id, merchant_key ORDER BY month) AS run FROM flagged)
SELECT account_id, merchant_key, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(charged) AS DECIMAL(38,2)) AS total_charged
FROM runs GROUP BY account_id, merchant_key, run HAVING count(*) >= 3"""

STATEMENT_PAYMENT_STATUS = f"""
WITH bills AS (
  SELECT DISTINCT account_id, file_name, {_due('payment_due_date')} AS payment_due_date, total_amount_due FROM statement_summaries),
payments AS (
  SELECT DISTINCT account_id, file_name, transaction_date, description, signed_amount
  FROM ({ALL_TRANSACTIONS}) WHERE signed_amount > 0),
sums AS (
  SELECT b.*, CAST(coalesce(sum(p.signed_amount), 0) AS DECIMAL(38,2)) AS paid_amount
  FROM bills b LEFT JOIN payments p ON p.account_id = b.account_id
    AND regexp_replace(p.file_name, '[0-9]+', '') = regexp_replace(b.file_name, '[0-9]+', '')
    AND p.transaction_date BETWEEN b.payment_due_date - 24 AND b.payment_due_date
  WHERE b.payment_due_date IS NOT NULL AND b.total_amount_due IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(greatest(total_amount_due - paid_amount, 0) AS DECIMAL(38,2)) AS missing_amount FROM sums"""

STATEMENT_BALANCE_CHECK = "WITH " + _MARKED + f""",
ends AS (
  SELECT source_path, row_idx = open_row AS opens, {_strip(_val(33))} AS stripped
  FROM marked2 WHERE close_row IS NOT NULL AND row_idx IN (open_row, close_row)),
balances AS (
  SELECT source_path, opens, CASE WHEN regexp_matches(split_part(stripped, ' ', 1), '{_PLAIN}') THEN
    CAST(CASE WHEN contains(stripped, ' ') THEN 1 ELSE -1 END * TRY_CAST(split_part(stripped, ' ', 1) AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS balance
  FROM ends),
files AS (
  SELECT source_path, max(balance) FILTER (WHERE opens) AS opening_balance, max(balance) FILTER (WHERE NOT opens) AS closing_balance
  FROM balances WHERE source_path NOT IN (SELECT source_path FROM checked WHERE file_bad = 1) GROUP BY source_path),
sums AS (SELECT source_path, sum(signed_amount) AS total FROM signed GROUP BY source_path)
SELECT source_path, opening_balance, closing_balance, CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(closing_balance - opening_balance - coalesce(total, 0) AS DECIMAL(38,2)) AS difference
FROM files LEFT JOIN sums USING (source_path)"""

CYCLE_CHANGES_AFTER_LOAD = f"""
WITH old AS (
  SELECT account_id, file_name, list(DISTINCT cycle_start ORDER BY cycle_start) FILTER (WHERE cycle_start IS NOT NULL) AS starts
  FROM ({BILLING_CYCLES}) GROUP BY ALL),
new AS (
  SELECT account_id, file_name, list(DISTINCT cycle_start ORDER BY cycle_start) FILTER (WHERE cycle_start IS NOT NULL) AS starts
  FROM ({_cycles_select(source=_COMBINED_SUMMARIES)}) GROUP BY ALL)
SELECT s.account_id, s.file_name, coalesce(old.starts, []) AS old_cycle_starts, coalesce(new.starts, []) AS new_cycle_starts
FROM (SELECT DISTINCT account_id, file_name FROM statement_summaries) s
LEFT JOIN old USING (account_id, file_name) LEFT JOIN new USING (account_id, file_name)
WHERE coalesce(old.starts, []) <> coalesce(new.starts, [])"""

SPEND_ROLLUP = f"""
SELECT grouping(account_id) = 0 AS by_account, grouping(product) = 0 AS by_product, grouping(month) = 0 AS by_month,
  account_id, product, month,
  CAST(coalesce(sum(-signed_amount) FILTER (WHERE signed_amount < 0), 0) AS DECIMAL(38,2)) AS debit_total,
  CAST(coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS DECIMAL(38,2)) AS credit_total,
  count(*) AS line_count
FROM (SELECT account_id, lower({_product('file_name')}) AS product, CAST(date_trunc('month', transaction_date) AS DATE) AS month, signed_amount
      FROM ({ALL_TRANSACTIONS}))
GROUP BY CUBE (account_id, product, month) HAVING count(*) > 0"""

ROLLING_90_DAY_SPEND = f"""
WITH charges AS (
  SELECT account_id, transaction_date AS day, sum(-signed_amount) AS spend
  FROM ({ALL_TRANSACTIONS}) WHERE transaction_date IS NOT NULL AND signed_amount < 0 GROUP BY ALL),
spans AS (
  SELECT last.account_id, last.day, CAST(sum(other.spend) AS DECIMAL(38,2)) AS spend
  FROM charges last JOIN charges other ON other.account_id = last.account_id AND other.day BETWEEN last.day - 89 AND last.day GROUP BY ALL)
SELECT account_id, max(spend) AS peak_spend, arg_min(day, (-spend, day)) AS last_day FROM spans GROUP BY account_id"""

PEAK_OPEN_INSTALLMENTS = f"""
WITH plans AS (
  SELECT row_number() OVER () AS plan, account_id, enrollment_date AS starts,
         CAST(enrollment_date + to_months(total_installments) AS DATE) AS ends
  FROM ({INSTALLMENT_PLAN_STATUS}) WHERE enrollment_date IS NOT NULL AND total_installments >= 1),
days AS (
  SELECT a.account_id, a.starts AS day, count(DISTINCT b.plan) AS opened
  FROM plans a JOIN plans b ON b.account_id = a.account_id AND a.starts >= b.starts AND a.starts < b.ends GROUP BY ALL)
SELECT account_id, max(opened) AS peak_plans, arg_min(day, (-opened, day)) AS peak_date FROM days GROUP BY account_id"""

# Charges count up and credits count down; a credit belongs to the charge before it at the same height.
REFUND_MATCHES = f"""
WITH lines AS (
  SELECT account_id, {_merchant('description')} AS merchant_key, CAST(abs(signed_amount) AS DECIMAL(18,2)) AS amount,
         transaction_date AS day, signed_amount > 0 AS credit
  FROM ({ALL_TRANSACTIONS}) WHERE transaction_date IS NOT NULL AND signed_amount <> 0),
heights AS (
  SELECT *, CAST(credit AS INTEGER) + sum(CASE WHEN credit THEN -1 ELSE 1 END) OVER (
    PARTITION BY account_id, merchant_key, amount ORDER BY day, credit ROWS UNBOUNDED PRECEDING) AS height
  FROM lines WHERE merchant_key IS NOT NULL),
paired AS (
  SELECT *, lag(CASE WHEN NOT credit THEN day END) OVER (PARTITION BY account_id, merchant_key, amount, height ORDER BY day, credit) AS charge_date
  FROM heights)
SELECT account_id, merchant_key, amount, day AS credit_date, charge_date FROM paired WHERE credit"""

STATEMENT_LOAD_DIFFERENCES = f"""
WITH copies AS (
  SELECT account_id, regexp_replace(file_name, ' \\([0-9]+\\)(\\.[^.]*)$', '\\1') AS statement_name, source_path
  FROM {_LOADED} WHERE account_id IS NOT NULL),
lines AS (
  SELECT source_path, transaction_date, value_date, description, signed_amount, count(*) AS n FROM ({EXTRACT_TRANSACTIONS}) GROUP BY ALL),
each_copy AS (
  SELECT DISTINCT c.account_id, c.statement_name, o.source_path, l.transaction_date, l.value_date, l.description, l.signed_amount
  FROM copies c JOIN lines l USING (source_path) JOIN copies o ON o.account_id = c.account_id AND o.statement_name = c.statement_name),
counted AS (
  SELECT e.*, coalesce(l.n, 0) AS line_count
  FROM each_copy e LEFT JOIN lines l ON l.source_path = e.source_path AND l.transaction_date IS NOT DISTINCT FROM e.transaction_date
    AND l.value_date IS NOT DISTINCT FROM e.value_date AND l.description IS NOT DISTINCT FROM e.description
    AND l.signed_amount IS NOT DISTINCT FROM e.signed_amount)
SELECT * FROM counted
WINDOW same_line AS (PARTITION BY account_id, statement_name, transaction_date, value_date, description, signed_amount)
QUALIFY min(line_count) OVER same_line < max(line_count) OVER same_line"""

STREAM_LANDING_VOLUME = """
SELECT CAST(date_trunc('hour', modified_at) AS TIMESTAMP) AS hour, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM landing_files GROUP BY ALL"""
