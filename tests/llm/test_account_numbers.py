"""Bank account numbers next to other upper-case words."""

from __future__ import annotations

from statemint.llm.pii import personal_data


def test_account_number_before_an_upper_case_word(spark):
    # The numbers are made-up samples with valid check digits.
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES9121000418450200051332", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    rows = [(n, f"Pay to {n}{after}") for n in numbers for after in (" BIC GEBABEBB", " EUR 100", " ABCD now", ".", "")]
    table = spark.createDataFrame(rows, "number string, text string")
    for r in table.select("number", "text", personal_data().alias("spans")).collect():
        assert [r.text[s.start : s.end] for s in r.spans if s.kind == "iban"] == [r.number]
