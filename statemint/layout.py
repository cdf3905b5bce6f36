"""Positions and markers of the statement sheet layout.

Positions are zero-based cell indexes within a sheet row. The defaults
describe the printed statement layout; pass another `SheetLayout` to the
extractors for a different issuer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell texts read as missing, as spreadsheet readers commonly do.
BLANK_TOKENS = ("", "N/A", "NA", "NULL", "null", "n/a", "nan", "NaN", "None", "#N/A")


@dataclass(frozen=True)
class TransactionLayout:
    transaction_date: int = 4
    value_date: int = 8
    description: int = 15
    amount: int = 33


@dataclass(frozen=True)
class SummaryLayout:
    label: int = 4
    value: int = 11
    # Output column -> sheet label (spaces already turned into '_'), matched ignoring case.
    known_labels: dict = field(default_factory=lambda: {
        "card_type": "Type_of_Credit_Card",
        "payment_due_date": "Payment_Due_Date",
        "card_limit": "Card_Limit",
        "available_credit_limit": "Available_Credit_Limit",
        "total_amount_due": "Total_Amount_Due",
    })


@dataclass(frozen=True)
class InstallmentLayout:
    merchant_name: int = 3
    enrollment_date: int = 6
    principal: int = 13
    interest: int = 18
    total: int = 22
    installment_no: int = 27
    total_installments: int = 35


@dataclass(frozen=True)
class SheetLayout:
    marker_pos: int = 15
    opening_marker: str = "OPENING BALANCE"
    closing_marker: str = "CLOSING BALANCE"
    blank_tokens: tuple = BLANK_TOKENS
    transaction: TransactionLayout = field(default_factory=TransactionLayout)
    summary: SummaryLayout = field(default_factory=SummaryLayout)
    installment: InstallmentLayout = field(default_factory=InstallmentLayout)

    def positions(self) -> list[int]:
        """Every cell position that an extractor reads, ascending."""
        t, s, i = self.transaction, self.summary, self.installment
        return sorted({self.marker_pos, t.transaction_date, t.value_date, t.description, t.amount, s.label, s.value, i.merchant_name,
                       i.enrollment_date, i.principal, i.interest, i.total, i.installment_no, i.total_installments})


DEFAULT_LAYOUT = SheetLayout()
