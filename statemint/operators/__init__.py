"""DataFrame operators of the statement pipeline: extraction, cycles, ledgers, installments and reports."""
