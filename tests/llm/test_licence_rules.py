"""Every licence rule finds a text made from its own pattern, and short forms are known."""

from __future__ import annotations

import re

import pytest

from statemint.llm.licenses import Scanner, signature_rules


def _sample(pattern: str) -> str:
    """A text that the pattern describes: first choices, no options, x for any character."""
    pattern = re.sub(r"\(\?:[^()|]*\)\?", "", pattern)
    pattern = re.sub(r"\(\?:([^()|]*)\|[^()]*\)", r"\1", pattern)
    return re.sub(r"\\w[+*]|\.\{\d+,\d+\}\?", "x", pattern).replace(" ?", " ").replace("v?", "").replace("$", "")


def test_every_rule_matches_its_sample():
    missed = [rule for rule in signature_rules() if not any(found[0] == rule.label and not found[4] for found in Scanner([rule]).scan(_sample(rule.pattern))[1])]
    assert not missed


@pytest.mark.parametrize(("text", "label"), [
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: MIT-0", "mit-0"), ("SPDX-License-Identifier: ISC", "isc"),
    ("SPDX-License-Identifier: Zlib", "zlib"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"), ("SPDX-License-Identifier: Unlicense", "unlicense"),
    ("SPDX-License-Identifier: GPL-2.0-only", "gpl-2"), ("Licensed under GPLv3.", "gpl-3"), ("licensed under the LGPLv2.1+", "lgpl-2.1")])
def test_short_forms(text, label):
    assert {found[0] for found in Scanner(signature_rules()).scan(text)[1]} == {label}


def test_mit_without_attribution():
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
             '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
             "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
    scanner = Scanner(signature_rules())
    assert {found[0] for found in scanner.scan(f"{grant}. THE SOFTWARE IS PROVIDED AS IS")[1]} == {"mit-0"}
    assert {found[0] for found in scanner.scan(f"{grant}, subject to the following conditions: ... THE SOFTWARE IS PROVIDED AS IS")[1]} == {"mit"}
