"""Licence notices in texts, by ordered signature rules behind a keyword filter."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Rule(NamedTuple):
    """A signature over lower-case words joined by single spaces. Texts without the keyword skip it."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


# Full wording of a grant or condition: strong evidence.
WORDING = [
    ("mit-0", "without restriction", r"permission is hereby granted free of charge to any person obtaining a copy .{0,120}?"
     r"deal in the software without restriction .{0,250}? to do so the software is provided"),
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "sublicense", r"to use copy modify merge publish distribute sublicense and or sell copies"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("apache-2.0", "in compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "www apache org", r"www apache org licenses license 2 0"),
    ("gpl", "free software foundation", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "lesser", r"under the terms of the gnu lesser general public license"),
    ("agpl", "affero", r"under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla public", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("bsl-1.0", "boost", r"boost software license version 1 0"),
    ("wtfpl", "what the", r"do what the \w+ you want to public license"),
    ("proprietary", "all rights", r"all rights reserved"),
    ("proprietary", "confidential", r"confidential and proprietary"),
]

# Licences known by name: label stem, name as words, versions.
NAMED = [
    ("gpl", "gnu general public license", ("1", "2", "3")),
    ("lgpl", "gnu lesser general public license", ("2 1", "3")),
    ("lgpl", "gnu library general public license", ("2",)),
    ("agpl", "gnu affero general public license", ("3",)),
    ("gfdl", "gnu free documentation license", ("1 1", "1 2", "1 3")),
    ("apache", "apache license", ("1 0", "1 1", "2 0")),
    ("apache", "apache software license", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla public license", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse public license", ("1 0", "2 0")),
    ("cddl", "common development and distribution license", ("1 0", "1 1")),
    ("cpl", "common public license", ("1 0",)),
    ("eupl", "european union public licence", ("1 0", "1 1", "1 2")),
    ("artistic", "artistic license", ("1 0", "2 0")),
    ("osl", "open software license", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic free license", ("1 1", "1 2", "2 0", "2 1", "3 0")),
    ("ofl", "sil open font license", ("1 0", "1 1")),
    ("bsl", "boost software license", ("1 0",)),
    ("zpl", "zope public license", ("1 1", "2 0", "2 1")),
    ("psf", "python software foundation license", ("2",)),
    ("php", "php license", ("3 0", "3 01")),
    ("ecl", "educational community license", ("1 0", "2 0")),
    ("ms-pl", "microsoft public license", ()),
    ("ms-rl", "microsoft reciprocal license", ()),
    ("mit-0", "mit no attribution", ()),
    ("mit", "mit license", ()),
    ("isc", "isc license", ()),
    ("zlib", "zlib license", ()),
    ("bsd-2-clause", "2 clause bsd license", ()),
    ("bsd-2-clause", "bsd 2 clause license", ()),
    ("bsd-3-clause", "3 clause bsd license", ()),
    ("bsd-3-clause", "bsd 3 clause license", ()),
    ("0bsd", "zero clause bsd license", ()),
    ("bsd", "bsd license", ()),
    ("unlicense", "the unlicense", ()),
    ("wtfpl", "wtfpl", ()),
    ("cc0", "cc0", ("1 0",)),
]

CREATIVE_COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv\\w*", "by-nc": "attribution non ?commercial",
                    "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv\\w*"}
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def signature_rules() -> list[Rule]:
    """All rules, in order: wordings, then names with a version, short forms, and bare names."""
    rules = [Rule(label, keyword, pattern, 3, 1.0) for label, keyword, pattern in WORDING]
    for stem, name, versions in NAMED:
        short = stem.replace("-", " ")
        cited = rf"(?:license|licensed under|spdx license identifier) (?:the )?{short}"
        for version in versions:
            number = version if " " in version else f"{version}(?: 0)?"
            label = f"{stem}-{version.replace(' ', '.')}"
            rules.append(Rule(label, name, rf"{name} (?:version |v )?{number}", 2, 0.9))
            rules.append(Rule(label, name, rf"version {number} of the {name}", 2, 0.9))
            rules.append(Rule(label, f" {short}", rf"{cited} ?v?{number}", 2, 0.8))
        if not versions:
            rules.append(Rule(stem, f" {short}", cited, 2, 0.8))
        rules.append(Rule(stem, name, name, 1, 0.7))
    for short, name in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            label = f"cc-{short}-{version.replace(' ', '.')}"
            rules.append(Rule(label, "creative commons", rf"creative commons {name} {version}", 2, 0.9))
            rules.append(Rule(label, "cc ", rf"cc {short.replace('-', ' ')} {version}", 2, 0.8))
        rules.append(Rule(f"cc-{short}", "creative commons", rf"creative commons {name}", 1, 0.7))
    return rules


# Lower case for A-Z; everything in ASCII but digits and letters parts words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Scanner:
    """Finds all phrases and rules in one text."""

    def __init__(self, rules: list[Rule]):
        self.rules: dict[bytes, list] = {}
        for order, rule in enumerate(rules):
            self.rules.setdefault(rule.keyword.encode(), []).append((order, rule, re.compile(rf"(?<= ){rule.pattern}(?= )".encode())))

    def scan(self, text: str) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
        """Number of words, and detections (label, first word, end word, score, whether a phrase), ordered by place."""
        words = text.encode().translate(_WORDS).split()
        joined = b" " + b" ".join(words) + b" "
        found = []
        for phrase, label in PHRASES.items():
            wanted, at = f" {phrase} ".encode(), joined.find(f" {phrase} ".encode())
            while at >= 0:
                first = joined.count(b" ", 0, at)
                found.append((label, first, first + phrase.count(" ") + 1, 0.7, True))
                at = joined.find(wanted, at + 1)
        hits = []
        for keyword, rules in self.rules.items():
            if keyword in joined:
                hits += [(-rule.priority, order, m.start(), m.end(), rule) for order, rule, pattern in rules for m in pattern.finditer(joined)]
        kept: list[tuple[int, int]] = []
        for _, _, start, end, rule in sorted(hits, key=lambda hit: hit[:4]):
            # A detection inside one of a higher or earlier rule says nothing more.
            if not any(a <= start and end <= b for a, b in kept):
                kept.append((start, end))
                first = joined.count(b" ", 0, start) - 1
                found.append((rule.label, first, first + joined.count(b" ", start, end) + 1, rule.score, False))
        return len(words), sorted(found, key=lambda x: (x[1], x[2], x[0]))


_DETECTIONS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64()), ("phrase", pa.bool_())]))


def _scan(rules: list[Rule]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                n, detections = scanner.scan(text.as_py() or "")
                counts.append(n)
                found.append([dict(zip(("label", "first_word", "end_word", "score", "phrase"), one, strict=True)) for one in detections])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, _DETECTIONS)], ["doc_id", "n_words", "detections"])
    return scan


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """doc_id, n_words and the licence detections of each whole text, one row for each input row.

    A detection has a label, its first word and the word after its last (from
    0), a score, and whether it is one of the plain PHRASES, which always count.
    Rules apply by priority, then in order; a detection that lies inside an
    earlier one is dropped. A null or empty text has no words and no detections.
    Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(rules or signature_rules()),
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
        "detections array<struct<label:string,first_word:long,end_word:long,score:double,phrase:boolean>>")
