"""Secrets in texts: values assigned to names that speak of secrets, and tokens of known shape.

Source code and configuration are read as assignments of literals to names. Constants
are followed: a literal counts by the most telling name that it reaches, whether
directly, through other names, or as part of a longer value.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# kind: pattern, least length, and the group which has to be that long.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12, 1),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18, 0),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16, 0),
}
PATTERN_SCORE = 0.8
LEAST_SCORE = 0.5
LEAST_LENGTH = 8

# A quoted string up to the end of its line, with what may stand before it in source code.
_QUOTED = r"""[A-Za-z$@]{0,2}(?:"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"|'[^'\\\n]*+(?:\\.[^'\\\n]*+)*+'|`[^`]*+`)"""
_BARE = r"""[^\s"'`,;<>(){}\[\]+]++(?:\{[^{}\s]*+\})?+"""
_TERM = rf"(?:{_QUOTED}|{_BARE})"
# A name, an optional type, a sign that assigns, and terms joined by signs of concatenation.
_ASSIGNMENT = re.compile(
    rf"""(?<![\w$.-])-{{0,2}}(?P<name>[A-Za-z_$][\w$.-]*+)["'\])]{{0,3}}[ \t]*+"""
    rf"""(?::[ \t]*+[A-Za-z_][\w.]*+[ \t]*+(?==))?"""
    rf"""(?:=>|:=|\+=|={{1,3}}|:(?!:)|>|,(?=[ \t]*["'`])|(?=["'`]))[ \t]*+"""
    rf"""(?P<value>{_TERM}(?:[ \t]*+(?:\+|\.\.?|&|\|\|)[ \t]*+{_TERM})*+)""", re.A)
_ONE_TERM = re.compile(rf"(?P<quoted>{_QUOTED})|(?P<bare>{_BARE})", re.A)
# A name inside a string: ${name}, $name, {name}, %(name)s.
_INSIDE = re.compile(r"(?:[$%#]?[{(]{1,2}[ \t]*+|\$)([A-Za-z_][\w.]*+)", re.A)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)

#: How likely a name that has this word holds a secret.
TELLING = {
    "password": 0.95, "passwd": 0.95, "pwd": 0.9, "passphrase": 0.95, "passcode": 0.9, "secret": 0.95, "secrets": 0.9,
    "credential": 0.9, "credentials": 0.9, "token": 0.85, "apikey": 0.95, "bearer": 0.8, "authorization": 0.8, "auth": 0.5,
    "key": 0.5, "api": 0.5, "private": 0.5, "access": 0.4, "signing": 0.5, "encryption": 0.5, "master": 0.4, "session": 0.3,
    "cookie": 0.5, "salt": 0.6, "pin": 0.5, "webhook": 0.5, "dsn": 0.5, "license": 0.3,
}
#: Words of names that describe a secret instead of holding it.
DESCRIBING = frozenset(
    "count description example expiry field file hint id label length limit max min name path placeholder policy prompt public size ttl type uri url".split())
_STAND_IN = re.compile(
    r"(?i)[x*.#_-]+|<.*>|.*\b(?:example|placeholder|dummy|redacted)\b.*|(?:change|replace|insert|enter|put)[ _-]?(?:me|this|it|here|your).*|"
    r"your[ _-].*|none|null|true|false|undefined", re.A)


def name_weight(name: str) -> float:
    """How likely a name holds a secret, from 0 to 1, by the words in it."""
    words = {part.lower() for part in _NAME_PARTS.findall(name)}
    harmless = math.prod(1 - TELLING.get(word, 0) for word in words)
    return (1 - harmless) * (0.3 if words & DESCRIBING else 1)


def value_weight(value: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: varied characters of several kinds, and no stand-in."""
    if len(value) < LEAST_LENGTH or _STAND_IN.fullmatch(value):
        return 0.0
    counts = Counter(value)
    bits = -sum(n * math.log2(n / len(value)) for n in counts.values())
    kinds = sum(any(map(test, counts)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum() and not c.isspace()))
    plain = 0.4 if kinds < 2 or any(map(str.isspace, counts)) or (not quoted and not any(map(str.isdigit, counts))) else 1
    # Twenty-five bits are about eight varied characters.
    return min(1.0, bits / 25) * plain * (0.5 if "://" in value and "@" not in value else 1)


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of the literals in a text that reach a telling name, ordered by place.

    A name stands for what was last assigned to it above; only its last part counts
    (`settings.KEY` is `KEY`). Work grows with the text's length: names are traced
    back once, from the last assignment to the first.
    """
    weights: list[float] = []
    uses: list[list[int]] = []
    literals: list[tuple[int, int, bool, int]] = []
    latest: dict[str, int] = {}
    for found in _ASSIGNMENT.finditer(text):
        used = []
        for term in _ONE_TERM.finditer(text, *found.span("value")):
            start, end = term.span()
            if term["quoted"]:
                start = start + re.search("[\"'`]", term["quoted"]).end()
                end -= 1
                names = _INSIDE.findall(text, start, end)
            else:
                names = [term["bare"], *_INSIDE.findall(text, start, end)]
                end = start + len(term["bare"].rstrip(".:!?"))
            known = [latest[last] for last in (name.rpartition(".")[2] for name in names) if last in latest]
            used += known
            if not known:
                literals.append((start, end, bool(term["quoted"]), len(weights)))
        latest[found["name"].rpartition(".")[2]] = len(weights)
        weights.append(name_weight(found["name"]))
        uses.append(used)
    for k in range(len(weights) - 1, -1, -1):
        for source in uses[k]:
            weights[source] = max(weights[source], weights[k])
    scored = ((start, end, weights[k] * value_weight(text[start:end], quoted)) for start, end, quoted, k in literals if weights[k] >= LEAST_SCORE)
    return [one for one in scored if one[2] >= LEAST_SCORE]


def secrets_in(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all secrets in a text, by start, then kind in the order of PATTERNS, literals last."""
    found = [(kind, *match.span(), PATTERN_SCORE) for kind, (pattern, least, group) in PATTERNS.items()
             for match in pattern.finditer(text) if len(match[group]) >= least]
    found += [("literal", *one) for one in assigned_literals(text)]
    order = [*PATTERNS, "literal"]
    return sorted(found, key=lambda one: (one[1], order.index(one[0])))


_FIELDS = ("kind", "start", "end", "score")
_SPANS = pa.list_(pa.struct(list(zip(_FIELDS, (pa.string(), pa.int64(), pa.int64(), pa.float64()), strict=True))))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(_FIELDS, one, strict=True)) for one in secrets_in(text.as_py() or "")] for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of secrets in each whole text, one row for each input row.

    A span has a kind, start and end (code points from 0, end exclusive) and a score.
    Kinds are `assign` (a plain name of a secret with a value of 12 characters or
    more), `access` (cloud access keys), `hex` (16 or more hexadecimal digits) and
    `literal` (a value that reaches a telling name in code or configuration). Spans of
    one kind never overlap; those of different kinds may. A null or empty text has
    none. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind:string,start:long,end:long,score:double>>")
