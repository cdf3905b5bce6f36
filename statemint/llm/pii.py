"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns are written so that a long run of one kind of character is read once:
# a match starts at the beginning of its run or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Characters of an IBAN, spaces aside: the countries that use this length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """An IBAN of exactly its country's length, in groups of four with or without spaces, so that it never takes in the next word."""
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    forms = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, countries in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?:{forms})(?![A-Za-z0-9])"


IBAN = _iban()

# Words near a span that make its kind more likely.
CONTEXT = {
    "email": r"(?i)mail|contact|write|reach",
    "ip": r"(?i)\bip\b|address|host|server",
    "card": r"(?i)card|visa|credit|debit|pay",
    "phone": r"(?i)phone|call|tel|mobile|fax",
    "iban": r"(?i)iban|account|bank|transfer",
    "national_id": r"(?i)\bssn\b|social|security|tax",
}
BEFORE = 40
LEAST_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    back = F.reverse(digits)

    def worth(k: Column) -> Column:
        d = F.substr(back, k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + worth(k)) % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 when divided by 97, its letters read as 10 to 35."""
    turned = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))

    def step(rest: Column, k: Column) -> Column:
        code = F.ascii(F.substr(turned, k, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _ip_parts(value: Column) -> Column:
    # Leading zeros don't count; more than three digits are over 255 in any case.
    return F.forall(F.split(value, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3)
                    & (F.coalesce(F.right(x, F.lit(3)).cast("int"), F.lit(0)) <= 255))


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)


#: kind: pattern, check of a match, score without context. Kinds under LEAST_SCORE need a context word.
KINDS = {
    "email": (EMAIL, lambda v: F.lit(True), 0.9),
    "ip": (IP, _ip_parts, 0.6),
    "card": (CARD, _card, 0.8),
    "phone": (PHONE, lambda v: F.length(_digits(v)).between(9, 15), 0.6),
    "iban": (IBAN, lambda v: mod_97(F.regexp_replace(v, " ", "")), 0.9),
    "national_id": (NATIONAL_ID, lambda v: F.lit(True), 0.3),
}


def _spans(text: Column, kind: str) -> Column:
    """The confirmed spans of one kind. The text between the matches gives their places."""
    pattern, holds, score = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        keep = F.when(pair["value"].isNotNull(), holds(pair["value"])).otherwise(False)
        return F.struct(F.coalesce(end, done["at"]).alias("at"), F.when(keep, F.concat(done["spans"], F.array(one))).otherwise(done["spans"]).alias("spans"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])

    def scored(one: Column) -> Column:
        first = F.greatest(one["start"] - BEFORE, F.lit(0))
        near = F.substr(text, first + 1, one["start"] - first)
        sure = F.lit(score) + F.when(near.rlike(CONTEXT[kind]), (1 - score) / 2).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), one["start"].alias("start"), one["end"].alias("end"), sure.alias("score"))

    spans = F.filter(F.transform(placed, scored), lambda one: one["score"] >= LEAST_SCORE)
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def personal_data(text: str = "text") -> Column:
    """The spans of personal data in a text: array of (kind, start, end, score), by kind, then start.

    Places count code points from 0, ends excluded. Spans of one kind never
    overlap; those of different kinds may. A null text has none. Cards pass the
    Luhn check, IBANs leave 1 modulo 97, address parts are at most 255, and
    national numbers count only after a word that speaks of them.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    return F.concat(*(_spans(value, kind) for kind in KINDS))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets; null texts stay null. Keeps all columns."""
    text = F.col("row.text")
    ordered = F.array_sort(F.transform(F.col("spans"), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(done: Column, one: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, F.greatest(one["start"] - done["at"], F.lit(0)))
        inside = one["start"] < done["at"]
        name = F.when(inside, "").otherwise(F.concat(F.lit("["), F.upper(one["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["at"], one["end"]).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    marked = docs.select(F.struct("*").alias("row"), personal_data().alias("spans"))
    new = F.when(F.size("spans") > 0, clean).otherwise(text)
    return marked.select(*(new.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
