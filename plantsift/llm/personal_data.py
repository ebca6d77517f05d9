"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantsift.llm.expressions import let, running_starts, total

# Stands around matches while they are cut out; in texts, its neighbour replaces it.
MARK, INSTEAD = "﷐", "﷑"
NEAR = 60


class Kind(NamedTuple):
    """``pattern`` is written so that Java never backtracks over a long run. ``score`` is what a span has
    without a word of ``context`` among the 60 characters before it; such a word adds 0.3."""

    name: str
    pattern: str
    score: float
    context: str


# Length of an account number by country. Codes that aren't listed may have any length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())
_OTHER_ACCOUNTS = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"

# Letters, digits and marks before an @ start a span only where the run starts or the last span ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS}|{_OTHER_ACCOUNTS})(?![A-Za-z0-9])", 0.7, "iban|account|bank|transfer"),
    Kind("local_phone", r"(?<![0-9+.()-])(?<![0-9)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.3, "phone|call|tel|mobile|fax"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security"),
)
LEAST_SCORE = 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def part(c: Column, k: Column) -> Column:
        value = c.cast("long") * F.when(k % 2 == 1, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)
    return total(F.transform(F.split(F.reverse(digits), ""), part)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces has the remainder 1: its first four characters go last, letters count from 10."""
    value = lambda c: F.conv(c, 36, 10).cast("long")
    step = lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0).cast("long"), step) == 1


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return text.rlike(rf"\A{part}(?:\.{part}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod_97(F.replace(text, F.lit(" "), F.lit("")))
    if kind == "social_security":
        return ~text.rlike("^(?:000|666|9)|-00-|-0000$")
    return F.lit(True)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Spans of one kind: leftmost, not overlapping, confirmed. Positions count code points."""
    marked = F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK)

    def cut(parts: Column) -> Column:
        def span(start: Column, k: Column) -> Column:
            found = F.get(parts, k)
            # Of two parts one is a match and has text, so these hold the NEAR characters before the span.
            before = F.array_join(F.slice(parts, F.greatest(k - 2 * NEAR, F.lit(0)) + 1, F.least(k, F.lit(2 * NEAR))), "")
            near = F.lower(F.right(before, F.lit(NEAR))).rlike(rf"\b(?:{kind.context})")
            score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
            return F.when((k % 2 == 1) & _valid(kind.name, found), F.struct(
                start.alias("start"), F.lit(order).alias("order"), (start + F.length(found)).alias("end"),
                F.lit(kind.name).alias("kind"), found.alias("text"), score.alias("score"),
            ))
        starts = running_starts(F.transform(parts, lambda part: F.length(part).cast("long")))
        return F.filter(F.transform(starts, span), lambda s: s.isNotNull() & (s["score"] >= LEAST_SCORE))

    return let(marked, lambda parts: F.when(F.size(parts) > 1, cut(parts)).otherwise(F.array().cast(SPANS)))


SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string,text:string,score:double>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``, sorted by start and then by the order of KINDS; null texts have none.

    Different kinds may overlap. Email, ip, card and phone spans that pass their check always stay.
    """
    text = F.translate(F.coalesce("text", F.lit("")), MARK, INSTEAD)
    found = docs.withColumn("text", text)
    spans = F.concat(*(_spans(F.col("text"), k, kind) for k, kind in enumerate(KINDS)))
    return found.withColumn("spans", F.sort_array(spans)).drop("text")


def spell(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
