"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find plain cases, which always count, and looser candidates: numbers
without a country code, addresses spelled out. Nobody labelled the candidates, so
labelers vote on each: its form (regex), a list of known beginnings or endings
(gazetteer) and the words before it (context). Expectation-maximisation over all
candidates estimates how reliable each labeler is, and from that how likely each
combination of votes is personal data. A naive Bayes classifier trained on these
soft labels, with the candidate's length and separators as further evidence, has
the last word.

Candidates are found and judged by column expressions. Only the counts of vote
combinations reach the driver: at most ``KINDS * 2 ** 5`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.quality import let, spare_name

KINDS = ("email", "ip", "card", "phone")

# The plain patterns. ``\G`` and the look-behinds only skip places where no
# leftmost match can begin, and possessive repeats only where nothing follows, so
# that long runs of digits or letters take linear time and no deep recursion.
PLAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every text with such a match contains, to skip the others quickly.
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Looser candidates, for the classifier: addresses spelled out, IPv6, card numbers with
# unusual separators, phone numbers without a country code.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]{1,63}){1,4}",
    "ip": (
        r"(?i)(?<![0-9a-z.:])(?:[0-9]{1,3}(?:\x20?[\[(](?:\.|dot)[\])]\x20?[0-9]{1,3}){3}"
        r"|(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})(?![0-9a-z:])"
    ),
    "card": (
        r"(?<![0-9A-Za-z.,/_-])(?:[0-9]{4}(?:(?:[./_\xA0–]|\x20-\x20|\x20\x20)[0-9]{4}){3}"
        r"|3[47][0-9]{2}(?:[./_\xA0–]|\x20-\x20|\x20\x20)[0-9]{6}(?:[./_\xA0–]|\x20-\x20|\x20\x20)[0-9]{5})(?![0-9A-Za-z_-])"
    ),
    "phone": r"(?<![0-9A-Za-z+.,-])(?:00[0-9]{1,3}[\x20-])?\(?0?[0-9]{2,4}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,5}(?![0-9A-Za-z-])",
}
#: A card's form is its check digit.
FORMS = {
    "email": r"(?i)^[a-z0-9._%+-]+\x20?[\[(]at[\])].*(?:\.|dot[\])]\x20?)[a-z]{2,}$",
    "ip": r"(?i)^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:[^0-9]+|$)){4}$|^(?=.*[0-9])[0-9a-f]+:.*:.*:",
    "phone": r"^(?:\(0?[0-9]{2,4}\)|00|0)",
}
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|de|fr|es|uk|eu|io|info)$",
    "ip": r"(?i)^(?:(?:10|127|172|192)[^0-9a-f:]|2[0-9a-f]{3}:|fe80:|f[cd][0-9a-f]{2}:)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:00(?:1|33|34|44|49)|\(?(?:0[1-9]|212|310|415|555|617|800))",
}
CONTEXT = {
    "email": r"(?i)(?:e-?mail|mail|contact|kontakt|correo|courriel|write|schreib)[^\n]{0,20}$",
    "ip": r"(?i)(?:\bip|address|adresse|dirección|host|server|servidor|serveur|gateway|login)[^\n]{0,20}$",
    "card": r"(?i)(?:card|credit|visa|amex|karte|tarjeta|carte|payment|zahlung|pago|paiement)[^\n]{0,20}$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|mobil|anruf|llam|appel|móvil)[^\n]{0,20}$",
}
VOTES = ("form", "listed", "context")
EVIDENCE = ("long", "bracketed")


def _no_spans() -> Column:
    return F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """(kind, start, end, value) of all leftmost, non-overlapping matches.

    Positions count characters. They follow from the lengths of the matches and
    of the stretches between them.
    """
    none = _no_spans()

    def placed(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def add(acc: Column, pair: Column) -> Column:
            begin = acc["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(
            F.slice(F.split(text, pattern), F.lit(1), F.size(found)),
            found,
            lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
        )
        return F.aggregate(pairs, start, add, lambda acc: acc["spans"])

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)),
    )


def _valid(span: Column, kind: str) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")

    def luhn(d: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(d, -i, F.lit(1)).cast("int")
            doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
            return total + F.when(i % 2 == 0, doubled).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), add) % 10 == 0

    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _check_of(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(span, kind)


def plain_spans(text: Column) -> Column:
    """All plain matches that pass the check of their kind, by start, then kind."""
    found = []
    for kind in KINDS:
        spans = F.filter(_matches(text, kind, PLAIN[kind]), _check_of(kind))
        found.append(F.when(F.contains(text, F.lit(MARKS[kind])), spans).otherwise(_no_spans()) if MARKS[kind] else spans)
    return F.array_sort(F.transform(F.concat(*found), _by_start))


def _by_start(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))


def loose_spans(text: Column, plain: Column) -> Column:
    """Candidates apart from all plain spans, with votes and further evidence."""
    found = []
    for kind in LOOSE:
        apart = F.filter(
            _matches(text, kind, LOOSE[kind]),
            lambda s: ~F.exists(plain, lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"])),
        )

        found.append(F.transform(apart, _votes_on(text, kind)))
    return F.concat(*found)


def _votes_on(text: Column, kind: str) -> Callable[[Column], Column]:
    def judged(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - 29, F.lit(1)), F.least(s["start"], F.lit(30)))
        return F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
            (s["value"].rlike(FORMS[kind]) if kind in FORMS else _valid(s, kind)).alias("form"),
            s["value"].rlike(GAZETTEER[kind]).alias("listed"),
            before.rlike(CONTEXT[kind]).alias("context"),
            (s["end"] - s["start"] >= 12).alias("long"),
            s["value"].rlike(r"[(\[]").alias("bracketed"),
        )

    return judged


@dataclass(frozen=True)
class SpanClassifier:
    """Which combinations of kind, votes and evidence are personal data."""

    accepted: frozenset[tuple]

    def accepts(self, span: Column) -> Column:
        key = F.concat_ws(",", span["kind"].cast("string"), *[span[n].cast("int").cast("string") for n in VOTES + EVIDENCE])
        return key.isin([",".join(str(int(v)) for v in combination) for combination in sorted(self.accepted)])


def learn_reliabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 30) -> list[float]:
    """How likely each combination of votes is true, by expectation-maximisation.

    ``counts`` has (votes, candidates). Labelers err independently; the start
    trusts each in 8 of 10 cases.
    """
    total = sum(n for _, n in counts)
    width = len(counts[0][0]) if counts else 0
    prior, hit, false_alarm = 0.5, [0.8] * width, [0.2] * width
    belief = []
    for _ in range(rounds):
        belief = []
        for votes, _n in counts:
            yes, no = prior, 1 - prior
            for vote, h, f in zip(votes, hit, false_alarm):
                yes *= h if vote else 1 - h
                no *= f if vote else 1 - f
            belief.append(yes / (yes + no))
        true = sum(b * n for b, (_, n) in zip(belief, counts))
        # One imagined candidate on each side keeps every rate inside (0, 1).
        prior = (true + 1) / (total + 2)
        for k in range(width):
            agreed = sum(b * n for b, (v, n) in zip(belief, counts) if v[k])
            voted = sum(n for v, n in counts if v[k])
            hit[k] = (agreed + 1) / (true + 2)
            false_alarm[k] = (voted - agreed + 1) / (total - true + 2)
    return belief


def learn_spans(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Train the classifier on the candidates of all texts; without any, it accepts none."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = (
        docs.select(whole.alias("text"))
        .where(reduce(or_, [F.col("text").rlike(pattern) for pattern in LOOSE.values()]))
        .select(F.explode(let(plain_spans(F.col("text")), lambda plain: loose_spans(F.col("text"), plain))).alias("s"))
        .groupBy(*[F.col(f"s.{n}").cast("int").alias(n) for n in ("kind", *VOTES, *EVIDENCE)])
        .count()
        .orderBy("kind", *VOTES, *EVIDENCE)
        .collect()
    )
    accepted = set()
    for kind in {r["kind"] for r in rows}:
        own = [(tuple(r[:-1]), r["count"]) for r in rows if r["kind"] == kind]
        belief = learn_reliabilities([(key[1 : 1 + len(VOTES)], n) for key, n in own])
        true = sum(b * n for b, (_, n) in zip(belief, own))
        false = sum(n for _, n in own) - true
        for key, _ in own:
            odds = math.log((true + 1) / (false + 1))
            for k in range(1, len(key)):
                same = [(b, n) for b, (other, n) in zip(belief, own) if other[k] == key[k]]
                yes, no = sum(b * n for b, n in same), sum((1 - b) * n for b, n in same)
                odds += math.log((yes + 1) / (true + 2)) - math.log((no + 1) / (false + 2))
            # A candidate that no labeler supports is never taken.
            if odds > 0 and any(key[1 : 1 + len(VOTES)]):
                accepted.add(key)
    return SpanClassifier(frozenset(accepted))


def find_personal(docs: DataFrame, classifier: SpanClassifier, text: str = "text") -> DataFrame:
    """``docs`` with ``plain`` and ``spans``; columns of these names are replaced.

    Both are arrays of (start, kind, end), by start, then kind: ``plain`` the
    matches of the plain patterns, ``spans`` those and what the classifier adds.
    ``kind`` is a place in ``KINDS``, positions count characters, and ``end`` is
    exclusive. Null text counts as empty and has no spans.
    """
    docs = docs.drop("plain", "spans")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def both(plain: Column) -> Column:
        if not classifier.accepted:
            return F.struct(plain.alias("plain"), plain.alias("spans"))
        added = F.transform(F.filter(loose_spans(whole, plain), classifier.accepts), _by_start)
        return F.struct(plain.alias("plain"), F.array_sort(F.concat(plain, added)).alias("spans"))

    found = spare_name(docs, "_found")
    return docs.withColumn(found, let(plain_spans(whole), both)).select(
        *[F.col(f"`{c}`") for c in docs.columns], f"{found}.plain", f"{found}.spans"
    )


def listed_spans(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``<email>``.

    Of spans that overlap, the first gives the name and all are covered.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        parts = F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(gap, F.get(names, s["kind"])))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), parts.alias("parts"))

    joined = F.aggregate(
        spans, start, add, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) == 0, text).otherwise(joined)
