"""Personal data in texts: mail addresses, network addresses, card and phone numbers.

What has the plain form of its kind, and passes its checks, always counts. Other spans may be
personal data too, such as ``jo (at) example (dot) org``, a phone number without country code or
a card number with a typing error. There are no labels for those, so labelers vote on every
candidate: the form, a gazetteer of known endings, issuers and calling codes, the words before the
span, its grouping, and the characters around it. Each votes for, against, or not at all.

Expectation maximisation over the votes of all candidates estimates how reliable each labeler is
for each kind. A logistic classifier then learns the resulting odds from the votes and the make-up
of the spans. Both need only the number of candidates for each combination of votes and make-up,
of which there are at most some thousands, whatever the size of the corpus.

Defined results: NULL and empty texts hold nothing. Places count characters, the end is exclusive.
Spans come by kind, then by place; added ones never overlap others. Rows are kept one for one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..workers import on_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
SURE = 0.9
LABELERS = 5
SPAN = "array<struct<kind:string,start:int,end:int,base:boolean>>"

# A digit run is entered at its first digit only, so that very long ones take linear time.
FIRST_DIGIT = r"[0-9](?<![0-9]{2})"
IP = re.compile(FIRST_DIGIT + r"[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(FIRST_DIGIT + r"(?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AT, DOMAIN = re.compile("@"), re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")

# Wider forms, whose matches the labelers judge.
DISGUISES = ("@", "dot", "DOT", "at)", "at]", "at}", "at>", "AT)", "AT]")
WIDE_AT = re.compile(r" ?[\[({<] ?(?:at|AT|@) ?[\])}>] ?| (?:at|AT) | @ ?|@ ")
WIDE_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?: ?[\[({<] ?(?:dot|DOT|\.) ?[\])}>] ?| (?:dot|DOT) |\.)[A-Za-z0-9-]++)+")
WIDE_IP = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"
                     r"|[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])")
WIDE_NUMBER = re.compile(FIRST_DIGIT + r"(?:[ ().-]{0,2}[0-9])+")

# Gazetteers: endings of mail domains, first digits of card issuers, and calling codes.
DOMAIN_ENDINGS = set("com org net edu gov info biz io me co eu de at ch fr es it nl be pl uk ie us ca au nz in jp cn "
                     "br mx ar se no dk fi pt gr cz ru tr za".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|62")
CALLING = re.compile(r"00[1-9]|0[1-9]|1?[2-9][0-9]{2}[2-9]")
CUES = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|courriel|correo|kontakt|reach)\b", re.IGNORECASE),
    "ip": re.compile(r"\b(?:ip|host|address|adresse|server|login|client)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(?:tel|phone|call|fax|mobile|cell|telefon|t[ée]l[ée]phone|tel[ée]fono|whatsapp)\b",
                        re.IGNORECASE),
}
OTHER_NUMBERS = re.compile(r"\b(?:order|invoice|isbn|issn|version|part|item|no|nr|id|total|page|serial|token|rfc)\b",
                           re.IGNORECASE)
CONTEXT_CHARS = 30


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    traits: str


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit confirms the others: every second one from the end is doubled."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mail_spans(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap, found from the sign between name and domain."""
    done = 0
    for sign in at.finditer(text):
        if sign.start() < done:
            continue
        before = text[done:sign.start()]
        name = len(before) - len(before.rstrip(LOCAL))
        place = domain.match(text, sign.end()) if name else None
        if place:
            yield sign.start() - name, place.end()
        done = place.end() if place else sign.start()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain forms that pass their checks, by kind and place."""
    found = [("email", *span) for span in mail_spans(text, AT, DOMAIN)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


def votes_on(kind: str, span: str, before: str, after: str, base: bool) -> list[int]:
    """The labelers' votes: 1 for personal data, -1 against, 0 for none."""
    digits = digits_of(span)
    parts = [len(p) for p in re.findall("[0-9]+", span)]
    form = {"card": 1 if passes_luhn(digits) else -1, "email": 1 if "@" in span or "(" in span or "[" in span else 0,
            "phone": 1 if span[0] in "+(" else 0, "ip": 1}[kind] if digits or kind == "email" else 0
    known = {"email": span.rpartition(" ")[2].rpartition(".")[2].lower() in DOMAIN_ENDINGS,
             "ip": not re.match(r"0|10\D|127\D|192\D+168\D|2[3-9]\d", span),
             "card": bool(ISSUERS.match(digits)), "phone": span[0] == "+" or bool(CALLING.match(digits))}[kind]
    cue, other = CUES[kind].search(before), OTHER_NUMBERS.search(before)
    grouped = {"email": "." in span or "dot" in span.lower(), "ip": True,
               "card": parts in ([4, 4, 4, 4], [4, 6, 5], [16]), "phone": 2 <= len(parts) <= 5 and max(parts) <= 5}[kind]
    around = (before[-1:] + after[:1]).strip(" \n\t,;:()[]<>\"'.!?")
    return [1 if base else form, 1 if known else -1, 1 if cue else -1 if other else 0, 1 if grouped else -1,
            -1 if around else 0]


def traits_of(kind: str, text: str, start: int, end: int, base: bool) -> str:
    """Votes on a span and its make-up, as one of a bounded number of combinations."""
    span = text[start:end]
    votes = votes_on(kind, span, text[max(0, start - CONTEXT_CHARS):start], text[end:end + 1], base)
    marks = "".join(sorted({c for c in span if c in " .-()[]"}))
    size = min(len(digits_of(span)), 20)
    return "|".join([kind, "base" if base else "wide", "".join("-0+"[v + 1] for v in votes), str(size), marks])


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[Candidate]:
    """Spans of the wider forms that overlap no others."""
    wide = [("email", *span) for span in mail_spans(text, WIDE_AT, WIDE_DOMAIN)] if any(
        sign in text for sign in DISGUISES) else []
    if ":" in text or ".]" in text or ".)" in text:
        wide += [("ip", *m.span()) for m in WIDE_IP.finditer(text)]
    for m in WIDE_NUMBER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        digits = len(digits_of(m[0]))
        start = m.start() - (m.start() > 0 and text[m.start() - 1] == "(" and ")" in m[0])
        if 13 <= digits <= 19:
            wide.append(("card", start, m.end()))
        elif 7 <= digits <= 12:
            wide.append(("phone", start, m.end()))
    found, spans = [], sorted((start, end) for _, start, end in taken)
    starts, reach = [s for s, _ in spans], np.maximum.accumulate([e for _, e in spans] or [0])
    last = 0
    for start, end, kind in sorted((s, e, k) for k, s, e in wide):
        before = int(np.searchsorted(starts, end)) - 1
        if start >= last and (before < 0 or reach[before] <= start):
            found.append(Candidate(kind, start, end, traits_of(kind, text, start, end, False)))
            last = end
    return found


class SpanModel(NamedTuple):
    """The classifier's probability for each combination of traits that the corpus has."""
    chances: dict[str, float]
    reliabilities: dict[str, np.ndarray]


# What is expected of any labeler, as this many made-up examples: chances of a vote against, of
# none and for, on personal data and on other spans.
EXPECTED = np.array([[0.05, 0.35, 0.6], [0.4, 0.5, 0.1]])
EXPECTED_WEIGHT = 20.0


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray, known: np.ndarray,
                           rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over vote combinations (rows, each as often as ``counts``). Returns
    the chance of each to be personal data, and the labelers' vote chances: labeler, truth, vote.
    ``known`` rows are personal data for certain."""
    chance = np.where(known, 1.0, np.clip(0.5 + votes.mean(axis=1), 0.05, 0.95))
    table = np.zeros((LABELERS, 2, 3))
    for _ in range(rounds):
        weights = np.stack([chance, 1 - chance]) * counts
        for k in range(LABELERS):
            seen = np.stack([weights[:, votes[:, k] == v].sum(axis=1) for v in (-1, 0, 1)], axis=1)
            table[k] = seen + EXPECTED_WEIGHT * EXPECTED
            table[k] /= table[k].sum(axis=1, keepdims=True)
        # The share of personal data among spans that aren't known to be.
        open_ = ~known
        share = ((chance * counts)[open_].sum() + 1) / (counts[open_].sum() + 2)
        odds = np.log(share / (1 - share)) + sum(
            np.log(table[k, 0, votes[:, k] + 1] / table[k, 1, votes[:, k] + 1]) for k in range(LABELERS))
        chance = np.where(known, 1.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return chance, table


def fit_classifier(x: np.ndarray, y: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft labels ``y`` by Newton steps with a small ridge."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - y)) + weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(seen: dict[str, int]) -> SpanModel:
    """Fit on the number of spans with each combination of traits."""
    chances, reliabilities = {}, {}
    for kind in KINDS:
        own = sorted(t for t in seen if t.startswith(f"{kind}|"))
        if not own:
            continue
        parts = [t.split("|") for t in own]
        votes = np.array([["-0+".index(v) - 1 for v in p[2]] for p in parts])
        counts = np.array([seen[t] for t in own], float)
        known = np.array([p[1] == "base" for p in parts])
        chance, reliabilities[kind] = estimate_reliabilities(votes, counts, known)
        # Votes for and against, the number of digits and each separator, and a constant.
        marks = sorted({f"digits {p[3]}" for p in parts} | {m for p in parts for m in p[4]})
        make_up = np.array([[f"digits {p[3]}" == m or m in p[4] for m in marks] for p in parts], float)
        x = np.hstack([votes == 1, votes == -1, 0.3 * make_up.reshape(len(parts), -1), np.ones((len(parts), 1))])
        fitted = fit_classifier(x, chance, counts)
        scores = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        chances |= dict(zip(own, scores.tolist(), strict=True))
    return SpanModel(chances, reliabilities)


def train_on(docs: DataFrame) -> SpanModel:
    """Fit on the candidates in every text of ``docs``."""
    def traits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                text = text or ""
                base = base_spans(text)
                found.append([traits_of(k, text, s, e, True) for k, s, e in base]
                             + [c.traits for c in candidates(text, base)])
            yield pd.Series(found, dtype=object)

    each = docs.select(F.explode(on_batches(traits, "array<string>", F.col("text"))).alias("traits"))
    return train({r["traits"]: r["n"] for r in each.groupBy("traits").agg(F.count("*").alias("n")).collect()})


def spans_in(text: str | None, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """kind, start and end of all personal data, and whether it has the plain form."""
    text = text or ""
    base = base_spans(text)
    added = [(c.kind, c.start, c.end, False) for c in candidates(text, base) if model.chances.get(c.traits, 0) >= SURE]
    found = [(*span, True) for span in base] + added
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_spans(text: Column, model: SpanModel) -> Column:
    """The spans of personal data in each text: array<struct<kind, start, end, base>>."""
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in spans_in(t, model)]
                             for t in texts], dtype=object)

    return on_batches(searched, SPAN, text)


def span_report(docs: DataFrame) -> DataFrame:
    """Per document, how many spans of each kind have the plain form, their digest, and all spans."""
    found = docs.select("doc_id", personal_spans(F.col("text"), train_on(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document."""
    return span_report(spark.read.parquet(table_path(root, "documents")))
