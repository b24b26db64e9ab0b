"""Personal data against the plain patterns, and what the labelers add. All names, addresses and
numbers are made up by the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from brewlens.llm import personal_data
from brewlens.llm.personal_data import KINDS, base_spans, spans_in, train

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def card(rng, size=16):
    digits = "".join(rng.choices("0123456789", k=size - 1))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def noise(rng):
    return "".join(rng.choices(["a", "x.y", "@", ".", "-", "+", " ", "1", "255", "256", "007", "(", ")", "é", "\n", "12",
                                "a@b.c", "_", "%", card(rng), "1.2.3.4", "+49 30 123456", "٣", " - "], k=rng.randint(1, 30)))


def test_plain_forms_match_their_patterns():
    rng, seen = random.Random(1), 0
    for _ in range(20_000):
        text = noise(rng)
        assert base_spans(text) == plain_spans(text), text
        seen += len(base_spans(text))
    assert seen > 20_000


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for text in ("x" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000, "1 (" * 100_000,
                 "a at " * 60_000, "a" * 300_000 + "@", "ab:" * 100_000):
        spans_in(text, train({}))
    assert time.perf_counter() - start < 20


def letters(rng, n):
    return " ".join("".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


def corpus(rng):
    """Texts with plain addresses and numbers, disguised ones, and numbers that are nobody's."""
    texts, hidden, harmless = [], [], []
    for _ in range(400):
        name, place = letters(rng, 1).replace(" ", ""), rng.choice(["org", "com", "de"])
        plain = [f"contact {name}@{name}.{place}", f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
                 f"card {card(rng)}", f"server {rng.randint(11, 99)}.2.{rng.randint(0, 255)}.9"]
        texts.append(f"{letters(rng, 9)} {rng.choice(plain)} {letters(rng, 9)}")
    for _ in range(60):
        name, place = letters(rng, 1).replace(" ", ""), rng.choice(["org", "com", "de"])
        hidden.append(f"{letters(rng, 5)}, e-mail {name} (at) {name} (dot) {place} {letters(rng, 5)}")
        hidden.append(f"{letters(rng, 5)}, phone ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {letters(rng, 5)}")
        number = card(rng)
        harmless.append(f"{letters(rng, 5)} order {number[:-1]}{(int(number[-1]) + 5) % 10} {letters(rng, 9)}")
        harmless.append(f"{letters(rng, 5)} serial no {rng.randint(10**8, 10**9)} {letters(rng, 9)}")
        harmless.append(f"they stayed at {name} and {letters(rng, 9)}")
    return texts, hidden, harmless


def test_labelers_add_disguised_data_only(spark):
    texts, hidden, harmless = corpus(random.Random(2))
    docs = spark.createDataFrame(list(enumerate(texts + hidden + harmless)), "doc_id long, text string")
    model = personal_data.train_on(docs)
    found = [len(spans_in(t, model)) for t in hidden]
    assert np.mean(np.array(found) == 1) >= 0.95
    assert np.mean([len(spans_in(t, model)) for t in harmless]) <= 0.02
    assert all(len([s for s in spans_in(t, model) if s[3]]) == 1 for t in texts)


def test_reliabilities_of_made_up_labelers():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    right = [0.95, 0.9, 0.8, 0.7, 0.5]
    votes = np.stack([np.where(rng.random(len(truth)) < r, truth, ~truth) * 2 - 1 for r in right], axis=1)
    rows, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, table = personal_data.estimate_reliabilities(rows, counts.astype(float), np.zeros(len(rows), bool))
    assert np.mean((chance[place.ravel()] > 0.5) == truth) > 0.95
    for k, r in enumerate(right):
        assert abs(table[k, 0, 2] - r) < 0.05 and abs(table[k, 1, 0] - r) < 0.05


def test_report(spark):
    texts = [None, "", "a@b.c 1.2.3.4 1.2.3.4", "é🍺 x@y.org", "+49 30 1234567, x@y.org", "+49 30 1234567, x@y.org"]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kind string, found int")
    for row in personal_data.span_report(docs).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))
    assert personal_data.span_report(docs.limit(0)).collect() == []
