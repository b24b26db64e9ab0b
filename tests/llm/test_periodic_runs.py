"""Runs of repeated words against a search of all periods. All texts are made up by the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from brewlens.llm import periodic_runs
from brewlens.llm.periodic_runs import MIN_ROUNDS, MIN_WORDS


def all_runs(words):
    """For each period q, the longest stretches in which words q apart are equal; of equal stretches
    the one with the smallest period counts."""
    found, n = {}, len(words)
    for q in range(1, n // MIN_ROUNDS + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(MIN_WORDS, MIN_ROUNDS * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def looping_text(rng):
    """Words from a small alphabet with stretches that go round, some of them inside others."""
    words = []
    for _ in range(rng.randint(1, 6)):
        inner = rng.choices("abc", k=rng.randint(1, 9))
        if rng.random() < 0.3:
            inner = inner * rng.randint(3, 12) + rng.choices("abcd", k=2)
        words += inner * rng.randint(1, 14) + inner[:rng.randint(0, len(inner))]
        words += rng.choices("abcdefgh", k=rng.randint(0, 12))
    return words


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(1)
    seen = 0
    for _ in range(600):
        words = looping_text(rng)
        expected = all_runs(words)
        assert periodic_runs.find_runs([w.encode() for w in words]) == expected, words
        seen += len(expected)
    assert seen > 600


def test_places_without_runs_are_left_out_of_the_trees():
    words = [str(i).encode() for i in range(5000)]
    looped = words[:2000] + words[100:110] * 4 + words[2000:]
    assert periodic_runs.recurring_stretches(words) == []
    assert sum(end - first for first, end in periodic_runs.recurring_stretches(looped)) < 100
    assert periodic_runs.find_runs(looped) == [(2000, 40, 10)]


def test_range_minima():
    rng = np.random.default_rng(2)
    for size in (1, 2, 31, 32, 33, 64, 65, 1000):
        values = rng.integers(0, 50, size)
        a, b = rng.integers(0, size, 300), rng.integers(0, size, 300)
        first, last = np.minimum(a, b), np.maximum(a, b)
        expected = [values[i:j + 1].min() for i, j in zip(first, last, strict=True)]
        assert periodic_runs.RangeMinimum(values).between(first, last).tolist() == expected


def test_report_of_every_text(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "go " * 100_000, " x y " * 30, "é🍺 ab\n" * 9]
    texts += ["\n".join(looping_text(rng)) for _ in range(40)] + ["a b " * 12, "a b " * 12]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(texts)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 100_000, 1)] if i == 4 else all_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        row = got[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == digest("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert row.collapsed_sha256 == digest(b" ".join(w for k, w in enumerate(words) if k not in dropped).decode())


def test_an_empty_table_gives_an_empty_report(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
