"""Document quality from the text and from the site it stands on.

A classifier reads each text and gives the probability that it is good. Sites add evidence:
the pages of a host, and of a section (first part of the path) on it, tend to be alike. With
few pages such an average says little, so it is shrunk: a host's towards the mean of all
documents, a section's towards its host's. How strongly follows from the data (empirical
Bayes): the less hosts differ beyond chance, the more a small one is shrunk. The log odds of
the text are then moved by the difference between the section's posterior and the global
mean. A document's own probability is left out of its site's averages.

The classifier is a logistic regression on counts of the text, fitted on a bounded sample of
labelled texts (``SAMPLE_PER_LABEL`` of each label, ``SAMPLE_CHARS`` characters of each). Every
text is scored whole, and all averages cover all documents.

Averages are grouped sums, combined before they are shuffled, and the join back to the
documents can be split by adaptive execution, so one host may hold any share of the rows.

Defined results: NULL and empty texts score as texts without words. A NULL or empty URL is a
host of its own. Without labels of both kinds every text has probability one half. One row is
returned for each input row, with repeated rows and ids; extra columns don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_duplicates import stored
from .rule_cascade import Text
from .samples import labelled_sample
from ..workers import on_batches

SAMPLE_PER_LABEL = 1500
SAMPLE_CHARS = 20_000
KEPT_FROM = 0.5
# Bounds of the pages' worth that shrinks an average, and of a text's probability.
LEAST_PRIOR, MOST_PRIOR = 2.0, 10_000.0
CERTAINTY = 0.001
# A site moves the log odds of a text by no more than this.
MOST_SHIFT = 2.0


def features(text: str | None) -> tuple[float, ...]:
    t = Text(text)
    n, chars = max(len(t.words), 1), max(t.word_chars, 1)
    return (1.0, min(math.log(n), 5.0), float(n < 10), min(10 * t.n_symbols / chars, 3.0),
            min(t.word_chars / n, 20.0) / 5, t.n_dup_lines / max(len(t.lines), 1),
            t.n_repeat_words / n)


def fit(rows: list[tuple[str, int]], steps: int = 50) -> np.ndarray:
    """Weights of the features by ridge logistic regression; none say one half."""
    x = np.array([features(text) for text, _ in rows]).reshape(-1, 7)
    y = np.array([label for _, label in rows], float)
    beta = np.zeros(7)
    if len(set(y)) < 2:
        return beta
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - y) + 0.5 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(7), slope)
    return beta


def text_quality(text: Column, weights: np.ndarray) -> Column:
    """The probability that each text is good."""
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            z = np.array([features(t) for t in texts]).reshape(-1, 7) @ weights
            yield pd.Series((1 / (1 + np.exp(-np.clip(z, -30, 30)))).clip(CERTAINTY, 1 - CERTAINTY))

    return on_batches(scores, "double", text)


def prior_strength(groups: DataFrame) -> float:
    """How many documents the shared mean is worth, from groups (n, total, squares).

    The variance between group means beyond what chance gives, set against the variance
    within groups (method of moments).
    """
    s = groups.agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.count("*"),
                   F.sum(F.col("total") ** 2 / F.col("n")), F.sum(F.col("n").cast("double") ** 2)).first()
    n, total, squares, count, between, sizes = (float(v or 0) for v in s)
    if count < 2 or n <= count:
        return MOST_PRIOR
    within = max(squares - between, 0.0) / (n - count)
    spread = (between - total**2 / n - (count - 1) * within) / (n - sizes / n)
    return min(max(within / spread, LEAST_PRIOR), MOST_PRIOR) if spread > 0 else MOST_PRIOR


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def with_site_evidence(scored: DataFrame) -> DataFrame:
    """Add host_quality, section_quality and quality to (doc_id, host, section, text_quality)."""
    p = F.col("text_quality")
    sums = [F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")]
    sections = stored(scored.groupBy("host", "section").agg(*sums), "sections")
    hosts = sections.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    everything = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = F.lit(0.5 if everything is None else everything)
    host_prior, section_prior = prior_strength(hosts), prior_strength(sections)
    site = sections.join(hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total")),
                         "host")
    each = scored.join(site.drop("squares"), ["host", "section"])
    host = (F.col("host_total") - p + mean * host_prior) / (F.col("host_n") - 1 + host_prior)
    each = each.withColumn("host_quality", host)
    section = ((F.col("total") - p + F.col("host_quality") * section_prior)
               / (F.col("n") - 1 + section_prior))
    each = each.withColumn("section_quality", section)
    shift = log_odds(F.col("section_quality")) - log_odds(mean)
    odds = log_odds(p) + F.greatest(F.lit(-MOST_SHIFT), F.least(F.lit(MOST_SHIFT), shift))
    return each.withColumn("quality", 1 / (1 + F.exp(-odds)))


def judge_pages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of each of ``docs`` (doc_id, url, text), learned from ``labels`` (doc_id, quality):
    doc_id, host, section, text_quality, host_quality, section_quality, quality, kept."""
    weights = fit([(row["text"], row["label"]) for row in
                   labelled_sample(docs, labels, "quality", SAMPLE_PER_LABEL, SAMPLE_CHARS)])
    address = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?([^/?#]*)(/[^/?#]*)?"
    url = F.coalesce("url", F.lit(""))
    scored = stored(docs.select(
        "doc_id", F.lower(F.regexp_extract(url, address, 1)).alias("host"),
        F.regexp_extract(url, address, 2).alias("section"),
        text_quality(F.col("text"), weights).alias("text_quality")), "text-quality")
    columns = ["doc_id", "host", "section", "text_quality", "host_quality", "section_quality", "quality"]
    return with_site_evidence(scored).select(*columns, (F.col("quality") >= KEPT_FROM).alias("kept"))
