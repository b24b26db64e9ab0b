"""Quality rules as a short-circuit cascade.

Every text gets its base counts: words, symbols, repeated lines and words in repeated
passages. Texts that fail the base limits are rejected. The others go through further
rules, one after the other, until one rejects. All rules must pass, so their order never
changes a verdict, only its price: the order comes from a sample of texts, on which each
rule's running time and rejections are measured as they will be: on texts that pass the base
limits and the rules before, whose base counts exist already. Rules that reject most per second
come first.

The sample has at most ``SAMPLE_TEXTS`` texts of ``SAMPLE_CHARS`` characters; all counts and
verdicts cover whole texts.

Defined results: a NULL text has no words, so it fails the base limits, as an empty one
does. Rows are kept one for one, with repeated rows; other columns stay as they are.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .language_id import has_letter
from ..workers import on_batches

SAMPLE_TEXTS = 500
SAMPLE_CHARS = 20_000
PASSAGE_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
CONTINUATION = bytes(range(0x80, 0xC0))


class Text:
    """A text and its counts, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space."""
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: bytes that don't continue a character."""
        return len(b"".join(self.words).translate(None, CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data.translate(None, NOT_SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [x for x in self.data.split(b"\n") if x and not x.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in passages of PASSAGE_WORDS words that the text has twice or more."""
        n = len(self.words) - PASSAGE_WORDS + 1
        if n < 2:
            return 0
        word, _ = pd.factorize(np.array(self.words, dtype=object))
        passage = word[:n].astype(np.int64)
        for k in range(1, PASSAGE_WORDS):  # number the passages of k + 1 words exactly
            passage, _ = pd.factorize(passage * len(word) + word[k:n + k])
        again = np.bincount(passage)[passage] > 1
        inside = np.zeros(len(word), bool)
        for k in range(PASSAGE_WORDS):
            inside[k:n + k] |= again
        return int(inside.sum())

    @property
    def counts(self) -> tuple[int, ...]:
        """The base counts."""
        return len(self.words), self.word_chars, self.n_symbols, self.n_dup_lines, self.n_repeat_words

    @property
    def base_failed(self) -> bool:
        n = len(self.words)
        return n < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * n


def many_symbols(text: Text) -> bool:
    """More than one symbol for every ten characters of words."""
    return 10 * text.n_symbols > text.word_chars


def many_repeated_lines(text: Text) -> bool:
    """More than three of ten lines stood earlier in the text."""
    return 10 * text.n_dup_lines > 3 * len(text.lines)


def odd_word_length(text: Text) -> bool:
    """Words of under 2 or over 20 characters on average."""
    return not 2 * len(text.words) <= text.word_chars <= 20 * len(text.words)


def few_letters(text: Text) -> bool:
    """Over four of ten words have no letter."""
    words = text.data.decode("utf-8", "replace").split()
    return 10 * sum(not has_letter(w) for w in words) > 4 * len(words)


def shouting(text: Text) -> bool:
    """More than half of the ASCII letters are capitals."""
    capitals = sum(text.data.count(bytes([c])) for c in range(65, 91))
    small = sum(text.data.count(bytes([c])) for c in range(97, 123))
    return capitals > small


RULES: tuple[Callable[[Text], bool], ...] = (
    many_symbols, many_repeated_lines, odd_word_length, few_letters, shouting)


def by_rejections_per_cost(texts: list[str], rules=RULES, clock=time.perf_counter) -> list[Callable]:
    """The rules, always next the one that rejects most per second of what is left."""
    left = [t for t in map(Text, texts) if t.counts and not t.base_failed]
    ordered, waiting = [], list(rules)

    def worth(rule: Callable[[Text], bool]) -> float:
        start = clock()
        rejected = sum(map(rule, left))
        return (rejected + 0.5) / max(clock() - start, 1e-9)

    while waiting:
        best = max(waiting, key=worth)
        waiting.remove(best)
        ordered.append(best)
        left = [t for t in left if not best(t)]
    return ordered


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean")


def verdict(text: str | None, rules: list[Callable[[Text], bool]]) -> tuple:
    """Base counts, whether these fail, and whether the text is kept."""
    t = Text(text)
    return (*t.counts, t.base_failed, not t.base_failed and not any(rule(t) for rule in rules))


def judged(text: Column, rules: list[Callable[[Text], bool]]) -> Column:
    """struct of base counts and verdict for each text."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([verdict(t, rules) for t in texts], columns=names)

    return on_batches(verdicts, MEASURES, text)


def ordered_rules(docs: DataFrame) -> list[Callable[[Text], bool]]:
    """RULES in the order that pays best on a sample of ``docs`` (doc_id, text)."""
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    texts = (docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
                 .join(F.broadcast(ids.distinct()), "doc_id").limit(SAMPLE_TEXTS).collect())
    return by_rejections_per_cost([row["text"] for row in texts])


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = docs.select("doc_id", judged(F.col("text"), ordered_rules(docs)).alias("found"))
    return found.select("doc_id", "found.*")
