"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes, counted on labelled
texts and then frozen. A byte's code length in a language follows from the longest
context known there; a byte that never followed it is reached by escaping to shorter
contexts, and at last to 8 bits for any byte. A text belongs to the language that codes
all its bytes in the fewest bits.

Because the counts are frozen, a code length depends only on the last three bytes and the
next one. Training writes these lengths into one table for all languages, so scoring a
text is a table look-up for each byte, with no limit on its length.

Training uses a bounded sample (``SAMPLE_PER_LANGUAGE`` texts of each language,
``SAMPLE_CHARS`` characters of each); every text is scored whole.

Defined results: NULL texts and texts without a letter are ``und`` with score 0, as is
every text when no labelled text exists. Of languages with equal length the first by name
wins. Rows are kept one for one, with repeated rows and ids; extra columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .samples import labelled_sample, learns_from
from ..workers import on_batches

SAMPLE_PER_LANGUAGE = 300
SAMPLE_CHARS = 20_000
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
# What stands before the first byte of every text.
START = b"\n\n\n"
BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``classes`` numbers the bytes seen in training from 1, all others are 0; ``nodes``
    gives three such numbers their longest known context; ``bits`` has a row for each
    context and next byte, with the code length in every language."""

    languages: tuple[str, ...]
    classes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


def has_letter(text: str) -> bool:
    """Whether any character is a letter; some that stand for numbers, as \u00bd, look like one."""
    return any(m[0].isalpha() for m in LETTER.finditer(text))


def encoded(text: str) -> bytes:
    return START + text.lower().encode("utf-8", "replace")


def next_probabilities(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Rows: contexts, columns: next bytes. Bytes that never followed a context share its
    escape probability by their probability after the shorter context."""
    total = counts.sum(1, keepdims=True)
    distinct = (counts > 0).sum(1, keepdims=True)
    escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
    return np.where(counts > 0, counts / np.maximum(total + distinct, 1), escape * shorter)


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """Freeze the context trees of all languages into one table."""
    languages = tuple(sorted(samples))
    data = [np.frombuffer(b"".join(map(encoded, samples[x])), np.uint8) for x in languages]
    seen = np.unique(np.concatenate([*data, np.frombuffer(START, np.uint8)]))
    size = len(seen) + 1
    classes = np.zeros(256, np.int64)
    classes[seen] = np.arange(1, size)

    coded = [classes[x] for x in data]
    pairs = [x[1:-2] * size + x[2:-1] for x in coded]
    triples = [x[:-3] * size * size + p for x, p in zip(coded, pairs, strict=True)]
    known_pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]))
    known_triples = np.unique(np.concatenate([*triples, np.zeros(0, np.int64)]))

    def counted(contexts: np.ndarray, following: np.ndarray, rows: int) -> np.ndarray:
        return np.bincount(contexts * size + following, minlength=rows * size).reshape(rows, size)

    bits = []
    for x, pair, triple in zip(coded, pairs, triples, strict=True):
        after = x[3:]
        none = next_probabilities(counted(np.zeros_like(after), after, 1),
                                  np.full((1, size), 1 / 256))
        one = next_probabilities(counted(x[2:-1], after, size), none)
        two = next_probabilities(
            counted(np.searchsorted(known_pairs, pair), after, len(known_pairs)),
            one[known_pairs % size])
        three = next_probabilities(
            counted(np.searchsorted(known_triples, triple), after, len(known_triples)),
            two[np.searchsorted(known_pairs, known_triples % size**2)])
        bits.append(-np.log2(np.concatenate([one, two, three])).astype(np.float32).ravel())

    nodes = np.tile(np.arange(size, dtype=np.int32), size * size)
    by_pair = nodes.reshape(size, size * size)
    by_pair[:, known_pairs] = size + np.arange(len(known_pairs))
    nodes[known_triples] = size + len(known_pairs) + np.arange(len(known_triples))
    return LanguageModel(languages, classes, nodes, np.stack(bits, axis=1))


def code_lengths(text: str, model: LanguageModel) -> np.ndarray:
    """Bits that each language needs for the whole text."""
    data, size = np.frombuffer(encoded(text), np.uint8), int(model.classes.max()) + 1
    total = np.zeros(len(model.languages))
    for start in range(0, len(data) - 3, BLOCK):
        x = model.classes[data[start:start + BLOCK + 3]]
        node = model.nodes[(x[:-3] * size + x[1:-2]) * size + x[2:-1]].astype(np.int64)
        total += model.bits[node * size + x[3:]].sum(axis=0, dtype=np.float64)
    return total


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The language, and its probability if all languages are equally likely at first."""
    if not text or not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0
    bits = code_lengths(text, model)
    best = int(bits.argmin())
    return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def language(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score> of each text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(t, shared.value) for t in texts],
                               columns=["lang", "score"])

    return on_batches(found, "lang string, score double", text)


def train_on(texts: DataFrame) -> LanguageModel:
    """Fit on ``texts`` (doc_id, text, lang)."""
    samples: dict[str, list[str]] = {}
    for row in labelled_sample(texts, texts, "lang", SAMPLE_PER_LANGUAGE, SAMPLE_CHARS):
        samples.setdefault(row["label"], []).append(row["text"])
    return train(samples) if samples else LanguageModel((), *[np.zeros(1, np.int64)] * 3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; learns only from rows outside the held-out third."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = train_on(docs.where(learns_from("doc_id")))
    found = docs.select("doc_id", (~learns_from("doc_id")).alias("held_out"),
                        language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in which some language is found, columns unchanged."""
    model = train_on(docs.where(learns_from("doc_id")))
    return docs.where(language(F.col("text"), model)["lang"] != UNDETERMINED)
