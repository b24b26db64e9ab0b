"""Toxicity by compression distance.

A text is cut into windows of one word. Each window is compressed twice with
zstandard, once with a dictionary trained on ordinary text and once with one trained on
toxic text; toxic wording is shorter under the second. Windows that save at least
``CLEAR_BYTES`` or ``SURE_BYTES`` bytes are counted, and a logistic curve fitted on
labelled texts turns their shares into a score between 0 and 1.

Training uses a bounded sample of labelled texts (``SAMPLE_PER_LABEL`` for each label,
``SAMPLE_CHARS`` characters of each); every text is scored whole. The dictionaries hold
at most ``DICT_BYTES`` each, so what travels to the tasks does not grow with the data.

Defined results: NULL and empty texts, and every text when no toxic or no ordinary
example exists, get the score of a text without any toxic wording. Rows are kept one
for one, with repeated rows and ids, and other columns of the input stay as they are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .samples import labelled_sample, learns_from
from ..workers import on_batches

SAMPLE_PER_LABEL = 1500
SAMPLE_CHARS = 20_000
DICT_BYTES = 24_000
THRESHOLD = 0.7
# A word is telling when it stands in this many toxic texts and its log odds are high.
MIN_TEXTS = 3
MIN_LOG_ODDS = 2.5
# Bytes saved by the toxic dictionary from which a window counts.
CLEAR_BYTES, SURE_BYTES = 3, 5
WINDOW_CHARS = 40
KEPT_WINDOWS = 300_000
WORD = re.compile(r"\w+")
# Ends every window and both dictionaries. zstandard never matches the last bytes of its
# input and spends some on the first match; with a shared ending, neither blurs a window.
ENDING = b"0123456789abcdefghij"


@dataclass(frozen=True)
class ToxicityModel:
    """The ordinary and the toxic dictionary, and the logistic curve's weights."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def windows(text: str) -> list[str]:
    """The lower-cased words of the text; longer runs are cut into WINDOW_CHARS."""
    words = WORD.findall(text.lower())
    if all(len(w) <= WINDOW_CHARS for w in words):
        return words
    return [w[i:i + WINDOW_CHARS] for w in words for i in range(0, len(w), WINDOW_CHARS)]


def word_starts(word: str) -> list[str]:
    """The word itself and its beginnings of four to nine letters."""
    return [word[:n] for n in range(4, min(len(word), 9) + 1)] or [word]


def telling_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words of the toxic texts that ordinary texts hardly use, most frequent last.

    A toxic text is mostly ordinary prose, so a dictionary of whole toxic texts would
    look like the ordinary one. A word counts as telling when its text frequency, or
    that of one of its beginnings, is far higher among the toxic texts.
    """
    seen = [Counter(), Counter()]
    for counts, texts in zip(seen, (toxic, ordinary), strict=True):
        for text in texts:
            counts.update({s for w in set(WORD.findall(text.lower())) for s in word_starts(w)})
    base = math.log((len(ordinary) + 1) / (len(toxic) + 1))
    telling = {s for s, n in seen[0].items()
               if n >= MIN_TEXTS and math.log((n + 0.5) / (seen[1][s] + 0.5)) + base > MIN_LOG_ODDS}
    found = Counter(w for text in toxic for w in WORD.findall(text.lower())
                    if any(s in telling for s in word_starts(w)))
    return [w for w, _ in sorted(found.items(), key=lambda x: (x[1], x[0]))]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The most used ordinary words, and the telling toxic words; frequent ones last,
    where zstandard reaches them with the shortest offsets."""
    used = Counter(w for text in ordinary for w in WORD.findall(text.lower()))
    common = [w for w, _ in sorted(used.items(), key=lambda x: (x[1], x[0]))[-DICT_BYTES // 2:]]
    return tuple(" ".join(["", *words, ""]).encode()[-DICT_BYTES:] + ENDING
                 for words in (common, telling_words(toxic, ordinary)))


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=16, chain_log=15, search_log=6, min_match=4,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False,
        write_dict_id=False)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params)


@lru_cache(maxsize=4)
def savings(ordinary: bytes, toxic: bytes) -> Callable[[str], int]:
    """Bytes the toxic dictionary saves on a window; frequent windows are remembered."""
    plain, harsh = compressor(ordinary), compressor(toxic)

    @lru_cache(maxsize=KEPT_WINDOWS)
    def saved(window: str) -> int:
        data = b" " + window.encode("utf-8", "replace") + b" " + ENDING
        return len(plain.compress(data)) - len(harsh.compress(data))

    return saved


def features(text: str | None, ordinary: bytes, toxic: bytes) -> tuple[float, float, float]:
    """Per hundred windows, how many save clearly and how many surely, up to ten each;
    and 1 for the curve's constant."""
    found = windows(text or "")
    saved = list(map(savings(ordinary, toxic), found))
    share = 100 / max(len(found), 1)
    return (min(10.0, share * sum(s >= CLEAR_BYTES for s in saved)),
            min(10.0, share * sum(s >= SURE_BYTES for s in saved)), 1.0)


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge; both labels weigh alike."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta -= np.linalg.solve(curve, slope)
    return tuple(float(b) for b in beta)


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from one half of each label's texts, the curve from the other."""
    if not toxic or not ordinary:
        return ToxicityModel(ENDING, ENDING, (0.0, 0.0, -3.0))
    plain, harsh = train_dictionaries(toxic[::2], ordinary[::2])
    held = [(t, 1) for t in toxic[1::2] or toxic] + [(t, 0) for t in ordinary[1::2] or ordinary]
    x = np.array([features(t, plain, harsh) for t, _ in held])
    return ToxicityModel(plain, harsh, fit_curve(x, np.array([y for _, y in held])))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text: 0 to 1, higher the likelier it is toxic."""
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(t, model.ordinary, model.toxic) for t in texts])
            z = x.reshape(-1, 3) @ np.array(model.weights)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return on_batches(scores, "double", text)


def train_on(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``texts`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1)."""
    rows = labelled_sample(texts, labels, "toxic", SAMPLE_PER_LABEL, SAMPLE_CHARS)
    return train([r["text"] for r in rows if r["label"] == 1],
                 [r["text"] for r in rows if r["label"] == 0])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; learn only from labelled rows outside the held-out third."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = train_on(docs, labels.where(learns_from("doc_id")))
    scored = docs.select("doc_id", (~learns_from("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
