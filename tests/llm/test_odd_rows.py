"""Every text operator takes nulls, empty and very long texts, repeated rows and ids, columns with
names it uses itself, and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brewlens.llm import (byte_bpe, decontaminate, language_id, line_chunks, near_duplicates, rule_cascade,
                          site_quality, toxicity)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, url string, words string, "
          "hash long, row long, keys string, label string, runs string, node long, toxic int, quality int")
TEXTS = [(1, None), (2, ""), (3, " \n\t\n"), (4, "one"), (4, "one"), (5, "one"), (5, "another text"),
         (6, "wort " * 60_000), (7, "x" * 200_000), (8, "漢字かな " * 30), (9, "12 34 !? \\ \x00 \u2028 \U0001f37a"),
         (None, "no id"), (10, "the cat sat on the mat and looked at the dog\n" * 3)]


def rows(spark, texts):
    data = [(i, t, "en" if (i or 0) % 2 else None, None, 1, None, "w", 1, 1, "k", "l", "r", 1, (i or 0) % 2,
             (i or 0) % 2) for i, t in texts]
    return spark.createDataFrame(data, SCHEMA)


def operators(docs, items):
    text, ranks = F.col("text"), byte_bpe.rank_file()
    model = toxicity.train_on(docs, docs)
    return {
        "language": docs.select(language_id.language(text, language_id.train_on(docs))),
        "toxicity": docs.select(toxicity.toxicity(text, model).alias("score")),
        "rules": docs.select(rule_cascade.judged(text, rule_cascade.ordered_rules(docs))),
        "tokens": byte_bpe.token_digests(docs, ranks),
        "contamination": decontaminate.find_contamination(docs, items),
        "lines": line_chunks.without_repeats(docs),
        "near duplicates": near_duplicates.duplicate_class_of(docs),
        "sites": site_quality.judge_pages(docs, docs),
    }


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_one_row_for_each_input_row(spark, texts):
    docs = rows(spark, texts)
    items = spark.createDataFrame([(1, "one"), (None, "another text"), (2, None), (3, "")],
                                  "item_id long, text string")
    for name, result in operators(docs, items).items():
        assert len(result.collect()) == len(texts), name


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_filters_keep_the_columns(spark, texts):
    docs = rows(spark, texts)
    items = spark.createDataFrame([(1, "something else entirely")], "item_id long, text string")
    for kept in (language_id.keep_identified(docs), line_chunks.drop_repeated_lines(docs),
                 near_duplicates.keep_one_of_each(docs), decontaminate.drop_contaminated(docs, items)):
        assert kept.dtypes == docs.dtypes
        assert kept.count() <= len(texts)
