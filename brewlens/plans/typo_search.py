"""Catalog search that forgives one wrong letter in each word.

Words are compared by way of an index: two words that one letter tells apart are equal once a
letter is left out of one or both. So asked words meet only the few catalog words that share such a
form with them, and these are then compared letter by letter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import squash_key
from ..sources.tables import Tables

FIELDS = ("beer_name", "beer_style")


def shortened_forms(word: Column) -> Column:
    """The word, and all forms of it with one letter left out."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), cut))


def alike_words(asked: DataFrame, known: DataFrame) -> DataFrame:
    """field, word and match: each word of ``asked`` (field, word) with the words of ``known`` that
    equal it up to one letter added, removed or replaced."""
    forms = [words.select("field", "word").distinct().select("field", "word", F.explode(shortened_forms(F.col("word"))).alias("form"))
             for words in (asked, known)]
    met = forms[0].join(forms[1].withColumnRenamed("word", "match"), ["field", "form"]).select("field", "word", "match")
    return met.distinct().where(F.levenshtein("word", "match") <= 1)


def typo_tolerant_search(spark: SparkSession, root: str) -> DataFrame:
    """For every distinct search term, the beers that have a like word for each of its words:
    field, term, beer_id, and how many words of the term stand in the beer's text in no form but a
    misspelled one."""
    t = Tables(spark, root)
    searches = t.api_requests.where("route = 'beer'")
    terms, beers = (reduce(DataFrame.unionByName, (select(f) for f in FIELDS)) for select in (
        lambda f: searches.select(F.lit(f).alias("field"), squash_key(F.col(f"params.{f}")).alias("term")),
        lambda f: t.beers.select(F.lit(f).alias("field"), "beer_id", squash_key(f).alias("text"))))
    asked = (terms.where("term != ''").distinct().select("field", "term", F.explode(F.split("term", " ")).alias("word"))
                  .groupBy("field", "term", "word").agg(F.count("*").alias("times")))
    asked = asked.join(asked.groupBy("field", "term").agg(F.count("*").alias("words")), ["field", "term"])
    known = beers.select("field", "beer_id", F.explode(F.array_distinct(F.split("text", " "))).alias("match")).where("match != ''")
    met = asked.join(alike_words(asked, known.withColumnRenamed("match", "word")), ["field", "word"]).join(known, ["field", "match"])
    found = met.groupBy("field", "term", "beer_id", "word").agg(
        F.first("words").alias("words"), F.first("times").alias("times"), F.max(F.col("word") == F.col("match")).alias("exact"))
    return found.groupBy("field", "term", "beer_id").agg(
        F.count("*").alias("n"), F.first("words").alias("words"),
        F.sum(F.when(F.col("exact"), 0).otherwise(F.col("times"))).cast("int").alias("typos")).where(
        "n = words").select("field", "term", "beer_id", "typos")
