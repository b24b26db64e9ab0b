"""Catalog jobs: ratings per beer, rankings, search, and catalog health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scores import exact_mean
from ..functions.text import fold_key, image_url, squash_key, utc_year
from ..operators.numbering import number_rows
from ..operators.search import search_beers
from ..operators.stats import (ASPECTS, average_rate, beer_review_stats, mean_overall,
                               with_catalog_stats)
from ..sources.tables import Tables


def leaderboard_order() -> list:
    """Best exact mean first, unreviewed beers last, ties by ascending id."""
    return [F.desc_nulls_last("_mean"), F.asc("beer_id")]


def ranked_catalog(beers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every catalog beer with ``position`` in leaderboard order and its display mean."""
    rated = with_catalog_stats(beers, reviews).withColumn("_mean", mean_overall())
    ranked = number_rows(rated, [], leaderboard_order())
    return ranked.withColumn("average_rate", average_rate()).drop("_mean")


def beer_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Rank every catalog beer by exact mean overall rating, unreviewed beers last."""
    t = Tables(spark, root)
    ranked = ranked_catalog(t.beers, t.beer_reviews)
    return ranked.select("position", "beer_id", "beer_name", "beer_style", "brewery_name",
                         "beer_abv", "average_rate", image_url("beer_image").alias("beer_image"))


def rating_profile(beers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per catalog beer: count, exact mean, and the five display means."""
    s = with_catalog_stats(beers, reviews, aspects=True)
    return s.select("beer_id", "review_count", mean_overall().alias("mean_overall"),
                    average_rate().alias("average_rate"),
                    *[average_rate(a).alias(f"average_{a}") for a in ASPECTS])


def beer_rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per beer: review count, exact mean and the five rounded average scores."""
    t = Tables(spark, root)
    return rating_profile(t.beers, t.beer_reviews)


def beer_search(spark: SparkSession, root: str, name: str | None = "Light",
                style: str | None = "Lager") -> DataFrame:
    """All beers whose name and style contain the given terms, ignoring case."""
    t = Tables(spark, root)
    hits = search_beers(t.beers.select("beer_id", "beer_name", "beer_style"), name, style)
    stats = beer_review_stats(t.beer_reviews, aspects=False)
    out = hits.join(stats, "beer_id", "left").withColumn(
        "review_count", F.coalesce("review_count", F.lit(0)).cast("bigint"))
    return out.select("beer_id", "beer_name", "beer_style", "review_count",
                      average_rate().alias("average_rate"))


def never_reviewed_beers(spark: SparkSession, root: str) -> DataFrame:
    """Catalog beers that no review mentions (anti-join)."""
    t = Tables(spark, root)
    reviewed = t.beer_reviews.select(F.col("review_beer_id").alias("beer_id")).distinct()
    return (t.beers.join(reviewed, "beer_id", "left_anti")
                   .select("beer_id", "beer_name", "brewery_name"))


def brewery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per brewery name as stored: beers, reviewed beers, reviews, exact mean."""
    t = Tables(spark, root)
    s = with_catalog_stats(t.beers.select("beer_id", "brewery_name"), t.beer_reviews)
    out = s.groupBy("brewery_name").agg(
        F.count(F.lit(1)).alias("beer_count"),
        F.count(F.when(F.col("review_count") > 0, True)).alias("reviewed_beers"),
        F.sum("review_count").alias("review_count"),
        F.sum("overall_sum").alias("_sum"))
    return out.select("brewery_name", "beer_count", "reviewed_beers",
                      F.col("review_count").cast("bigint").alias("review_count"),
                      exact_mean("_sum", "review_count").alias("mean_overall"))


def style_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per style (trimmed, lower-cased): beers, reviews, exact overall and taste means."""
    t = Tables(spark, root)
    beers = t.beers.select("beer_id", fold_key("beer_style").alias("style_key"))
    s = with_catalog_stats(beers, t.beer_reviews, aspects=True)
    out = s.groupBy("style_key").agg(
        F.count(F.lit(1)).alias("beer_count"),
        F.sum("review_count").cast("bigint").alias("review_count"),
        F.sum("overall_sum").alias("_sum"),
        F.sum("taste_tenths").alias("_taste"))
    return out.select("style_key", "beer_count", "review_count",
                      exact_mean("_sum", "review_count").alias("mean_overall"),
                      F.when(F.col("review_count") > 0,
                             F.col("_taste") / (F.col("review_count") * 10.0)).alias("mean_taste"))


def style_leaderboard(spark: SparkSession, root: str, min_reviews: int = 30,
                      k: int = 10) -> DataFrame:
    """Per style, the ``k`` best-rated beers among those with enough reviews.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per style in each map
    task before the shuffle, so a style with a huge catalog stays cheap."""
    t = Tables(spark, root)
    beers = t.beers.select("beer_id", fold_key("beer_style").alias("style_key"))
    stats = beer_review_stats(t.beer_reviews, aspects=False).where(
        F.col("review_count") >= min_reviews)
    rated = beers.join(stats, "beer_id").withColumn("mean_overall", mean_overall())
    w = Window.partitionBy("style_key").orderBy(F.desc("mean_overall"), F.asc("beer_id"))
    ranked = rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("style_key", F.col("rank").cast("int"), "beer_id",
                         "review_count", "mean_overall")


def beer_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per beer and overall score value: how many reviews gave it."""
    r = Tables(spark, root).beer_reviews
    return (r.groupBy(F.col("review_beer_id").alias("beer_id"), "review_overall")
             .agg(F.count(F.lit(1)).alias("review_count")))


def beer_yearly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per beer and UTC year: review count and exact mean overall."""
    r = Tables(spark, root).beer_reviews
    out = r.groupBy(F.col("review_beer_id").alias("beer_id"),
                    utc_year("review_time").alias("year")).agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("review_overall").alias("_sum"))
    return out.select("beer_id", F.col("year").cast("int"), "review_count",
                      exact_mean("_sum", "review_count").alias("mean_overall"))


def duplicate_catalog_entries(spark: SparkSession, root: str) -> DataFrame:
    """Beers entered more than once: same name and brewery up to case and spacing."""
    b = Tables(spark, root).beers
    keyed = b.select("beer_id", squash_key("beer_name").alias("name_key"),
                     squash_key("brewery_name").alias("brewery_key"))
    out = keyed.groupBy("name_key", "brewery_key").agg(
        F.sort_array(F.collect_list("beer_id")).alias("beer_ids"),
        F.count(F.lit(1)).alias("beer_count"))
    return out.where(F.col("beer_count") >= 2)
