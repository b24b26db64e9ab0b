"""How users move through the site and what they can see when they rate.

Both jobs follow one user's or one beer's rows through time. A very active user or popular beer
would fill one task, so rows are followed within a day, and a small table with a row for each day
carries the state from one day to the next.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import Tables

PAUSE = timedelta(minutes=30)
UP_TO_NOW = (Window.unboundedPreceding, Window.currentRow)
BEFORE = (Window.unboundedPreceding, -1)


def rating_at_review_time(spark: SparkSession, root: str) -> DataFrame:
    """For every review, how many reviews of its beer were earlier and their mean overall score:
    what the author could see when writing it. Reviews of equal time don't count for each other."""
    reviews = Tables(spark, root).beer_reviews.select(
        "review_id", F.col("review_beer_id").alias("beer_id"), "review_overall", F.unix_micros("review_time").alias("at"),
        (F.col("review_overall") * 10).cast("bigint").alias("tenths"))
    reviews = reviews.withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    today = Window.partitionBy("beer_id", "day").orderBy("at").rangeBetween(*BEFORE)
    days = Window.partitionBy("beer_id").orderBy("day").rowsBetween(*BEFORE)
    earlier = reviews.groupBy("beer_id", "day").agg(F.count("*").alias("n"), F.sum("tenths").alias("tenths")).select(
        "beer_id", "day", F.sum("n").over(days).alias("n"), F.sum("tenths").over(days).alias("earlier_tenths"))

    def both(a: str, b: str) -> F.Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    found = (reviews.select("*", F.count("*").over(today).alias("n_today"), F.sum("tenths").over(today).alias("tenths_today"))
                    .join(earlier, ["beer_id", "day"]))
    n = both("n", "n_today")
    return found.select("review_id", "beer_id", "review_overall", n.alias("prior_reviews"),
                        F.when(n > 0, both("earlier_tenths", "tenths_today") / (10 * n)).alias("prior_mean"))


def with_visits(requests: DataFrame) -> DataFrame:
    """``requests`` (user_id, requested_at, ...) with ``visit_start``: a visit goes on as long as the
    user's next request comes within ``PAUSE``."""
    requests = requests.where("user_id IS NOT NULL").withColumn("day", F.to_date("requested_at"))
    today = Window.partitionBy("user_id", "day").orderBy("requested_at")
    days = Window.partitionBy("user_id").orderBy("day")
    before = requests.groupBy("user_id", "day").agg(F.max("requested_at").alias("last")).select(
        "user_id", "day", F.lag("last").over(days).alias("last_before"))
    previous = F.coalesce(F.lag("requested_at").over(today), "last_before")
    marked = requests.join(before, ["user_id", "day"]).withColumn("previous", previous).withColumn(
        "start", F.when(F.col("previous").isNull() | (F.col("requested_at") > F.col("previous") + PAUSE), F.col("requested_at")))
    carried = marked.groupBy("user_id", "day").agg(F.max("start").alias("start")).select(
        "user_id", "day", F.max("start").over(days.rowsBetween(*BEFORE)).alias("start_before"))
    started = marked.withColumn("started", F.max("start").over(today.rowsBetween(*UP_TO_NOW)))
    return started.join(carried, ["user_id", "day"]).withColumn(
        "visit_start", F.coalesce("started", "start_before")).drop("day", "last_before", "previous", "start", "started", "start_before")


def site_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits: how many requests and searches they hold, how many beers were opened, and
    how many of those after a search, or reviewed until half an hour after the visit."""
    t = Tables(spark, root)
    requests = with_visits(t.api_requests.select("user_id", "requested_at", "route", "beer_id"))
    at, visit = F.col("requested_at"), ["user_id", "visit_start"]
    opened = F.when(F.col("route") == "beer_detail", F.col("beer_id"))
    beers = requests.groupBy(*visit, opened.alias("beer_id")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("requests"),
        F.count(F.when(F.col("route") == "beer", 1)).alias("searches"),
        F.min(F.when(F.col("route") == "beer", at)).alias("search"))
    whole = Window.partitionBy(*visit)
    beers = beers.select("*", F.min("search").over(whole).alias("first_search"), F.max("last").over(whole).alias("visit_end"))
    reviews = t.beer_reviews.select(F.col("review_user_id").alias("author"), F.col("review_beer_id").alias("rated"), "review_time")
    reviewed = beers.join(reviews, (F.col("user_id") == F.col("author")) & (F.col("beer_id") == F.col("rated"))
                          & F.col("review_time").between(F.col("first"), F.col("visit_end") + PAUSE), "left_semi")
    visits = beers.groupBy(*visit).agg(
        F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"), F.sum("searches").alias("searches"),
        F.count("beer_id").alias("beers_opened"),
        F.count(F.when(F.col("last") >= F.col("first_search"), F.col("beer_id"))).alias("opened_after_search"))
    return visits.join(reviewed.groupBy(*visit).agg(F.count("*").alias("opened_then_reviewed")), visit, "left").fillna(
        0, ["opened_then_reviewed"])
