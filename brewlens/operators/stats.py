"""Per-beer review statistics: one aggregation feeds every rating view.

Aggregates are built from exact sums (decimal for the overall score, whole
tenths for display rounding) and counts, so that ranks never merge and shown
values round correctly. The group-by is partially aggregated before the shuffle,
so a beer holding a large share of all reviews costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import exact_mean, half_even_tenths, tenths

ASPECTS = ["aroma", "appearance", "palate", "taste"]
VALID_MIN = 1


def beer_review_stats(reviews: DataFrame, aspects: bool = True) -> DataFrame:
    """``beer_id, review_count, overall_sum, overall_tenths`` and, with ``aspects``,
    ``<aspect>_tenths`` per reviewed beer, over every review (repeats included)."""
    aggs = [F.count(F.lit(1)).alias("review_count"),
            F.sum("review_overall").alias("overall_sum"),
            F.sum(tenths("review_overall")).alias("overall_tenths")]
    if aspects:
        aggs += [F.sum(F.col(f"review_{a}").cast("bigint") * 10).alias(f"{a}_tenths")
                 for a in ASPECTS]
    return (reviews.groupBy(F.col("review_beer_id").alias("beer_id")).agg(*aggs))


def with_catalog_stats(beers: DataFrame, reviews: DataFrame, aspects: bool = False) -> DataFrame:
    """Every catalog beer with its statistics; unreviewed beers get a count of 0
    and NULL sums (left outer join after aggregating)."""
    stats = beer_review_stats(reviews, aspects=aspects)
    out = beers.join(stats, "beer_id", "left")
    return out.withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("bigint"))


def average_rate(prefix: str = "overall") -> "F.Column":
    """Display mean of one score: half-even to one decimal, NULL without reviews."""
    return half_even_tenths(f"{prefix}_tenths", "review_count")


def mean_overall() -> "F.Column":
    """Unrounded exact mean of the overall score as a double."""
    return exact_mean("overall_sum", "review_count")


def valid_reviews(reviews: DataFrame, min_rating: float = VALID_MIN) -> DataFrame:
    """Reviews the recommender counts as ratings: overall score at least ``min_rating``."""
    return reviews.where(F.col("review_overall") >= F.lit(min_rating))
