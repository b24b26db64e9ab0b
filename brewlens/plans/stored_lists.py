"""Jobs over the stored top-ten lists: unpivot, health checks, repair, export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lists import renumber_slots, slot_rows, to_wide, usable_slots
from ..operators.refill import refill
from ..operators.stats import valid_reviews
from ..schemas import RECOMMENDATIONS, SLOT_COLUMNS, SLOT_COUNT
from ..session import run_folder, scratch_path
from ..sources import exports, publish
from ..sources.tables import Tables
from .recommend import refill_pool, seen_pairs_of

SEED = 42


def recommendation_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per filled slot of every stored list."""
    return slot_rows(Tables(spark, root).recommendations).select(
        "rec_id", "user_id", "slot", "beer_id")


def stale_recommendation_slots(spark: SparkSession, root: str) -> DataFrame:
    """Stored slots naming a beer their owner has since reviewed validly."""
    t = Tables(spark, root)
    counts = valid_reviews(t.beer_reviews).groupBy(
        F.col("review_user_id").alias("user_id"), F.col("review_beer_id").alias("beer_id")).agg(
        F.count(F.lit(1)).alias("valid_reviews"))
    return slot_rows(t.recommendations).join(counts, ["user_id", "beer_id"]).select(
        "rec_id", "slot", "user_id", "beer_id", "valid_reviews")


def shortfall_of(recs: DataFrame, beers: DataFrame, reviews: DataFrame) -> DataFrame:
    usable = usable_slots(recs, beers, reviews).groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("_usable"))
    out = recs.select("rec_id", F.col("recommendation_user_id").alias("user_id")).join(
        usable, "rec_id", "left")
    n = F.coalesce("_usable", F.lit(0)).cast("int")
    return out.select("rec_id", "user_id", n.alias("usable"),
                      (F.lit(SLOT_COUNT) - n).cast("int").alias("shortfall"))


def recommendation_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Per stored list: usable slots and how many must be refilled to reach ten."""
    t = Tables(spark, root)
    return shortfall_of(t.recommendations, t.beers, t.beer_reviews)


def compact_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Stored lists without gaps, repeats or removed beers, shifted toward slot one."""
    t = Tables(spark, root)
    recs = t.recommendations
    kept = (slot_rows(recs).where(~F.col("repeat"))
            .join(t.beers.select("beer_id"), "beer_id", "left_semi"))
    wide = to_wide(renumber_slots(kept), ["rec_id"])
    return recs.select("rec_id", "recommendation_user_id").join(wide, "rec_id", "left").select(
        "rec_id", "recommendation_user_id", *SLOT_COLUMNS)


def refilled_users_of(recs: DataFrame, beers: DataFrame, reviews: DataFrame) -> DataFrame:
    short = shortfall_of(recs, beers, reviews).where(F.col("usable") < SLOT_COUNT)
    return short.select("user_id").distinct()


def export_refilled_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Users with a stored list of fewer than ten usable beers, written as text ids,
    ascending, one per line; returns the ids read back."""
    t = Tables(spark, root)
    path = run_folder(out_dir or scratch_path(spark, "exports"), "refilled_users")
    exports.write_id_list(refilled_users_of(t.recommendations, t.beers, t.beer_reviews), path)
    return exports.read_id_list(spark, path)


def export_recommendations_csv(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """The stored lists as one bulk-loader CSV; returns the file read back typed."""
    path = run_folder(out_dir or scratch_path(spark, "exports"), "recommendations_csv")
    exports.write_recommendations_csv(Tables(spark, root).recommendations, path)
    return exports.read_recommendations_csv(spark, path)


def refill_lists(recs: DataFrame, beers: DataFrame, reviews: DataFrame,
                 seed: int = SEED) -> DataFrame:
    """Usable slots kept in order as 1..u ('kept'), the rest drawn from the pool
    ('refill') until ten slots or the pool runs out."""
    kept = renumber_slots(usable_slots(recs, beers, reviews)).checkpoint(eager=True)
    counts = kept.groupBy("rec_id").agg(F.count(F.lit(1)).alias("kept_count"))
    lists = (recs.select("rec_id", F.col("recommendation_user_id").alias("user_id"))
                 .join(counts, "rec_id", "left")
                 .withColumn("kept_count", F.coalesce("kept_count", F.lit(0))))
    fills = refill(lists, kept.select("rec_id", "beer_id"), seen_pairs_of(reviews),
                   refill_pool(beers, reviews), seed=seed, key="rec_id", target=SLOT_COUNT)
    fills = fills.join(lists.select("rec_id", "kept_count"), "rec_id").select(
        "rec_id", (F.col("kept_count") + F.col("fill_rank")).cast("int").alias("slot"),
        "user_id", "beer_id", F.lit("refill").alias("source"))
    return kept.select("rec_id", "slot", "user_id", "beer_id",
                       F.lit("kept").alias("source")).unionByName(fills)


def refill_stored_lists(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Repair stored lists: keep usable slots, refill the rest at random, seeded."""
    t = Tables(spark, root)
    return refill_lists(t.recommendations, t.beers, t.beer_reviews, seed)


def publish_recommendations(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replace the served recommendations table with a new version in one step.
    Returns the table as readers see it after the switch."""
    table = table or os.path.join(scratch_path(spark, "served"), "recommendations")
    recs = Tables(spark, root).recommendations
    publish.publish(spark, recs, table, key="rec_id", expected_rows=recs.count())
    return publish.read_published(spark, table, RECOMMENDATIONS)
