"""Reports over reviews and accounts: reviewer behaviour, activity and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scores import exact_mean
from ..functions.text import fold_key, utc_month_text
from ..operators.lists import slot_rows
from ..operators.stats import ASPECTS, valid_reviews
from ..sources.tables import Tables


def user_taste_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: review and beer counts, exact means of all five scores, first
    and last review time."""
    r = Tables(spark, root).beer_reviews
    out = r.groupBy(F.col("review_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("review_beer_id").alias("distinct_beers"),
        F.sum("review_overall").alias("_overall"),
        *[F.sum(F.col(f"review_{a}").cast("bigint")).alias(f"_{a}") for a in ASPECTS],
        F.min("review_time").alias("first_review_time"),
        F.max("review_time").alias("last_review_time"))
    return out.select(
        "user_id", "review_count", "distinct_beers",
        exact_mean("_overall", "review_count").alias("mean_overall"),
        *[exact_mean(f"_{a}", "review_count").alias(f"mean_{a}") for a in ASPECTS],
        "first_review_time", "last_review_time")


def monthly_review_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC calendar month: reviews, distinct reviewers and beers, exact mean."""
    r = Tables(spark, root).beer_reviews
    out = r.groupBy(utc_month_text("review_time").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("review_user_id").alias("reviewers"),
        F.countDistinct("review_beer_id").alias("beers"),
        F.sum("review_overall").alias("_sum"))
    return out.select("month", "reviews", "reviewers", "beers",
                      exact_mean("_sum", "reviews").alias("mean_overall"))


def pair_summary(reviews: DataFrame) -> DataFrame:
    """Per (user, beer): review count, lowest and highest review id, and the overall
    score of the highest id (via max over a struct, no window)."""
    return reviews.groupBy(F.col("review_user_id").alias("user_id"),
                           F.col("review_beer_id").alias("beer_id")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.min("review_id").alias("first_review_id"),
        F.max(F.struct("review_id", "review_overall")).alias("_last"))


def repeat_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Users who reviewed one beer more than once, with first and latest review."""
    p = pair_summary(Tables(spark, root).beer_reviews).where(F.col("review_count") >= 2)
    return p.select("user_id", "beer_id", "review_count", "first_review_id",
                    F.col("_last.review_id").alias("last_review_id"),
                    F.col("_last.review_overall").alias("last_overall"))


def latest_own_review(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, beer) reviewed: the latest review id, as the detail page shows it."""
    r = Tables(spark, root).beer_reviews
    return r.groupBy(F.col("review_user_id").alias("user_id"),
                     F.col("review_beer_id").alias("beer_id")).agg(
        F.max("review_id").alias("is_reviewed"), F.count(F.lit(1)).alias("review_count"))


def heavy_reviewers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` users with most reviews (a top-n report), with their username."""
    t = Tables(spark, root)
    counts = t.beer_reviews.groupBy(F.col("review_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("review_count"))
    top = counts.orderBy(F.desc("review_count"), F.asc("user_id")).limit(n)
    # ``top`` holds at most ``n`` rows, so ranking it in one task is bounded.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("review_count"), F.asc("user_id"))).cast("int"))
    names = t.accounts.select("user_id", "username")
    return ranked.join(F.broadcast(names.join(ranked.select("user_id"), "user_id", "left_semi")),
                       "user_id", "left").select("rank", "user_id", "username", "review_count")


def seen_pairs_of(reviews: DataFrame) -> DataFrame:
    """Distinct (user, beer) pairs with a valid review, with count and latest time."""
    return valid_reviews(reviews).groupBy(
        F.col("review_user_id").alias("user_id"), F.col("review_beer_id").alias("beer_id")).agg(
        F.count(F.lit(1)).alias("valid_reviews"), F.max("review_time").alias("last_review_time"))


def seen_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs the recommender must never suggest back: validly reviewed (user, beer)."""
    return seen_pairs_of(Tables(spark, root).beer_reviews)


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: review counts, last review time and stored list rows."""
    t = Tables(spark, root)
    acts = t.beer_reviews.groupBy(F.col("review_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(F.when(F.col("review_overall") >= 1, True)).alias("valid_review_count"),
        F.max("review_time").alias("last_review_time"))
    recs = t.recommendations.groupBy(F.col("recommendation_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("recommendation_rows"))
    out = t.accounts.select("user_id", "is_active").join(acts, "user_id", "left").join(
        recs, "user_id", "left")
    return out.select("user_id", "is_active",
                      F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
                      F.coalesce("valid_review_count", F.lit(0)).cast("bigint").alias(
                          "valid_review_count"),
                      "last_review_time",
                      F.coalesce("recommendation_rows", F.lit(0)).cast("bigint").alias(
                          "recommendation_rows"))


def rating_matrix_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and sparsity of the valid rating matrix, for planning the model run."""
    v = valid_reviews(Tables(spark, root).beer_reviews).select(
        "review_user_id", "review_beer_id")
    per_user = v.groupBy("review_user_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("users"), F.max("n").alias("max_user_ratings"),
        F.sum("n").alias("ratings"))
    per_beer = v.groupBy("review_beer_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("beers"), F.max("n").alias("max_beer_ratings"))
    pairs = v.distinct().agg(F.count(F.lit(1)).alias("pairs"))
    # Three one-row summaries stacked and folded into one row.
    out = (per_user.unionByName(per_beer, allowMissingColumns=True)
                   .unionByName(pairs, allowMissingColumns=True)
                   .agg(*[F.max(c).alias(c) for c in ("ratings", "users", "beers", "pairs",
                                                      "max_user_ratings", "max_beer_ratings")]))
    return out.select(
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"), "users", "beers",
        "pairs",
        F.when(F.col("pairs") > 0, F.col("pairs").cast("double")
               / (F.col("users").cast("double") * F.col("beers").cast("double"))).alias("density"),
        "max_user_ratings", "max_beer_ratings")


def review_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of stored reviews breaking each rule the site does not enforce.

    Nothing joins the review table row by row: score checks are one aggregation,
    repeats are the reviews beyond one per (user, beer) pair, and unknown users or
    beers are found among per-id counts before matching them to the catalog."""
    t = Tables(spark, root)
    r = t.beer_reviews
    row_checks = r.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("review_overall") < 1, True)).alias("overall_below_1"),
        *[F.count(F.when(~F.col(f"review_{a}").between(1, 5), True)).alias(f"{a}_out_of_range")
          for a in ASPECTS])
    pairs = r.select("review_user_id", "review_beer_id").distinct().agg(
        F.count(F.lit(1)).alias("_pairs"))
    per_user = r.groupBy(F.col("review_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    per_beer = r.groupBy(F.col("review_beer_id").alias("beer_id")).agg(F.count(F.lit(1)).alias("n"))
    unknown_user = per_user.join(t.accounts.select("user_id"), "user_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_user"))
    unknown_beer = per_beer.join(t.beers.select("beer_id"), "beer_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_beer"))
    names = (["overall_below_1"] + [f"{a}_out_of_range" for a in ASPECTS]
             + ["repeat_review", "unknown_user", "unknown_beer"])
    # Four one-row summaries stacked and folded into one row.
    parts = [row_checks, pairs, unknown_user, unknown_beer]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    folded = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    folded = folded.withColumn("repeat_review", F.col("_rows") - F.col("_pairs"))
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return folded.select(F.expr(f"stack({len(names)}, {stack}) as (check_name, failing_rows)"))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Every user or beer reference from reviews or stored lists to a missing row.

    Missing ids are found among the distinct ids first; only the rows naming one
    of them are then picked out, so the full tables are never shuffled against
    the catalog."""
    t = Tables(spark, root)
    r = t.beer_reviews
    recs = t.recommendations
    refs = [
        (r, "beer_reviews", "review_id", "review_user_id", "user"),
        (r, "beer_reviews", "review_id", "review_beer_id", "beer"),
        (recs, "recommendations", "rec_id", "recommendation_user_id", "user"),
    ]
    slot_refs = slot_rows(recs).select(
        F.lit("recommendations").alias("table_name"), F.col("rec_id").alias("row_id"),
        F.concat(F.lit("top"), F.col("slot").cast("string"), F.lit("_beer_id")).alias("column_name"),
        F.col("beer_id").alias("missing_id"))
    users = t.accounts.select(F.col("user_id").alias("missing_id"))
    beers = t.beers.select(F.col("beer_id").alias("missing_id"))
    out = None
    for df, table, key, col, kind in refs:
        known = users if kind == "user" else beers
        missing = (df.select(F.col(col).alias("missing_id")).distinct()
                     .join(known, "missing_id", "left_anti"))
        rows = (df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                          F.lit(col).alias("column_name"), F.col(col).alias("missing_id"))
                  .join(missing, "missing_id", "left_semi"))
        out = rows if out is None else out.unionByName(rows)
    missing_slot_beers = (slot_refs.select("missing_id").distinct()
                          .join(beers, "missing_id", "left_anti"))
    out = out.unionByName(slot_refs.join(missing_slot_beers, "missing_id", "left_semi"))
    return out.select("table_name", "row_id", "column_name", "missing_id")


def email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose emails collide once outer spaces and case are ignored."""
    a = Tables(spark, root).accounts
    out = a.groupBy(fold_key("email").alias("email_key")).agg(
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        F.count(F.lit(1)).alias("account_count"),
        F.countDistinct("email").alias("_distinct"))
    return out.where(F.col("account_count") >= 2).select(
        "email_key", "user_ids", "account_count",
        (F.col("account_count") - F.col("_distinct")).alias("exact_duplicates"))


def recommendation_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How often each beer appears in stored lists, to expose popularity bias."""
    s = slot_rows(Tables(spark, root).recommendations)
    return s.groupBy("beer_id").agg(
        F.count(F.lit(1)).alias("slot_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.count(F.when(F.col("slot") == 1, True)).alias("top1_count"))


def deletion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per deletion request, judged alone: does the target exist, and how many
    reviews and stored lists would its cascade remove."""
    t = Tables(spark, root)
    d = t.deletion_requests
    target = F.when(F.col("entity") == "user", F.col("user_id")).otherwise(F.col("beer_id"))
    req = d.select("request_id", "entity", target.alias("target_id"))
    found = (t.accounts.select(F.lit("user").alias("entity"), F.col("user_id").alias("target_id"))
             .unionByName(t.beers.select(F.lit("beer").alias("entity"),
                                         F.col("beer_id").alias("target_id")))
             .withColumn("found", F.lit(True)))
    # Only targets named by some request are counted: semi-joins keep the
    # aggregations proportional to the requests, not to the tables.
    targets = req.select("entity", "target_id").where(F.col("target_id").isNotNull()).distinct()
    r = t.beer_reviews
    by_user = (r.select(F.lit("user").alias("entity"), F.col("review_user_id").alias("target_id"))
               .join(targets, ["entity", "target_id"], "left_semi"))
    by_beer = (r.select(F.lit("beer").alias("entity"), F.col("review_beer_id").alias("target_id"))
               .join(targets, ["entity", "target_id"], "left_semi"))
    review_counts = by_user.unionByName(by_beer).groupBy("entity", "target_id").agg(
        F.count(F.lit(1)).alias("reviews"))
    recs = t.recommendations
    owned = recs.select(F.lit("user").alias("entity"),
                        F.col("recommendation_user_id").alias("target_id"), "rec_id")
    slotted = slot_rows(recs).select(F.lit("beer").alias("entity"),
                                     F.col("beer_id").alias("target_id"), "rec_id")
    rec_counts = (owned.unionByName(slotted).join(targets, ["entity", "target_id"], "left_semi")
                  .groupBy("entity", "target_id")
                  .agg(F.countDistinct("rec_id").alias("recommendation_rows")))
    out = (req.join(found, ["entity", "target_id"], "left")
              .join(review_counts, ["entity", "target_id"], "left")
              .join(rec_counts, ["entity", "target_id"], "left"))
    return out.select("request_id", "entity",
                      F.coalesce("found", F.lit(False)).alias("found"),
                      F.when(F.col("found") & F.col("reviews").isNotNull(), F.col("reviews"))
                      .otherwise(0).cast("bigint").alias("reviews"),
                      F.when(F.col("found") & F.col("recommendation_rows").isNotNull(),
                             F.col("recommendation_rows"))
                      .otherwise(0).cast("bigint").alias("recommendation_rows"))
