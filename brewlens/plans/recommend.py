"""Recommender jobs: training data, the model, best-rated lists, and the refresh
that rebuilds every user's stored top-ten list."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import model as als
from ..operators.lists import slot_rows, to_wide
from ..operators.numbering import number_rows
from ..operators.refill import refill
from ..operators.stats import beer_review_stats, mean_overall, valid_reviews
from ..schemas import RECOMMENDATIONS, SLOT_COLUMNS
from ..session import ensure_checkpoint_dir, run_folder, scratch_path
from ..sources import exports, publish
from ..sources.tables import Tables

MIN_REVIEWS = 1000
K = 10
SEED = 42


def training_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating triples the recommender trains on: one per valid review."""
    return als.rating_triples(Tables(spark, root).beer_reviews)


def fit_model(spark: SparkSession, root: str) -> als.RatingModel:
    ensure_checkpoint_dir(spark)
    return als.train(training_ratings(spark, root))


def train_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit rank-10 non-negative ALS on valid reviews; user and beer factor vectors."""
    return fit_model(spark, root).factors()


def model_candidates(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """Per trained user, the ``k`` beers with the highest predicted rating, before
    removing beers the user already reviewed."""
    return fit_model(spark, root).top_k(k)


def training_error(spark: SparkSession, root: str) -> DataFrame:
    """Training RMSE of the model beside predicting the global mean rating."""
    fitted = fit_model(spark, root)
    scored = fitted.predict(training_ratings(spark, root))
    err = F.col("rating") - F.col("prediction").cast("double")
    out = scored.agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.avg("rating").alias("_mean"),
                     F.avg(F.col("rating") * F.col("rating")).alias("_sq"),
                     F.sqrt(F.avg(err * err)).alias("model_rmse"))
    return out.select("n_ratings",
                      F.sqrt(F.greatest(F.lit(0.0), F.col("_sq") - F.col("_mean") * F.col("_mean")))
                      .alias("baseline_rmse"), "model_rmse")


def qualifying_beers(reviews: DataFrame, min_reviews: int, strict: bool,
                     valid_only: bool) -> DataFrame:
    """Per beer: review count and exact mean, kept when the count passes the
    threshold (``>=``, or ``>`` when ``strict``)."""
    source = valid_reviews(reviews) if valid_only else reviews
    s = beer_review_stats(source, aspects=False)
    cond = (F.col("review_count") > min_reviews) if strict else (
        F.col("review_count") >= min_reviews)
    return s.where(cond).select("beer_id", "review_count", mean_overall().alias("mean_overall"))


def best_rated(reviews: DataFrame, min_reviews: int, strict: bool, valid_only: bool,
               k: int = K) -> DataFrame:
    """The ``k`` best exact means among qualifying beers, ties by beer id, with
    ``slot`` 1..k. A top-k: Spark keeps ``k`` rows per task before one final merge."""
    q = qualifying_beers(reviews, min_reviews, strict, valid_only)
    top = q.orderBy(F.desc("mean_overall"), F.asc("beer_id")).limit(k)
    return number_rows(top, [], [F.desc("mean_overall"), F.asc("beer_id")], name="slot",
                       partitions=1).withColumn("slot", F.col("slot").cast("int"))


def supported_beers(spark: SparkSession, root: str, min_reviews: int = MIN_REVIEWS,
                    strict: bool = False) -> DataFrame:
    """Beers with enough valid reviews to enter best-rated lists."""
    return qualifying_beers(Tables(spark, root).beer_reviews, min_reviews, strict, True)


def signup_starter_list(spark: SparkSession, root: str, min_reviews: int = MIN_REVIEWS,
                        k: int = K) -> DataFrame:
    """The list new sign-ups receive: best means among beers with more than
    ``min_reviews`` reviews of any score."""
    top = best_rated(Tables(spark, root).beer_reviews, min_reviews, strict=True,
                     valid_only=False, k=k)
    return top.select("slot", "beer_id", "review_count", "mean_overall")


def cold_users_of(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Accounts without a valid review; ``has_reviews`` tells whether they have any."""
    per_user = reviews.groupBy(F.col("review_user_id").alias("user_id")).agg(
        F.max(F.col("review_overall") >= 1).alias("_valid"))
    out = accounts.select("user_id").join(per_user, "user_id", "left")
    return out.where(~F.coalesce("_valid", F.lit(False))).select(
        "user_id", F.col("_valid").isNotNull().alias("has_reviews"))


def cold_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts the model cannot serve because they have no valid review."""
    t = Tables(spark, root)
    return cold_users_of(t.accounts, t.beer_reviews)


def list_as_literal(top: DataFrame, k: int) -> list[int]:
    """Fetch a best-rated list (at most ``k`` ids) to the driver, so that it can be
    attached to any number of users as a literal array instead of a join."""
    return [r.beer_id for r in top.orderBy("slot").limit(k).collect()]


def give_list(users: DataFrame, beer_ids: list[int]) -> DataFrame:
    """``(user_id, slot, beer_id)``: the same list for every user."""
    if not beer_ids:
        return users.select("user_id", F.lit(None).cast("int").alias("slot"),
                            F.lit(None).cast("bigint").alias("beer_id")).where(F.lit(False))
    arr = F.array(*[F.lit(int(b)).cast("bigint") for b in beer_ids])
    out = users.select("user_id", F.posexplode(arr).alias("_pos", "beer_id"))
    return out.select("user_id", (F.col("_pos") + 1).cast("int").alias("slot"), "beer_id")


def cold_start_recommendations(spark: SparkSession, root: str,
                               min_reviews: int = MIN_REVIEWS, k: int = K) -> DataFrame:
    """The best-rated list of well-reviewed beers for every account without a
    valid review."""
    t = Tables(spark, root)
    top = best_rated(t.beer_reviews, min_reviews, strict=False, valid_only=True, k=k)
    return give_list(cold_users_of(t.accounts, t.beer_reviews), list_as_literal(top, k))


def rated_beers(reviews: DataFrame) -> DataFrame:
    """Beers with a valid review, once each, whether or not the catalog still has them."""
    return valid_reviews(reviews).select(F.col("review_beer_id").alias("beer_id")).distinct()


def refill_pool(beers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalog beers with a valid review: what refilling a stored list draws from."""
    return beers.select("beer_id").join(rated_beers(reviews), "beer_id", "left_semi")


def unseen_pool_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per account: pool size, pool beers already validly reviewed, and unseen ones."""
    t = Tables(spark, root)
    v = valid_reviews(t.beer_reviews)
    pool = rated_beers(t.beer_reviews)
    # The pool size is one number, computed by Spark and attached as a literal.
    pool_size = pool.count()
    seen = (v.select(F.col("review_user_id").alias("user_id"), F.col("review_beer_id").alias("beer_id"))
             .distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("seen_in_pool")))
    out = t.accounts.select("user_id").join(seen, "user_id", "left")
    seen_n = F.coalesce("seen_in_pool", F.lit(0)).cast("bigint")
    return out.select("user_id", F.lit(pool_size).cast("bigint").alias("pool_size"),
                      seen_n.alias("seen_in_pool"),
                      (F.lit(pool_size) - seen_n).cast("bigint").alias("unseen"))


def seen_pairs_of(reviews: DataFrame) -> DataFrame:
    """Distinct ``(user_id, beer_id)`` the user reviewed validly."""
    return valid_reviews(reviews).select(F.col("review_user_id").alias("user_id"),
                                         F.col("review_beer_id").alias("beer_id")).distinct()


def rebuild_lists(accounts: DataFrame, reviews: DataFrame, k: int = K,
                  min_reviews: int = MIN_REVIEWS, seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every user's new list in long form ``(user_id, slot, beer_id, source)`` and
    the users whose model picks fell short of ``k`` and were refilled.

    Trained users get the model's ``k`` best beers minus those they reviewed
    validly, in score order, then seeded random refill from the pool. Accounts
    without a valid review get the best-rated list of beers with at least
    ``min_reviews`` valid reviews.
    """
    spark = reviews.sparkSession
    ensure_checkpoint_dir(spark)
    ratings = als.rating_triples(reviews)
    fitted = als.train(ratings)
    seen = seen_pairs_of(reviews)
    picks = fitted.top_k(k).join(seen, ["user_id", "beer_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("beer_id"))
    picks = (picks.withColumn("slot", F.row_number().over(w).cast("int"))
                  .select("user_id", "slot", "beer_id", F.lit("model").alias("source"))
                  .checkpoint(eager=True))
    kept_counts = picks.groupBy("user_id").agg(F.count(F.lit(1)).alias("kept_count"))
    trained = fitted.users.select("user_id")
    lists = (trained.join(kept_counts, "user_id", "left")
                    .select(F.col("user_id").alias("list_id"), "user_id",
                            F.coalesce("kept_count", F.lit(0)).alias("kept_count")))
    short_users = lists.where(F.col("kept_count") < k).select("user_id")
    fills = refill(lists, picks.select(F.col("user_id").alias("list_id"), "beer_id"), seen,
                   rated_beers(reviews), seed=seed, key="list_id", target=k)
    fills = (fills.join(lists.select("list_id", "kept_count"), "list_id")
                  .select("user_id", (F.col("kept_count") + F.col("fill_rank")).cast("int")
                          .alias("slot"), "beer_id", F.lit("refill").alias("source")))
    top = best_rated(reviews, min_reviews, strict=False, valid_only=True, k=k)
    cold_accounts = accounts.select("user_id").distinct().join(trained, "user_id", "left_anti")
    cold = give_list(cold_accounts, list_as_literal(top, k)).withColumn(
        "source", F.lit("popular"))
    long = picks.unionByName(fills).unionByName(cold)
    everyone = accounts.select("user_id").unionByName(trained).distinct()
    return long, everyone, short_users


def wide_lists(long: DataFrame, everyone: DataFrame) -> DataFrame:
    """Wide stored rows with ``rec_id`` 1..N by ascending user id; users whose list
    is empty still get a row of NULL slots."""
    wide = everyone.join(to_wide(long, ["user_id"]), "user_id", "left")
    numbered = number_rows(wide, [], [F.asc("user_id")], name="rec_id")
    return numbered.select("rec_id", F.col("user_id").alias("recommendation_user_id"),
                           *SLOT_COLUMNS)


def refresh_recommendations(spark: SparkSession, root: str, out_dir: str | None = None,
                            k: int = K, min_reviews: int = MIN_REVIEWS,
                            seed: int = SEED) -> DataFrame:
    """Rebuild every user's stored top-ten list and publish it.

    Writes below ``out_dir`` (default: a fresh folder under the shared checkpoint
    root): this run's ``recommendations_csv-run-*`` (bulk-loader CSV) and
    ``refilled_users-run-*`` (ids, ascending, one per line), and a new version of
    the ``recommendations`` table, which becomes visible in one step. A stopped
    run leaves the previous version served; a rerun starts over in new folders
    and publishes once. Returns the table as published.
    """
    t = Tables(spark, root)
    out_dir = out_dir or scratch_path(spark, "refresh")
    long, everyone, short_users = rebuild_lists(t.accounts, t.beer_reviews, k,
                                                min_reviews, seed)
    wide = wide_lists(long, everyone).checkpoint(eager=True)
    exports.write_recommendations_csv(wide, run_folder(out_dir, "recommendations_csv"))
    exports.write_id_list(short_users, run_folder(out_dir, "refilled_users"))
    table = os.path.join(out_dir, "recommendations")
    publish.publish(spark, wide, table, key="recommendation_user_id")
    return publish.read_published(spark, table, RECOMMENDATIONS)


def approx_model_candidates(spark: SparkSession, root: str, k: int = K, slack: float = 0.02) -> DataFrame:
    """Approximate top-``k`` beers per trained user: as ``model_candidates``, but leaving out
    beers that could beat the ones found by no more than the share ``slack``."""
    return fit_model(spark, root).top_k(k, slack)


def similar_beers(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """For every rated beer, the ``k`` beers that users rate most alike, for "more like this"."""
    return fit_model(spark, root).similar_beers(k)


def list_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Per user, how the lists ``refreshed`` differ from ``stored`` (both wide)."""
    old = slot_rows(stored).select("user_id", "beer_id", F.lit(True).alias("old")).distinct()
    new = slot_rows(refreshed).select("user_id", "beer_id", "slot")
    both = old.join(new, ["user_id", "beer_id"], "full")

    def beers(where: str, order: str) -> Column:
        found = F.array_sort(F.collect_list(F.when(F.expr(where), F.struct(F.col(order).alias("place"), "beer_id"))))
        return F.transform(found, lambda x: x["beer_id"])

    changes = both.groupBy("user_id").agg(
        F.count("old").cast("int").alias("stored_count"), F.count("slot").cast("int").alias("refreshed_count"),
        beers("old AND slot IS NOT NULL", "slot").alias("kept_beers"),
        beers("slot IS NULL", "beer_id").alias("dropped_beers"),
        beers("old IS NULL", "slot").alias("new_beers"))
    # Users whose lists are all empty have a row too.
    users = stored.select("recommendation_user_id").union(refreshed.select("recommendation_user_id"))
    everyone = users.toDF("user_id").where("user_id IS NOT NULL").distinct()
    none = F.array().cast("array<bigint>")
    return everyone.join(changes, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_count", "refreshed_count")],
        *[F.coalesce(c, none).alias(c) for c in ("kept_beers", "dropped_beers", "new_beers")])


def recommendation_refresh_diff(spark: SparkSession, root: str, lists_dir: str | None = None) -> DataFrame:
    """Rebuild all lists as the refresh does, but only compare them with the stored ones.

    The rebuilt lists are kept as Parquet in ``lists_dir`` (default: a fresh folder under the
    shared checkpoint root), so that exactly the reviewed lists can be published."""
    t = Tables(spark, root)
    lists_dir = lists_dir or scratch_path(spark, "reviewed-lists")
    long, everyone, _ = rebuild_lists(t.accounts, t.beer_reviews)
    wide_lists(long, everyone).write.parquet(lists_dir)
    return list_changes(t.recommendations, spark.read.schema(RECOMMENDATIONS).parquet(lists_dir))
