"""Catalog and account maintenance: cascading deletions and the detail export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import image_url, squash_key
from ..operators.lists import slot_rows
from ..operators.stats import ASPECTS, average_rate, with_catalog_stats
from ..schemas import SLOT_COLUMNS, TABLES
from ..session import ensure_checkpoint_dir, run_folder, scratch_path
from ..sources import exports, publish
from ..sources.tables import Tables

# Stored table and its key, in the order the cascade reaches them.
TABLE_KEYS = {"accounts": "user_id", "beers": "beer_id", "beer_reviews": "review_id",
              "recommendations": "rec_id"}


def deletion_targets(requests: DataFrame, accounts: DataFrame, beers: DataFrame):
    """Existing users and beers named by deletion requests; repeats act once."""
    users = (requests.where(F.col("entity") == "user").select("user_id").distinct()
             .join(accounts.select("user_id"), "user_id", "left_semi"))
    gone_beers = (requests.where(F.col("entity") == "beer").select("beer_id").distinct()
                  .join(beers.select("beer_id"), "beer_id", "left_semi"))
    return users, gone_beers


def cascade(requests: DataFrame, accounts: DataFrame, beers: DataFrame, reviews: DataFrame,
            recs: DataFrame) -> DataFrame:
    """``(table_name, row_id)`` of every row a batch of deletions removes: the named
    accounts and beers, their reviews, and stored lists owned by a removed user or
    naming a removed beer in any slot."""
    users, gone_beers = deletion_targets(requests, accounts, beers)
    by_user = reviews.join(users.select(F.col("user_id").alias("review_user_id")),
                           "review_user_id", "left_semi").select("review_id")
    of_beer = reviews.join(gone_beers.select(F.col("beer_id").alias("review_beer_id")),
                           "review_beer_id", "left_semi").select("review_id")
    owned = recs.join(users.select(F.col("user_id").alias("recommendation_user_id")),
                      "recommendation_user_id", "left_semi").select("rec_id")
    naming = slot_rows(recs).join(gone_beers, "beer_id", "left_semi").select("rec_id")
    parts = [users.select(F.lit("accounts").alias("table_name"), F.col("user_id").alias("row_id")),
             gone_beers.select(F.lit("beers").alias("table_name"), F.col("beer_id").alias("row_id")),
             by_user.unionByName(of_beer).distinct().select(
                 F.lit("beer_reviews").alias("table_name"), F.col("review_id").alias("row_id")),
             owned.unionByName(naming).distinct().select(
                 F.lit("recommendations").alias("table_name"), F.col("rec_id").alias("row_id"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tables_now(spark: SparkSession, root: str, served_root: str) -> dict[str, DataFrame]:
    """The four tables as served together from ``served_root``, or as stored if none are yet."""
    served = publish.current_version(spark, served_root) is not None
    return {name: publish.read_published_set(spark, served_root, name, TABLES[name]) if served
            else getattr(Tables(spark, root), name) for name in TABLE_KEYS}


def cascade_deletes(spark: SparkSession, root: str, served_root: str | None = None) -> DataFrame:
    """Apply user and beer deletions with their cascades. The four tables are
    rewritten without the removed rows and published together in one step;
    returns every row that this run removed. Tables already served from
    ``served_root`` are what the cascade starts from, so earlier deletions stay and
    a rerun after a stop or after the end removes nothing twice."""
    t = Tables(spark, root)
    served_root = served_root or scratch_path(spark, "served-after-deletes")
    now = tables_now(spark, root, served_root)
    removed = cascade(t.deletion_requests, now["accounts"], now["beers"], now["beer_reviews"],
                      now["recommendations"]).checkpoint(eager=True)
    frames = {}
    for name, key in TABLE_KEYS.items():
        gone = removed.where(F.col("table_name") == name).select(F.col("row_id").alias(key))
        frames[name] = now[name].join(gone, key, "left_anti")
    publish.publish_together(spark, frames, served_root, keys=TABLE_KEYS)
    return removed


def repeated_beers(beers: DataFrame) -> DataFrame:
    """``(beer_id, kept_beer_id)`` of beers that repeat one with a lower id: same name and
    brewery up to case and white space."""
    keyed = beers.select("beer_id", squash_key("beer_name").alias("name_key"),
                         squash_key("brewery_name").alias("brewery_key"))
    kept = keyed.groupBy("name_key", "brewery_key").agg(F.min("beer_id").alias("kept_beer_id"))
    return (keyed.join(kept, ["name_key", "brewery_key"]).where("beer_id > kept_beer_id")
                 .select("beer_id", "kept_beer_id").distinct())


def merge_duplicate_beers(spark: SparkSession, root: str, served_root: str | None = None) -> DataFrame:
    """Merge beers entered more than once into the entry with the lowest id, and let their
    reviews and recommendation slots name it. All tables are published together; a later run
    starts from them. Returns each removed beer with what was moved."""
    served_root = served_root or scratch_path(spark, "served-after-merge")
    ensure_checkpoint_dir(spark)
    now = tables_now(spark, root, served_root)
    reviews, recs = now["beer_reviews"], now["recommendations"]
    merged = repeated_beers(now["beers"]).checkpoint(eager=True)
    moved_slots = slot_rows(recs).join(merged, "beer_id")
    counted = (merged
               .join(reviews.groupBy(F.col("review_beer_id").alias("beer_id")).agg(
                   F.count("*").alias("moved_reviews")), "beer_id", "left")
               .join(moved_slots.groupBy("beer_id").agg(F.count("*").alias("moved_slots")), "beer_id", "left")
               .fillna(0, ["moved_reviews", "moved_slots"]).checkpoint(eager=True))
    names = merged.toDF("review_beer_id", "_kept")
    moves = moved_slots.groupBy("rec_id").agg(
        F.map_from_entries(F.collect_set(F.struct("beer_id", "kept_beer_id"))).alias("_moves"))
    frames = now | {
        "beers": now["beers"].join(merged, "beer_id", "left_anti"),
        "beer_reviews": reviews.join(names, "review_beer_id", "left").withColumn(
            "review_beer_id", F.coalesce("_kept", "review_beer_id")).select(*reviews.columns),
        "recommendations": recs.join(moves, "rec_id", "left").select(
            *[F.coalesce(F.try_element_at("_moves", F.col(c)), F.col(c)).alias(c) if c in SLOT_COLUMNS
              else F.col(c) for c in recs.columns])}
    publish.publish_together(spark, frames, served_root, keys=TABLE_KEYS)
    return counted


def detail_records(beers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(beer_id, json)``: each beer's detail record with a fixed key order; NULL
    values are written as null, decimals as numbers."""
    s = with_catalog_stats(beers, reviews, aspects=True)
    record = F.struct(F.col("beer_id").alias("id"), "beer_name", "beer_style", "brewery_name",
                      "beer_abv", average_rate().alias("average_rate"),
                      *[average_rate(a).alias(f"average_{a}") for a in ASPECTS],
                      image_url("beer_image").alias("beer_image"))
    return s.select("beer_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def export_beer_details_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every beer's detail record as JSON Lines; returns the records."""
    t = Tables(spark, root)
    records = detail_records(t.beers, t.beer_reviews).checkpoint(eager=True)
    path = run_folder(out_dir or scratch_path(spark, "exports"), "beer_details")
    exports.write_json_lines(records, path)
    return records

