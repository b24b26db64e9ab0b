"""Review creates and updates applied as they arrive, with per-beer statistics
kept current by adding each batch's changes to running sums."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from ..functions.scores import tenths
from ..operators.lookup import held
from ..operators.numbering import number_rows
from ..operators.stats import ASPECTS, average_rate, beer_review_stats, mean_overall
from ..operators.validation import SCORE_FIELDS, accepted, check_reviews
from ..schemas import REVIEWS
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources import publish
from ..sources.tables import Tables
from .feeds import ensure_table, fresh_requests, mark_applied, read_table_stream, request_log_schema, run_stream

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
CHANGES = StructType(REVIEWS.fields + [StructField("request_id", LongType(), False)])


def _stat_rows(rows: DataFrame, sign: int) -> DataFrame:
    """Per-review contributions to the per-beer sums, signed."""
    s = F.lit(sign)
    return rows.select(F.col("review_beer_id").alias("beer_id"),
                       s.cast("bigint").alias("review_count"),
                       (F.col("review_overall") * s).cast("decimal(22,1)").alias("overall_sum"),
                       (tenths("review_overall") * s).alias("overall_tenths"),
                       *[(F.col(f"review_{a}").cast("bigint") * 10 * s).alias(f"{a}_tenths")
                         for a in ASPECTS])


STAT_COLUMNS = ["review_count", "overall_sum", "overall_tenths"] + [f"{a}_tenths" for a in ASPECTS]
# Declared types of the per-batch statistic changes, so every batch's files agree.
DELTA_TYPES = {"beer_id": "bigint", "review_count": "bigint", "overall_sum": "decimal(22,1)",
               "overall_tenths": "bigint", **{f"{a}_tenths": "bigint" for a in ASPECTS}}
DELTAS = StructType([StructField(c, DecimalType(22, 1) if t.startswith("decimal") else LongType())
                     for c, t in DELTA_TYPES.items()])


class ReviewFeed:
    """State of the review-write feed below ``state_dir``."""

    def __init__(self, spark: SparkSession, root: str, state_dir: str, track_stats: bool):
        self.spark, self.root, self.state_dir = spark, root, state_dir
        self.track_stats = track_stats
        self.t = Tables(spark, root)
        self.creates = os.path.join(state_dir, "created")
        self.changes = os.path.join(state_dir, "changed")
        self.rejects = os.path.join(state_dir, "rejected")
        self.applied = os.path.join(state_dir, "applied")
        self.deltas = os.path.join(state_dir, "stat_deltas")
        ensure_table(spark, self.creates, REVIEWS)
        ensure_table(spark, self.changes, CHANGES)
        ensure_table(spark, self.applied, request_log_schema())
        if track_stats:
            ensure_table(spark, self.deltas, DELTAS)
        rejects_schema = check_reviews(self.t.review_requests.limit(0), self.t.beers,
                                       self.t.beer_reviews) \
            .select("request_id", "action", "payload", "errors").schema
        ensure_table(spark, self.rejects, rejects_schema)

    def created(self) -> DataFrame:
        return publish.read_published(self.spark, self.creates, REVIEWS)

    def changed(self) -> DataFrame:
        return publish.read_published(self.spark, self.changes, CHANGES)

    def latest_changes(self) -> DataFrame:
        """The state each changed review is in after its latest applied update."""
        c = self.changed()
        latest = c.groupBy("review_id").agg(F.max(F.struct("request_id", *[
            x for x in REVIEW_COLUMNS if x != "review_id"])).alias("_c"))
        return latest.select("review_id", *[F.col(f"_c.{x}").alias(x)
                                            for x in REVIEW_COLUMNS if x != "review_id"])

    def reviews(self) -> DataFrame:
        """The reviews table as it stands: stored and created rows, with the latest
        update of each changed review in place of its stored state."""
        rows = self.t.beer_reviews.select(*REVIEW_COLUMNS).unionByName(self.created())
        latest = self.latest_changes()
        return rows.join(held(latest.select("review_id")), "review_id", "left_anti").unionByName(
            latest.select(*REVIEW_COLUMNS))

    def handle(self, batch: DataFrame, token: str) -> None:
        spark = self.spark
        base = self.t.beer_reviews
        reqs = fresh_requests(spark, batch, self.applied)
        checked = check_reviews(reqs, self.t.beers, base).checkpoint(eager=True)
        ok = accepted(checked)
        # Creates continue the id sequence of everything stored or created so far.
        top = base.select("review_id").unionByName(self.created().select("review_id")) \
            .agg(F.max("review_id")).first()[0] or 0
        creates = number_rows(ok.where(F.col("action") == "create"), [], [F.asc("request_id")])
        created = creates.select((F.lit(top) + F.col("position")).cast("bigint").alias("review_id"),
                                 F.col("user_id").alias("review_user_id"), "review_beer_id",
                                 F.col("received_at").alias("review_time"), "review_overall",
                                 *SCORE_FIELDS).checkpoint(eager=True)
        updates = ok.where(F.col("action") == "update")
        latest = updates.groupBy(F.col("target_review_id").alias("review_id")).agg(
            F.max(F.struct("request_id", "received_at", "review_beer_id", "review_overall",
                           *SCORE_FIELDS)).alias("_u"))
        authors = base.select("review_id", "review_user_id")
        changed = authors.join(held(latest), "review_id").select(
            "review_id", "review_user_id", F.col("_u.review_beer_id").alias("review_beer_id"),
            F.col("_u.received_at").alias("review_time"),
            F.col("_u.review_overall").alias("review_overall"),
            *[F.col(f"_u.{c}").alias(c) for c in SCORE_FIELDS],
            F.col("_u.request_id").alias("request_id"))
        # An update that arrives after a newer one of the same review changes nothing.
        newest = self.changed().groupBy("review_id").agg(F.max("request_id").alias("_newest"))
        changed = (changed.join(newest, "review_id", "left")
                          .where("_newest IS NULL OR _newest < request_id").drop("_newest")
                          .checkpoint(eager=True))
        if self.track_stats:
            # Before this batch, a changed review is in its latest earlier update,
            # or else in its stored state.
            earlier = self.latest_changes().join(changed.select("review_id"), "review_id",
                                                 "left_semi")
            stored = base.join(held(changed.select("review_id")), "review_id", "left_semi").join(
                earlier.select("review_id"), "review_id", "left_anti")
            before = stored.select(*REVIEW_COLUMNS).unionByName(earlier.select(*REVIEW_COLUMNS))
            delta = (_stat_rows(created, 1).unionByName(_stat_rows(before, -1))
                     .unionByName(_stat_rows(changed.select(*REVIEW_COLUMNS), 1))
                     .groupBy("beer_id").agg(*[F.sum(c).alias(c) for c in STAT_COLUMNS]))
            delta = delta.select(*[F.col(c).cast(t).alias(c) for c, t in DELTA_TYPES.items()])
            publish.append(spark, delta, self.deltas, token)
        publish.append(spark, created, self.creates, token)
        publish.append(spark, changed, self.changes, token)
        publish.append(spark, checked.where(F.size("errors") > 0).select(
            "request_id", "action", "payload", "errors"), self.rejects, token)
        mark_applied(spark, reqs, self.applied, token)

    def rating_profile(self) -> DataFrame:
        """Per catalog beer, stored statistics plus every applied batch's change."""
        base = beer_review_stats(self.t.beer_reviews)
        deltas = publish.read_published(self.spark, self.deltas, DELTAS)
        sums = base.unionByName(deltas).groupBy("beer_id").agg(
            *[F.sum(c).alias(c) for c in STAT_COLUMNS])
        out = self.t.beers.select("beer_id").join(sums, "beer_id", "left").withColumn(
            "review_count", F.coalesce("review_count", F.lit(0)).cast("bigint"))
        return out.select("beer_id", "review_count", mean_overall().alias("mean_overall"),
                          average_rate().alias("average_rate"),
                          *[average_rate(a).alias(f"average_{a}") for a in ASPECTS])


def run_review_feed(spark: SparkSession, root: str, state_dir: str | None = None,
                    track_stats: bool = False) -> ReviewFeed:
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or scratch_path(spark, "review-feed")
    feed = ReviewFeed(spark, root, state_dir, track_stats)
    stream = read_table_stream(spark, root, "review_requests")
    run_stream(stream, feed.handle, state_dir)
    return feed


def stream_review_writes(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Apply review creates and updates as they arrive; returns the reviews table
    after the whole feed."""
    return run_review_feed(spark, root, state_dir).reviews()


def stream_beer_rating_profile(spark: SparkSession, root: str,
                               state_dir: str | None = None) -> DataFrame:
    """Keep each beer's review count and average scores current as review writes
    stream in; returns the profile after the whole feed."""
    return run_review_feed(spark, root, state_dir, track_stats=True).rating_profile()
