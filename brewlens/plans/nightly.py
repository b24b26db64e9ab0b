"""One night's sign-ups, review writes and deletions, applied in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.validation import check_reviews, check_signups
from ..schemas import ACCOUNTS, RECOMMENDATIONS, SLOT_COLUMNS
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources import publish
from ..sources.tables import Tables
from .maintenance import TABLE_KEYS, cascade, tables_now
from .recommend import MIN_REVIEWS, best_rated, list_as_literal
from .writes import REVIEW_COLUMNS, changed_reviews, new_accounts, new_reviews, request_rejects

HANDLED = "feed string, request_id bigint"
REJECTED = "feed string, request_id bigint, payload string, errors array<struct<field:string,code:string>>"


def without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    return rows.join(gone.select(key), key, "left_anti").select(*rows.columns)


def nightly_site_update(spark: SparkSession, root: str, served_root: str | None = None,
                        min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Register sign-ups, add reviews, change reviews and delete users and beers, each step on the
    tables the step before left. Returns every stored row that differs in the end: table_name,
    row_id and change ('added', 'changed' or 'removed').

    The four tables, the requests handled so far and the rejected ones with their field codes are
    published below ``served_root`` with one marker. A run that stops before it leaves the earlier
    tables served, and a rerun starts over; after it, a rerun finds all requests handled."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    served_root = served_root or scratch_path(spark, "served-after-night")
    start = tables_now(spark, root, served_root)
    served = publish.current_version(spark, served_root) is not None
    handled, rejected = (
        publish.read_published_set(spark, served_root, name, schema) if served else spark.createDataFrame([], schema)
        for name, schema in (("handled_requests", HANDLED), ("rejected_requests", REJECTED)))

    feeds = {"signups": t.signup_requests, "reviews": t.review_requests, "deletions": t.deletion_requests}
    pending = {name: feed.join(handled.where(F.col("feed") == name), "request_id", "left_anti")
               for name, feed in feeds.items()}
    now = dict(start)

    signups = check_signups(pending["signups"], now["accounts"]).checkpoint(eager=True)
    starter = best_rated(now["beer_reviews"], min_reviews, strict=True, valid_only=False)
    joined = new_accounts(signups, now["accounts"], now["recommendations"],
                          list_as_literal(starter, len(SLOT_COLUMNS))).checkpoint(eager=True)
    lists = joined.select("rec_id", F.col("user_id").alias("recommendation_user_id"), *SLOT_COLUMNS)
    now["accounts"] = now["accounts"].unionByName(joined.select(*ACCOUNTS.fieldNames()))
    now["recommendations"] = now["recommendations"].unionByName(lists.select(*RECOMMENDATIONS.fieldNames()))

    creates = check_reviews(pending["reviews"].where("action = 'create'"), now["beers"],
                            now["beer_reviews"]).checkpoint(eager=True)
    written = new_reviews(creates, now["beer_reviews"]).select(*REVIEW_COLUMNS).checkpoint(eager=True)
    now["beer_reviews"] = now["beer_reviews"].unionByName(written)

    updates = check_reviews(pending["reviews"].where("action = 'update'"), now["beers"],
                            now["beer_reviews"]).checkpoint(eager=True)
    changed = changed_reviews(updates, now["beer_reviews"]).select(*REVIEW_COLUMNS).checkpoint(eager=True)
    now["beer_reviews"] = without(now["beer_reviews"], changed, "review_id").unionByName(changed)

    removed = cascade(pending["deletions"], *(now[name] for name in TABLE_KEYS)).checkpoint(eager=True)
    gone = {name: removed.where(F.col("table_name") == name).select(F.col("row_id").alias(key))
            for name, key in TABLE_KEYS.items()}
    now = {name: without(rows, gone[name], TABLE_KEYS[name]) for name, rows in now.items()}

    # Only net changes count: rows both added and removed, and updates to equal values, are none.
    added = {"accounts": joined, "recommendations": lists, "beer_reviews": written, "beers": start["beers"].limit(0)}
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in REVIEW_COLUMNS]
    differing = (without(changed, gone["beer_reviews"], "review_id").alias("new")
                 .join(start["beer_reviews"].alias("old"), "review_id").where(~reduce(lambda a, b: a & b, same[1:])))

    def log(name: str, rows: DataFrame, change: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(TABLE_KEYS[name]).cast("bigint").alias("row_id"),
                           F.lit(change).alias("change"))

    parts = [log("beer_reviews", differing.select("review_id"), "changed")]
    for name, key in TABLE_KEYS.items():
        parts += [log(name, without(added[name], gone[name], key), "added"),
                  log(name, without(gone[name], added[name], key), "removed")]
    changes = reduce(DataFrame.unionByName, parts).checkpoint(eager=True)

    done = [feed.select(F.lit(name).alias("feed"), "request_id").distinct() for name, feed in pending.items()]
    rejects = [request_rejects(checked).select(F.lit(name).alias("feed"), "*")
               for name, checked in (("signups", signups), ("reviews", creates), ("reviews", updates))]
    publish.publish_together(spark, now | {
        "handled_requests": reduce(DataFrame.unionByName, done, handled),
        "rejected_requests": reduce(DataFrame.unionByName, rejects, rejected)}, served_root, keys=TABLE_KEYS)
    return changes
