"""Sign-ups registered as they arrive, each with its starter list."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.validation import check_signups
from ..plans.recommend import MIN_REVIEWS, best_rated, list_as_literal
from ..plans.writes import new_accounts
from ..schemas import ACCOUNTS, SLOT_COLUMNS
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources import publish
from ..sources.tables import Tables
from .feeds import ensure_table, fresh_requests, mark_applied, read_table_stream, request_log_schema, run_stream

# Accounts registered by the feed, each with its starter list.
REGISTERED = StructType(list(ACCOUNTS.fields) + [StructField("request_id", LongType(), True),
                                                StructField("rec_id", LongType(), True)]
                        + [StructField(c, LongType(), True) for c in SLOT_COLUMNS])


def stream_signups(spark: SparkSession, root: str, state_dir: str | None = None,
                   min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Register valid sign-ups as they arrive: ids continue after every account
    stored or registered so far, and an address registered in an earlier batch is
    taken. Returns the accounts registered by the whole feed."""
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or scratch_path(spark, "signup-feed")
    t = Tables(spark, root)
    starter = list_as_literal(best_rated(t.beer_reviews, min_reviews, strict=True,
                                         valid_only=False), len(SLOT_COLUMNS))
    registered = os.path.join(state_dir, "registered")
    applied = os.path.join(state_dir, "applied")
    rejected = os.path.join(state_dir, "rejected")
    ensure_table(spark, registered, REGISTERED)
    ensure_table(spark, applied, request_log_schema())
    ensure_table(spark, rejected, check_signups(t.signup_requests.limit(0), t.accounts)
                 .select("request_id", "payload", "errors").schema)

    def handle(batch: DataFrame, token: str) -> None:
        done = publish.read_published(spark, registered, REGISTERED)
        # After a stop, requests may be registered that the log doesn't name yet.
        reqs = fresh_requests(spark, batch, applied)
        fresh = reqs.join(done.select("request_id"), "request_id", "left_anti")
        accounts_now = t.accounts.select("user_id", "email").unionByName(
            done.select("user_id", "email"))
        recs_now = t.recommendations.select("rec_id").unionByName(done.select("rec_id"))
        checked = check_signups(fresh, accounts_now).checkpoint(eager=True)
        rows = new_accounts(checked, accounts_now, recs_now, starter)
        publish.append(spark, rows.select(*REGISTERED.fieldNames()), registered, token)
        publish.append(spark, checked.where(F.size("errors") > 0).select(
            "request_id", "payload", "errors"), rejected, token)
        mark_applied(spark, reqs, applied, token)

    run_stream(read_table_stream(spark, root, "signup_requests"), handle, state_dir)
    out = publish.read_published(spark, registered)
    return out.select("user_id", "username", "email", "date_joined", "rec_id", *SLOT_COLUMNS)
