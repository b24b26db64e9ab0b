"""Deletion requests applied as they arrive, with their cascades."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..plans.maintenance import TABLE_KEYS, cascade
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources import publish
from ..sources.tables import Tables
from .feeds import ensure_table, fresh_requests, mark_applied, read_table_stream, request_log_schema, run_stream

REMOVED = StructType([StructField("table_name", StringType(), False),
                      StructField("row_id", LongType(), False)])


def stream_cascade_deletes(spark: SparkSession, root: str,
                           state_dir: str | None = None) -> DataFrame:
    """Apply deletions as they arrive. Each batch cascades against the tables as
    earlier batches left them (stored rows minus rows removed so far), so every
    row is removed once. Returns every removed row."""
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or scratch_path(spark, "deletion-feed")
    t = Tables(spark, root)
    removed_log = os.path.join(state_dir, "removed")
    applied = os.path.join(state_dir, "applied")
    ensure_table(spark, removed_log, REMOVED)
    ensure_table(spark, applied, request_log_schema())

    def current(name: str) -> DataFrame:
        gone = (publish.read_published(spark, removed_log)
                .where(F.col("table_name") == name)
                .select(F.col("row_id").alias(TABLE_KEYS[name])))
        return getattr(t, name).join(gone, TABLE_KEYS[name], "left_anti")

    def handle(batch: DataFrame, token: str) -> None:
        reqs = fresh_requests(spark, batch, applied)
        removed = cascade(reqs, current("accounts"), current("beers"), current("beer_reviews"),
                          current("recommendations"))
        publish.append(spark, removed, removed_log, token)
        mark_applied(spark, reqs, applied, token)

    run_stream(read_table_stream(spark, root, "deletion_requests"), handle, state_dir)
    return publish.read_published(spark, removed_log)
