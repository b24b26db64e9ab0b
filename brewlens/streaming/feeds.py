"""Stream sources and the exactly-once batch runner shared by the feeds."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ..schemas import TABLES
from ..sources import publish
from ..sources.tables import table_path


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a file stream with its declared schema. A table kept as a
    folder streams its files as they land; a single file is picked from its
    parent folder by name."""
    path = table_path(root, name)
    fs, jpath = publish._fs(spark, path)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def ensure_table(spark: SparkSession, table: str, schema) -> None:
    """Create an empty published table if ``table`` has no version yet."""
    if publish.current_version(spark, table) is None:
        publish.publish(spark, spark.createDataFrame([], schema), table)


def applied_ids(spark: SparkSession, log: str) -> DataFrame:
    return publish.read_published(spark, log).select("request_id")


def fresh_requests(spark: SparkSession, batch: DataFrame, log: str) -> DataFrame:
    """The batch without redelivered copies and without requests applied before.

    The applied log grows with history, so it is first cut down to the ids this
    batch carries (a semi-join keyed by the batch, small at runtime); only that
    remainder meets the batch in the anti-join."""
    reqs = batch.dropDuplicates(["request_id"])
    already = applied_ids(spark, log).join(reqs.select("request_id"), "request_id", "left_semi")
    return reqs.join(already, "request_id", "left_anti")


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, str], None], state_dir: str,
               once: bool = True):
    """Run ``handle(batch, token)`` for every micro-batch of ``stream``.

    ``handle`` leaves out requests that the applied-request log holds, so copies take
    effect once and requests count however late they arrive. With ``once`` the stream
    processes everything available and stops (a scheduled run); otherwise it
    keeps running and the query handle is returned.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Spark plans a micro-batch without adaptive execution. The batch is
        # staged as Parquet (a fresh folder per attempt) and read back in the
        # caller's session, so the batch's joins and aggregations are planned
        # adaptively and a replay reads a durable copy.
        staged = os.path.join(state_dir, "staged", f"batch-{batch_id}-{uuid.uuid4().hex[:12]}")
        batch.write.mode("errorifexists").parquet(staged)
        handle(spark.read.schema(batch.schema).parquet(staged), f"batch-{batch_id}")

    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def request_log_schema():
    return StructType([StructField("request_id", LongType(), False)])


def mark_applied(spark: SparkSession, batch: DataFrame, log: str, token: str) -> None:
    """Record the batch's request ids, and fold the log once many batches piled up."""
    publish.append(spark, batch.select("request_id").distinct(), log, token)
    publish.compact(spark, log, schema=request_log_schema())

