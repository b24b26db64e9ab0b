"""Ids that many rows name are looked up by many tasks."""

from pyspark.sql import functions as F

from brewlens.operators import lookup


def test_rows_of_a_frequent_id_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_TOGETHER", 50)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        key = F.when(F.col("id") < 900, 7).when(F.col("id") < 950, F.col("id"))
        rows = spark.range(1000).select("id", key.cast("bigint").alias("beer_id"))
        known = spark.range(920).select(F.col("id").alias("beer_id"), (F.col("id") * 2).alias("twice"))
        found = lookup.look_up(rows, known, "beer_id", "id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.id, r.twice) for r in found) == [
        (n, 14 if n < 900 else 2 * n if n < 920 else None) for n in range(1000)]
    tasks = [r.task for r in found if r.beer_id == 7]
    assert max(tasks.count(t) for t in set(tasks)) < 450
    assert len({r.task for r in found if r.beer_id is None}) > 4
