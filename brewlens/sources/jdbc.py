"""Reading site tables from a relational database in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, columns: list[str],
              partition_column: str, lower_bound: int, upper_bound: int,
              num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table_or_query`` split into ``num_partitions`` ranges of
    ``partition_column`` (each range is one task and one query), and name the
    result columns by position with ``columns``.

    A query must be given as a parenthesised subquery with an alias, e.g.
    ``"(SELECT review_user_id, review_beer_id, review_overall FROM reviews) r"``.
    """
    df = spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(columns)} names for {len(df.columns)} columns")
    return df.toDF(*columns)
