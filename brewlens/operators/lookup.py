"""Looking up ids that a large share of all rows may name.

One beer can hold a tenth of all reviews. A plain join deals rows by the id they name, so that
beer's rows would all be sorted by one task, whose memory then grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_TOGETHER = 100_000


def held(few: DataFrame) -> DataFrame:
    """The smaller side of a join, with each key once. Tasks keep it in memory and let the other side's
    rows pass, instead of sorting both: a large table then takes no more memory as it grows."""
    return few.hint("shuffle_hash")


def look_up(rows: DataFrame, known: DataFrame, key: str, by: str, how: str = "left",
            counted: DataFrame | None = None) -> DataFrame:
    """``rows`` joined with ``known``, which holds each ``key`` at most once.

    Rows that name the same key are dealt by ``by``, about ``ROWS_TOGETHER`` to a task, and each
    such task gets its own copy of the key's row in ``known``. Rows without a key find nothing and
    are dealt by ``by`` alone. ``counted`` has the same keys as ``rows`` where those are costly to
    read twice."""
    counted = rows if counted is None else counted
    # At most one key for each ``ROWS_TOGETHER`` rows: a small table.
    often = F.broadcast(counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                            .where(F.col("_n") > ROWS_TOGETHER)
                            .select(F.col(key).alias("_often"), F.ceil(F.col("_n") / ROWS_TOGETHER).alias("_shares")))
    shares = F.coalesce("_shares", F.lit(1))
    share = F.xxhash64(by)
    dealt = rows.join(often, F.col(key) == F.col("_often"), "left").withColumn(
        "_share", F.when(F.col(key).isNull(), share).otherwise(F.pmod(share, shares))).drop("_often", "_shares")
    copies = known.join(often, F.col(key) == F.col("_often"), "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1))).drop("_often", "_shares")
    return dealt.join(held(copies), [key, "_share"], how).drop("_share")
