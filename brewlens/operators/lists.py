"""Stored top-ten lists: between the wide table form and one row per slot.

The wide form (``top1_beer_id`` .. ``top10_beer_id``) is what the site stores
and serves; every computation runs on the long form ``(rec_id, user_id, slot,
beer_id)`` produced by ``unpivot``, which needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SLOT_COLUMNS
from .stats import valid_reviews


def _repeats_earlier(i: int):
    """True when slot ``i`` (0-based) names a beer already named by an earlier slot."""
    if i == 0:
        return F.lit(False)
    earlier = F.array(*[F.col(c) for c in SLOT_COLUMNS[:i]])
    return F.coalesce(F.array_contains(earlier, F.col(SLOT_COLUMNS[i])), F.lit(False))


def slot_rows(recs: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """``(rec_id, user_id, slot, beer_id, repeat)`` per stored slot; ``repeat`` marks
    a beer already named by an earlier slot of the same row (decided within the
    row, no shuffle). NULL slots are dropped unless ``keep_nulls``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("beer_id"),
                 _repeats_earlier(i).alias("repeat"))
        for i, c in enumerate(SLOT_COLUMNS)])).alias("_cell")
    long = recs.select("rec_id", F.col("recommendation_user_id").alias("user_id"), cells)
    long = long.select("rec_id", "user_id", F.col("_cell.slot").cast("int").alias("slot"),
                       F.col("_cell.beer_id").alias("beer_id"),
                       F.col("_cell.repeat").alias("repeat"))
    return long if keep_nulls else long.where(F.col("beer_id").isNotNull())


def to_wide(rows: DataFrame, keys: list[str], slot: str = "slot",
            beer: str = "beer_id") -> DataFrame:
    """One row per ``keys`` with ``top1_beer_id`` .. ``top10_beer_id`` filled from
    ``slot`` 1..10; missing slots are NULL. A plain group-by with conditional
    maxima: ten columns, no pivot discovery pass."""
    return rows.groupBy(*keys).agg(*[
        F.max(F.when(F.col(slot) == i + 1, F.col(beer))).alias(c)
        for i, c in enumerate(SLOT_COLUMNS)])


def usable_slots(recs: DataFrame, beers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Slots still worth showing: non-NULL, naming a catalog beer the owner has not
    validly reviewed, and not repeating an earlier slot of the same row.
    Returns ``(rec_id, user_id, slot, beer_id)`` with the original slot number."""
    slots = slot_rows(recs).where(~F.col("repeat"))
    slots = slots.join(beers.select("beer_id"), "beer_id", "left_semi")
    # Distinct pairs: repeated reviews collapse before the shuffle, so no single
    # (user, beer) pair can overload the anti-join's right side.
    seen = valid_reviews(reviews).select(F.col("review_user_id").alias("user_id"),
                                         F.col("review_beer_id").alias("beer_id")).distinct()
    return slots.join(seen, ["user_id", "beer_id"], "left_anti").select(
        "rec_id", "user_id", "slot", "beer_id")


def renumber_slots(slots: DataFrame, keys: list[str] = ["rec_id"]) -> DataFrame:
    """Shift kept slots toward slot one, preserving their order. A stored row has at
    most ten slots, so the window per row is bounded."""
    w = Window.partitionBy(*keys).orderBy("slot")
    return slots.withColumn("slot", F.row_number().over(w).cast("int"))

