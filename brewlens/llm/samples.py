"""Bounded samples of labelled texts for the classifiers of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def learns_from(doc_id: str) -> Column:
    """Whether a row may be learned from: the checksum of its id keeps one third out."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS != HELD_OUT_FOLD


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, per_label: int,
                    chars: int) -> list[Row]:
    """Up to ``per_label`` texts of every value of ``label``, as rows (label, text).

    ``texts`` has doc_id and text, ``labels`` doc_id and the label; a classifier has few
    labels. NULL labels and texts are left out. The choice depends on the ids alone, so it is
    the same on every run. It is made without the texts; those of the chosen ids are then
    fetched and cut to ``chars``, so at most ``per_label * chars`` characters a label travel.
    """
    ids = labels.select("doc_id", F.col(label).alias("label")).where("label IS NOT NULL")
    rows = ids.groupBy("label").agg(F.count("*").alias("rows"))
    # Of a frequent label only the ids with the least hashes are ranked, about twice as many
    # as are needed, so the ranking stays small however many rows there are.
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    few = (ids.join(F.broadcast(rows), "label")
              .where(place * F.col("rows") <= 2 * per_label + 100))
    spread = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (few.withColumn("rank", F.row_number().over(spread))
                 .where(F.col("rank") <= per_label).select("doc_id", "label").distinct())
    found = (texts.where("text IS NOT NULL")
                  .select("doc_id", F.substring("text", 1, chars).alias("text"))
                  .join(F.broadcast(chosen), "doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id", "text"))
    return found.select("label", "text").collect()
