"""Bulk import of review CSV files, all-or-nothing per file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import look_up
from ..operators.numbering import number_rows
from ..session import ensure_checkpoint_dir
from ..sources import publish
from ..sources.review_files import type_lines
from ..sources.tables import Tables
from .writes import SERVED_REVIEWS, max_id, served_table, write_name, write_rejects


def judge_lines(lines: DataFrame, accounts: DataFrame, beers: DataFrame) -> DataFrame:
    """Typed lines with their first ``problem``; unknown users and beers are problems too."""
    users = accounts.select(F.col("user_id").alias("review_user_id"), F.lit(True).alias("_user")).distinct()
    known = beers.select(F.col("beer_id").alias("review_beer_id"), F.lit(True).alias("_beer")).distinct()
    # Lines are typed once; the typed rows are then read by several joins.
    ensure_checkpoint_dir(lines.sparkSession)
    typed = type_lines(lines).checkpoint(eager=True)
    typed = look_up(look_up(typed, users, "review_user_id", "line_no"), known, "review_beer_id", "line_no",
                    counted=typed)
    problem = (F.when(F.col("problem").isNotNull(), F.col("problem"))
                .when(F.col("_user").isNull(), F.lit("review_user_id: no such account"))
                .when(F.col("_beer").isNull(), F.lit("review_beer_id: no such beer")))
    return typed.withColumn("problem", problem).drop("_user", "_beer")


def check_files(lines: DataFrame, accounts: DataFrame, beers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type every line and judge every file.

    Returns ``(good_lines, rejected_files)``: the typed lines of files without a
    bad line, and per rejected file its first bad line and the reason.
    """
    typed = judge_lines(lines.dropDuplicates(["source_file", "line_no"]), accounts, beers)
    per_file = typed.groupBy("source_file").agg(
        F.min(F.when(F.col("problem").isNotNull(), F.struct("line_no", "problem"))).alias("_bad"))
    rejected = per_file.where(F.col("_bad").isNotNull()).select(
        "source_file", F.col("_bad.line_no").alias("first_bad_line"),
        F.col("_bad.problem").alias("reason"))
    good = typed.join(rejected.select("source_file"), "source_file", "left_anti")
    return good, rejected


def import_lines(lines: DataFrame, accounts: DataFrame, beers: DataFrame,
                 reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Review rows for the lines of clean files, ids continuing after the highest
    review id in ``reviews`` in (file, line) order, and the rejected files."""
    good, rejected = check_files(lines, accounts, beers)
    base = max_id(reviews, "review_id")
    numbered = number_rows(good, [], [F.asc("source_file"), F.asc("line_no")], name="_n")
    rows = numbered.withColumn("review_id", (F.lit(base) + F.col("_n")).cast("bigint"))
    return rows.select("source_file", "line_no", "review_id", "review_user_id", "review_beer_id",
                       "review_time", "review_overall", "review_aroma", "review_appearance",
                       "review_palate", "review_taste"), rejected


def import_review_files(spark: SparkSession, root: str, served: str | None = None) -> DataFrame:
    """Load the clean files among the staged review lines into the served reviews
    table and report each rejected file with its first bad line. Files that an earlier
    run loaded are not loaded again; their rows are returned with the others."""
    t = Tables(spark, root)
    table = served_table(spark, root, "beer_reviews", served)
    stored = publish.read_published(spark, table, SERVED_REVIEWS)
    # Loaded rows name their file, so the append itself records which files are in.
    loaded = stored.select("source_file").where("source_file IS NOT NULL").distinct()
    lines = t.review_import.join(loaded, "source_file", "left_anti")
    rows, rejected = import_lines(lines, t.accounts, t.beers, stored)
    rows = rows.checkpoint(eager=True)
    write_rejects(spark, rejected, os.path.join(os.path.dirname(table), "rejected_files"), "source_file")
    publish.append(spark, rows, table, write_name("import"))
    return (publish.read_published(spark, table, SERVED_REVIEWS)
                   .join(t.review_import.select("source_file").distinct(), "source_file", "left_semi")
                   .select(*rows.columns))
