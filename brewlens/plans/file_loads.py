"""Bulk loads from CSV files as they lie in storage: reviews, accounts and catalog beers.

Files load whole or not at all. Each job stores the uploaded contents as files, reads them
back record by record, reports every rejected file with its first bad line, and appends the
rows of the others to the served table. Loaded rows name their file and line, so a rerun
loads no file twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.numbering import assign_ids
from ..schemas import ACCOUNTS, BEERS, REVIEW_CSV_COLUMNS
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources import publish
from ..sources.csv_tables import FILE_COLUMNS, MAX_LENGTH, UNSTORED
from ..sources.review_files import DECIMAL_PATTERN, first_problem, utc_time
from ..sources.stored_files import read_records, store_files
from ..sources.tables import Tables
from .imports import judge_lines
from .writes import (ORIGIN, SERVED_ACCOUNTS, SERVED_REVIEWS, max_id, served_table, write_name,
                     write_rejects)

SERVED_BEERS = StructType(BEERS.fields + ORIGIN)
TRUE, FALSE = ("t", "true"), ("f", "false")


def source_name(kind: str, file_id: Column) -> Column:
    """What loaded rows call their file."""
    return F.concat(F.lit(f"{kind}/"), file_id.cast("string"))


def load_files(spark: SparkSession, root: str, kind: str, table_name: str, schema: StructType,
               judge: Callable[[DataFrame, DataFrame], DataFrame], served: str | None) -> DataFrame:
    """Load the files of ``kind`` into the served table ``table_name``.

    ``judge`` takes the records (file_id, line_no, fields) and the table as served, and returns
    file_id, line_no, the table's columns but for its key, and ``problem``, NULL for a good
    record. Returns the rows of all loaded files, also of those that an earlier run loaded."""
    ensure_checkpoint_dir(spark)
    table = served_table(spark, root, table_name, served)
    stored = publish.read_published(spark, table, schema)
    files = (Tables(spark, root).csv_files.where(F.col("kind") == kind)
             .withColumn("source_file", source_name(kind, F.col("file_id"))))
    loaded = stored.select("source_file").where("source_file IS NOT NULL").distinct()
    folder = scratch_path(spark, f"{kind}-files")
    store_files(files.join(loaded, "source_file", "left_anti"), folder)
    judged = judge(read_records(spark, folder), stored).checkpoint(eager=True)
    rejected = judged.where("problem IS NOT NULL").groupBy("file_id").agg(
        F.min(F.struct("line_no", "problem")).alias("first")).select(
        "file_id", F.col("first.line_no").alias("first_bad_line"), F.col("first.problem").alias("reason"))
    good = judged.join(rejected, "file_id", "left_anti").drop("problem")
    key = schema.fields[0].name
    rows = assign_ids(good, [F.asc("file_id"), F.asc("line_no")], max_id(stored, key) + 1, key)
    rows = rows.withColumn("source_file", source_name(kind, F.col("file_id"))).drop("file_id")
    write_rejects(spark, rejected, os.path.join(os.path.dirname(table), f"rejected_{kind}_files"), "file_id")
    publish.append(spark, rows, table, write_name(f"{kind}-files"))
    columns = [c for c in rows.columns if c not in (key, "line_no", "source_file")]
    return (publish.read_published(spark, table, schema)
                   .join(files.select("file_id", "source_file").distinct(), "source_file")
                   .select("file_id", "line_no", key, *columns))


def named_fields(records: DataFrame, columns: list[str]) -> DataFrame:
    """The fields by name, and ``misshapen``: why the record has the wrong form, else NULL."""
    misshapen = first_problem([
        (F.col("fields").isNull(), "broken quotes or line ends"),
        (F.size("fields") != len(columns), f"not {len(columns)} fields")])
    return records.select("file_id", "line_no", misshapen.alias("misshapen"),
                          *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def absent(columns: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"{c}: no value") for c in columns]


def review_csv_files(spark: SparkSession, root: str, served: str | None = None) -> DataFrame:
    """Load review files; every line is held to the rules of ``import_review_files``."""
    t = Tables(spark, root)

    def judge(records: DataFrame, _: DataFrame) -> DataFrame:
        lines = named_fields(records, REVIEW_CSV_COLUMNS).fillna("", REVIEW_CSV_COLUMNS)
        typed = judge_lines(lines, t.accounts, t.beers)
        return typed.withColumn("problem", F.coalesce("misshapen", "problem")).select(
            "file_id", "line_no", "review_user_id", "review_beer_id", "review_time", "review_overall",
            "review_aroma", "review_appearance", "review_palate", "review_taste", "problem")

    return load_files(spark, root, "reviews", "beer_reviews", SERVED_REVIEWS, judge, served)


def beer_csv_files(spark: SparkSession, root: str, served: str | None = None) -> DataFrame:
    """Load new catalog beers. Texts stay as written; beers that the catalog has load again."""
    columns = FILE_COLUMNS["beers"]

    def judge(records: DataFrame, _: DataFrame) -> DataFrame:
        lines = named_fields(records, columns)
        number = F.trim("beer_abv")
        # Three digits after the point decide how the second is rounded; more would round twice.
        places = F.regexp_extract(number, r"^[+-]?[0-9]*\.?[0-9]{0,3}", 0).try_cast("decimal(38,3)")
        abv = F.round(F.when(number.rlike(DECIMAL_PATTERN), places), 2).try_cast("decimal(5,2)")
        problem = first_problem(
            [(F.col("misshapen").isNotNull(), "")] + absent(columns)
            + [(F.length(c) > n, f"{c}: over {n} characters") for c, n in MAX_LENGTH.items()]
            + [(abv.isNull(), "beer_abv: not a decimal number below 1000")])
        return lines.select("file_id", "line_no", "beer_name", "beer_style", "brewery_name",
                            abv.alias("beer_abv"), "beer_image",
                            F.coalesce("misshapen", problem).alias("problem"))

    return load_files(spark, root, "beers", "beers", SERVED_BEERS, judge, served)


def account_csv_files(spark: SparkSession, root: str, served: str | None = None) -> DataFrame:
    """Load accounts without their passwords. A username belongs to who has it first: a stored
    account, then files in id order, of which only loaded ones count."""
    columns = FILE_COLUMNS["accounts"]
    flags = ["is_superuser", "is_staff", "is_active"]

    def judge(records: DataFrame, stored: DataFrame) -> DataFrame:
        lines = named_fields(records, columns)
        joined = utc_time(F.trim("date_joined"))
        problem = first_problem(
            [(F.col("misshapen").isNotNull(), "")] + absent(columns)
            + [(~F.lower(c).isin(*TRUE, *FALSE), f"{c}: not t, true, f or false") for c in flags]
            + [(joined.isNull(), "date_joined: not a UTC time 'YYYY-MM-DD HH:MM:SS[.ffffff]'")])
        typed = lines.withColumn("problem", F.coalesce("misshapen", problem)).select(
            "file_id", "line_no",
            *[F.lower(c).isin(*TRUE).alias(c) if c in flags else joined.alias(c) if c == "date_joined"
              else F.col(c) for c in columns if c != UNSTORED], "problem")
        return refuse_taken_names(typed, stored)

    found = load_files(spark, root, "accounts", "accounts", SERVED_ACCOUNTS, judge, served)
    return found.select("file_id", "line_no", *[f.name for f in ACCOUNTS.fields])


def refuse_taken_names(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add to ``problem`` the usernames that are taken."""
    taken = accounts.select("username", F.lit(True).alias("_stored")).distinct()
    same = Window.partitionBy("file_id", "username").orderBy("line_no")
    lines = lines.withColumn("_nth", F.row_number().over(same)).join(taken, "username", "left")
    used = F.when(F.col("_stored") | (F.col("_nth") > 1), F.lit("username: taken"))
    lines = lines.withColumn("problem", F.coalesce("problem", used)).drop("_stored", "_nth").checkpoint(eager=True)
    bad = lines.where("problem IS NOT NULL").select("file_id").distinct()
    claims = lines.join(bad, "file_id", "left_anti").select("file_id", "username")
    owners = settle_claims(claims).withColumnRenamed("file_id", "_owner")
    late = F.when(F.col("_owner") < F.col("file_id"), F.lit("username: taken by an earlier file"))
    return lines.join(owners, "username", "left").withColumn(
        "problem", F.coalesce("problem", late)).drop("_owner")


def settle_claims(claims: DataFrame) -> DataFrame:
    """The claims (file_id, username, each once) of the files that load if files come in id
    order and one loads only if no earlier loaded file has any of its usernames.

    In each round the files load that are first for all names they claim, and those they
    block drop out. Only files in a chain of conflicts need a round of their own."""
    settled, won = [], None
    while won is None or not claims.isEmpty():
        first = claims.groupBy("username").agg(F.min("file_id").alias("first"))
        files = claims.join(first, "username").groupBy("file_id").agg(
            F.bool_and(F.col("first") == F.col("file_id")).alias("wins"))
        won = claims.join(files.where("wins"), "file_id", "left_semi").checkpoint(eager=True)
        settled.append(won)
        gone = claims.join(won, "username", "left_semi").select("file_id").distinct()
        claims = claims.join(gone, "file_id", "left_anti").checkpoint(eager=True)
    found = settled[0]
    for part in settled[1:]:
        found = found.unionByName(part)
    return found
