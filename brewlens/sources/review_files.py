"""Bulk review CSV files: reading them as typed lines, and checking each line.

A review file has a header and the columns of ``REVIEW_CSV_COLUMNS``. Files are
read as text with a declared all-string schema -- never inferred -- and every
field is checked before any typing, so a bad value is reported, not guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..operators.numbering import number_rows
from ..schemas import REVIEW_CSV_COLUMNS

# They end in \z, as $ also matches before a last line end.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]{1,6})?)\z"


def read_review_csv(spark: SparkSession, paths, sep: str = ",") -> DataFrame:
    """Lines of review CSV files as ``(source_file, line_no, <fields as text>)``.

    Each line keeps its file and 1-based line number (the header is line 1 and is
    dropped). Line numbers come from the read order within each file split,
    numbered per file with the skew-safe numbering, so a large file is not
    handled by one task.
    """
    schema = ", ".join(f"`{c}` STRING" for c in REVIEW_CSV_COLUMNS)
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), "value")
    numbered = number_rows(lines, ["source_file"], [F.asc("_block"), F.asc("_seq")])
    body = numbered.where(F.col("position") > 1)
    parsed = body.select("source_file", F.col("position").alias("line_no"),
                         F.from_csv("value", schema, {"sep": sep, "nullValue": "\u0000"}).alias("_f"))
    return parsed.select("source_file", "line_no",
                         *[F.coalesce(F.col(f"_f.`{c}`"), F.lit("")).alias(c)
                           for c in REVIEW_CSV_COLUMNS])


def first_problem(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first check that finds something bad, NULL if none does."""
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def utc_time(text: Column) -> Column:
    """The timestamp that 'YYYY-MM-DD HH:MM:SS[.ffffff]' names in UTC; NULL for any other text."""
    parts = [F.regexp_extract(text, TIME_PATTERN, i) for i in range(1, 7)]
    seconds = parts[5].try_cast("decimal(8,6)")
    found = F.try_make_timestamp(*[p.try_cast("int") for p in parts[:5]], seconds, F.lit("UTC"))
    return F.when(seconds < 60, found)


def type_lines(lines: DataFrame) -> DataFrame:
    """Trim and type every field; ``problem`` names the first failing check
    (NULL for a good line). Ids are not yet checked against other tables. Other columns stay."""
    f = {c: strip_space(F.col(c)) for c in REVIEW_CSV_COLUMNS}
    time = utc_time(f["review_time"])
    # Two digits after the point decide how the first is rounded; more would round twice.
    two_places = F.regexp_extract(f["review_overall"], r"^[+-]?[0-9]*\.?[0-9]{0,2}", 0)
    overall = F.round(F.when(f["review_overall"].rlike(DECIMAL_PATTERN),
                             two_places.try_cast("decimal(38,2)")), 1)
    overall_ok = overall.isNotNull() & (F.abs(overall) <= F.lit(9.9))
    typed = {"review_time": time, "review_overall": F.when(
        overall_ok, overall.cast("decimal(2,1)"))}
    checks = [(time.isNull(), "review_time: not a UTC time 'YYYY-MM-DD HH:MM:SS[.ffffff]'"),
              (~overall_ok, "review_overall: not a decimal within -9.9..9.9")]
    for c in ["review_aroma", "review_appearance", "review_palate", "review_taste"]:
        v = F.when(f[c].rlike(INT_PATTERN), f[c].try_cast("int"))
        typed[c] = v
        checks.append((v.isNull(), f"{c}: not a 32-bit integer"))
    for c in ["review_user_id", "review_beer_id"]:
        v = F.when(f[c].rlike(INT_PATTERN), f[c].try_cast("bigint"))
        typed[c] = v
        checks.append((v.isNull(), f"{c}: not an integer"))
    others = [c for c in lines.columns if c not in REVIEW_CSV_COLUMNS]
    return lines.select(*others, *[e.alias(c) for c, e in typed.items()],
                        first_problem(checks).alias("problem"))
