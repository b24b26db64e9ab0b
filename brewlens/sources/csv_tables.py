"""Typed bulk load of the site's tables from CSV files.

Files have a header and no id column; columns are bound by position with a
declared schema, never inferred. Booleans are read as text, since files may
spell them ``t``/``f``, and cast afterwards. A malformed row fails the load, and
NOT NULL and length rules are checked before anything is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..schemas import ACCOUNTS, BEERS, RECOMMENDATIONS, REVIEWS

# A column that files have and no table keeps.
UNSTORED = "password"
# Column order of each table's CSV file, as the bulk loader writes and reads it.
FILE_COLUMNS = {
    "accounts": ["username", "email", UNSTORED, "is_superuser", "is_staff", "is_active", "first_name",
                 "last_name", "date_joined"],
    "beers": ["beer_name", "beer_style", "brewery_name", "beer_abv", "beer_image"],
    "beer_reviews": ["review_time", "review_overall", "review_aroma", "review_appearance",
                     "review_palate", "review_taste", "review_user_id", "review_beer_id"],
    "recommendations": ["recommendation_user_id"] + [f"top{i}_beer_id" for i in range(1, 11)],
}
SCHEMAS = {"accounts": ACCOUNTS, "beers": BEERS, "beer_reviews": REVIEWS,
           "recommendations": RECOMMENDATIONS}
# Longest allowed text per column (the site's column sizes).
MAX_LENGTH = {"beer_name": 100, "beer_style": 100, "brewery_name": 100, "beer_image": 254}
NULL_MARK = "\\N"


def file_schema(table: str) -> StructType:
    fields = {f.name: f for f in SCHEMAS[table].fields}
    out = []
    for c in FILE_COLUMNS[table]:
        t = StringType() if c == UNSTORED else fields[c].dataType
        out.append(StructField(c, StringType() if isinstance(t, BooleanType) else t, True))
    return StructType(out)


def load_csv(spark: SparkSession, path: str, table: str, sep: str = ",",
             multi_line: bool = False) -> DataFrame:
    """Read CSV rows of ``table`` (``sep`` is ',' or ';') with its declared types.

    Quoted empty strings stay empty strings; only ``\\N`` is NULL. Raises when a
    row is malformed, a NOT NULL column is empty, or a text is too long."""
    df = (spark.read.schema(file_schema(table)).option("header", True).option("sep", sep)
          .option("escape", '"').option("nullValue", NULL_MARK).option("mode", "FAILFAST")
          .option("multiLine", multi_line).option("timeZone", "UTC").csv(path))
    fields = {f.name: f for f in SCHEMAS[table].fields}
    columns = [c for c in FILE_COLUMNS[table] if c != UNSTORED]
    cols = []
    for c in columns:
        if isinstance(fields[c].dataType, BooleanType):
            cols.append(F.lower(F.trim(c)).isin("t", "true", "1").alias(c))
        else:
            cols.append(F.col(c))
    typed = df.select(*cols)
    bool_cols = [c for c in columns if isinstance(fields[c].dataType, BooleanType)]
    checks = [F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}")
              for c in columns if not fields[c].nullable and c not in bool_cols]
    checks += [F.count(F.when(~F.lower(F.trim(c)).isin("t", "f", "true", "false", "1", "0"), True))
               .alias(f"bad_{c}") for c in bool_cols]
    checks += [F.count(F.when(F.length(c) > n, True)).alias(f"long_{c}")
               for c, n in MAX_LENGTH.items() if c in FILE_COLUMNS[table]]
    if checks:
        found = df.agg(*checks).first().asDict()
        broken = {k: v for k, v in found.items() if v}
        if broken:
            raise ValueError(f"{table} CSV breaks column rules: {broken}")
    return typed
