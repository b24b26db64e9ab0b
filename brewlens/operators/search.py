"""Case-insensitive substring search of the catalog without a cross join.

A search term matches a beer when it is a substring of the field, compared
lower-cased. Terms are deduplicated first, then matched through an n-gram index:
every lower-cased field contributes its distinct substrings of up to ``GRAM``
characters, and a term is joined on its own first ``GRAM`` characters. Any
field containing the term contains that prefix, so the equi-join returns a
superset of the matches, which ``contains`` then confirms. '%' and '_' are
ordinary characters. An empty or NULL term matches everything and needs no join.

The distinct searches are stored before they are joined. Requests are then read
once, and Spark knows how many searches there are: if few, they are sent to the
tasks that read the catalog, and the index is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

GRAM = 3
NAME_TERM = "beer_name_term"
STYLE_TERM = "beer_style_term"


def gram_index(items: DataFrame, id_col: str, text_col: str, gram: int = GRAM) -> DataFrame:
    """``(id, gram)`` for each distinct substring of 1..``gram`` characters of the
    lower-cased text. An id stored twice has its substrings twice."""
    low = F.lower(F.col(text_col))
    starts = F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))
    exploded = items.select(F.col(id_col).alias("_id"), low.alias("_low"),
                            F.explode(starts).alias("_start"))
    sizes = F.array(*[F.lit(k) for k in range(1, gram + 1)])
    grams = exploded.select("_id", "_low", "_start", F.explode(sizes).alias("_k"))
    grams = grams.where(F.col("_start") + F.col("_k") - 1 <= F.length("_low"))
    grams = grams.withColumn("gram", F.substring("_low", F.col("_start"), F.col("_k")))
    # A substring counts where it occurs first, so no shuffle is needed to drop repeats.
    return (grams.where(F.instr("_low", F.col("gram")) == F.col("_start"))
                 .select(F.col("_id").alias(id_col), "gram"))


def match_terms(items: DataFrame, terms: DataFrame, id_col: str, text_col: str,
                term_col: str, gram: int = GRAM) -> DataFrame:
    """Pairs ``(term, id)`` where the non-empty ``term`` occurs in ``text_col``,
    ignoring case. ``terms`` holds distinct non-empty terms in ``term_col``."""
    probe = terms.select(F.col(term_col), F.lower(F.col(term_col)).alias("_low_term"))
    probe = probe.withColumn("gram", F.expr(f"substring(_low_term, 1, {gram})"))
    index = gram_index(items, id_col, text_col, gram)
    candidates = probe.join(index, "gram").select(term_col, "_low_term", id_col).distinct()
    texts = items.select(id_col, F.lower(F.col(text_col)).alias("_text"))
    found = candidates.join(texts, id_col).where(F.col("_text").contains(F.col("_low_term")))
    return found.select(term_col, id_col)


def normalise_terms(df: DataFrame, name_col, style_col) -> DataFrame:
    """Attach ``beer_name_term`` and ``beer_style_term``: the terms as given, with
    NULL mapped to '' (both mean: no filter)."""
    return df.withColumn(NAME_TERM, F.coalesce(name_col, F.lit(""))) \
             .withColumn(STYLE_TERM, F.coalesce(style_col, F.lit("")))


def search_catalog(beers: DataFrame, queries: DataFrame) -> DataFrame:
    """``(beer_name_term, beer_style_term, beer_id)`` for every distinct query in
    ``queries`` (normalised terms) and each beer matching both terms."""
    spark = beers.sparkSession
    path = scratch_path(spark, "searches")
    q = queries.select(NAME_TERM, STYLE_TERM).distinct()
    q.write.parquet(path)
    q = spark.read.schema(q.schema).parquet(path)
    name_on = F.col(NAME_TERM) != ""
    style_on = F.col(STYLE_TERM) != ""

    name_hits = match_terms(beers, q.where(name_on).select(NAME_TERM).distinct(),
                            "beer_id", "beer_name", NAME_TERM)
    style_hits = match_terms(beers, q.where(style_on).select(STYLE_TERM).distinct(),
                             "beer_id", "beer_style", STYLE_TERM)

    cols = [NAME_TERM, STYLE_TERM, "beer_id"]
    both = (q.where(name_on & style_on).join(name_hits, NAME_TERM)
             .join(style_hits, [STYLE_TERM, "beer_id"]).select(*cols))
    name_only = q.where(name_on & ~style_on).join(name_hits, NAME_TERM).select(*cols)
    style_only = q.where(~name_on & style_on).join(style_hits, STYLE_TERM).select(*cols)
    out = both.unionByName(name_only).unionByName(style_only)
    # The unfiltered query lists the whole catalog; whether any request asks for
    # it is one bounded check, so the catalog is added without a join.
    if not q.where(~name_on & ~style_on).isEmpty():
        out = out.unionByName(beers.select(F.lit("").alias(NAME_TERM),
                                           F.lit("").alias(STYLE_TERM), "beer_id"))
    return out


def search_beers(beers: DataFrame, name: str | None, style: str | None) -> DataFrame:
    """Beers matching one fixed pair of terms (a filter, pushed to the scan)."""
    out = beers
    if name is not None and name != "":
        out = out.where(F.lower(F.col("beer_name")).contains(F.lower(F.lit(name))))
    if style is not None and style != "":
        out = out.where(F.lower(F.col("beer_style")).contains(F.lower(F.lit(style))))
    return out
