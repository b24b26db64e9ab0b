"""Catalog search: how often its tables are read, and odd beers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brewlens.operators.search import normalise_terms, search_catalog
from brewlens.plans.requests import beer_catalog_pages, catalog_matches, catalog_requests
from brewlens.sources.tables import Tables

# Made-up beers: one stored twice, two that share an id, and some without name, style or id.
BEERS = [(1, "Banana Bananas", "IPA"), (2, "Anna", "Red Ale"), (2, "Anna", "Red Ale"), (3, "🍺🍺 Bane", "ale ale"),
         (4, "Old Ban", "IPA"), (4, "New Banner", "Ale"), (5, None, "IPA"), (6, "Ban", None), (None, "Ban", "IPA"),
         (7, "", "")]
SEARCHES = [("ban", None), ("AN", None), ("a", ""), ("🍺 b", None), ("nas", "ipa"), ("ann", "ale"), (None, "ale"),
            ("ban", "a"), ("banana b", None), ("none", None), ("ban", None)]


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_search_of_odd_beers(spark, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        beers = spark.createDataFrame(BEERS, "beer_id long, beer_name string, beer_style string")
        queries = normalise_terms(spark.createDataFrame(SEARCHES, "n string, s string"), F.col("n"), F.col("s"))
        got = Counter(tuple(row) for row in search_catalog(beers, queries).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

    def hits(term, field):
        """How many rows of each beer have the term."""
        return Counter(b[0] for b in BEERS if b[0] and b[field] is not None and term.lower() in b[field].lower())

    want = Counter()
    for name, style in {(n or "", s or "") for n, s in SEARCHES}:
        found = hits(name, 1) if name else hits(style, 2)
        if name and style:
            found = {beer: n * hits(style, 2)[beer] for beer, n in found.items()}
        want.update({(name, style, beer): n for beer, n in found.items() if n})
    assert got == want


def test_no_searches_find_nothing(spark):
    beers = spark.createDataFrame(BEERS, "beer_id long, beer_name string, beer_style string")
    queries = spark.createDataFrame([], "beer_name_term string, beer_style_term string")
    assert search_catalog(beers, queries).isEmpty()


def test_few_searches_need_no_shuffle_of_the_index(spark, small_root):
    t = Tables(spark, small_root)
    plan = catalog_matches(t.beers, catalog_requests(t.api_requests))._jdf.queryExecution().executedPlan().toString()
    assert "/api_requests.parquet" not in plan
    assert "BroadcastHashJoin [gram" in plan and "SortMergeJoin [gram" not in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "gram#" in line]


def test_pages_take_the_size_of_a_search_from_its_numbering(spark, small_root):
    plan = beer_catalog_pages(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "total_count" in plan and "max(position" not in plan
