"""Review histories: how their rows are dealt to tasks, and odd rows in the tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from brewlens.operators import numbering
from brewlens.plans import requests
from brewlens.schemas import TABLES


# User, position, page, review and beer name in the histories of the tables below.
HISTORY = [(7, 1, 1, 11, "Twice"), (7, 2, 1, 11, "Twice"), (7, 3, 1, 10, "Plain"), (7, 4, 1, 13, None),
           (8, 1, 1, 16, "Plain"), (8, 2, 1, 16, "Plain"),
           *[(9, n, (n + 9) // 10, 45 - n, "Plain") for n in range(1, 26)]]
# User and page of each request.
ASKED = [(7, None), (7, 2), (8, 1), (9, 0), (9, 2), (9, 2), (9, 3), (9, 2**31 - 1), (6, 1), (None, 1)]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """Made-up tables with a beer stored twice, an unknown beer, a review stored twice, and
    reviews without user, beer or time."""
    root = tmp_path_factory.mktemp("odd-history")

    def review(review_id, user_id, beer_id, day):
        time = day and dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        return {"review_id": review_id, "review_user_id": user_id, "review_beer_id": beer_id,
                "review_time": time, "review_overall": Decimal("3.5")}

    tables = {
        "beers": [{"beer_id": b, "beer_name": name} for b, name in
                  [(1, "Plain"), (2, "Twice"), (2, "Twice"), (3, None), (None, "Lost")]],
        "beer_reviews": [review(10, 7, 1, 1), review(11, 7, 2, 2), review(12, 7, 9, 3), review(13, 7, 3, None),
                         review(14, 7, None, 4), review(15, None, 1, 5), review(16, 8, 1, 6), review(16, 8, 1, 6),
                         *[review(n, 9, 1, 7) for n in range(20, 45)]],
        "api_requests": [{"request_id": n, "route": "beer_review", "user_id": user_id, "params": {"page": page}}
                         for n, (user_id, page) in enumerate(ASKED)],
    }
    for name, rows in tables.items():
        schema = StructType([StructField(f.name, f.dataType) for f in TABLES[name]])
        rows = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("rows_together", [100_000, 3])
def test_history_of_odd_rows(spark, odd_tables, monkeypatch, rows_together):
    monkeypatch.setattr(numbering, "ROWS_TOGETHER", rows_together)
    shown = requests.review_history(spark, odd_tables).collect()
    assert sorted((r.user_id, r.position, r.page, r.review_id, r.beer_name) for r in shown) == HISTORY


@pytest.mark.parametrize("rows_together", [100_000, 3])
def test_history_pages_of_odd_rows(spark, odd_tables, monkeypatch, rows_together):
    monkeypatch.setattr(numbering, "ROWS_TOGETHER", rows_together)
    shown = requests.review_history_pages(spark, odd_tables).collect()
    got = sorted((r.request_id, r.position, r.total_count, r.review_id, r.beer_name) for r in shown)
    sizes = {user_id: sum(row[0] == user_id for row in HISTORY) for user_id in (7, 8, 9)}
    assert got == [(n, (position - 1) % 10 + 1, sizes[user_id], review_id, name)
                   for n, (user_id, asked) in enumerate(ASKED)
                   for owner, position, page, review_id, name in HISTORY
                   if owner == user_id and page == (1 if asked is None else asked)]


def test_history_pages_read_reviews_once(spark, odd_tables):
    plan = requests.review_history_pages(spark, odd_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/beer_reviews.parquet") == 1 and "ExistingRDD" not in plan


def test_history_deals_reviews_by_user_once(spark, odd_tables):
    plan = requests.review_history(spark, odd_tables)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(exchanges) == 1 and "ExistingRDD" not in plan
    assert "review_aroma" not in plan


def test_only_large_groups_are_numbered_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_TOGETHER", 100)
    rows = [(None if i % 50 == 0 else 1 if i % 3 else i % 7, i % 13, i) for i in range(900)]
    df = spark.createDataFrame(rows, "k long, v long, id long")
    in_ranges, ranges = [], numbering.number_ranges

    def watched(large, *args, **kwargs):
        in_ranges.extend(r.k for r in large.select("k").distinct().collect())
        return ranges(large, *args, **kwargs)

    monkeypatch.setattr(numbering, "number_ranges", watched)
    order = [F.desc("v"), F.asc("id")]
    got = numbering.number_rows(df, ["k"], order, partitions=6, counted=df, size="n")
    group = Window.partitionBy("k")
    want = df.where("k IS NOT NULL").withColumn(
        "position", F.row_number().over(group.orderBy(*order))).withColumn("n", F.count("*").over(group))
    assert sorted(got.collect()) == sorted(want.collect())
    assert in_ranges == [1]
