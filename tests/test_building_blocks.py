"""Operators checked against direct computations: numbering, search, rounding,
text helpers, unpivoting, publication and exports."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brewlens.functions.scores import half_even_tenths
from brewlens.functions.text import image_url, iso_utc_text
from brewlens.operators.lists import slot_rows, to_wide
from brewlens.operators.numbering import number_rows
from brewlens.operators.search import normalise_terms, search_catalog
from brewlens.sources import publish
from brewlens.sources.review_files import read_review_csv
from brewlens.sources.tables import Tables


def test_number_rows_matches_row_number_with_a_hot_key(spark):
    # One key holds most rows, so its range spans several partitions.
    rows = [(1 if i % 10 else i % 7, i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long, id long")
    got = number_rows(df, ["k"], [F.desc("v"), F.asc("id")], partitions=6)
    w = Window.partitionBy("k").orderBy(F.desc("v"), F.asc("id"))
    want = df.withColumn("position", F.row_number().over(w))
    assert sorted(got.collect()) == sorted(want.collect())
    flat = number_rows(df, [], [F.asc("id")], partitions=5)
    assert sorted((r.id, r.position) for r in flat.collect()) == [(i, i + 1) for i in range(3000)]


def test_search_matches_brute_force(spark, odd_root):
    beers = Tables(spark, odd_root).beers
    terms = [("Light", None), ("", "lager"), (None, None), ("%", None), ("_", "a"),
             ("ß", None), ("A", "IPA"), (" red", None), ("zzz-none", None), ("é", "")]
    q = normalise_terms(spark.createDataFrame(terms, "n string, s string"),
                        F.col("n"), F.col("s"))
    got = {(r.beer_name_term, r.beer_style_term, r.beer_id)
           for r in search_catalog(beers, q).collect()}
    want = set()
    for b in beers.collect():
        for n, s in terms:
            n, s = n or "", s or ""
            if n.lower() in b.beer_name.lower() and s.lower() in b.beer_style.lower():
                want.add((n, s, b.beer_id))
    assert got == want


def test_half_even_rounding_is_exact(spark):
    cases = [(22, 10), (25, 10), (35, 10), (-25, 10), (1, 3), (2, 3), (45, 2), (999999999995, 1000000000000)]
    df = spark.createDataFrame(cases, "t long, n long").select(
        "t", "n", half_even_tenths("t", "n").alias("r"))
    for r in df.collect():
        exact = decimal.Decimal(r.t) / decimal.Decimal(r.n) / 10
        want = exact.quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)
        assert r.r == want, (r.t, r.n)


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2012, 1, 6, 12, 21, 32)), ("", dt.datetime(2012, 1, 6, 12, 21, 32, 5)),
         ("a/b.jpg", dt.datetime(2012, 1, 6, 12, 21, 32, 120000))], "img string, t timestamp")
    out = df.select(image_url("img").alias("u"), iso_utc_text("t").alias("s")).collect()
    assert [r.u for r in out] == ["/media/images.jpg", "/media/images.jpg", "/media/a/b.jpg"]
    assert [r.s for r in out] == ["2012-01-06T12:21:32Z", "2012-01-06T12:21:32.000005Z",
                                  "2012-01-06T12:21:32.120000Z"]


def test_slots_round_trip(spark, odd_root):
    recs = Tables(spark, odd_root).recommendations
    back = to_wide(slot_rows(recs), ["rec_id"])
    cols = [f"top{i}_beer_id" for i in range(1, 11)]
    full = recs.select("rec_id", *cols).join(back.select("rec_id"), "rec_id", "left_semi")
    assert sorted(back.select("rec_id", *cols).collect()) == sorted(full.collect())


def test_publish_keeps_old_version_on_failed_check(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="publish-"), "t")
    publish.publish(spark, spark.range(5).withColumnRenamed("id", "k"), table, key="k")
    bad = spark.createDataFrame([(1,), (1,)], "k long")
    with pytest.raises(RuntimeError):
        publish.publish(spark, bad, table, key="k")
    assert sorted(r.k for r in publish.read_published(spark, table).collect()) == list(range(5))
    assert publish.append(spark, spark.createDataFrame([(9,)], "k long"), table, "batch-1")
    assert publish.append(spark, spark.createDataFrame([(9,)], "k long"), table, "batch-1") is None
    assert sorted(r.k for r in publish.read_published(spark, table).collect()) == [0, 1, 2, 3, 4, 9]


def test_review_csv_reader(spark):
    base = tempfile.mkdtemp(prefix="csv-")
    # Made-up review lines, one with a quoted field and one with an empty field.
    with open(os.path.join(base, "a.csv"), "w") as f:
        f.write("review_time,review_overall,review_aroma,review_appearance,review_palate,"
                "review_taste,review_user_id,review_beer_id\n")
        f.write('2020-01-01 10:00:00,4.5,4,4,4,4,1,2\n')
        f.write('"2020-01-02 10:00:00",,4,4,4,4,1,2\n')
    lines = read_review_csv(spark, os.path.join(base, "a.csv")).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [2, 3]
    assert lines[1].review_time == "2020-01-02 10:00:00" and lines[1].review_overall == ""


def test_detail_json_records(spark, odd_root):
    import json

    from brewlens.plans import catalog, maintenance
    t = Tables(spark, odd_root)
    records = {r.beer_id: r.json for r in maintenance.detail_records(t.beers, t.beer_reviews).collect()}
    profile = {r.beer_id: r for r in catalog.rating_profile(t.beers, t.beer_reviews).collect()}
    keys = ["id", "beer_name", "beer_style", "brewery_name", "beer_abv", "average_rate",
            "average_aroma", "average_appearance", "average_palate", "average_taste", "beer_image"]
    for b in t.beers.collect():
        obj = json.loads(records[b.beer_id], parse_float=decimal.Decimal)
        assert list(obj) == keys
        assert obj["id"] == b.beer_id and obj["beer_name"] == b.beer_name
        assert obj["beer_abv"] == b.beer_abv
        p = profile[b.beer_id]
        for k in keys[5:10]:
            assert obj[k] == getattr(p, k)
        assert obj["beer_image"] == "/media/" + (b.beer_image or "images.jpg")


def test_csv_table_loader(spark):
    from brewlens.sources.csv_tables import load_csv
    base = tempfile.mkdtemp(prefix="csvload-")
    # Made-up catalog rows: a quoted delimiter, a doubled quote, a quoted empty
    # image and a NULL abv.
    with open(os.path.join(base, "beers.csv"), "w") as f:
        f.write("beer_name;beer_style;brewery_name;beer_abv;beer_image\n")
        f.write('"Dark; Lager";Lager;"Say ""Hi"" Brewing";5.00;a.jpg\n')
        f.write('Pale;Ale;B;\\N;""\n')
    rows = load_csv(spark, os.path.join(base, "beers.csv"), "beers", sep=";").collect()
    assert rows[0].beer_name == "Dark; Lager" and rows[0].brewery_name == 'Say "Hi" Brewing'
    assert rows[1].beer_abv is None and rows[1].beer_image == ""
    with open(os.path.join(base, "bad.csv"), "w") as f:
        f.write("beer_name,beer_style,brewery_name,beer_abv,beer_image\n")
        f.write("X,Y,Z,not-a-number,a.jpg\n")
    with pytest.raises(Exception):
        load_csv(spark, os.path.join(base, "bad.csv"), "beers").collect()
    # The account and its password are made up; passwords are read over, never returned.
    with open(os.path.join(base, "accounts.csv"), "w") as f:
        f.write("username,email,password,is_superuser,is_staff,is_active,first_name,last_name,date_joined\n")
        f.write('u@x.io,u@x.io,made-up,f,f,t,"","",2020-01-01 00:00:00\n')
    acc = load_csv(spark, os.path.join(base, "accounts.csv"), "accounts").first()
    assert "made-up" not in acc and "password" not in acc.asDict()
    assert acc.is_active is True and acc.is_staff is False and acc.first_name == ""
    # An unquoted empty field is NULL, which a NOT NULL column rejects.
    with open(os.path.join(base, "accounts2.csv"), "w") as f:
        f.write("username,email,password,is_superuser,is_staff,is_active,first_name,last_name,date_joined\n")
        f.write("u@x.io,u@x.io,made-up,f,f,t,,,2020-01-01 00:00:00\n")
    with pytest.raises(ValueError):
        load_csv(spark, os.path.join(base, "accounts2.csv"), "accounts")


def test_utc_text_ignores_session_zone(spark):
    from brewlens.functions.text import utc_month_text, utc_year
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:39 UTC on 2020-03-08 falls in New York's daylight-saving gap.
        df = spark.sql("SELECT timestamp_micros(1583635149000000) AS t, "
                       "timestamp_micros(-1) AS u")
        r = df.select(iso_utc_text("t").alias("a"), iso_utc_text("u").alias("b"),
                      utc_year("u").alias("y"), utc_month_text("t").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.a == "2020-03-08T02:39:09Z"
    assert r.b == "1969-12-31T23:59:59.999999Z" and r.y == 1969 and r.m == "2020-03"


def test_job_names_resolve():
    from brewlens.jobs import JOB_NAMES, job
    assert len(JOB_NAMES) == len(set(JOB_NAMES)) == 76
    assert all(callable(job(n)) for n in JOB_NAMES)


def test_compaction_keeps_rows_and_later_appends(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="compact-"), "t")
    publish.publish(spark, spark.createDataFrame([(0,)], "k long"), table)
    for i in range(1, 5):
        publish.append(spark, spark.createDataFrame([(i,)], "k long"), table, f"b{i}")
    assert publish.compact(spark, table, max_appends=10) is None
    assert publish.compact(spark, table, max_appends=2) is not None
    publish.append(spark, spark.createDataFrame([(9,)], "k long"), table, "b9")
    assert publish.append(spark, spark.createDataFrame([(9,)], "k long"), table, "b9") is None
    assert sorted(r.k for r in publish.read_published(spark, table).collect()) == [0, 1, 2, 3, 4, 9]


def test_number_rows_with_adaptive_partition_count(spark):
    rows = [(i % 3, (i * 7919) % 1000, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long, id long")
    got = number_rows(df, ["k"], [F.asc("v"), F.asc("id")])
    w = Window.partitionBy("k").orderBy(F.asc("v"), F.asc("id"))
    assert sorted(got.collect()) == sorted(df.withColumn("position", F.row_number().over(w)).collect())
