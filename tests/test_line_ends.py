"""Line ends at the end of a value, which patterns and CSV readers easily overlook. All values are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from brewlens.plans import maintenance
from brewlens.sources import publish, review_files
from brewlens.sources.stored_files import records
from brewlens.sources.tables import Tables

NOW = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("pattern, value", [
    (review_files.INT_PATTERN, "5"), (review_files.DECIMAL_PATTERN, "5.0"), (review_files.TIME_PATTERN, "2020-01-01 00:00:00")])
def test_file_fields_end_where_they_end(spark, pattern, value):
    frame = spark.createDataFrame([(value,), (f"{value}\n",), (f"{value}\r",)], "v string")
    assert [r[0] for r in frame.select(F.col("v").rlike(pattern)).collect()] == [True, False, False]


def test_only_lf_and_crlf_end_lines_of_files():
    content = 'name,style\r\nOld\rAle,"a\r\nb"\r\n"x\ry",\nlast,z\r'
    assert list(records(content)) == [(2, ["Old\rAle", "a\r\nb"]), (4, ["x\ry", None]), (5, ["last", "z\r"])]


def test_deletions_leave_the_other_rows_and_act_once(spark, small_root, tmp_path):
    t, served = Tables(spark, small_root), str(tmp_path / "served")
    removed = {tuple(r) for r in maintenance.cascade_deletes(spark, small_root, served).collect()}
    for name, key in maintenance.TABLE_KEYS.items():
        gone = {i for table, i in removed if table == name}
        before, after = ({r[0]: tuple(r) for r in rows.select(key, *rows.columns).collect()}
                         for rows in (getattr(t, name), publish.read_published_set(spark, served, name)))
        assert gone and gone <= before.keys() and after == {i: r for i, r in before.items() if i not in gone}
    assert maintenance.cascade_deletes(spark, small_root, served).isEmpty()
