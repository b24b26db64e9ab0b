"""Review and sign-up validation, batch writes and CSV import against plain-Python
statements of the same rules, on whole small tables and on handmade rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from brewlens.plans import imports
from brewlens.sources.tables import Tables

from . import rules as ref


def _errors_by_request(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.request_id, set()).add((r.field, r.code))
    return out


# Payloads below are made up for the test; they mimic malformed client input.
HANDMADE = [
    (1, 7, "create", '{"review_beer": 1, "review_overall": 4.5, "review_aroma": 4, '
                     '"review_appearance": "4.0", "review_palate": " 3 ", "review_taste": 5}'),
    (2, 7, "create", '{"review_beer": "1", "review_overall": "10", "review_aroma": 4.5, '
                     '"review_appearance": true, "review_palate": [4], "review_taste": ""}'),
    (3, 7, "create", '{"review_beer": 99, "review_overall": 0.25, "review_aroma": null}'),
    (4, 7, "create", '{"review_beer": 1, "review_overall": 4.25'),
    (5, 7, "create", '[1, 2]'),
    (6, 7, "update", '{"review_beer": 1}'),
    (7, 7, "update", '{"id": 500, "review_beer": 1, "review_overall": 1.0, "review_aroma": 1, '
                     '"review_appearance": 1, "review_palate": 1, "review_taste": 1}'),
    (8, 7, "update", '{"id": 10, "review_beer": "Hazy Owl", "review_overall": "3,5", '
                     '"review_aroma": "five", "review_appearance": 1, "review_palate": 4.25, '
                     '"review_taste": 50}'),
    (9, 8, "update", '{"id": 10, "review_beer": 1, "review_overall": 1.0, "review_aroma": 1, '
                     '"review_appearance": 1, "review_palate": 1, "review_taste": 1}'),
    (10, 7, "create", '{"review_beer": 1, "review_overall": "4.50", "review_aroma": -1, '
                      '"review_appearance": 6, "review_palate": "-2", "review_taste": 0, "x": 1}'),
    (11, 7, "create", '{"review_beer": 1, "review_overall": -1.5, "review_aroma": 3000000000, '
                      '"review_appearance": 1, "review_palate": 1, "review_taste": 1}'),
    (11, 7, "create", '{"review_beer": 1, "review_overall": -1.5, "review_aroma": 3000000000, '
                      '"review_appearance": 1, "review_palate": 1, "review_taste": 1}'),
    (12, 7, "create", '{"x": {"review_overall": 2.0}, "review_beer": 1, "review_overall": 4.50, '
                      '"review_aroma": 1, "review_appearance": 1, "review_palate": 1, "review_taste": 1}'),
    (13, 7, "create", '{"review_beer": 1.0, "review_overall": 10.0, "review_aroma": 1, '
                      '"review_appearance": 1, "review_palate": 1, "review_taste": 1}'),
]


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_import_matches_rules(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    t = Tables(spark, root)
    lines = t.review_import.dropDuplicates(["source_file", "line_no"]).toPandas()
    users = {r.user_id for r in t.accounts.select("user_id").collect()}
    beers = {r.beer_id for r in t.beers.select("beer_id").collect()}
    cols = ["review_time", "review_overall", "review_aroma", "review_appearance", "review_palate",
            "review_taste", "review_user_id", "review_beer_id"]
    lines["ok"] = [ref.import_line_ok({c: r[c] for c in cols}, users, beers)
                   for _, r in lines.iterrows()]
    good_files = lines.groupby("source_file").ok.all()
    expected = lines[lines.source_file.map(good_files)].sort_values(["source_file", "line_no"])
    got = imports.import_review_files(spark, root).toPandas().sort_values(["source_file", "line_no"])
    assert list(zip(got.source_file, got.line_no)) == list(zip(expected.source_file, expected.line_no))
    top = t.beer_reviews.agg({"review_id": "max"}).first()[0]
    assert list(got.review_id) == list(range(top + 1, top + 1 + len(got)))
    assert isinstance(got, pd.DataFrame)
