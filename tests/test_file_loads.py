"""Bulk loads from stored CSV files, against a plain restatement of the loading rules."""

from __future__ import annotations

import os
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from brewlens.plans import file_loads
from brewlens.schemas import ACCOUNTS, BEERS, REVIEWS
from brewlens.sources import publish
from brewlens.sources.tables import Tables

TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?")
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def split_records(content):
    """Character by character: (line, fields), fields None after a format error."""
    text = content.partition("\n")[2]
    at, line, out = 0, 2, []
    while at < len(text):
        start, fields = line, []
        while True:
            if text[at:at + 1] == '"':
                value, at = "", at + 1
                while text[at:at + 1] != '"' or text[at + 1:at + 2] == '"':
                    if at >= len(text):
                        return [*out, (start, None)]
                    value += text[at]
                    line += text[at] == "\n"
                    at += 2 if text[at] == '"' else 1
                at += 1
            else:
                end = re.compile(r",|\r?\n|$(?!\n)").search(text, at).start()
                value, at = text[at:end] or None, end
            fields.append(value)
            if text[at:at + 1] != ",":
                break
            at += 1
        at += 2 if text[at:at + 2] == "\r\n" else 1
        line += 1
        out.append((start, [] if fields == [None] else fields))
    return out


def time_of(text):
    try:
        return datetime.fromisoformat(text) if TIME.fullmatch(text) else None
    except ValueError:
        return None


def rounded(text, places):
    if not NUMBER.fullmatch(text):
        return None
    return Decimal(text).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def review(fields, users, beers):
    if len(fields) != 8:
        return None
    f = [(x or "").strip() for x in fields]
    time, overall = time_of(f[0]), rounded(f[1], 1)
    if time is None or overall is None or abs(overall) > Decimal("9.9"):
        return None
    if not all(re.fullmatch(r"[+-]?\d+", x) for x in f[2:]):
        return None
    numbers = list(map(int, f[2:]))
    if any(not -2**31 <= n < 2**31 for n in numbers[:4]) or numbers[4] not in users or numbers[5] not in beers:
        return None
    return (numbers[4], numbers[5], time, overall, *numbers[:4])


def beer(fields):
    if len(fields) != 5 or None in fields or any(len(x) > 100 for x in fields[:3]) or len(fields[4]) > 254:
        return None
    abv = rounded(fields[3].strip(" "), 2)
    return None if abv is None or abs(abv) >= 1000 else (*fields[:3], abv, fields[4])


def account(fields):
    if len(fields) != 9 or None in fields:
        return None
    flags = [{"t": True, "true": True, "f": False, "false": False}.get(x.lower()) for x in fields[3:6]]
    time = time_of(fields[8].strip(" "))
    return None if None in flags or time is None else (*fields[:2], *flags, *fields[6:8], time)


def expected(files, kind, rule, first_id, names=None):
    """Rows of all loaded files, and the first bad line of each rejected one."""
    rows, rejected = [], {}
    for file_id, content in sorted({(f["file_id"], f["content"]) for f in files if f["kind"] == kind}):
        found, mine = [], set()
        for line, fields in split_records(content):
            row = rule(fields) if fields is not None else None
            if row is None or names is not None and row[0] in names | mine:
                rejected[file_id] = line
                break
            mine.add(row[0])
            found.append((file_id, line, row))
        else:
            if names is not None:
                names |= mine
            rows += found
    return [(f, line, first_id + n, *row) for n, (f, line, row) in enumerate(rows)], rejected


def check(spark, root, served):
    """Compare all three jobs with the rules; returns the numbers of rows and rejects."""
    t = Tables(spark, root)
    files = [r.asDict() for r in t.csv_files.collect()]
    users = {r[0] for r in t.accounts.select("user_id").collect()}
    beers = {r[0] for r in t.beers.select("beer_id").collect()}
    names = {r[0] for r in t.accounts.select("username").collect()}
    last = t.beer_reviews.agg({"review_id": "max"}).first()[0]
    jobs = [(file_loads.review_csv_files, "reviews", "beer_reviews", lambda f: review(f, users, beers), last, None),
            (file_loads.beer_csv_files, "beers", "beers", beer, max(beers - {None}), None),
            (file_loads.account_csv_files, "accounts", "accounts", account, max(users - {None}), names)]
    totals = []
    for job, kind, table, rule, top, taken in jobs:
        rows, rejected = expected(files, kind, rule, top + 1, taken)
        got = job(spark, root, os.path.join(served, table))
        assert sorted(map(tuple, got.collect())) == rows
        report = publish.read_published(spark, os.path.join(served, f"rejected_{kind}_files")).collect()
        assert {r["file_id"]: r["first_bad_line"] for r in report} == rejected
        totals.append((len(rows), len(rejected)))
    return totals


@pytest.mark.parametrize("name", ["small_root", "odd_root"])
def test_stored_files_load_by_the_rules(spark, request, tmp_path, name):
    assert all(n > 0 for n, _ in check(spark, request.getfixturevalue(name), str(tmp_path)))


# All files below are made up for the test, some of them broken on purpose.
PERSON = "{},{}@post.test,pw,t,F,True,\"\",\"\",2024-01-02 03:04:05"
FILES = {
    "accounts": [
        ("a", "b"), ("b", "c"), ("c", "d"), ("e", "e"), ("d", "é , x"), ("E", " e")],
    "beers": [
        'one line that "opens a quote\r\n"A ""fine""\r\nale",Pale,"B, C",4.995,""\r\nX,Y,Z, 1 ,i',
        "h\nA,B,C,999.995,i\n", "h\nA,B,C,999.9949,i\n", "h\n\nA,B,C,1,i", "h", "", "h\nA,B,,1,i",
        'h\nA,B,C,1,i\nA,B,"C,1,i\n', "h\n" + "é" * 100 + ",B,C,-0.005,i", "h\n" + "é" * 101 + ",B,C,1,i",
        'h\nA 5" B,B,C,1,i'],
    "reviews": [
        "h\n2024-02-30 00:00:00,1,1,1,1,1,1,1", "h\n2024-02-29 23:59:59.5, 4.25,1,-1,2147483647,1,1,1",
        "h\n2024-02-29 23:59:59,4.2,1,1,2147483648,1,1,1", "h\n2024-02-29 23:59:59,4.2,1,1,1,1,1,-5"],
}


def test_made_up_files(spark, tmp_path):
    texts = [(kind, c) for kind in ("beers", "reviews") for c in FILES[kind]]
    texts += [("accounts", "\n".join(["h", *[PERSON.format(n, n) for n in names]])) for names in FILES["accounts"]]
    rows = [(i * 7, kind, content) for i, (kind, content) in enumerate(texts)]
    when, half = datetime(2024, 1, 1), Decimal("3.5")
    root = str(tmp_path / "tables")
    spark.createDataFrame(rows + rows[:2], "file_id long, kind string, content string").write.parquet(
        f"{root}/csv_files.parquet")
    for name, schema, row in [
            ("accounts", ACCOUNTS, (1, "old", "old", False, False, True, "", "", when)),
            ("beers", BEERS, (1, "A", "B", "C", None, None)),
            ("beer_reviews", REVIEWS, (9, 1, 1, when, half, 1, 1, 1, 1))]:
        spark.createDataFrame([row], schema).write.parquet(f"{root}/{name}.parquet")
    reviews, beers, accounts = check(spark, root, str(tmp_path / "served"))
    # Of the chain a-b, b-c, c-d, d only the first and third load, which blocks the last.
    assert (reviews, beers, accounts) == ((1, 3), (5, 5), (6, 3))
