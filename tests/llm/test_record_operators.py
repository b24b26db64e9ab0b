"""Chat logs, crawl revisits and site quality on small logs made up by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brewlens.llm import chat_log, revisits, site_quality

LOG = "conv_id long, seq long, message long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "Hel"), (1, 3, 1, "delta", None, "lo"),
           (1, 3, 1, "delta", None, "lo"), (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "bad"),
           (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "good"), (1, 8, 1, "edit", None, "Hi"),
           (1, 9, 1, "noise", None, "?"), (2, 1, 1, "delta", None, None), (None, 1, None, "start", None, None)]
    found = {(r.conv_id, r.message): (r.role, r.text)
             for r in chat_log.fold_events(spark.createDataFrame(log, LOG)).collect()}
    assert found == {(1, 1): ("user", "Hi"), (1, 2): ("assistant", "good"), (2, 1): ("", ""), (None, None): ("", "")}


def test_marks_inside_texts_are_read_back(spark):
    texts = ["<|end|>\n", "\\<|user|>\n", "<|", "<", "|>", "\\", "\\\\|", "", "\n", "a<|end|>\nb|>\nc", "é🍺"]
    messages = [(1, i, i, "assistant" if i % 2 else "us|>er<|\\", t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(messages, "conv_id long, seq long, message long, role string, text string")
    row = chat_log.render(frame).select(
        chat_log.read_back(F.col("formatted")).alias("turns"),
        chat_log.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [(m[3], m[4]) for m in messages]
    assert row.learned == "".join(texts[1::2])


def test_revisits_find_the_latest_earlier_response(spark):
    def at(hours):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)

    page = "http://www.a.org:80/x/?b=2&a=1&utm_source=feed#top"
    records = [("r1", page, at(0), 200, {"ETag": "1", "Content-Length": "3", "Age": "1"}, "one"),
               ("r2", "https://A.org/x?a=1&b=2", at(5), 200, {"etag": "2"}, "two"),
               ("r3", "https://a.org/x?a=1&b=2", at(5.2), 200, None, None),
               ("v0", page, at(0), 304, {}, None), ("v1", page, at(0.5), 304, {"age": "9", "content-length": "0"}, None),
               ("v2", page, at(4.9), 304, {"etag": "1"}, None), ("v3", page, at(5.1), 304, {"etag": "x"}, None),
               ("v4", page, at(5.3), 304, {"etag": "z"}, None), ("v4", page, at(5.3), 304, {"etag": "z"}, None),
               ("v5", None, at(9), 304, None, None), ("v6", page, None, 304, None, None)]
    frame = spark.createDataFrame(records, "record_id string, url string, fetched_at timestamp, status int, "
                                           "headers map<string,string>, body string")
    rows = revisits.resolve_revisits(frame).collect()
    found = {r.record_id: (r.outcome, r.source_id, r.body) for r in rows}
    none = ("no earlier response", None, None)
    assert len(rows) == 8 and found == {
        "v0": none, "v1": ("resolved", "r1", "one"), "v2": ("resolved", "r1", "one"),
        "v3": ("validators differ", None, None), "v4": ("resolved", "r3", None), "v5": none, "v6": none}
    assert next(r.headers for r in rows if r.record_id == "v1") == {"etag": "1", "content-length": "3", "age": "9"}


def test_responses_of_one_id_are_told_apart_by_time(spark):
    times = [dt.datetime(2024, 1, 1, hour) for hour in range(6)]
    records = [("r", "a.org", t, 200, {"etag": str(i)}, f"body {i}") for i, t in enumerate(times)]
    records += [(f"v{i}", "a.org", t + dt.timedelta(minutes=5), 304, {}, None) for i, t in enumerate(times)]
    frame = spark.createDataFrame(records, "record_id string, url string, fetched_at timestamp, status int, "
                                           "headers map<string,string>, body string")
    found = {r.record_id: (r.body, r.headers) for r in revisits.resolve_revisits(frame).collect()}
    assert found == {f"v{i}": (f"body {i}", {"etag": str(i)}) for i in range(6)}


def test_small_sites_are_shrunk_towards_all(spark):
    rows = ([(i, "good.org", "/a", 0.9) for i in range(200)] + [(i, "bad.org", "/a", 0.1) for i in range(200, 400)]
            + [(400, "new.org", "/a", 0.1), (401, "new.org", "/a", 0.5)] + [(402, "bad.org", "/b", 0.5)])
    scored = spark.createDataFrame(rows, "doc_id long, host string, section string, text_quality double")
    found = {r.doc_id: r for r in site_quality.with_site_evidence(scored).collect()}
    assert len(found) == len(rows)
    assert found[0].host_quality > 0.85 and found[200].host_quality < 0.15
    assert 0.2 < found[401].host_quality < 0.5
    assert found[402].quality < found[401].quality < 0.5 < found[0].quality
