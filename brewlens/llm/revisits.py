"""Resolve "not modified" crawl records to the page they confirm.

A crawl record is (record_id, url, fetched_at, status, headers, body). A record with status 304
has no body: it says that an earlier response still holds. Each such revisit is matched with
the latest full response (status 200) of the same canonical URL fetched before it. If a
validator that both carry (entity tag or date of last change) differs, the revisit confirms
another version and stays unresolved. Otherwise it gets the earlier body and headers, updated
by its own headers except those that describe the stored body or the connection.

The search runs on small rows without bodies. Records of a URL are cut by hour of fetching:
a revisit looks at its own hour first, then at the latest response of the hours before,
which is one row an hour. So a URL with a large share of all records is spread over tasks.

Only built-in functions run. Defined results: one row for each revisit, also repeated ones. Of
responses fetched at the same moment the greatest record_id counts; a response that repeats
both id and time counts once. Revisits without a URL or time have no earlier response. Header names are
compared in lower case. Extra columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FULL, NOT_MODIFIED = 200, 304
HOUR = 3_600_000_000
VALIDATORS = ("etag", "last-modified")
# Headers of a revisit that don't replace stored ones.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host, path and query by which captures of a page are matched: without scheme, user,
    ``www.``, default port, fragment, tracking parameters and closing slash; parameters sorted."""
    parts = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+\s*$", "")
    asked = F.filter(F.split(F.regexp_extract(url, parts, 3), "&"),
                     lambda p: (p != "") & ~F.lower(p).startswith("utm_"))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(
        F.lit("?"), F.array_join(F.array_sort(asked), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that then coincide the last stays."""
    names = F.transform(F.map_keys(headers), F.lower)
    last = F.filter(F.map_entries(headers), lambda e, i: ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), F.lower(e["key"])))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(F.lower(e["key"]), e["value"])))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, updated by those of the revisit that may replace them."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def with_latest_response(records: DataFrame) -> DataFrame:
    """Revisits (record_id, url, fetched_at, headers) with ``source``: time, record_id and
    validators of the latest earlier full response, or NULL."""
    at = F.unix_micros("fetched_at")
    url = F.when(at.isNotNull(), canonical_url(F.col("url")))
    rows = records.where(F.col("status").isin(FULL, NOT_MODIFIED)).select(
        "record_id", "url", "fetched_at", "status", at.alias("at"),
        # A record that can't be placed gets a page of its own.
        F.coalesce(url, F.concat(F.lit("?"), F.xxhash64("record_id").cast("string"))).alias("page"),
        F.floor(F.coalesce(at, F.lit(0)) / HOUR).alias("hour"),
        lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    full = F.when(F.col("status") == FULL, F.struct(
        "at", "record_id", *(F.col("headers")[v].alias(v) for v in VALIDATORS)))
    rows = rows.withColumn("response", full).withColumn(
        "headers", F.when(F.col("status") == NOT_MODIFIED, F.col("headers")))

    same_hour = (Window.partitionBy("page", "hour").orderBy("at")
                       .rangeBetween(Window.unboundedPreceding, -1))
    hours_before = (Window.partitionBy("page").orderBy("hour")
                          .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.groupBy("page", "hour").agg(F.max("response").alias("response"))
                   .select("page", "hour", F.max("response").over(hours_before).alias("earlier")))
    near = (rows.withColumn("near", F.max("response").over(same_hour))
                .where(F.col("status") == NOT_MODIFIED))
    return near.join(earlier, ["page", "hour"]).select(
        "record_id", "url", "fetched_at", "headers", F.coalesce("near", "earlier").alias("source"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """record_id, url, fetched_at, outcome, source_id, headers and body of each revisit."""
    found = with_latest_response(records)
    changed = F.lit(False)
    for name in VALIDATORS:
        changed |= F.coalesce(F.col("headers")[name] != F.col("source")[name], F.lit(False))
    outcome = (F.when(F.col("source").isNull(), "no earlier response")
                .when(changed, "validators differ").otherwise("resolved"))
    judged = found.select("record_id", "url", "fetched_at", "headers", "source", outcome.alias("outcome"))
    # Unresolved revisits take part under a key that no response has.
    source = F.when(F.col("outcome") == "resolved", F.col("source.record_id").cast("string"))
    revisits = judged.select(
        "record_id", "url", "fetched_at", "outcome", F.col("headers").alias("fresh"),
        source.alias("source_id"), F.col("source.at").alias("at"),
        F.coalesce(source, F.concat(F.lit("?"), F.xxhash64("record_id", "fetched_at").cast("string")))
        .alias("source_key"))
    responses = records.where((F.col("status") == FULL)).select(
        F.col("record_id").cast("string").alias("source_key"), F.unix_micros("fetched_at").alias("at"),
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("stored"), "body")
    # Named with the time, the responses are dealt anew and a popular one can be split.
    once = responses.dropDuplicates(["source_key", "at"])
    joined = revisits.join(once, ["source_key", "at"], "left")
    headers = F.when(F.col("source_id").isNull(), F.col("fresh")).otherwise(
        merged_headers(lower_names(F.col("stored")), F.col("fresh")))
    return joined.select("record_id", "url", "fetched_at", "outcome", "source_id",
                         headers.alias("headers"), "body")
