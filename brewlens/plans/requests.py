"""Answering the site's read requests in bulk.

Each job takes the table of API requests for one route and answers all of them
at once: the list behind a request is computed once per distinct list (one
search, one user's history), numbered with the skew-safe numbering, split into
pages of ten, and only the pages somebody asked for are joined back to the
requests on ``(list key, page)``. A page below 1 or past the end matches
nothing, so such requests yield no rows. Requests without a signed-in user are
dropped, as the site answers them with an authentication error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import image_url, iso_utc_text
from ..operators.lists import slot_rows
from ..operators.lookup import held
from ..operators.numbering import PAGE_SIZE, number_rows, page_count, requested_page, with_page
from ..operators.search import NAME_TERM, STYLE_TERM, normalise_terms, search_catalog
from ..operators.stats import ASPECTS, average_rate, beer_review_stats, with_catalog_stats
from ..schemas import SLOT_COLUMNS
from ..sources.tables import Tables
from .catalog import ranked_catalog

TERMS = [NAME_TERM, STYLE_TERM]


def route_requests(api: DataFrame, route: str) -> DataFrame:
    """Signed-in requests of one route, with the requested page (NULL means 1)."""
    r = api.where((F.col("route") == route) & F.col("user_id").isNotNull())
    return r.withColumn("page", requested_page(F.col("params.page")))


def paged(numbered: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """Split numbered rows into pages and keep only the pages in ``wanted``
    (distinct ``keys + [page]``)."""
    p = with_page(numbered, "position", "page", "page_position")
    return p.join(wanted, [*keys, "page"], "left_semi")


# -- catalog search -------------------------------------------------------------------

def catalog_requests(api: DataFrame) -> DataFrame:
    r = route_requests(api, "beer")
    return normalise_terms(r, F.col("params.beer_name"), F.col("params.beer_style"))


def catalog_matches(beers: DataFrame, requests: DataFrame) -> DataFrame:
    return search_catalog(beers, requests.select(*TERMS))


def beer_catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog search request's page of matching beers, in id order, with
    average ratings."""
    t = Tables(spark, root)
    req = catalog_requests(t.api_requests).select("request_id", *TERMS, "page")
    matches = catalog_matches(t.beers, req)
    numbered = number_rows(matches, TERMS, [F.asc("beer_id")], size="total_count")
    pages = paged(numbered, TERMS, req.select(*TERMS, "page").distinct())
    beers = t.beers.select("beer_id", "beer_name", "beer_style", "beer_image")
    stats = beer_review_stats(t.beer_reviews, aspects=False)
    shown = (pages.join(beers, "beer_id").join(stats, "beer_id", "left")
                  .select(*TERMS, "page", "page_position", "total_count", "beer_id", "beer_name", "beer_style",
                          average_rate().alias("average_rate"),
                          image_url("beer_image").alias("beer_image")))
    out = req.join(shown, [*TERMS, "page"])
    return out.select("request_id", F.col("page_position").alias("position"), "total_count",
                      "beer_id", "beer_name", "beer_style", "average_rate", "beer_image")


# -- beer detail ------------------------------------------------------------------------

def beer_detail_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every beer detail request: the beer's facts, five average scores and the
    caller's latest review id of it.

    Per-beer statistics come from one partially aggregated pass over the reviews
    (one row per beer and task before the shuffle); the caller's own review is
    looked up only for the (user, beer) pairs requested."""
    t = Tables(spark, root)
    req = (t.api_requests.where((F.col("route") == "beer_detail") & F.col("user_id").isNotNull()
                                & F.col("beer_id").isNotNull())
           .select("request_id", "user_id", "beer_id"))
    facts = with_catalog_stats(t.beers, t.beer_reviews, aspects=True).select(
        "beer_id", "beer_name", "beer_style", "brewery_name", "beer_abv",
        average_rate().alias("average_rate"),
        *[average_rate(a).alias(f"average_{a}") for a in ASPECTS],
        image_url("beer_image").alias("beer_image"))
    pairs = req.select("user_id", "beer_id").distinct()
    own = (t.beer_reviews.select(F.col("review_user_id").alias("user_id"),
                                 F.col("review_beer_id").alias("beer_id"), "review_id")
           .join(pairs, ["user_id", "beer_id"], "left_semi")
           .groupBy("user_id", "beer_id").agg(F.max("review_id").alias("is_reviewed")))
    out = req.join(facts, "beer_id").join(own, ["user_id", "beer_id"], "left")
    return out.select("request_id", "user_id", "beer_id", "beer_name", "beer_style",
                      "brewery_name", "beer_abv", "average_rate",
                      *[f"average_{a}" for a in ASPECTS], "beer_image", "is_reviewed")


# -- leaderboard ------------------------------------------------------------------------

def leaderboard_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every leaderboard request's page of the ranking of all beers."""
    t = Tables(spark, root)
    req = route_requests(t.api_requests, "beer_rates").select("request_id", "page")
    ranked = ranked_catalog(t.beers, t.beer_reviews)
    total = t.beers.count()
    pages = paged(ranked, [], req.select("page").distinct())
    out = req.join(pages, "page")
    return out.select("request_id", F.col("page_position").alias("position"),
                      F.lit(total).cast("bigint").alias("total_count"), "beer_id", "beer_name",
                      "beer_style", "brewery_name", "beer_abv", "average_rate",
                      image_url("beer_image").alias("beer_image"))


# -- review history -----------------------------------------------------------------------

def authors(reviews: DataFrame) -> DataFrame:
    return reviews.select(F.col("review_user_id").alias("user_id"))


def history_rows(reviews: DataFrame, beers: DataFrame, counted: DataFrame,
                 size: str | None = None) -> DataFrame:
    """Reviews of catalog beers with beer facts, numbered per user newest first
    (ties by higher review id). ``counted`` and ``size`` are as for ``number_rows``."""
    written = reviews.drop(*[f"review_{a}" for a in ASPECTS]).withColumnRenamed("review_user_id", "user_id")
    shown = written.join(beers.select(F.col("beer_id").alias("review_beer_id"), "beer_name",
                                      "beer_style", "beer_image"), "review_beer_id")
    return number_rows(shown, ["user_id"], [F.desc("review_time"), F.desc("review_id")],
                       counted=counted, size=size)


def history_columns(df: DataFrame) -> list:
    return ["review_id", F.col("review_beer_id").alias("beer_id"),
            iso_utc_text("review_time").alias("review_time"), "beer_name", "beer_style",
            image_url("beer_image").alias("beer_image"), "review_overall"]


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """Every user's complete review history, newest first, numbered into pages of ten."""
    t = Tables(spark, root)
    h = with_page(history_rows(t.beer_reviews, t.beers, counted=authors(t.beer_reviews)),
                  "position", "page")
    return h.select("user_id", "position", "page", *history_columns(h))


def review_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every review-history request's page of the caller's reviews."""
    t = Tables(spark, root)
    req = route_requests(t.api_requests, "beer_review").select("request_id", "user_id", "page")
    callers = req.groupBy(F.col("user_id").alias("review_user_id")).agg(F.max("page").alias("last_page"))
    h = history_rows(t.beer_reviews.join(held(callers), "review_user_id"), t.beers,
                     counted=authors(t.beer_reviews), size="total_count")
    # Most callers ask for their first pages only, so most reviews need not be dealt by page.
    asked = h.where(F.col("position") <= F.col("last_page").cast("bigint") * PAGE_SIZE)
    pages = paged(asked, ["user_id"], req.select("user_id", "page").distinct())
    out = req.join(pages, ["user_id", "page"])
    return out.select("request_id", F.col("page_position").alias("position"), "total_count",
                      *history_columns(out))


def review_detail_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every review detail request, answered only to the review's author."""
    t = Tables(spark, root)
    req = (t.api_requests.where((F.col("route") == "beer_review_detail")
                                & F.col("user_id").isNotNull() & F.col("review_id").isNotNull())
           .select("request_id", "user_id", "review_id"))
    reviews = t.beer_reviews.join(req.select("review_id").distinct(), "review_id", "left_semi")
    own = req.join(reviews, (req.review_id == reviews.review_id)
                   & (req.user_id == reviews.review_user_id)).drop(reviews.review_id)
    beers = t.beers.select(F.col("beer_id").alias("review_beer_id"), "beer_name", "beer_style",
                           "beer_image")
    out = own.join(beers, "review_beer_id")
    return out.select("request_id", "review_id", F.col("review_beer_id").alias("beer_id"),
                      iso_utc_text("review_time").alias("review_time"), "beer_name", "beer_style",
                      image_url("beer_image").alias("beer_image"), "review_overall",
                      "review_aroma", "review_appearance", "review_palate", "review_taste")


# -- stored recommendations -----------------------------------------------------------------

def owned_lists(recs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stored rows with the owner's username; rows whose owner is unknown drop."""
    return recs.join(accounts.select(F.col("user_id").alias("recommendation_user_id"),
                                     "username"), "recommendation_user_id")


def recommendation_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every request for the caller's stored lists, ordered by rec_id, with the
    owner's username and the ten slots as stored."""
    t = Tables(spark, root)
    req = route_requests(t.api_requests, "beer_recs").select("request_id", "user_id", "page")
    callers = req.select(F.col("user_id").alias("recommendation_user_id")).distinct()
    rows = owned_lists(t.recommendations.join(callers, "recommendation_user_id", "left_semi"),
                       t.accounts).withColumnRenamed("recommendation_user_id", "user_id")
    numbered = number_rows(rows, ["user_id"], [F.asc("rec_id")])
    totals = numbered.groupBy("user_id").agg(F.max("position").alias("total_count"))
    pages = paged(numbered, ["user_id"], req.select("user_id", "page").distinct())
    out = req.join(pages, ["user_id", "page"]).join(totals, "user_id")
    return out.select("request_id", F.col("page_position").alias("position"), "total_count",
                      "rec_id", "username", *SLOT_COLUMNS)


def recommendation_uptake(spark: SparkSession, root: str) -> DataFrame:
    """Per slot of the stored lists: how many beers were shown, and how many of those their
    user opened or reviewed at or after the first showing."""
    t = Tables(spark, root)
    asked = route_requests(t.api_requests, "beer_recs").select("request_id", "requested_at")
    first = (recommendation_pages(spark, root).select("request_id", "rec_id").join(asked, "request_id")
             .groupBy("rec_id").agg(F.min("requested_at").alias("shown_at")))
    # The latest opening and review decide, so a pair is one row however often it occurs.
    opened = route_requests(t.api_requests, "beer_detail").groupBy("user_id", "beer_id").agg(
        F.max("requested_at").alias("opened_at"))
    reviewed = t.beer_reviews.groupBy(F.col("review_user_id").alias("user_id"),
                                      F.col("review_beer_id").alias("beer_id")).agg(
        F.max("review_time").alias("reviewed_at"))
    shown = (slot_rows(t.recommendations).join(first, "rec_id")
             .join(opened, ["user_id", "beer_id"], "left").join(reviewed, ["user_id", "beer_id"], "left"))
    counts = shown.groupBy("slot").agg(
        F.count("*").alias("shown"), F.count_if(F.col("opened_at") >= F.col("shown_at")).alias("opened"),
        F.count_if(F.col("reviewed_at") >= F.col("shown_at")).alias("reviewed"))
    slots = spark.range(1, len(SLOT_COLUMNS) + 1).select(F.col("id").cast("int").alias("slot"))
    return slots.join(counts, "slot", "left").fillna(0)


# -- envelopes ------------------------------------------------------------------------------

def list_request_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """For every list request: total matches, page count, and whether the page
    exists and has neighbours.

    The requests are read once; each list's size is aggregated once per distinct
    list (search terms or user) and joined back on ``(route, list key)``."""
    t = Tables(spark, root)
    routes = ["beer", "beer_rates", "beer_review", "beer_recs"]
    req = normalise_terms(
        t.api_requests.where(F.col("route").isin(routes) & F.col("user_id").isNotNull()),
        F.col("params.beer_name"), F.col("params.beer_style")).select(
        "request_id", "route", "user_id", *TERMS,
        requested_page(F.col("params.page")).alias("page"))
    catalog = req.where(F.col("route") == "beer")
    matches = catalog_matches(t.beers, catalog.select(*TERMS))
    match_totals = (matches.groupBy(*TERMS).agg(F.count(F.lit(1)).alias("_terms_total"))
                    .withColumn("route", F.lit("beer")))

    def per_user(route: str, counts: DataFrame) -> DataFrame:
        return counts.withColumn("route", F.lit(route))

    callers = req.where(F.col("route") == "beer_review").select(
        F.col("user_id").alias("review_user_id")).distinct()
    hist = per_user("beer_review", t.beer_reviews.join(callers, "review_user_id", "left_semi")
                    .join(t.beers.select(F.col("beer_id").alias("review_beer_id")),
                          "review_beer_id", "left_semi")
                    .groupBy(F.col("review_user_id").alias("user_id"))
                    .agg(F.count(F.lit(1)).alias("_user_total")))
    owners = req.where(F.col("route") == "beer_recs").select(
        F.col("user_id").alias("recommendation_user_id")).distinct()
    recs = per_user("beer_recs", owned_lists(
        t.recommendations.join(owners, "recommendation_user_id", "left_semi"), t.accounts)
        .groupBy(F.col("recommendation_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("_user_total")))
    catalog_size = t.beers.count()
    out = (req.join(match_totals, ["route", *TERMS], "left")
              .join(hist.unionByName(recs), ["route", "user_id"], "left"))
    total = F.coalesce(F.when(F.col("route") == "beer_rates", F.lit(catalog_size)),
                       F.col("_terms_total"), F.col("_user_total"), F.lit(0)).cast("bigint")
    out = out.select("request_id", "route", total.alias("total_count"),
                     page_count(total).alias("pages"), F.col("page").cast("int").alias("page"))
    found = (F.col("page") >= 1) & (F.col("page") <= F.col("pages"))
    return out.select("request_id", "route", "total_count", "pages", "page",
                      found.alias("found"), (found & (F.col("page") < F.col("pages"))).alias("has_next"),
                      (found & (F.col("page") > 1)).alias("has_previous"))
