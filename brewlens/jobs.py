"""Every job by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (backtest, behaviour, catalog, file_loads, imports, maintenance, nightly, recommend,
                    reports, requests, stored_lists, typo_search, writes)
from .streaming import deletes, review_writes, signups

_MODULES = [catalog, reports, requests, recommend, stored_lists, writes, maintenance, imports,
            file_loads, backtest, behaviour, typo_search, nightly, review_writes, signups, deletes]

JOB_NAMES = [
    "beer_leaderboard", "beer_rating_profile", "beer_search", "style_leaderboard",
    "style_profile", "brewery_profile", "beer_rating_histogram", "beer_yearly_ratings",
    "never_reviewed_beers", "duplicate_catalog_entries", "user_taste_profile",
    "monthly_review_activity", "repeat_reviews", "latest_own_review", "heavy_reviewers",
    "seen_pairs", "account_activity_summary", "rating_matrix_summary", "review_quality_report",
    "dangling_references", "email_conflicts", "recommendation_popularity", "deletion_impact",
    "beer_catalog_pages", "beer_detail_requests", "leaderboard_pages", "review_history",
    "review_history_pages", "review_detail_requests", "recommendation_pages",
    "list_request_envelopes", "training_ratings", "train_rating_model", "model_candidates",
    "approx_model_candidates", "training_error", "cold_users", "supported_beers",
    "signup_starter_list", "cold_start_recommendations", "unseen_pool_counts",
    "refresh_recommendations", "recommendation_slots", "stale_recommendation_slots",
    "recommendation_shortfall", "compact_recommendations", "refill_stored_lists",
    "export_recommendations_csv", "export_refilled_users", "publish_recommendations",
    "validate_review_requests", "review_request_outcomes", "apply_review_creates",
    "apply_review_updates", "validate_signups", "signup_outcomes", "register_accounts",
    "cascade_deletes", "import_review_files", "export_beer_details_json",
    "similar_beers", "recommendation_refresh_diff", "recommendation_uptake", "merge_duplicate_beers",
    "recommender_backtest", "nightly_site_update",
    "rating_at_review_time", "site_visits", "typo_tolerant_search",
    "review_csv_files", "account_csv_files", "beer_csv_files",
    "stream_review_writes", "stream_beer_rating_profile", "stream_signups",
    "stream_cascade_deletes",
]


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function of that name: ``fn(spark, root, ...) -> DataFrame``."""
    if name not in JOB_NAMES:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
