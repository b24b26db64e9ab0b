"""The model and list-building jobs checked by their laws: factor shapes, scores
equal to dot products, error below the mean baseline, and lists of distinct,
unseen, existing beers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from brewlens.operators.lists import slot_rows
from brewlens.plans import recommend, stored_lists
from brewlens.schemas import RECOMMENDATIONS
from brewlens.sources.tables import Tables


@pytest.fixture(scope="module")
def fitted(spark, small_root):
    return recommend.fit_model(spark, small_root)


def _factors(fitted):
    f = fitted.factors().toPandas()
    return ({r.id: np.array(r.features, dtype=np.float64) for r in f[f.side == "user"].itertuples()},
            {r.id: np.array(r.features, dtype=np.float64) for r in f[f.side == "beer"].itertuples()})


def test_factors_cover_exactly_the_rated_ids(spark, small_root, fitted):
    users, beers = _factors(fitted)
    ratings = recommend.training_ratings(spark, small_root).toPandas()
    assert set(users) == set(ratings.user_id) and set(beers) == set(ratings.beer_id)
    assert all(len(v) == 10 and (v >= 0).all() for v in list(users.values()) + list(beers.values()))


def test_top_k_laws(fitted):
    users, beers = _factors(fitted)
    top = fitted.top_k(10).toPandas()
    beer_ids = np.array(sorted(beers))
    mat = np.stack([beers[b] for b in beer_ids])
    for uid, g in top.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert len(g) == min(10, len(beer_ids)) and g.beer_id.is_unique
        exact = mat @ users[uid]
        scores = dict(zip(beer_ids, exact))
        assert np.allclose(g.score, [scores[b] for b in g.beer_id], rtol=1e-5)
        assert (np.diff(g.score.to_numpy()) <= 1e-9).all()
        outside = np.array([s for b, s in scores.items() if b not in set(g.beer_id)])
        assert outside.size == 0 or outside.max() <= g.score.min() + 1e-5


def test_training_error_beats_mean(spark, small_root):
    row = recommend.training_error(spark, small_root).first()
    assert row.n_ratings > 0 and row.model_rmse < row.baseline_rmse


def test_approximate_candidates_recall(fitted):
    exact = fitted.top_k(10)
    approx = fitted.top_k(10, slack=0.02)
    hits = approx.join(exact, ["user_id", "beer_id"]).count()
    assert hits >= 0.9 * exact.count()
    assert approx.groupBy("user_id").count().agg(F.min("count")).first()[0] == exact.groupBy(
        "user_id").count().agg(F.min("count")).first()[0]


def test_refresh_lists(spark, small_root):
    t = Tables(spark, small_root)
    wide = recommend.refresh_recommendations(spark, small_root, min_reviews=30).toPandas()
    accounts = {r.user_id for r in t.accounts.collect()}
    valid = t.beer_reviews.where("review_overall >= 1").toPandas()
    rated = set(valid.review_user_id)
    assert set(wide.recommendation_user_id) == accounts | rated
    assert sorted(wide.rec_id) == list(range(1, len(wide) + 1))
    assert list(wide.sort_values("rec_id").recommendation_user_id) == sorted(wide.recommendation_user_id)
    seen = set(zip(valid.review_user_id, valid.review_beer_id))
    valid_beers = set(valid.review_beer_id)
    slots = [f"top{i}_beer_id" for i in range(1, 11)]
    for r in wide.itertuples():
        items = [getattr(r, c) for c in slots]
        filled = [int(x) for x in items if x == x and x is not None]
        assert len(filled) == len(set(filled))
        # Slots fill from the first; a gap only follows the last filled slot.
        assert all(x == x and x is not None for x in items[:len(filled)])
        if r.recommendation_user_id in rated:
            unseen = {b for b in valid_beers if (r.recommendation_user_id, b) not in seen}
            assert len(filled) == min(10, len(unseen))
            assert not any((r.recommendation_user_id, b) in seen for b in filled)


def test_refill_is_seeded_and_valid(spark, small_root):
    t = Tables(spark, small_root)
    a = stored_lists.refill_stored_lists(spark, small_root).toPandas()
    b = stored_lists.refill_stored_lists(spark, small_root).toPandas()
    key = ["rec_id", "slot"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    valid = t.beer_reviews.where("review_overall >= 1").toPandas()
    seen = set(zip(valid.review_user_id, valid.review_beer_id))
    pool = set(valid.review_beer_id) & {r.beer_id for r in t.beers.collect()}
    for rec_id, g in a.groupby("rec_id"):
        g = g.sort_values("slot")
        assert list(g.slot) == list(range(1, len(g) + 1)) and g.beer_id.is_unique
        kept = g[g.source == "kept"]
        assert list(kept.slot) == list(range(1, len(kept) + 1))
        fills = g[g.source == "refill"]
        assert all(b in pool and (u, b) not in seen for u, b in zip(fills.user_id, fills.beer_id))
        unseen = {b for b in pool if (g.user_id.iloc[0], b) not in seen} - set(kept.beer_id)
        assert len(g) == min(10, len(kept) + len(unseen))


def test_similar_beers_equal_brute_force(fitted):
    _, beers = _factors(fitted)
    unit = {b: v / np.linalg.norm(v) for b, v in beers.items() if v.any()}
    near = fitted.similar_beers(10).toPandas()
    assert set(near.beer_id) == set(unit)
    for beer, found in near.groupby("beer_id"):
        found = found.sort_values("rank")
        cosines = {b: unit[beer] @ v for b, v in unit.items() if b != beer}
        assert list(found["rank"]) == list(range(1, min(10, len(cosines)) + 1))
        assert found.similar_beer_id.is_unique and beer not in set(found.similar_beer_id)
        assert np.allclose(found.similarity, sorted(cosines.values(), reverse=True)[:10])
        assert np.allclose(found.similarity, [cosines[b] for b in found.similar_beer_id])
    both = {(r.beer_id, r.similar_beer_id): r.similarity for r in near.itertuples()}
    assert all(both.get((b, a), s) == s for (a, b), s in both.items())


def test_list_changes(spark):
    def lists(rows):
        return spark.createDataFrame([(n, user, *beers, *[None] * (10 - len(beers)))
                                      for n, (user, beers) in enumerate(rows)], RECOMMENDATIONS)

    stored = lists([(1, [5, None, 3, 5]), (1, [9, 3]), (2, []), (4, [8, 7])])
    got = recommend.list_changes(stored, lists([(1, [7, 3, 5, 2]), (2, []), (3, [6, 1])]))
    assert sorted(map(tuple, got.collect())) == [
        (1, 3, 4, [3, 5], [9], [7, 2]), (2, 0, 0, [], [], []), (3, 0, 2, [], [], [6, 1]),
        (4, 2, 0, [], [7, 8], [])]


def test_reviewed_lists_are_kept_for_publication(spark, small_root, tmp_path):
    t = Tables(spark, small_root)
    changes = recommend.recommendation_refresh_diff(spark, small_root, str(tmp_path / "lists")).toPandas()
    kept = slot_rows(spark.read.parquet(str(tmp_path / "lists"))).toPandas().groupby("user_id").beer_id.agg(set)
    seen = {(r.user_id, r.beer_id) for r in recommend.seen_pairs_of(t.beer_reviews).collect()}
    assert changes.user_id.is_unique and set(kept.index) <= set(changes.user_id)
    for r in changes.itertuples():
        lists = [*r.kept_beers, *r.new_beers]
        assert set(lists) == kept.get(r.user_id, set()) and len(lists) == r.refreshed_count
        assert r.stored_count == len(r.kept_beers) + len(r.dropped_beers)
        assert not any((r.user_id, b) in seen for b in lists)
