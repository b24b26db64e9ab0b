"""Merging repeated catalog beers rewrites three tables and leaves nothing to merge."""

from __future__ import annotations

from brewlens.plans.maintenance import merge_duplicate_beers, repeated_beers, tables_now
from brewlens.schemas import SLOT_COLUMNS


def test_merge_moves_everything_and_a_second_run_finds_nothing(spark, odd_root, tmp_path):
    served = str(tmp_path)
    before = tables_now(spark, odd_root, served)
    merged = merge_duplicate_beers(spark, odd_root, served).toPandas()
    after = tables_now(spark, odd_root, served)
    to = dict(zip(merged.beer_id, merged.kept_beer_id))
    assert to and merged.moved_reviews.sum() > 0 and merged.moved_slots.sum() > 0

    def rows(tables, name, renamed):
        found = [r.asDict() for r in tables[name].collect()]
        for r in found:
            r.update({c: to.get(r[c], r[c]) for c in renamed})
        return sorted(map(repr, found))

    for name, columns in (("beer_reviews", ["review_beer_id"]), ("recommendations", SLOT_COLUMNS)):
        assert rows(after, name, []) == rows(before, name, columns)
    assert after["beers"].count() == before["beers"].where(~before["beers"]["beer_id"].isin(list(to))).count()
    assert repeated_beers(after["beers"]).isEmpty()
    assert merge_duplicate_beers(spark, odd_root, served).isEmpty()
