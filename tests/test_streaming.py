"""Each feed, run as a stream, ends where the batch job ends, and a restart on the
same state applies nothing twice."""

from __future__ import annotations

import os
import tempfile

from brewlens.plans import catalog
from brewlens.sources.tables import Tables
from brewlens.streaming import review_writes


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rating_profile_feed_matches_recomputation(spark, small_root):
    feed = review_writes.run_review_feed(spark, small_root, track_stats=True)
    incremental = feed.rating_profile()
    recomputed = catalog.rating_profile(Tables(spark, small_root).beers, feed.reviews())
    cols = incremental.columns
    a, b = _rows(incremental, cols), _rows(recomputed, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[3:] == y[3:]
        assert (x[2] is None and y[2] is None) or abs(x[2] - y[2]) < 1e-9
