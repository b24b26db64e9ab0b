"""Search with misspelled words against a comparison of all pairs of words."""

from __future__ import annotations

import re

import pytest

from brewlens.plans.typo_search import typo_tolerant_search
from brewlens.sources.tables import Tables


def alike(a, b):
    """Equal, or equal once one letter is added, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.mark.parametrize("name", ["small_root", "odd_root"])
def test_matches_all_pairs(spark, request, name):
    root = request.getfixturevalue(name)
    t = Tables(spark, root)
    searches = t.api_requests.where("route = 'beer'").select("params.beer_name", "params.beer_style").distinct().collect()
    beers, expected, memo = t.beers.select("beer_id", "beer_name", "beer_style").collect(), {}, {}

    def near(a, b):
        if (a, b) not in memo:
            memo[a, b] = alike(a, b)
        return memo[a, b]

    for field in ("beer_name", "beer_style"):
        own = {b.beer_id: set(re.split(r"\s+", (b[field] or "").lower().strip())) for b in beers}
        for term in {" ".join(s[field].lower().split()) for s in searches if s[field]} - {""}:
            words = term.split(" ")
            for beer, have in own.items():
                if all(any(near(w, h) for h in have) for w in words):
                    expected[field, term, beer] = sum(w not in have for w in words)
    rows = typo_tolerant_search(spark, root).collect()
    assert {(r.field, r.term, r.beer_id): r.typos for r in rows} == expected and len(rows) == len(expected)
    assert any(expected.values())
