"""Property checks of the exact arithmetic against Python's decimal module, on
many generated cases evaluated in one Spark job each."""

from __future__ import annotations

import decimal
import random
from brewlens.functions.scores import half_even_tenths


def _digits_by_decimal(text: str):
    """Total digits, decimal places and whole digits the way Decimal counts them."""
    sign, digits, exponent = decimal.Decimal(text).as_tuple()
    if exponent >= 0:
        total = len(digits) + exponent
        return total, 0, total
    places = -exponent
    if len(digits) > places:
        return len(digits), places, len(digits) - places
    return places, places, 0


def test_half_even_matches_decimal(spark):
    rng = random.Random(11)
    cases = [(rng.randint(-10 ** 9, 10 ** 9), rng.randint(1, 10 ** 6)) for _ in range(500)]
    cases += [(5 * n, 2 * n) for n in range(1, 50)] + [(15 * n, 2 * n) for n in range(1, 50)]
    cases = [(t, n) for t, n in cases if abs(t) < 9999 * n]
    df = spark.createDataFrame(cases, "t long, n long")
    rows = df.select("t", "n", half_even_tenths("t", "n").alias("r")).collect()
    for r in rows:
        want = (decimal.Decimal(r.t) / decimal.Decimal(r.n) / 10).quantize(
            decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)
        assert r.r == want, (r.t, r.n)
