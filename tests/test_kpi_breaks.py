"""Level changes of a series, against trying every way to cut it."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from orderlens.plans import kpi_breaks as breaks
from orderlens.sources import Tables


def cheapest_cuts(values):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    options = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = (0, *cuts, n)
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= 3:
                misfit = sum((v - sum(p) / len(p)) ** 2 for p in parts for v in p)
                options.append((misfit + 2 * noise * math.log(n) * k, len(cuts), cuts))
    if not options:
        return ()
    least = min(options)[0]
    return min((o for o in options if math.isclose(o[0], least, rel_tol=1e-9)), key=lambda o: o[1:])[2]


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(8)
    for _ in range(300):
        level, values = 0.0, []
        for _ in range(rng.randint(0, 15)):
            level += rng.choice([0, 0, 0, 50, -50])
            values.append(level + rng.choice([0, rng.gauss(0, 5), rng.gauss(0, 20)]))
        assert breaks.level_cuts(np.array(values)) == cheapest_cuts(values), values


@pytest.mark.parametrize("values, cuts", [([], ()), ([1, 1, 9, 9], ()), ([5] * 12, ()), ([1, 1, 1, 9, 9, 9], (3,)), ([0] * 6 + [7] * 6 + [0] * 6, (6, 12))])
def test_plain_series(values, cuts):
    values = np.array(values, dtype=float)
    assert breaks.level_cuts(values) == breaks.level_cuts(values * 1e6) == cuts


def test_breaks_of_given_sales_match_their_series(spark, sf001):
    series = {}
    for r in breaks.monthly_revenue(Tables(spark, sf001)).orderBy("month").collect():
        series.setdefault((r.dimension, r.member), []).append((r.month, r.revenue))
    assert len({len(s) for s in series.values()}) == 1
    found = breaks.kpi_breaks(spark, sf001)
    assert found.dtypes == [("dimension", "string"), ("member", "string"), ("month", "date"), ("mean_before", "double"), ("mean_after", "double")]
    want = {(*key, s[i][0]) for key, s in series.items() for i in breaks.level_cuts(np.array([v for _, v in s]))}
    assert {(r.dimension, r.member, r.month) for r in found.collect()} == want and want
