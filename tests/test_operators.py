"""The skew-safe ranking operators against brute force on small built rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from orderlens.operators.ranking import exact_quantiles, running_position


def _rows(seed: int) -> list[tuple]:
    """One hot group with a third of the rows, small groups, a NULL group key,
    NULL values and many tied values."""
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        if i % 3 == 0:
            group = "hot"
        elif i % 17 == 0:
            group = None
        else:
            group = f"g{rng.randint(0, 6)}"
        value = None if i % 23 == 0 else float(rng.choice([rng.randint(0, 5), rng.random() * 100]))
        rows.append((i, group, value))
    rows.append((1000, "single", 7.0))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_exact_quantiles_match_linear_interpolation(spark, seed, partitions):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, grp string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    names = ["q0", "q25", "q50", "q90", "q100"]
    got = exact_quantiles(df, "v", probs, names, by=["grp"], partitions=partitions).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "grp", "v"]).dropna(subset=["v"])
    pdf["grp"] = pdf["grp"].fillna("<null>")
    got["grp"] = got["grp"].fillna("<null>")
    assert sorted(got.grp) == sorted(pdf.grp.unique())
    for grp, part in pdf.groupby("grp"):
        row = got[got.grp == grp].iloc[0]
        assert row["_n"] == len(part)
        want = np.quantile(part.v.to_numpy(), probs, method="linear")
        assert np.allclose([row[n] for n in names], want, rtol=0, atol=1e-9)


def test_exact_quantiles_without_groups(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "id long, grp string, v double")
    got = exact_quantiles(df, "v", [0.5], ["median"], partitions=5).collect()
    values = [v for _, _, v in rows if v is not None]
    assert len(got) == 1 and got[0]["_n"] == len(values)
    assert got[0]["median"] == pytest.approx(float(np.median(values)), abs=1e-9)


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_position_matches_a_sorted_scan(spark, partitions):
    rows = [(i, g, v) for i, g, v in _rows(4)]
    df = spark.createDataFrame(rows, "id long, grp string, v double").fillna({"v": -1.0})
    got = (running_position(df, ["grp"], ["v", "id"], carry=["id"], partitions=partitions)
           .toPandas().set_index("id"))
    pdf = pd.DataFrame(rows, columns=["id", "grp", "v"]).fillna({"v": -1.0})
    pdf["key"] = pdf["grp"].fillna("<null>")
    assert len(got) == len(pdf)
    for _, part in pdf.groupby("key"):
        part = part.sort_values(["v", "id"])
        ids = part.id.tolist()
        for pos, i in enumerate(ids):
            assert got.loc[i, "_pos"] == pos
            assert got.loc[i, "_group_total"] == len(ids)
            prev = got.loc[i, "prev_id"]
            assert (pd.isna(prev) if pos == 0 else prev == ids[pos - 1])
