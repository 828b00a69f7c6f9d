"""Laws of the learned models, checked against simple baselines and brute force."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.plans import marts, models
from orderlens.plans.products import order_baskets
from orderlens.sources import Tables

AXES = ["recency", "frequency", "monetary"]


def auc(labels, scores) -> float:
    """Area under the ROC curve by the rank-sum formula, ties averaged."""
    ranks = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    y = np.asarray(labels, bool)
    pos, neg = y.sum(), (~y).sum()
    return float((ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg))


def log_loss(labels, probs) -> float:
    p = np.clip(np.asarray(probs, float), 1e-12, 1 - 1e-12)
    y = np.asarray(labels, float)
    return float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_kmeans_is_a_stable_clustering(spark, request, data):
    df = models.rfm_kmeans_clusters(spark, request.getfixturevalue(data)).toPandas()
    assert df.customer_unique_id.is_unique
    assert sorted(df.cluster.unique()) == [0, 1, 2, 3]
    x = df[[f"x_{a}" for a in AXES]].to_numpy()
    # Standardised features: mean 0 and population deviation 1 (or all 0).
    assert np.allclose(x.mean(0), 0, atol=1e-9)
    assert np.all(np.isclose(x.std(0), 1) | np.isclose(x.std(0), 0))
    own = df[[f"centre_{a}" for a in AXES]].to_numpy()
    means = df.groupby("cluster")[[f"x_{a}" for a in AXES]].mean()
    assert np.allclose(means.loc[df.cluster].to_numpy(), own, atol=1e-9)
    centres = means.to_numpy()
    dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert np.all(((x - own) ** 2).sum(-1) <= dist.min(1) + 1e-9)


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "odd"])
def test_low_review_classifier_ranks_at_least_as_well_as_lateness(spark, data_root, data):
    sf001 = f"{data_root}/{data}"
    got = models.low_review_classifier(spark, sf001).toPandas()
    mart = marts.order_mart(spark, sf001).where(
        "review_score IS NOT NULL AND ok_delay AND to_date(purchase_ts) >= DATE'2018-05-01'")
    base = mart.select("order_id", (F.col("review_score") <= 2).alias("want_label"),
                       F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_ts"))
                        .alias("days_late")).toPandas()
    assert got.order_id.is_unique and len(got) == len(base)
    both = got.merge(base, on="order_id")
    assert len(both) == len(base)
    assert (both.label == both.want_label).all()
    assert both.probability.between(0, 1).all()
    assert auc(both.label, both.probability) >= auc(both.label, both.days_late) - 0.01


def test_repurchase_propensity_beats_the_training_prior(spark, sf001):
    got = models.repurchase_propensity(spark, sf001).toPandas()
    orders = (marts.order_mart(spark, sf001)
              .where("customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL")
              .select("customer_unique_id", "purchase_ts").toPandas())
    first = orders.groupby("customer_unique_id").purchase_ts.min().rename("first")
    o = orders.join(first, on="customer_unique_id")
    again = o[(o.purchase_ts > o["first"])
              & (o.purchase_ts <= o["first"] + pd.Timedelta(days=180))]
    people = first.to_frame()
    people["label"] = people.index.isin(again.customer_unique_id)
    people = people[people["first"] < pd.Timestamp(2018, 4, 1)]
    train = people[people["first"] < pd.Timestamp(2018, 1, 1)]
    scored = people[people["first"] >= pd.Timestamp(2018, 1, 1)]
    assert got.customer_unique_id.is_unique
    assert set(got.customer_unique_id) == set(scored.index)
    merged = got.merge(scored.reset_index(), on="customer_unique_id", suffixes=("", "_want"))
    assert (merged.label == merged.label_want).all()
    assert merged.probability.between(0, 1).all()
    prior = train["label"].mean()
    assert log_loss(merged.label, merged.probability) <= log_loss(
        merged.label, np.full(len(merged), prior))


def test_delivery_days_regression_beats_lane_medians(spark, sf001):
    got = models.delivery_days_regression(spark, sf001).toPandas()
    feats = (models.order_features(Tables(spark, sf001)).where("ok_total")
             .select("order_id", "purchase_ts", "total_days", "seller_state", "customer_state")
             .toPandas())
    split = feats.purchase_ts < pd.Timestamp(2018, 5, 1)
    train, test = feats[split], feats[~split]
    lanes = train.groupby(["seller_state", "customer_state"], dropna=False).total_days.median()
    overall = train.total_days.median()
    keys = list(zip(test.seller_state, test.customer_state))
    baseline = np.array([lanes.get(k, overall) for k in keys], float)
    baseline = np.where(np.isnan(baseline), overall, baseline)
    assert got.order_id.is_unique and set(got.order_id) == set(test.order_id)
    merged = got.merge(test.assign(base=baseline), on="order_id")
    assert np.allclose(merged.actual_days, merged.total_days)
    model_mae = np.abs(merged.actual_days - merged.predicted_days).mean()
    base_mae = np.abs(merged.actual_days - merged.base).mean()
    assert model_mae <= 1.05 * base_mae


def brute_force_rules(baskets: list[list[str]], min_support: float, min_confidence: float):
    """Every rule by counting every subset of every basket."""
    n = len(baskets)
    counts: dict[tuple[str, ...], int] = {}
    for items in baskets:
        items = sorted(set(items))
        for size in range(1, len(items) + 1):
            for sub in itertools.combinations(items, size):
                counts[sub] = counts.get(sub, 0) + 1
    frequent = {s: c for s, c in counts.items() if c >= min_support * n}
    rules = []
    for full, c in frequent.items():
        if len(full) < 2:
            continue
        for consequent in full:
            ante = tuple(x for x in full if x != consequent)
            conf = c / frequent[ante]
            if conf >= min_confidence:
                lift = conf / (frequent[(consequent,)] / n)
                rules.append((ante, consequent, round(c / n, 6), round(conf, 6), round(lift, 6)))
    return sorted(rules)


def _rules_of(df):
    return sorted((tuple(r.antecedent), r.consequent, r.support, r.confidence, r.lift)
                  for r in df.collect())


def test_association_rules_match_brute_force_on_built_baskets(spark):
    baskets = [["a", "b"], ["a", "b", "c"], ["a"], ["b", "c"], ["a", "b", "c"], ["d"],
               ["a", "c"], ["c"], ["b", "d"], ["a", "b", "c", "d"]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id int, items array<string>")
    got = _rules_of(models.association_rules(df, min_support=0.2, min_confidence=0.5))
    want = brute_force_rules(baskets, 0.2, 0.5)
    assert want and len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and np.allclose(g[2:], w[2:], atol=1e-6)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_basket_rules_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    got = _rules_of(models.basket_rules(spark, data_dir))
    baskets = [list(r["items"]) for r in order_baskets(Tables(spark, data_dir)).collect()]
    want = brute_force_rules(baskets, models.MIN_SUPPORT, models.MIN_CONFIDENCE)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and np.allclose(g[2:], w[2:], atol=1e-6)


def test_customer_lifetime_value_covers_every_buying_person(spark, sf001):
    got = models.customer_lifetime_value(spark, sf001).toPandas()
    people = (marts.order_mart(spark, sf001)
              .where("customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL")
              .select("customer_unique_id").distinct().count())
    assert got.customer_unique_id.is_unique
    assert len(got) <= people and len(got) > 0.9 * people
    assert (got.expected_spend_180d >= 0).all()
    assert (got.frequency >= 1).all()


def test_late_delivery_forecast_continues_the_weekly_series(spark, sf001):
    got = models.late_delivery_forecast(spark, sf001).toPandas().sort_values("week_start")
    ahead = got[got.is_forecast]
    assert len(ahead) == models.FORECAST_WEEKS
    assert (ahead.forecast_late >= 0).all()
    weeks = pd.to_datetime(got.week_start)
    assert (weeks.diff().dropna() == pd.Timedelta(days=7)).all()
    assert ahead.week_start.min() > got[~got.is_forecast].week_start.max()
    assert isinstance(ahead.week_start.iloc[0], (dt.date, pd.Timestamp))


def test_forecast_is_no_worse_than_repeating_the_recent_mean(spark, sf001):
    weekly = models.weekly_late_deliveries(marts.build_order_mart(Tables(spark, sf001))).where("complete").toPandas()
    weekly = weekly.sort_values("week_start").reset_index(drop=True)
    errors, plain = [], []
    for end in range(len(weekly) - 40, len(weekly) - 4, 6):
        past, ahead = weekly[:end], weekly.late_cnt[end:end + 4].to_numpy()
        got = models.forecast_weeks(spark.createDataFrame(past)).orderBy("week_start").toPandas()
        assert list(got.week_start) == list(weekly.week_start[end:end + 4])
        errors.append(np.abs(got.forecast_late - ahead).mean())
        plain.append(np.abs(past.late_cnt[-models.TREND_WEEKS:].mean() - ahead).mean())
    assert np.mean(errors) <= 1.05 * np.mean(plain)


def test_clusters_settle_from_a_bad_start_and_none_stays_empty(spark):
    """A long even line, and three of four centres too far off to have members."""
    people = spark.createDataFrame([(float(i), 0.0, 0.0) for i in range(120)], "x_recency double, x_frequency double, x_monetary double")
    assigned, centres = models.settled_clusters(people, [(0.0, 0.0, 0.0)] + [(-1e6, 0.0, 0.0)] * 3)
    df = assigned.toPandas()
    assert sorted(df.cluster.unique()) == [0, 1, 2, 3]
    at = np.array([c[0] for c in centres])
    assert np.allclose(df.groupby("cluster").x_recency.mean(), at)
    own = np.abs(df.x_recency - at[df.cluster])
    assert np.all(own <= np.abs(df.x_recency.to_numpy()[:, None] - at).min(1) + 1e-9)
