"""Learned and statistical models for CRM and operations, on Spark ML.

Every model trains on a distributed DataFrame of per-order or per-person
features built from the marts; only fitted parameters (a few numbers per
cluster, tree or coefficient) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import calendar_days_between, haversine_km, seconds_between
from orderlens.operators.ranking import exact_quantiles
from orderlens.plans.customers import late_delivery, rfm_measures
from orderlens.plans.integrity import zip_positions
from orderlens.plans.marts import build_order_mart
from orderlens.plans.products import order_baskets
from orderlens.session import stored
from orderlens.sources import Tables

SEED = 7

# ---------------------------------------------------------------- RFM clusters

CLUSTERS = 4
AXES = ("recency", "frequency", "monetary")


def rfm_features(people: DataFrame) -> DataFrame:
    """ln(1 + value) per measure, standardised by the population mean and
    deviation over people (0 when the deviation is 0)."""
    logs = people.select("customer_unique_id",
                         F.log1p(F.col("recency_days").cast("double")).alias("recency"),
                         F.log1p(F.col("frequency").cast("double")).alias("frequency"),
                         F.log1p(F.col("monetary").cast("double")).alias("monetary"))
    stats = logs.agg(*[F.avg(a).alias(f"_m_{a}") for a in AXES],
                     *[F.stddev_pop(a).alias(f"_s_{a}") for a in AXES])
    # ``stats`` is one row: a proven-size broadcast.
    joined = logs.join(F.broadcast(stats), F.lit(True))
    return joined.select("customer_unique_id", *[
        F.when(F.col(f"_s_{a}") > 0, (F.col(a) - F.col(f"_m_{a}")) / F.col(f"_s_{a}"))
         .otherwise(F.lit(0.0)).alias(f"x_{a}") for a in AXES])


def _distances(centres: list[tuple[float, ...]]) -> list[Column]:
    """Squared distance to each centre, as expressions."""
    return [sum((F.col(f"x_{a}") - F.lit(c[i])) ** 2 for i, a in enumerate(AXES))
            for c in centres]


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre (lowest index on ties), as an expression."""
    near = F.array_min(F.array(*_distances(centres)))
    return F.coalesce(*[F.when(d == near, F.lit(k)) for k, d in enumerate(_distances(centres))])


def _means(assigned: DataFrame) -> dict[int, tuple[float, ...]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f"x_{a}").alias(a) for a in AXES]).collect()
    return {r["cluster"]: tuple(float(r[a]) for a in AXES) for r in rows}


def settled_clusters(features: DataFrame, centres: list[tuple[float, ...]]
                     ) -> tuple[DataFrame, list[tuple[float, ...]]]:
    """Move people to nearer centres until nobody gains by moving.

    Returns ``features`` with ``cluster``, and the centres, each the mean of its
    members. Every round lowers the summed distance, so the rounds end by
    themselves. A cluster left without members starts anew at the person
    farthest from all centres; it stays empty only if there are fewer different
    people than clusters.
    """
    assigned = features.withColumn("cluster", _nearest(centres))
    while True:
        means = _means(assigned)
        centres = [means.get(i, c) for i, c in enumerate(centres)]
        near = F.array_min(F.array(*_distances([means[i] for i in sorted(means)] or centres)))
        empty = [i for i in range(len(centres)) if i not in means]
        far = features.select(*[f"x_{a}" for a in AXES], near.alias("d")).orderBy(F.desc("d")).first() if empty else None
        if far and far["d"] > 0:
            centres[empty[0]] = tuple(far)[:len(AXES)]
        else:
            own = F.coalesce(*[F.when(F.col("cluster") == i, d)
                               for i, d in enumerate(_distances(centres))])
            if not assigned.where(own - near > 1e-12).limit(1).count():
                return assigned, centres
        assigned = features.withColumn("cluster", _nearest(centres))


def stable_kmeans(features: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """k-means on the three features, finished to a fixed point.

    Spark ML's k-means|| and Lloyd iterations do the heavy work; then people are
    settled until each centre is exactly the mean of its members and every
    member's centre is a nearest one.
    """
    features = stored(features, "kmeans_features")
    vec = VectorAssembler(inputCols=[f"x_{a}" for a in AXES], outputCol="_v")
    model = KMeans(k=k, seed=SEED, maxIter=100, tol=0.0, featuresCol="_v").fit(
        vec.transform(features))
    found = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    # Fewer different people than clusters give fewer centres.
    assigned, centres = settled_clusters(features, (found * k)[:k])
    centre_cols = [F.coalesce(*[F.when(F.col("cluster") == c, F.lit(centre[i]))
                                for c, centre in enumerate(centres)]).alias(f"centre_{a}")
                   for i, a in enumerate(AXES)]
    return assigned.select("customer_unique_id", *[f"x_{a}" for a in AXES], "cluster", *centre_cols)


def rfm_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four stable groups of buying people by recency, frequency and spend."""
    return stable_kmeans(rfm_features(rfm_measures(Tables(spark, data_dir))))

# ---------------------------------------------------------------- order features


def order_features(t: Tables) -> DataFrame:
    """Per order: mart facts plus line, product, seller and buyer facts known
    at purchase, and the delivery facts known once it arrives."""
    mart = build_order_mart(t)
    products = t.products.groupBy("product_id").agg(
        F.max("product_weight_g").alias("w"),
        F.max(F.col("product_length_cm") * F.col("product_height_cm")
              * F.col("product_width_cm")).alias("vol"),
        F.max("product_photos_qty").alias("photos"))
    first_line = F.min_by("seller_id", F.struct("order_item_id", "seller_id"))
    lines = (t.lines.dropDuplicates().join(products, "product_id", "left")
                    .groupBy("order_id")
                    .agg(F.sum("price").alias("price_sum"),
                         F.sum("freight_value").alias("freight_sum"),
                         F.count_distinct("seller_id").alias("seller_cnt"),
                         F.sum("w").alias("weight_g"), F.sum("vol").alias("volume_cm3"),
                         F.avg("photos").alias("photos"),
                         first_line.alias("seller_id")))
    pays = (t.payments.dropDuplicates().groupBy("order_id")
                      .agg(F.max("payment_installments").alias("installments"),
                           F.max((F.col("payment_type") == "boleto").cast("int")).alias("boleto"),
                           F.max((F.col("payment_type") == "voucher").cast("int"))
                            .alias("voucher")))
    buyers = (t.buyers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                      .agg(F.max(F.struct("customer_state", "customer_zip_code_prefix"))
                            .alias("_b")))
    sellers = (t.sellers.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                        .agg(F.max(F.struct("seller_state", "seller_zip_code_prefix"))
                              .alias("_s")))
    pos = zip_positions(t.geolocation)
    bpos = pos.select(F.col("zip_prefix").alias("_bz"), F.col("lat").alias("b_lat"),
                      F.col("lng").alias("b_lng"))
    spos = pos.select(F.col("zip_prefix").alias("_sz"), F.col("lat").alias("s_lat"),
                      F.col("lng").alias("s_lng"))
    df = (mart.join(lines, "order_id", "left").join(pays, "order_id", "left")
              .join(buyers, "customer_id", "left").join(sellers, "seller_id", "left")
              .withColumn("customer_state", F.col("_b.customer_state"))
              .withColumn("seller_state", F.col("_s.seller_state"))
              .join(bpos, F.col("_b.customer_zip_code_prefix") == F.col("_bz"), "left")
              .join(spos, F.col("_s.seller_zip_code_prefix") == F.col("_sz"), "left"))
    return df.withColumns({
        "distance_km": haversine_km("s_lat", "s_lng", "b_lat", "b_lng"),
        "same_state": (F.col("customer_state") == F.col("seller_state")).cast("int"),
        "promised_days": seconds_between("estimated_ts", "purchase_ts") / 86400.0,
        "total_days": seconds_between("delivered_ts", "purchase_ts") / 86400.0,
        "days_late": calendar_days_between("delivered_ts", "estimated_ts").cast("double"),
        "purchase_month": F.month("purchase_ts"),
        "purchase_day": F.datediff(F.to_date("purchase_ts"), F.lit(dt.date(2016, 1, 1))),
        "purchase_weekday": F.weekday("purchase_ts"),
        "purchase_hour": F.hour("purchase_ts"),
        "freight_ratio": F.try_divide(F.col("freight_sum").cast("double"),
                                      (F.col("price_sum") + F.col("freight_sum")).cast("double")),
    })


def _assembled(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")


def _filled(df: DataFrame, cols: list[str]) -> DataFrame:
    """Numeric features as double with missing values as -1 (trees split on it)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in cols})

# ---------------------------------------------------------------- low reviews

LOW_REVIEW_SPLIT = dt.date(2018, 5, 1)
LOW_REVIEW_VALIDATION = dt.date(2018, 2, 1)
# Lateness drives low reviews. The other facts join it only if they rank the
# last training months clearly better than lateness does alone.
LATENESS = ["days_late"]
LOW_REVIEW_MODEL_FEATURES = ["days_late", "is_late", "total_days", "promised_days",
                             "item_cnt", "seller_cnt", "freight_ratio"]


def _low_review_model(train: DataFrame, features: list[str]):
    return Pipeline(stages=[
        _assembled(features), StandardScaler(inputCol="features", outputCol="scaled"),
        LogisticRegression(labelCol="label", featuresCol="scaled", regParam=0.01,
                           maxIter=100)]).fit(train)


def choose_low_review_features(train: DataFrame) -> list[str]:
    """Features for the low-review model, chosen on the last months of training orders.

    All of them if their ranking quality there beats that of lateness alone by
    two standard errors, else lateness alone.
    """
    day = F.to_date("purchase_ts")
    early, late = train.where(day < F.lit(LOW_REVIEW_VALIDATION)), train.where(day >= F.lit(LOW_REVIEW_VALIDATION))
    low, n = late.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not low or low == n or early.select("label").distinct().count() < 2:
        return LATENESS
    alone, together = (BinaryClassificationEvaluator().evaluate(_low_review_model(early, f).transform(late))
                       for f in (LATENESS, LOW_REVIEW_MODEL_FEATURES))
    error = math.sqrt((1 / low + 1 / (n - low)) / 12)
    return LOW_REVIEW_MODEL_FEATURES if together - alone > 2 * error else LATENESS


def low_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a delivered order gets a review of 1 or 2, from order and
    delivery facts only; trained on purchases before 2018-05-01, scored after."""
    feats = order_features(Tables(spark, data_dir)).where(
        F.col("ok_delay") & F.col("review_score").isNotNull())
    # Built once for the fits and the scoring alike.
    feats = (_filled(feats, [f for f in LOW_REVIEW_MODEL_FEATURES if f not in ("days_late", "is_late")])
             .withColumn("days_late", F.col("days_late").cast("double"))
             .withColumn("is_late", (F.col("days_late") > 0).cast("double"))
             .withColumn("label", (F.col("review_score") <= 2).cast("double"))
             .select("order_id", "purchase_ts", "label", *LOW_REVIEW_MODEL_FEATURES))
    feats = stored(feats, "low_review_classifier")
    split = F.to_date("purchase_ts") < F.lit(LOW_REVIEW_SPLIT)
    train = feats.where(split)
    scored = _low_review_model(train, choose_low_review_features(train)).transform(feats.where(~split))
    return scored.select("order_id", (F.col("label") == 1).alias("label"),
                         vector_to_array("probability")[1].alias("probability"))

# ---------------------------------------------------------------- repurchase

REPURCHASE_WINDOW_DAYS = 180
REPURCHASE_COHORT_END = dt.date(2018, 4, 1)
REPURCHASE_SPLIT = dt.date(2018, 1, 1)
# When people came, how the first order was reviewed and how late it was.
REPURCHASE_FEATURES = ["purchase_day", "review_score", "days_late"]


def first_orders(feats: DataFrame) -> DataFrame:
    """Each person's first order with a purchase time (ties by order id), and
    whether they ordered again within the window after it."""
    dated = feats.where(F.col("purchase_ts").isNotNull() & F.col("customer_unique_id").isNotNull())
    cols = ["order_id", "purchase_ts", *REPURCHASE_FEATURES]
    first = (dated.groupBy("customer_unique_id")
                  .agg(F.min_by(F.struct(*cols), F.struct("purchase_ts", "order_id")).alias("_f"))
                  .select("customer_unique_id", "_f.*"))
    later = (dated.select("customer_unique_id", F.col("purchase_ts").alias("_ts"))
                  .join(first.select("customer_unique_id", F.col("purchase_ts").alias("_first")),
                        "customer_unique_id")
                  .where((F.col("_ts") > F.col("_first"))
                         & (F.col("_ts") <= F.col("_first")
                            + F.expr(f"INTERVAL {REPURCHASE_WINDOW_DAYS} DAYS")))
                  .select("customer_unique_id").distinct().withColumn("_again", F.lit(1.0)))
    return (first.join(later, "customer_unique_id", "left")
                 .withColumn("label", F.coalesce("_again", F.lit(0.0))).drop("_again"))


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a new buyer orders again within 180 days of the first order,
    from facts known by that order's delivery and review.

    A logistic model is fitted on people first buying before 2018-01-01 and
    scores people first buying from then until 2018-04-01.
    """
    people = first_orders(order_features(Tables(spark, data_dir)))
    people = _filled(people, REPURCHASE_FEATURES)
    day = F.to_date("purchase_ts")
    people = stored(people.where(day < F.lit(REPURCHASE_COHORT_END)), "repurchase_propensity")
    train = people.where(day < F.lit(REPURCHASE_SPLIT))
    test = people.where(day >= F.lit(REPURCHASE_SPLIT))
    model = Pipeline(stages=[
        _assembled(REPURCHASE_FEATURES),
        StandardScaler(inputCol="features", outputCol="scaled"),
        LogisticRegression(labelCol="label", featuresCol="scaled", regParam=0.0,
                           maxIter=100)]).fit(train)
    return model.transform(test).select(
        "customer_unique_id", (F.col("label") == 1).alias("label"),
        vector_to_array("probability")[1].alias("probability"))

# ---------------------------------------------------------------- delivery days

DELIVERY_SPLIT = dt.date(2018, 5, 1)
DELIVERY_FEATURES = ["lane_median", "promised_days", "distance_km", "same_state", "b_lat",
                     "b_lng", "s_lat", "s_lng", "weight_g", "volume_cm3", "price_sum",
                     "freight_sum", "item_cnt", "seller_cnt", "purchase_month",
                     "purchase_weekday", "purchase_hour"]


def lane_medians(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact training median of total days per (seller_state, customer_state)
    lane, and the overall training median (one row)."""
    lanes = exact_quantiles(train, "total_days", [0.5], ["lane_median"],
                            by=["seller_state", "customer_state"])
    overall = exact_quantiles(train, "total_days", [0.5], ["overall_median"])
    return lanes.select("seller_state", "customer_state", "lane_median"), overall.select(
        "overall_median")


def with_lane_median(df: DataFrame, lanes: DataFrame, overall: DataFrame) -> DataFrame:
    """The lane's training median, or the overall one for lanes unseen in training."""
    return (df.join(lanes, ["seller_state", "customer_state"], "left")
              .join(F.broadcast(overall), F.lit(True))
              .withColumn("lane_median", F.coalesce("lane_median", "overall_median")))


def delivery_days_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an order's total delivery days at purchase time; trained on
    purchases before 2018-05-01, predicted for later ones."""
    # One pass builds the features of both halves; storing them cuts the
    # many-join lineage before the medians, the fit and the scoring reuse it.
    # Columns it does not read are left out, and with them the payment and review joins.
    read = [f for f in DELIVERY_FEATURES if f != "lane_median"]
    keys = ["order_id", "purchase_ts", "total_days", "seller_state", "customer_state"]
    feats = stored(order_features(Tables(spark, data_dir)).where("ok_total")
                   .select(*dict.fromkeys(keys + read)), "delivery_days_regression")
    split = F.to_date("purchase_ts") < F.lit(DELIVERY_SPLIT)
    lanes, overall = lane_medians(feats.where(split))
    train = _filled(with_lane_median(feats.where(split), lanes, overall), DELIVERY_FEATURES)
    test = _filled(with_lane_median(feats.where(~split), lanes, overall), DELIVERY_FEATURES)
    # Thirty shallower rounds at a larger step fit as well on held-out orders
    # as sixty deeper ones, at half the passes over the training rows.
    model = Pipeline(stages=[
        _assembled(DELIVERY_FEATURES),
        GBTRegressor(labelCol="total_days", featuresCol="features", lossType="absolute",
                     maxIter=30, maxDepth=4, stepSize=0.2, seed=SEED)]).fit(train)
    return model.transform(test).select("order_id", F.col("total_days").alias("actual_days"),
                                        F.col("prediction").alias("predicted_days"))

# ---------------------------------------------------------------- basket rules

MIN_SUPPORT = 0.0005
MIN_CONFIDENCE = 0.05


def association_rules(baskets: DataFrame, items: str = "items",
                      min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent -> consequent`` over baskets of distinct items.

    Parallel FP-growth mines the frequent sets: each basket's conditional
    pattern is shuffled to the partition of its item, so no task holds more
    than its share of the baskets. Values are rounded to 6 decimals.
    """
    model = FPGrowth(itemsCol=items, minSupport=min_support,
                     minConfidence=min_confidence).fit(baskets.select(items))
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round("support", 6).alias("support"),
        F.round("confidence", 6).alias("confidence"),
        F.round("lift", 6).alias("lift"))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category association rules from each order's set of categories."""
    return association_rules(order_baskets(Tables(spark, data_dir)))

# ---------------------------------------------------------------- lifetime value

CLV_HORIZON_DAYS = 180


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected spend of each person over the next 180 days.

    A model learns next-180-day spend from each person's history up to a
    calibration date 180 days before the latest purchase, then predicts from
    the full history. Spend counts completed orders' payments.
    """
    mart = build_order_mart(Tables(spark, data_dir))
    # Four aggregates read these rows; storing three columns of completed
    # orders saves rebuilding the mart for each.
    completed = (mart.where(F.col("is_completed") & F.col("purchase_ts").isNotNull()
                            & F.col("customer_unique_id").isNotNull())
                     .select("customer_unique_id", "purchase_ts",
                             F.coalesce("payment_value", F.lit(0)).cast("double").alias("_value")))
    completed = stored(completed, "customer_lifetime_value")
    as_of = completed.agg(F.to_date(F.max("purchase_ts")).alias("_as_of"))
    dated = completed.join(F.broadcast(as_of), F.lit(True)).withColumn(
        "_cut", F.date_sub("_as_of", CLV_HORIZON_DAYS))
    cut_hist = dated.where(F.to_date("purchase_ts") <= F.col("_cut"))
    calib = cut_hist.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("_value").alias("monetary"),
        F.datediff(F.max("_cut"), F.to_date(F.max("purchase_ts"))).alias("recency_days"),
        F.datediff(F.max("_cut"), F.to_date(F.min("purchase_ts"))).alias("tenure_days"))
    future = (dated.where(F.to_date("purchase_ts") > F.col("_cut"))
                   .groupBy("customer_unique_id").agg(F.sum("_value").alias("future_spend")))
    train = (calib.join(future, "customer_unique_id", "left")
                  .withColumn("future_spend", F.coalesce("future_spend", F.lit(0.0))))
    feats = ["frequency", "monetary", "recency_days", "tenure_days"]
    train = _filled(train, feats)
    model = Pipeline(stages=[
        _assembled(feats),
        GBTRegressor(labelCol="future_spend", featuresCol="features", maxIter=40, maxDepth=3,
                     seed=SEED)]).fit(train)
    now = dated.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("_value").alias("monetary"),
        F.datediff(F.max("_as_of"), F.to_date(F.max("purchase_ts"))).alias("recency_days"),
        F.datediff(F.max("_as_of"), F.to_date(F.min("purchase_ts"))).alias("tenure_days"))
    scored = model.transform(_filled(now, feats))
    return scored.select("customer_unique_id", F.col("frequency").cast("long").alias("frequency"),
                         F.col("monetary").alias("monetary"),
                         F.col("recency_days").cast("int").alias("recency_days"),
                         F.col("tenure_days").cast("int").alias("tenure_days"),
                         F.greatest(F.lit(0.0), F.col("prediction"))
                          .alias(f"expected_spend_{CLV_HORIZON_DAYS}d"))

# ---------------------------------------------------------------- late-delivery forecast

FORECAST_WEEKS = 4
TREND_WEEKS = 12


def weekly_late_deliveries(mart: DataFrame) -> DataFrame:
    """(week_start, late_cnt, complete) for every week from the first to the last delivery.

    Weeks run Monday to Sunday by delivery date; weeks without late deliveries
    count 0. From the week of the last purchase on, orders that would still have
    come are missing, so those weeks are not complete.
    """
    week = lambda ts: F.to_date(F.date_trunc("week", ts))
    counts = (mart.where("ok_delay").select(week("delivered_ts").alias("week_start"), late_delivery().alias("late"))
                  .groupBy("week_start").agg(F.count_if("late").alias("late_cnt")))
    span = counts.agg(F.min("week_start").alias("_first"), F.max("week_start").alias("_last"))
    weeks = span.where("_first IS NOT NULL").select(
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    bought = mart.agg(week(F.max("purchase_ts")).alias("_bought"))
    return (weeks.join(counts, "week_start", "left").join(F.broadcast(bought), F.lit(True))
                 .select("week_start", F.coalesce("late_cnt", F.lit(0)).alias("late_cnt"),
                         (F.col("week_start") < F.col("_bought")).alias("complete")))


def forecast_weeks(weekly: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """(week_start, forecast_late) for the weeks after the last one of ``weekly``.

    The mean of the last twelve complete weeks, plus their linear trend as far
    as it explains them: a trend drowned in noise adds next to nothing.
    """
    number = (F.datediff("week_start", F.lit("1970-01-05")) / 7).cast("int")
    weekly = weekly.withColumn("_i", number)
    ends = weekly.agg(F.max(F.when(F.col("complete"), F.col("_i"))).alias("_until"),
                      F.max("week_start").alias("_last"), F.max("_i").alias("_end"))
    recent = weekly.join(F.broadcast(ends), F.lit(True)).where(
        F.col("complete") & (F.col("_i") > F.col("_until") - TREND_WEEKS))
    fit = recent.groupBy("_last", "_end").agg(
        F.avg("late_cnt").alias("_level"), F.avg("_i").alias("_middle"),
        F.coalesce(F.regr_slope("late_cnt", "_i") * F.regr_r2("late_cnt", "_i"), F.lit(0.0)).alias("_trend"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_h"))
    return ahead.select(F.date_add("_last", F.col("_h") * 7).alias("week_start"), F.greatest(
        F.lit(0.0), F.col("_level") + F.col("_trend") * (F.col("_end") + F.col("_h") - F.col("_middle")))
        .alias("forecast_late"))


def late_delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly late deliveries so far, and a forecast for the four weeks after them."""
    weekly = weekly_late_deliveries(build_order_mart(Tables(spark, data_dir)))
    history = weekly.select("week_start", F.col("late_cnt").cast("long").alias("late_cnt"),
                            F.lit(None).cast("double").alias("forecast_late"),
                            F.lit(False).alias("is_forecast"))
    forecast = forecast_weeks(weekly).select("week_start", F.lit(None).cast("long").alias("late_cnt"),
                                             "forecast_late", F.lit(True).alias("is_forecast"))
    return history.unionByName(forecast).orderBy("week_start")
