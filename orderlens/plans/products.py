"""Product and category analytics over order lines.

Lines lose exact repeat rows first. A line's category is the English name of
its product's category, the raw name when there is no translation, and
'unknown' when the product is missing or has no category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start, rate
from orderlens.plans.marts import (
    ORDER_MART_SQL_CTE,
    SETTLED_REVIEWS_SQL_CTE,
    build_order_mart,
    settled_reviews,
    with_quality_flags,
)
from orderlens.sources import Tables


def product_categories(t: Tables) -> DataFrame:
    """product_id -> ``category``, one row per product (products x 50 names)."""
    names = t.categories.groupBy("product_category_name").agg(
        F.max("product_category_name_english").alias("_english"))
    return (t.products.join(names, "product_category_name", "left")
                      .groupBy("product_id")
                      .agg(F.max(F.coalesce("_english", "product_category_name"))
                            .alias("category")))


def _with_category(lines: DataFrame, t: Tables) -> DataFrame:
    return (lines.join(product_categories(t), "product_id", "left")
                 .withColumn("category", F.coalesce("category", F.lit("unknown"))))


def categorised_lines(t: Tables) -> DataFrame:
    """Distinct order lines with their ``category``."""
    return _with_category(t.lines.dropDuplicates(), t)


def order_categories(t: Tables) -> DataFrame:
    """Distinct (order_id, category) pairs; repeated lines can't matter to them."""
    return _with_category(t.lines.select("order_id", "product_id"), t).select("order_id", "category").distinct()


CATEGORY_SQL_CTE = """pc AS (
  SELECT p.product_id, max(coalesce(n.product_category_name_english, p.product_category_name))
    AS category
  FROM products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
  GROUP BY 1),
cl AS (SELECT l.*, coalesce(pc.category, 'unknown') AS category
       FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN pc ON l.product_id = pc.product_id)"""


def completed_orders(t: Tables) -> DataFrame:
    """order_id and purchase ``month`` of completed orders with a purchase time."""
    return (with_quality_flags(t.orders)
            .where(F.col("is_completed") & F.col("purchase_ts").isNotNull())
            .select("order_id", month_start("purchase_ts").alias("month")))


COMPLETED_SQL = """co AS (
  SELECT order_id, CAST(date_trunc('month',
           strptime(nullif(trim(order_purchase_timestamp, ' '), ''), '%Y-%m-%d %H:%M:%S'))
           AS DATE) AS month
  FROM shop_orders WHERE trim(order_status, ' ') = 'delivered'
    AND nullif(trim(order_purchase_timestamp, ' '), '') IS NOT NULL)"""


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue and volume per category and purchase month, completed orders."""
    t = Tables(spark, data_dir)
    lines = categorised_lines(t).join(completed_orders(t), "order_id", "inner")
    return (lines.groupBy("month", "category")
                 .agg(F.count(F.lit(1)).alias("line_cnt"),
                      F.count_distinct("order_id").alias("order_cnt"),
                      F.sum("price").alias("revenue"))
                 .orderBy("month", "category"))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {CATEGORY_SQL_CTE}, {COMPLETED_SQL}
SELECT co.month, cl.category, count(*) AS line_cnt, count(DISTINCT cl.order_id) AS order_cnt,
       sum(cl.price) AS revenue
FROM cl JOIN co ON cl.order_id = co.order_id GROUP BY 1, 2 ORDER BY 1, 2
"""


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories used by products but missing from the category name table."""
    t = Tables(spark, data_dir)
    missing = (t.products.where(F.col("product_category_name").isNotNull())
                         .join(t.categories.select("product_category_name"),
                               "product_category_name", "left_anti"))
    per_cat = missing.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("product_cnt"))
    line_cnt = (t.lines.dropDuplicates()
                       .join(missing.select("product_id", "product_category_name"),
                             "product_id", "inner")
                       .groupBy("product_category_name")
                       .agg(F.count(F.lit(1)).alias("line_cnt")))
    return (per_cat.join(line_cnt, "product_category_name", "left")
                   .select("product_category_name", "product_cnt",
                           F.coalesce("line_cnt", F.lit(0)).cast("long").alias("line_cnt")))


UNTRANSLATED_CATEGORIES_SQL = """
WITH m AS (SELECT * FROM products WHERE product_category_name IS NOT NULL
           AND product_category_name NOT IN (SELECT product_category_name FROM category_names
                                             WHERE product_category_name IS NOT NULL)),
pc AS (SELECT product_category_name, count(*) AS product_cnt FROM m GROUP BY 1),
lc AS (SELECT m.product_category_name, count(*) AS line_cnt
       FROM (SELECT DISTINCT * FROM order_lines) l JOIN m ON l.product_id = m.product_id GROUP BY 1)
SELECT pc.product_category_name, pc.product_cnt, CAST(coalesce(lc.line_cnt, 0) AS BIGINT) AS line_cnt
FROM pc LEFT JOIN lc USING (product_category_name)
"""


def freight_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight as a share of what buyers pay for the lines of each category."""
    lines = categorised_lines(Tables(spark, data_dir))
    return (lines.groupBy("category")
                 .agg(F.count(F.lit(1)).alias("line_cnt"),
                      F.sum("price").alias("price_total"),
                      F.sum("freight_value").alias("freight_total"))
                 .withColumn("freight_share",
                             rate("freight_total", F.col("price_total") + F.col("freight_total"))))


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_SQL_CTE}
SELECT category, count(*) AS line_cnt, sum(price) AS price_total, sum(freight_value) AS freight_total,
       round(CAST(sum(freight_value) AS DOUBLE)
             / nullif(CAST(sum(price) + sum(freight_value) AS DOUBLE), 0), 6) AS freight_share
FROM cl GROUP BY 1
"""


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products per category by units on completed orders.

    Ranking filters on ``row_number`` let Spark apply the limit per partition
    before the window shuffle (a group limit), so only five candidates per
    category and task move.
    """
    t = Tables(spark, data_dir)
    completed = with_quality_flags(t.orders).where("is_completed").select("order_id")
    lines = categorised_lines(t).join(completed, "order_id", "left_semi")
    per_product = lines.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    rank = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("revenue").desc(),
                                                  F.col("product_id").asc())
    return (per_product.withColumn("product_rank", F.row_number().over(rank))
                       .where(F.col("product_rank") <= 5)
                       .select("category", "product_rank", "product_id", "units", "revenue")
                       .orderBy("category", "product_rank"))


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_SQL_CTE},
pp AS (SELECT category, product_id, count(*) AS units, sum(price) AS revenue
       FROM cl WHERE order_id IN (SELECT order_id FROM shop_orders
                                  WHERE trim(order_status, ' ') = 'delivered') GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC,
                                   product_id) AS product_rank FROM pp)
SELECT category, CAST(product_rank AS INTEGER) AS product_rank, product_id, units, revenue
FROM r WHERE product_rank <= 5 ORDER BY 1, 2
"""


def order_baskets(t: Tables) -> DataFrame:
    """Per order id of the lines: ``items``, its sorted distinct categories.

    ``collect_set`` is combined map-side and bounded by the number of
    categories, however many lines one order has.
    """
    return (order_categories(t).where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set("category")).alias("items")))


def co_purchased_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories bought together in one order, with support and lift.

    Pairs come from each order's distinct categories, so their number per
    order is bounded by the category list, never by the order's lines.
    """
    baskets = order_baskets(Tables(spark, data_dir))
    pairs = baskets.select(F.explode(F.flatten(F.transform(
        "items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")),
                                          lambda b: F.struct(a.alias("category_a"),
                                                             b.alias("category_b"))))))
                                     .alias("p")).select("p.*")
    pair_counts = pairs.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("pair_orders"))
    singles = baskets.select(F.explode("items").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).alias("_baskets"))
    a = singles.select(F.col("category").alias("category_a"), F.col("n").alias("_na"))
    b = singles.select(F.col("category").alias("category_b"), F.col("n").alias("_nb"))
    # ``total`` is a single row: a proven-size broadcast.
    out = (pair_counts.join(a, "category_a").join(b, "category_b")
                      .join(F.broadcast(total), F.lit(True)))
    support = F.col("pair_orders") / F.col("_baskets")
    lift = support / ((F.col("_na") / F.col("_baskets")) * (F.col("_nb") / F.col("_baskets")))
    return out.select("category_a", "category_b", "pair_orders",
                      F.round(support, 6).alias("support"), F.round(lift, 6).alias("lift"))


CO_PURCHASED_CATEGORIES_SQL = f"""
WITH {CATEGORY_SQL_CTE},
oc AS (SELECT DISTINCT order_id, category FROM cl WHERE order_id IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id) AS n FROM oc),
s AS (SELECT category, count(*) AS n FROM oc GROUP BY 1),
pr AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS pair_orders
       FROM oc x JOIN oc y ON x.order_id = y.order_id AND x.category < y.category GROUP BY 1, 2)
SELECT category_a, category_b, pair_orders,
       round(pair_orders / nb.n, 6) AS support,
       round((pair_orders / nb.n) / ((sa.n / nb.n) * (sb.n / nb.n)), 6) AS lift
FROM pr JOIN s sa ON sa.category = category_a JOIN s sb ON sb.category = category_b, nb
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, distinct products and sellers per order, by number of units."""
    lines = Tables(spark, data_dir).lines.dropDuplicates().where(F.col("order_id").isNotNull())
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("seller_id").alias("sellers"))
    return (per_order.groupBy("units")
                     .agg(F.count(F.lit(1)).alias("order_cnt"),
                          F.avg("products").cast("double").alias("avg_products"),
                          F.avg("sellers").cast("double").alias("avg_sellers"),
                          F.count_if(F.col("sellers") >= 2).alias("multi_seller_cnt"))
                     .orderBy("units"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT order_id, count(*) AS units, count(DISTINCT product_id) AS products,
                  count(DISTINCT seller_id) AS sellers
           FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL GROUP BY 1)
SELECT units, count(*) AS order_cnt, CAST(avg(products) AS DOUBLE) AS avg_products,
       CAST(avg(sellers) AS DOUBLE) AS avg_sellers,
       count(*) FILTER (WHERE sellers >= 2) AS multi_seller_cnt
FROM o GROUP BY 1 ORDER BY 1
"""


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean settled review score and low-score share per category; an order
    counts once for every category among its lines."""
    t = Tables(spark, data_dir)
    order_cats = order_categories(t)
    scores = settled_reviews(t.reviews).select("order_id", "review_score")
    return (order_cats.join(scores, "order_id", "inner")
                      .groupBy("category")
                      .agg(F.count(F.lit(1)).alias("order_cnt"),
                           F.avg("review_score").alias("avg_score"),
                           F.count_if(F.col("review_score") <= 2).alias("_low"))
                      .withColumn("low_share", rate("_low", "order_cnt"))
                      .drop("_low"))


REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_SQL_CTE}, {SETTLED_REVIEWS_SQL_CTE},
oc AS (SELECT DISTINCT order_id, category FROM cl)
SELECT category, count(*) AS order_cnt, avg(review_score) AS avg_score,
       round(count(*) FILTER (WHERE review_score <= 2) / count(*), 6) AS low_share
FROM oc JOIN settled s USING (order_id) GROUP BY 1
"""


def category_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often buyers come back after a first order in each category.

    Over completed orders with a purchase time and a known person: each
    person's first order (earliest purchase, ties by order id) and its
    categories. Per category: ``buyer_cnt`` people whose first order held it,
    ``repeat_cnt`` of them with a later completed order in any category, and
    ``same_category_cnt`` with a later one holding the same category. Every
    step is an aggregate per person, or per person and category, so a person
    or an order holding a large share of the rows is combined map side
    before any shuffle.
    """
    t = Tables(spark, data_dir)
    orders = (build_order_mart(t)
              .where(F.col("is_completed") & F.col("purchase_ts").isNotNull()
                     & F.col("customer_unique_id").isNotNull())
              .select("order_id", F.col("customer_unique_id").alias("person"), "purchase_ts"))
    order_cats = order_categories(t)
    per_person = orders.groupBy("person").agg(
        F.min_by("order_id", F.struct("purchase_ts", "order_id")).alias("first_order"),
        F.min("purchase_ts").alias("first_ts"),
        F.max("purchase_ts").alias("last_ts"))
    cat_last = (orders.join(order_cats, "order_id", "inner")
                      .groupBy("person", "category")
                      .agg(F.max("purchase_ts").alias("cat_last_ts")))
    first_cats = (per_person.join(order_cats, F.col("first_order") == F.col("order_id"), "inner")
                            .select("person", "category", "first_ts", "last_ts"))
    return (first_cats.join(cat_last, ["person", "category"], "inner")
                      .groupBy("category")
                      .agg(F.count(F.lit(1)).alias("buyer_cnt"),
                           F.count_if(F.col("last_ts") > F.col("first_ts")).alias("repeat_cnt"),
                           F.count_if(F.col("cat_last_ts") > F.col("first_ts"))
                            .alias("same_category_cnt"))
                      .select("category", "buyer_cnt", "repeat_cnt",
                              rate("repeat_cnt", "buyer_cnt").alias("repeat_rate"),
                              "same_category_cnt",
                              rate("same_category_cnt", "buyer_cnt").alias("same_category_rate")))


CATEGORY_REPEAT_RATE_SQL = f"""
WITH {ORDER_MART_SQL_CTE}, {CATEGORY_SQL_CTE},
po AS (SELECT order_id, customer_unique_id AS person, purchase_ts FROM mart
       WHERE is_completed AND purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL),
oc AS (SELECT DISTINCT order_id, category FROM cl),
fo AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY purchase_ts, order_id) AS rn,
              max(purchase_ts) OVER (PARTITION BY person) AS last_ts FROM po),
fc AS (SELECT fo.person, oc.category, fo.purchase_ts AS first_ts, fo.last_ts
       FROM fo JOIN oc USING (order_id) WHERE rn = 1),
pcl AS (SELECT person, category, max(purchase_ts) AS cat_last_ts FROM po JOIN oc USING (order_id)
        GROUP BY 1, 2)
SELECT category, count(*) AS buyer_cnt,
       count(*) FILTER (WHERE last_ts > first_ts) AS repeat_cnt,
       round(count(*) FILTER (WHERE last_ts > first_ts) / count(*), 6) AS repeat_rate,
       count(*) FILTER (WHERE cat_last_ts > first_ts) AS same_category_cnt,
       round(count(*) FILTER (WHERE cat_last_ts > first_ts) / count(*), 6) AS same_category_rate
FROM fc JOIN pcl USING (person, category) GROUP BY 1
"""
