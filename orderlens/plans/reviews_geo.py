"""Review analytics and geography: score spread, comments, coordinates and city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import haversine_km, rate
from orderlens.operators.ranking import exact_quantiles
from orderlens.plans.marts import SETTLED_REVIEWS_SQL_CTE, settled_reviews
from orderlens.sources import Tables

# ---------------------------------------------------------------- reviews


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders' settled review scores spread over 1 to 5."""
    settled = settled_reviews(Tables(spark, data_dir).reviews)
    counts = settled.groupBy("review_score").agg(F.count(F.lit(1)).alias("order_cnt"))
    # One row per score value: a window over all of them is cheap.
    return (counts.withColumn("share", rate("order_cnt",
                                            F.sum("order_cnt").over(Window.partitionBy())))
                  .orderBy("review_score"))


REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH {SETTLED_REVIEWS_SQL_CTE}
SELECT review_score, count(*) AS order_cnt, round(count(*) / sum(count(*)) OVER (), 6) AS share
FROM settled GROUP BY 1 ORDER BY 1
"""

# Characters with the Unicode White_Space property, as a regex class body:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITE_SPACE = (r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def has_text(c: str):
    """The value holds at least one character that is not Unicode white space."""
    return F.coalesce(F.col(c).rlike(f"[^{UNICODE_WHITE_SPACE}]"), F.lit(False))


def review_comment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews with a written comment, and comment length, per score."""
    reviews = Tables(spark, data_dir).reviews.dropDuplicates()
    written = has_text("review_comment_message")
    return (reviews.groupBy("review_score")
                   .agg(F.count(F.lit(1)).alias("review_cnt"),
                        F.count_if(written).alias("with_message"),
                        F.avg(F.when(written, F.length("review_comment_message")))
                         .alias("avg_message_chars"))
                   .select("review_score", "review_cnt", "with_message",
                           rate("with_message", "review_cnt").alias("message_rate"),
                           "avg_message_chars")
                   .orderBy("review_score"))


REVIEW_COMMENT_RATE_SQL = f"""
WITH r AS (SELECT *, coalesce(regexp_matches(review_comment_message,
             '[^\\x{{9}}-\\x{{D}}\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]'),
             false) AS w
           FROM (SELECT DISTINCT * FROM order_reviews))
SELECT review_score, count(*) AS review_cnt, count(*) FILTER (WHERE w) AS with_message,
       round(count(*) FILTER (WHERE w) / count(*), 6) AS message_rate,
       avg(length(review_comment_message)) FILTER (WHERE w) AS avg_message_chars
FROM r GROUP BY 1 ORDER BY 1
"""

# ---------------------------------------------------------------- geography

OUTLIER_KM = 100.0


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points more than 100 km from the median position of their zip prefix.

    Medians are exact and distributed (a zip prefix with a huge share of the
    points is spread over many tasks); the per-prefix centres are joined back
    to the points, which adaptive execution broadcasts when they are small.
    """
    geo = Tables(spark, data_dir).geolocation.where(
        F.col("geolocation_zip_code_prefix").isNotNull())
    longways = geo.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.explode(F.array(F.struct(F.lit("lat").alias("axis"),
                                   F.col("geolocation_lat").alias("v")),
                          F.struct(F.lit("lng").alias("axis"),
                                   F.col("geolocation_lng").alias("v")))).alias("p")
    ).select("zip_prefix", "p.axis", "p.v")
    medians = exact_quantiles(longways, "v", [0.5], ["m"], by=["zip_prefix", "axis"])
    centres = medians.groupBy("zip_prefix").agg(
        F.max(F.when(F.col("axis") == "lat", F.col("m"))).alias("centre_lat"),
        F.max(F.when(F.col("axis") == "lng", F.col("m"))).alias("centre_lng"))
    points = geo.select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
                        F.col("geolocation_lat").alias("lat"),
                        F.col("geolocation_lng").alias("lng"))
    return (points.join(centres, "zip_prefix", "inner")
                  .withColumn("distance_km", haversine_km("lat", "lng", "centre_lat", "centre_lng"))
                  .where(F.col("distance_km") > OUTLIER_KM))


GEOLOCATION_OUTLIERS_SQL = """
WITH c AS (SELECT geolocation_zip_code_prefix AS zip_prefix,
                  quantile_cont(geolocation_lat, 0.5) AS centre_lat,
                  quantile_cont(geolocation_lng, 0.5) AS centre_lng
           FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
d AS (SELECT g.geolocation_zip_code_prefix AS zip_prefix, g.geolocation_lat AS lat,
             g.geolocation_lng AS lng, c.centre_lat, c.centre_lng,
             2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(c.centre_lat) - radians(g.geolocation_lat)) / 2), 2)
               + cos(radians(g.geolocation_lat)) * cos(radians(c.centre_lat))
                 * pow(sin((radians(c.centre_lng) - radians(g.geolocation_lng)) / 2), 2))))
               AS distance_km
      FROM geolocation g JOIN c ON g.geolocation_zip_code_prefix = c.zip_prefix)
SELECT * FROM d WHERE distance_km > 100
"""


def canonical_city_name(name: str | None) -> str | None:
    """Outer white space removed, inner runs made one space, lower case,
    accents removed (NFKD, combining marks dropped)."""
    if name is None:
        return None
    folded = " ".join(name.split()).lower()
    return "".join(ch for ch in unicodedata.normalize("NFKD", folded)
                   if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def canonical_city(names: pd.Series) -> pd.Series:
    return names.map(canonical_city_name)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of each city grouped under one canonical name per state.

    Unicode decomposition has no Spark built-in, so it runs in a vectorised
    Python function, but only over the distinct raw spellings: rows are
    counted per spelling first, on the JVM.
    """
    t = Tables(spark, data_dir)
    rows = (t.buyers.select(F.col("customer_state").alias("state"),
                            F.col("customer_city").alias("raw"))
            .unionByName(t.sellers.select(F.col("seller_state").alias("state"),
                                          F.col("seller_city").alias("raw")))
            .unionByName(t.geolocation.select(F.col("geolocation_state").alias("state"),
                                              F.col("geolocation_city").alias("raw"))))
    spellings = rows.groupBy("state", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.withColumn("city", canonical_city("raw"))
                     .groupBy("state", "city")
                     .agg(F.count(F.lit(1)).alias("variant_cnt"),
                          F.sum("n").cast("long").alias("row_cnt")))


CITY_NAME_VARIANTS_SQL = r"""
WITH r AS (SELECT customer_state AS state, customer_city AS raw FROM buyers
           UNION ALL SELECT seller_state, seller_city FROM sellers
           UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation)
SELECT state, strip_accents(lower(trim(regexp_replace(raw, '\s+', ' ', 'g')))) AS city,
       count(DISTINCT raw) AS variant_cnt, count(*) AS row_cnt
FROM r GROUP BY 1, 2
"""
