"""The marketplace data model: table names, schemas, logical keys and relationships.

Raw tables are bags: no key is enforced, double loads happen, and every
lifecycle date arrives as text. The schemas below are applied when reading,
so a job never infers types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = "shop_orders"
BUYERS = "buyers"
LINES = "order_lines"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
PRODUCTS = "products"
SELLERS = "sellers"
CATEGORIES = "category_names"
GEOLOCATION = "geolocation"
STATUS_LOG = "order_status_log"

SCHEMAS: dict[str, T.StructType] = {
    ORDERS: _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    BUYERS: _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    LINES: _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY)),
    PAYMENTS: _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    REVIEWS: _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    PRODUCTS: _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    SELLERS: _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    CATEGORIES: _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    GEOLOCATION: _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    STATUS_LOG: _schema(
        ("change_id", T.LongType()), ("order_id", S), ("order_status", S),
        ("promised_date", S), ("changed_at", S)),
}

# The five tables every order analysis starts from, in load order.
CORE_TABLES = (ORDERS, BUYERS, LINES, PAYMENTS, REVIEWS)
# The nine exported tables; the status log comes from another system.
ALL_TABLES = tuple(t for t in SCHEMAS if t != STATUS_LOG)

# Logical key of each table. Nothing enforces them; the checks do.
KEYS: dict[str, tuple[str, ...]] = {
    ORDERS: ("order_id",),
    BUYERS: ("customer_id",),
    LINES: ("order_id", "order_item_id"),
    PAYMENTS: ("order_id", "payment_sequential"),
    REVIEWS: ("review_id", "order_id"),
    PRODUCTS: ("product_id",),
    SELLERS: ("seller_id",),
    CATEGORIES: ("product_category_name",),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
    STATUS_LOG: ("change_id",),
}

# Parent -> child relationships: (parent table, key column, child table).
# The child column has the same name as the parent's. Geolocation is linked
# by zip prefix only after it is reduced to one row per prefix.
RELATIONSHIPS: tuple[tuple[str, str, str], ...] = (
    (BUYERS, "customer_id", ORDERS),
    (ORDERS, "order_id", LINES),
    (ORDERS, "order_id", PAYMENTS),
    (ORDERS, "order_id", REVIEWS),
    (PRODUCTS, "product_id", LINES),
    (SELLERS, "seller_id", LINES),
    (CATEGORIES, "product_category_name", PRODUCTS),
)

# Lifecycle dates of an order, by short name, in their expected order.
DATE_COLUMNS: dict[str, str] = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
    "estimated": "order_estimated_delivery_date",
}

# The eight raw columns of an order, as listed by the detail checks.
ORDER_COLUMNS = tuple(SCHEMAS[ORDERS].fieldNames())

# Text format of every raw date.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
