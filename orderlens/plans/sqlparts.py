"""Fragments shared by the reference SQL (DuckDB dialect) of the jobs."""

TS_FMT = "%Y-%m-%d %H:%M:%S"


def blank(col: str) -> str:
    """NULL for NULL or spaces-only text; DuckDB's trim strips only the given char."""
    return f"nullif(trim({col}, ' '), '')"


def missing(col: str) -> str:
    return f"({blank(col)} IS NULL)"


def ts(col: str) -> str:
    return f"strptime({blank(col)}, '{TS_FMT}')"


def secs(later: str, earlier: str) -> str:
    return f"CAST(epoch({later}) - epoch({earlier}) AS BIGINT)"


# shop_orders with its five dates parsed, as CTE ``o``.
ORDERS_TS = f"""o AS (
  SELECT *,
    {ts('order_purchase_timestamp')} AS purchase_ts,
    {ts('order_approved_at')} AS approved_ts,
    {ts('order_delivered_carrier_date')} AS carrier_ts,
    {ts('order_delivered_customer_date')} AS delivered_ts,
    {ts('order_estimated_delivery_date')} AS estimated_ts
  FROM shop_orders)"""

ORDER8 = ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
          "order_delivered_carrier_date, order_delivered_customer_date, "
          "order_estimated_delivery_date")
