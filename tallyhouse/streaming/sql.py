"""DuckDB batch queries defining each stream's expected final output. Tests compare the Spark jobs against them."""

from tallyhouse.analytics import sql as reports
from tallyhouse.entities import ORDERS
from tallyhouse.plans import sql as jobs
from tallyhouse.quality.sql import (
    VALIDATED_ORDER_ITEMS,
    VALIDATED_ORDERS,
    landed_rows_sql,
)

LANDED_ORDERS = landed_rows_sql(ORDERS)

ITEM_OUTCOMES = f"""
SELECT batch_id, coalesce(reject_reason, 'valid') AS outcome, count(*) AS row_count
FROM ({VALIDATED_ORDER_ITEMS}) GROUP BY ALL
"""

ORDER_VERSIONS = """
SELECT DISTINCT order_id, customer_id, order_date, order_status, sales_channel
FROM raw_orders WHERE order_id IS NOT NULL
"""

CURRENT_CUSTOMERS = f"WITH {jobs.CUSTOMER_VERSIONS} SELECT {jobs.IMAGE_COLUMNS_SQL}, change_id, changed_at FROM merged"

MONTHLY_CATEGORY = reports.MONTHLY_CATEGORY

MATCHED_ITEMS = """
SELECT i.*, customer_id, order_date, sales_channel
FROM shop_order_items i JOIN shop_orders USING (order_id) WHERE order_status <> 'Cancelled'
"""

DAILY_ORDER_STATUS = f"""
SELECT order_date, order_status, count(*) AS order_count
FROM (
    FROM ({VALIDATED_ORDERS}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY ingested_at DESC, customer_id DESC, order_date DESC, order_status DESC) = 1
) GROUP BY ALL
"""

GOLD_MONTHLY_CATEGORY = jobs.GOLD_MONTHLY_CATEGORY
