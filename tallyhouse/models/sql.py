"""DuckDB reference queries for model training and evaluation data. Tests compare the Spark jobs against these."""

from tallyhouse.analytics.sql import SHOP_SALES_CTE

DISCOUNT_RESPONSE = f"""
WITH {SHOP_SALES_CTE},
points AS (
    SELECT category, (discount_pct * 100)::HUGEINT AS x, quantity::HUGEINT AS y FROM detail
    WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 100
),
moments AS (
    SELECT category, count(*) AS line_count, avg(x) / 100 AS mean_x, avg(y) AS mean_y,
           nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
           nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM points GROUP BY ALL
)
SELECT category, line_count, 100 * xy / xx AS slope, mean_y - slope * mean_x AS intercept,
       xy * xy / (xx * yy) AS r_squared
FROM moments
"""

DAILY_UNITS = f"""
WITH {SHOP_SALES_CTE}
SELECT category, order_date, sum(quantity)::BIGINT AS units FROM detail
WHERE category IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 GROUP BY ALL
"""

DATED_PURCHASES = f"""
WITH {SHOP_SALES_CTE} SELECT DISTINCT customer_id, product_id, category, order_date FROM detail WHERE order_date IS NOT NULL
"""

LABELLED_ORDERS = """
SELECT order_id, order_date, order_status = 'Cancelled' AS cancelled FROM shop_orders
WHERE order_status IS NOT NULL AND order_date IS NOT NULL
"""
