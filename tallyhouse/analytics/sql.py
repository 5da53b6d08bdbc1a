"""Reference implementations of the sales reports in DuckDB SQL. Tests compare the Spark results against these."""


def build_sales_fact_cte(layer: str, extra_join_key: str = "") -> str:
    """Build the ``detail`` CTE over the four ``<layer>_<entity>`` tables, adding ``extra_join_key`` to every join."""
    extra_key_sql = f", {extra_join_key}" if extra_join_key else ""
    return f"""
detail AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, customer_id, order_date,
           order_status, sales_channel, customer_name, segment, city, state, product_name, category, brand, cost_price,
           strftime(order_date, '%Y-%m') AS order_month,
           TRY_CAST(quantity * unit_price::DECIMAL(24,2) AS DECIMAL(18,4)) AS gross_sales,
           TRY_CAST(round(gross_sales::DECIMAL(28,4) * discount_pct * 0.01, 4) AS DECIMAL(18,4)) AS discount_amount,
           TRY_CAST(gross_sales::DECIMAL(28,4) - discount_amount AS DECIMAL(18,4)) AS net_sales,
           TRY_CAST(net_sales - quantity * cost_price::DECIMAL(24,2) AS DECIMAL(18,4)) AS profit{extra_key_sql}
    FROM {layer}_order_items
    JOIN {layer}_orders USING (order_id{extra_key_sql})
    JOIN {layer}_customers USING (customer_id{extra_key_sql})
    JOIN {layer}_products USING (product_id{extra_key_sql})
    WHERE order_status <> 'Cancelled'
)"""


SHOP_SALES_CTE = build_sales_fact_cte("shop")

MONTHLY_AGGREGATES = """
    order_month, category, count(DISTINCT order_id) AS num_orders, sum(quantity)::BIGINT AS units_sold,
    sum(gross_sales)::DECIMAL(28,4) AS gross_sales, sum(net_sales)::DECIMAL(28,4) AS net_sales,
    sum(profit)::DECIMAL(28,4) AS profit
"""

SALES_DETAIL = f"WITH {SHOP_SALES_CTE} SELECT * FROM detail"

SALES_TOTALS = f"""
WITH {SHOP_SALES_CTE}
SELECT count(*) AS line_count, sum(gross_sales)::DECIMAL(28,4) AS gross_sales,
       sum(discount_amount)::DECIMAL(28,4) AS discount_amount, sum(net_sales)::DECIMAL(28,4) AS net_sales,
       sum(profit)::DECIMAL(28,4) AS profit
FROM detail
"""

MONTHLY_CATEGORY = (
    f"WITH {SHOP_SALES_CTE} SELECT {MONTHLY_AGGREGATES} FROM detail GROUP BY ALL"
)

MONTHLY_CATEGORY_SALES = (
    f"SELECT * EXCLUDE (units_sold, gross_sales) FROM ({MONTHLY_CATEGORY})"
)

CUSTOMER_SUMMARY = f"""
WITH {SHOP_SALES_CTE}
SELECT customer_id, count(DISTINCT order_id) AS order_count, sum(net_sales)::DECIMAL(28,4) AS lifetime_value
FROM detail GROUP BY ALL
"""

TOP3_PRODUCTS = f"""
WITH {SHOP_SALES_CTE},
sold AS (SELECT category, product_id, product_name, sum(net_sales)::DECIMAL(28,4) AS revenue FROM detail GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id)::INT AS product_rank
FROM sold QUALIFY product_rank <= 3
"""

MONTHLY_GROWTH = f"""
WITH {SHOP_SALES_CTE},
months AS (SELECT order_month, sum(net_sales)::DECIMAL(28,4) AS monthly_revenue FROM detail GROUP BY ALL),
paired AS (
    SELECT *, (SELECT monthly_revenue FROM months e WHERE e.order_month < m.order_month
               ORDER BY e.order_month DESC LIMIT 1) AS previous_month_sales
    FROM months m
),
scaled AS (
    SELECT *, ((monthly_revenue - previous_month_sales) * 10000)::HUGEINT AS rise,
           nullif((previous_month_sales * 10000)::HUGEINT, 0) AS base
    FROM paired
)
SELECT order_month, monthly_revenue, previous_month_sales,
       TRY_CAST(round((rise * 10000000 // base)::DECIMAL(32,0) * 0.00001, 4) AS DECIMAL(18,4)) AS monthly_growth
FROM scaled
"""

SALES_CUBE = f"""
WITH {SHOP_SALES_CTE}
SELECT grouping(order_month, category, sales_channel)::INT AS subtotal_code, order_month, category, sales_channel,
       count(DISTINCT order_id) AS num_orders, sum(net_sales)::DECIMAL(28,4) AS net_sales,
       sum(profit)::DECIMAL(28,4) AS profit
FROM detail GROUP BY CUBE (order_month, category, sales_channel) HAVING count(*) > 0
"""

DAILY_SALES_TREND = f"""
WITH {SHOP_SALES_CTE},
days AS (
    SELECT category, order_date, sum(net_sales) AS net FROM detail
    WHERE order_date IS NOT NULL AND net_sales IS NOT NULL GROUP BY ALL
)
SELECT category, order_date, net::DECIMAL(28,4) AS net_sales,
       (sum(net) OVER (PARTITION BY category ORDER BY order_date
                       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::DECIMAL(28,4) AS trailing_week_sales,
       (sum(net) OVER (PARTITION BY category, year(order_date)
                       ORDER BY order_date))::DECIMAL(28,4) AS year_to_date_sales
FROM days
"""

CHANNEL_FULFILMENT_RATES = """
SELECT *, fulfilled_orders / order_count AS fulfilled_rate, cancelled_orders / order_count AS cancelled_rate
FROM (
    SELECT strftime(order_date, '%Y-%m') AS order_month, sales_channel, count(*) AS order_count,
           count(*) FILTER (order_status IN ('Completed', 'Shipped')) AS fulfilled_orders,
           count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders
    FROM shop_orders GROUP BY ALL
)
"""

CUSTOMER_COHORT_RETENTION = """
WITH counted AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL AND order_status <> 'Cancelled'
),
cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_date, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM counted GROUP BY ALL
)
SELECT cells.*, start.active_customers AS cohort_size, cells.active_customers / start.active_customers AS retention
FROM cells JOIN cells start ON start.cohort_month = cells.cohort_month AND start.months_since = 0
"""

PURCHASE_PROFILE = f"""
WITH {SHOP_SALES_CTE}
SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS order_count,
       sum(net_sales)::DECIMAL(28,4) AS net_spend
FROM detail WHERE order_date IS NOT NULL AND net_sales IS NOT NULL GROUP BY ALL
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM ({PURCHASE_PROFILE})
"""

SALES_BY_SEGMENT_AS_OF = f"""
WITH {SHOP_SALES_CTE},
credited AS (
    SELECT order_month, order_id, net_sales, CASE WHEN change_id IS NULL THEN d.segment ELSE c.segment END AS segment
    FROM detail d LEFT JOIN customer_changes c ON c.customer_id = d.customer_id AND changed_at < order_date::TIMESTAMP
    WHERE order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_month, segment, count(DISTINCT order_id) AS num_orders, sum(net_sales)::DECIMAL(28,4) AS net_sales
FROM credited GROUP BY ALL
"""

ITEMS_WITH_CATALOGUE = """
SELECT i.*, category, brand, cost_price, list_price FROM shop_order_items i JOIN shop_products USING (product_id)
"""

BASKETS_CTE = """
members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE order_status <> 'Cancelled' AND product_id IS NOT NULL
),
supports AS (SELECT product_id, count(*) AS orders FROM members GROUP BY ALL),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM members)"""

BASKET_PAIRS = f"""
WITH {BASKETS_CTE},
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT pairs.*, a.orders AS a_orders, b.orders AS b_orders, pair_orders / a.orders AS confidence,
       pair_orders::DOUBLE * (SELECT n FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN supports a ON a.product_id = product_a JOIN supports b ON b.product_id = product_b
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {BASKETS_CTE},
occurrences AS (
    SELECT order_id, [product_id] AS product_ids FROM members
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN members USING (order_id) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT greatest(3, n / 2000) FROM baskets)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences WHERE len(product_ids) >= 3 GROUP BY product_ids
"""

EXACT_DISTINCT_BUYERS = f"""
WITH {SHOP_SALES_CTE}
SELECT category, coalesce(order_month, 'all') AS period, count(*) AS line_count,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM detail WHERE order_date IS NOT NULL GROUP BY GROUPING SETS ((category, order_month), (category))
"""

SORTED_ORDER_VALUES = f"""
WITH {SHOP_SALES_CTE},
valued AS (SELECT order_id, sales_channel, sum(net_sales) AS net FROM detail WHERE net_sales IS NOT NULL GROUP BY ALL)
SELECT sales_channel, list(net ORDER BY net) AS order_values FROM valued GROUP BY ALL
"""
