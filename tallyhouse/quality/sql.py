"""DuckDB SQL reference implementations of the data quality rules and audits.

Tests compare the Spark jobs against these queries. Only column names and types are shared with the code under test.
"""

from collections.abc import Callable, Sequence

from tallyhouse.analytics.sql import SHOP_SALES_CTE
from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)

EMAIL_PATTERN = r"'[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'"


def render_per_entity(
    build_sql: Callable[[Entity], str],
    separator: str = " UNION ALL ",
    entities: Sequence[Entity] = ENTITIES,
) -> str:
    return separator.join(map(build_sql, entities))


def descending(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def _initcap_sql(column: str) -> str:
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim({column}, ' ')), ' ')], ' ')"


def _date(column: str) -> str:
    pattern = r"'(?s)^[\x00-\x20]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?[\x00-\x20]*$'"
    year, month, day = (
        f"nullif(regexp_extract({column}, {pattern}, {group}), '')"
        for group in (1, 2, 3)
    )
    return f"TRY_CAST({year} || '-' || coalesce({month}, '1') || '-' || coalesce({day}, '1') AS DATE)"


STANDARD_COLUMNS = {
    CUSTOMERS: f"""
        * REPLACE (trim(customer_name, ' ') AS customer_name, lower(trim(email, ' ')) AS email, trim(city, ' ') AS city,
                   trim(state, ' ') AS state, {_date("signup_date")} AS signup_date,
                   {_initcap_sql("segment")} AS segment),
        signup_date AS signup_date_raw""",
    PRODUCTS: """
        * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
                   trim(brand, ' ') AS brand)""",
    ORDERS: f"""
        * REPLACE ({_date("order_date")} AS order_date,
                   regexp_replace({_initcap_sql("order_status")}, '^Complete$', 'Completed') AS order_status,
                   {_initcap_sql("sales_channel")} AS sales_channel),
        order_date AS order_date_raw""",
    ORDER_ITEMS: "*",
}

FIRST_FAILED_RULE = {
    CUSTOMERS: f"""
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
             WHEN customer_name IS NULL THEN 'missing_customer_name'
             WHEN email IS NULL THEN 'missing_email'
             WHEN NOT regexp_full_match(email, {EMAIL_PATTERN}) THEN 'invalid_email'
             WHEN signup_date_raw IS NULL THEN 'missing_signup_date'
             WHEN signup_date IS NULL THEN 'invalid_signup_date' END""",
    PRODUCTS: """
        CASE WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN product_name IS NULL THEN 'missing_product_name'
             WHEN category IS NULL THEN 'missing_category'
             WHEN cost_price IS NULL THEN 'missing_cost_price'
             WHEN list_price IS NULL THEN 'missing_list_price'
             WHEN cost_price <= 0 THEN 'non_positive_cost_price'
             WHEN list_price <= 0 THEN 'non_positive_list_price' END""",
    ORDERS: """
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN customer_id IS NULL THEN 'missing_customer_id'
             WHEN order_status IS NULL THEN 'missing_order_status'
             WHEN sales_channel IS NULL THEN 'missing_sales_channel'
             WHEN order_date_raw IS NULL THEN 'missing_order_date'
             WHEN order_date IS NULL THEN 'invalid_order_date' END""",
    ORDER_ITEMS: """
        CASE WHEN order_item_id IS NULL THEN 'missing_order_item_id'
             WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN quantity IS NULL THEN 'missing_quantity'
             WHEN unit_price IS NULL THEN 'missing_unit_price'
             WHEN discount_pct IS NULL THEN 'missing_discount_pct'
             WHEN quantity <= 0 THEN 'non_positive_quantity'
             WHEN discount_pct < 0 OR discount_pct > 100 THEN 'discount_out_of_range'
             WHEN unit_price <= 0 THEN 'non_positive_unit_price' END""",
}


def missing_parent_sql(entity: Entity, layer: str) -> str:
    """Build the reject reason expression for a ``child`` row with no match in ``<layer>_<parent>`` for its ``run``."""
    reasons = (
        f"""CASE WHEN NOT EXISTS (FROM {layer}_{parent.name} p WHERE p.{parent.key} = child.{parent.key}
                                  AND p.run = child.run) THEN 'unknown_{parent.key}' END"""
        for parent in entity.parents
    )
    return f"coalesce({', '.join([*reasons, 'NULL::VARCHAR'])})"


def validation_ctes(
    history_sql: Callable[[Entity], str], entities: Sequence[Entity] = ENTITIES
) -> str:
    """Build the ``checked_``, ``current_``, ``silver_`` and ``rejects_<entity>`` CTEs, per ``run`` of a load history."""

    def build_entity_ctes(entity: Entity) -> str:
        name = entity.name
        newest_first = descending(
            ["ingested_at", *entity.stored_columns[1:], *entity.raw_dates.values()]
        )
        return f"""
checked_{name} AS (
    SELECT *, {FIRST_FAILED_RULE[entity]} AS reject_reason
    FROM (SELECT {STANDARD_COLUMNS[entity]} FROM ({history_sql(entity)}))
),
current_{name} AS (
    SELECT * REPLACE ({missing_parent_sql(entity, "silver")} AS reject_reason)
    FROM (FROM checked_{name} WHERE reject_reason IS NULL
          QUALIFY row_number() OVER (PARTITION BY run, {entity.key} ORDER BY {newest_first}) = 1) child
),
silver_{name} AS (SELECT {", ".join(entity.stored_columns)}, run FROM current_{name} WHERE reject_reason IS NULL),
rejects_{name} AS (FROM (FROM checked_{name} UNION ALL FROM current_{name}) WHERE reject_reason IS NOT NULL)"""

    return render_per_entity(build_entity_ctes, ",", entities)


def _full_history_sql(entity: Entity) -> str:
    return f"SELECT *, 1 AS run FROM raw_{entity.name}"


def _validation_step_sql(step: str, *entities: Entity) -> str:
    return f"WITH {validation_ctes(_full_history_sql, entities)} SELECT * EXCLUDE (run) FROM {step}_{entities[-1].name}"


def _validated_sql(entity: Entity) -> str:
    standardised_sql = f"SELECT {STANDARD_COLUMNS[entity]} FROM raw_{entity.name}"
    return f"SELECT *, {FIRST_FAILED_RULE[entity]} AS reject_reason FROM ({standardised_sql})"


VALIDATION_CTES = validation_ctes(_full_history_sql)

VALIDATED_CUSTOMERS = _validated_sql(CUSTOMERS)
VALIDATED_PRODUCTS = _validated_sql(PRODUCTS)
VALIDATED_ORDERS = _validated_sql(ORDERS)
VALIDATED_ORDER_ITEMS = _validated_sql(ORDER_ITEMS)
SILVER_CUSTOMERS = _validation_step_sql("silver", CUSTOMERS)
SILVER_PRODUCTS = _validation_step_sql("silver", PRODUCTS)
SILVER_ORDERS = _validation_step_sql("silver", CUSTOMERS, ORDERS)
SILVER_ORDER_ITEMS = _validation_step_sql("silver", *ENTITIES)
CUSTOMER_REJECTS = _validation_step_sql("rejects", CUSTOMERS)
ORDER_REJECTS = _validation_step_sql("rejects", CUSTOMERS, ORDERS)
ORDER_ITEM_REJECTS = _validation_step_sql("rejects", *ENTITIES)

SPLIT_LINES = r"""
SELECT *, [
    nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM landing_lines WHERE line_no <> 1 AND regexp_matches(line_text, '[^\s\v]')
"""


def _parse_field_sql(position: int, data_type: str) -> str:
    field = f"fields[{position}]"
    if data_type == "string":
        return field
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)" if data_type.startswith("decimal") else r"[+-]?\d+"
    )
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN TRY_CAST({field} AS {data_type}) END"


def landed_rows_sql(entity: Entity) -> str:
    """Build a query that parses an entity's landed lines into typed rows."""
    typed_columns = ", ".join(
        f"{_parse_field_sql(n, data_type)} AS {name}"
        for n, (name, data_type) in enumerate(entity.raw_types.items(), 1)
    )
    return f"""
        SELECT line_id, {typed_columns}, source_file, batch_id FROM ({SPLIT_LINES}) WHERE source_file = '{entity.file_name}'"""


def cleaned_rows_sql(entity: Entity) -> str:
    """Build a query that standardises an entity's landed rows and deduplicates them by key."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY {entity.key}) AS delivered_rows
        FROM (SELECT {STANDARD_COLUMNS[entity]} FROM (SELECT * EXCLUDE (line_id, source_file) FROM ({landed_rows_sql(entity)})))
        QUALIFY row_number() OVER (PARTITION BY {entity.key}
            ORDER BY {descending(["batch_id", *entity.columns[1:], *entity.raw_dates.values()])}) = 1"""


CLEANED_CUSTOMERS = cleaned_rows_sql(CUSTOMERS)
CLEANED_PRODUCTS = cleaned_rows_sql(PRODUCTS)
CLEANED_ORDERS = cleaned_rows_sql(ORDERS)
CLEANED_ORDER_ITEMS = cleaned_rows_sql(ORDER_ITEMS)

LANDED_ORDER_ITEMS = f"SELECT line_id, batch_id, {', '.join(ORDER_ITEMS.columns)} FROM ({landed_rows_sql(ORDER_ITEMS)})"


def _malformed_lines_sql(entity: Entity) -> str:
    num_columns = len(entity.columns)
    parse_error_cases = " ".join(
        f"WHEN fields[{n}] IS NOT NULL AND ({_parse_field_sql(n, data_type)}) IS NULL THEN '{name}'"
        for n, (name, data_type) in enumerate(entity.raw_types.items(), 1)
    )
    return f"""
        SELECT line_id, batch_id, source_file, line_text,
               CASE WHEN len(fields) < {num_columns} THEN 'too_few_fields' WHEN len(fields) > {num_columns} THEN 'too_many_fields'
                    WHEN unreadable IS NOT NULL THEN 'bad_number' END AS problem,
               CASE WHEN problem = 'bad_number' THEN unreadable END AS bad_column
        FROM (SELECT *, CASE {parse_error_cases} END AS unreadable FROM ({SPLIT_LINES}))
        WHERE source_file = '{entity.file_name}' AND problem IS NOT NULL"""


MALFORMED_LINES = render_per_entity(_malformed_lines_sql)

HEADER_VALIDATION_RESULTS = render_per_entity(lambda entity: f"""
SELECT line_id, file_id, batch_id, source_file,
       coalesce(list_aggr([n FOR n IN declared IF NOT list_contains(given, n)], 'string_agg', ','), '') missing_columns,
       coalesce(list_aggr([n FOR n IN given IF NOT list_contains(declared, n)], 'string_agg', ','), '') extra_columns,
       CASE WHEN given = declared THEN 'ok' WHEN list_sort(given) = list_sort(declared) THEN 'reordered'
            ELSE 'mismatch' END AS verdict
FROM (SELECT *, {entity.columns} AS declared, [lower(trim(n, ' ')) FOR n IN string_split(line_text, ',')] AS given
      FROM landing_lines WHERE line_no = 1 AND source_file = '{entity.file_name}')""")

LATEST_ORDER_ITEMS = f"""
SELECT *, count(*) OVER (PARTITION BY order_item_id) AS version_rows FROM raw_order_items
QUALIFY row_number() OVER (
    PARTITION BY order_item_id ORDER BY {descending(["ingested_at", *ORDER_ITEMS.stored_columns[1:]])}) = 1
"""

REJECT_HISTOGRAM = f"WITH {VALIDATION_CTES} " + render_per_entity(lambda entity: f"""
SELECT '{entity.name}' AS entity, reject_reason, count(*) AS reject_rows, count(DISTINCT {entity.key}) AS reject_keys
FROM rejects_{entity.name} GROUP BY reject_reason""")

OPEN_ORDER_REJECTS = f"""
WITH {validation_ctes(_full_history_sql, (CUSTOMERS, ORDERS))},
latest AS (
    FROM checked_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY {descending(["ingested_at", *ORDERS.stored_columns[1:], "order_date_raw"])}) = 1
)
FROM (
    SELECT order_id, coalesce(reject_reason, {missing_parent_sql(ORDERS, "silver")}) AS reject_reason,
           ingested_at AS rejected_at, batch_id, order_id IN (SELECT order_id FROM silver_orders) AS in_silver
    FROM latest child
) WHERE reject_reason IS NOT NULL
"""

REJECT_ROOT_CAUSES = f"""
WITH {VALIDATION_CTES},
blocked AS (
    SELECT CASE WHEN i.reject_reason = 'unknown_product_id' THEN 'products'
                WHEN o.order_id IS NULL THEN 'orders' ELSE 'customers' END AS blocking_entity,
           CASE blocking_entity WHEN 'products' THEN product_id WHEN 'orders' THEN i.order_id
                ELSE customer_id END AS id,
           quantity * unit_price::DECIMAL(24,2) AS gross
    FROM rejects_order_items i LEFT JOIN current_orders o ON o.order_id = i.order_id
    WHERE i.reject_reason IN ('unknown_order_id', 'unknown_product_id')
),
sent AS ({render_per_entity(lambda entity: f"SELECT '{entity.name}' AS entity, {entity.key} AS id FROM raw_{entity.name}")}),
traced AS (
    SELECT *, CASE WHEN EXISTS (FROM sent WHERE entity = blocking_entity AND sent.id = blocked.id)
                   THEN 'never_valid' ELSE 'never_sent' END AS cause
    FROM blocked
)
SELECT blocking_entity, cause, count(DISTINCT id) AS blocking_keys, count(*) AS item_count,
       sum(gross)::DECIMAL(28,2) AS gross_held
FROM traced GROUP BY ALL
"""

KEY_RECONCILIATION = f"WITH {VALIDATION_CTES} " + render_per_entity(lambda entity: f"""
SELECT '{entity.name}' AS entity, count(*) AS bronze_keys, count(*) FILTER (kept AND NOT refused) AS silver_only_keys,
       count(*) FILTER (refused AND NOT kept) AS rejected_only_keys, count(*) FILTER (kept AND refused) AS both_keys,
       count(*) FILTER (NOT kept AND NOT refused) AS lost_keys,
       (SELECT count(*) FROM raw_{entity.name} WHERE {entity.key} IS NULL) AS null_key_rows
FROM (
    SELECT EXISTS (FROM silver_{entity.name} WHERE {entity.key} = id) AS kept,
           EXISTS (FROM rejects_{entity.name} WHERE {entity.key} = id) AS refused
    FROM (SELECT DISTINCT {entity.key} AS id FROM raw_{entity.name} WHERE {entity.key} IS NOT NULL)
)""")

LOAD_CONFLICTS = render_per_entity(
    lambda entity: f"""
SELECT '{entity.name}' AS entity, {entity.key} AS business_key, ingested_at, count(*) AS row_count,
       count(DISTINCT ({", ".join(entity.columns)})) AS variant_count
FROM raw_{entity.name} WHERE {entity.key} IS NOT NULL GROUP BY {entity.key}, ingested_at HAVING variant_count > 1"""
)

BATCH_QUALITY_TREND = render_per_entity(lambda entity: f"""
SELECT *, lag(reject_pct) OVER (ORDER BY batch_id) AS previous_reject_pct
FROM (
    SELECT '{entity.name}' AS entity, batch_id, count(*) AS raw_rows,
           count(DISTINCT {entity.key}) FILTER (batch_id = first_batch) AS new_keys,
           count(reject_reason) AS rejected_rows, 100 * rejected_rows / raw_rows AS reject_pct
    FROM (SELECT *, min(batch_id) OVER (PARTITION BY {entity.key}) AS first_batch FROM ({_validated_sql(entity)}))
    GROUP BY batch_id
)""")

COLUMN_PROFILES = "\nUNION ALL".join(f"""
SELECT 'raw_{entity.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({name} IS NULL) AS null_count, count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
       count(DISTINCT {name}) AS distinct_count, count({name}) - count(DISTINCT {name}) AS repeat_count
FROM raw_{entity.name}""" for entity in ENTITIES for name in entity.columns)

LAST_BATCH_DIFF = f"""
WITH snapshots AS (
    FROM (
        SELECT *, 'old' AS side FROM raw_order_items WHERE batch_id < (SELECT max(batch_id) FROM raw_order_items)
        UNION ALL SELECT *, 'new' FROM raw_order_items
    ) QUALIFY rank() OVER (PARTITION BY side, order_item_id ORDER BY ingested_at DESC) = 1
)
SELECT {", ".join(ORDER_ITEMS.columns)}, count(*) FILTER (side = 'old') AS old_copies,
       count(*) FILTER (side = 'new') AS new_copies
FROM snapshots GROUP BY ALL HAVING old_copies <> new_copies
"""

JOIN_FANOUT = """
WITH items AS MATERIALIZED (SELECT row_number() OVER () AS item_row, order_id, product_id FROM raw_order_items),
with_orders AS (SELECT items.*, customer_id FROM items JOIN raw_orders USING (order_id)),
with_customers AS (SELECT with_orders.* FROM with_orders JOIN raw_customers USING (customer_id)),
with_products AS (SELECT with_customers.* FROM with_customers JOIN raw_products USING (product_id))
SELECT 1 AS stage_no, 'order_items' AS stage, count(*) AS joined_rows, count(*) AS surviving_item_rows FROM items
UNION ALL SELECT 2, 'orders', count(*), count(DISTINCT item_row) FROM with_orders
UNION ALL SELECT 3, 'customers', count(*), count(DISTINCT item_row) FROM with_customers
UNION ALL SELECT 4, 'products', count(*), count(DISTINCT item_row) FROM with_products
"""

STATUS_TRANSITIONS = f"""
WITH kept AS (
    FROM ({VALIDATED_ORDERS}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, ingested_at ORDER BY customer_id DESC, order_date DESC, order_status DESC) = 1
),
steps AS (
    SELECT order_id, order_status AS from_status,
           lead(order_status) OVER (PARTITION BY order_id ORDER BY ingested_at) AS to_status
    FROM kept
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count
FROM steps WHERE from_status <> to_status GROUP BY ALL
"""

LATE_ARRIVALS = f"""
WITH arrivals AS (
    FROM ({VALIDATED_ORDERS}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, order_date) = 1
),
loads AS (SELECT ingested_at, lag(ingested_at) OVER (ORDER BY ingested_at) AS previous FROM raw_orders GROUP BY 1)
SELECT ingested_at, count(order_id) AS new_orders, count(*) FILTER (order_date < previous::DATE) AS late_orders,
       max(ingested_at::DATE - order_date)::INT AS max_delay_days
FROM loads LEFT JOIN arrivals USING (ingested_at) GROUP BY ingested_at
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers WHERE customer_id IS NOT NULL
),
usable AS (FROM holders WHERE regexp_full_match(address, {EMAIL_PATTERN}) QUALIFY count(*) OVER (PARTITION BY address) <= 20),
links AS (SELECT a.customer_id AS here, b.customer_id AS there FROM usable a JOIN usable b USING (address)),
reach AS (
    SELECT customer_id, customer_id AS other FROM holders
    UNION SELECT customer_id, there FROM reach JOIN links ON here = other
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY ALL
"""

ORPHAN_COUNTS = "\nUNION ALL".join(
    f"""
SELECT '{relationship}' AS relationship, count(*) AS child_rows, count(*) - count(c.{key}) AS null_references,
       count(c.{key}) - count(p.{key}) AS unknown_references, count(*) - count(p.{key}) AS orphan_rows,
       count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS unknown_keys
FROM {child} c LEFT JOIN {parent} p ON p.{key} = c.{key}"""
    for relationship, child, parent, key in (
        ("order_customer", "shop_orders", "shop_customers", "customer_id"),
        ("item_order", "shop_order_items", "shop_orders", "order_id"),
        ("item_product", "shop_order_items", "shop_products", "product_id"),
    )
)

ROUNDING_PARITY = f"""
WITH {SHOP_SALES_CTE},
exact AS (
    SELECT *, (quantity * unit_price::DECIMAL(24,2))::DECIMAL(22,2) AS exact_gross,
           exact_gross * (1 - discount_pct * 0.01) AS exact_net,
           exact_net - (quantity * cost_price::DECIMAL(24,2))::DECIMAL(22,2) AS exact_profit
    FROM detail
),
totals (metric, line_count, reported, recomputed) AS (
    SELECT 'gross', count(*), sum(gross_sales), sum(exact_gross)::DECIMAL(38,6) FROM exact WHERE gross_sales IS NOT NULL
    UNION ALL SELECT 'net', count(*), sum(net_sales), sum(exact_net) FROM exact WHERE net_sales IS NOT NULL
    UNION ALL SELECT 'profit', count(*), sum(profit), sum(exact_profit) FROM exact WHERE profit IS NOT NULL
)
SELECT metric, line_count, coalesce(reported, 0)::DECIMAL(28,4) AS detail_total,
       coalesce(round(recomputed, 4), 0)::DECIMAL(28,4) AS recomputed_total,
       (detail_total - recomputed_total)::DECIMAL(28,4) AS difference
FROM totals
"""

PRICE_OUTLIERS = """
WITH priced AS (FROM shop_order_items WHERE product_id IS NOT NULL AND unit_price > 0),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY 1
)
SELECT order_item_id, product_id, unit_price, median_price,
       CASE WHEN unit_price > 3 * median_price THEN 'high' WHEN 3 * unit_price < median_price THEN 'low' END direction
FROM priced JOIN medians USING (product_id) WHERE direction IS NOT NULL
"""

KEY_SKEW = """
SELECT *, ((20000 * row_count + sum(row_count) OVER ()) // (2 * sum(row_count) OVER ()))::DOUBLE / 100 AS pct_of_rows,
       row_number() OVER (ORDER BY row_count DESC, product_id NULLS LAST)::INT AS skew_rank
FROM (SELECT product_id, count(*) AS row_count FROM shop_order_items GROUP BY ALL)
"""

HOTTEST_KEY = f"SELECT * EXCLUDE (skew_rank) FROM ({KEY_SKEW}) WHERE skew_rank = 1"

EXACT_JOIN_KEY_COUNTS = """
SELECT key_column, key_value, count(*) AS key_rows, (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT total_rows
FROM (
    SELECT 'product_id' AS key_column, product_id AS key_value FROM shop_order_items
    UNION ALL SELECT 'order_id', order_id FROM shop_order_items
    UNION ALL SELECT 'customer_id', customer_id FROM shop_orders
) WHERE key_value IS NOT NULL GROUP BY key_column, key_value
"""

DISTINCT_ITEM_REJECTS = f"""
SELECT DISTINCT {", ".join(ORDER_ITEMS.columns)}, reject_reason
FROM ({VALIDATED_ORDER_ITEMS}) WHERE reject_reason IS NOT NULL
"""
