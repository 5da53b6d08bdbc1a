"""DuckDB reference queries that define the expected job outputs. Tests compare the Spark results against these.

For incremental jobs, the SQL recomputes each intermediate state from scratch and identifies it by ``run``.
"""

from collections.abc import Sequence

from tallyhouse.analytics.sql import (
    MONTHLY_AGGREGATES,
    SHOP_SALES_CTE,
    build_sales_fact_cte,
)
from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDERS, Entity
from tallyhouse.quality.sql import (
    EMAIL_PATTERN,
    FIRST_FAILED_RULE,
    VALIDATION_CTES,
    SPLIT_LINES,
    cleaned_rows_sql,
    render_per_entity,
    landed_rows_sql,
    missing_parent_sql,
    validation_ctes,
)


def _batches_cte(entities: Sequence[Entity]) -> str:
    batch_ids_sql = render_per_entity(
        lambda entity: f"SELECT batch_id FROM raw_{entity.name}", " UNION ", entities
    )
    return f"batches AS (SELECT batch_id AS batch, row_number() OVER (ORDER BY batch_id) AS run FROM ({batch_ids_sql}))"


def _cumulative_history_sql(entity: Entity) -> str:
    return (
        f"SELECT r.*, run FROM raw_{entity.name} r JOIN batches ON r.batch_id <= batch"
    )


def _upserted_cte(entity: Entity) -> str:
    return f"""
stored_{entity.name} AS (
    SELECT s.* REPLACE (b.run AS run) FROM silver_{entity.name} s JOIN batches b ON s.run <= b.run
    QUALIFY row_number() OVER (PARTITION BY b.run, {entity.key} ORDER BY s.run DESC) = 1
)"""


def _last_batch_snapshots_sql(entity: Entity) -> str:
    return f"""
        SELECT *, 'old' AS run FROM raw_{entity.name} WHERE batch_id < (SELECT max(batch) FROM batches)
        UNION ALL SELECT *, 'new' FROM raw_{entity.name}"""


AFTER_EACH_BATCH = (
    f"{_batches_cte(ENTITIES)}, {validation_ctes(_cumulative_history_sql)}"
)
OLD_AND_NEW_GOLD = f"{_batches_cte(ENTITIES)}, {validation_ctes(_last_batch_snapshots_sql)}, {build_sales_fact_cte('silver', 'run')}"

BRONZE_LOAD_SUMMARY = render_per_entity(lambda entity: f"""
SELECT batch_id, source_file, count(*) AS row_count, count(DISTINCT {entity.key}) AS distinct_keys,
       count(*) - count({entity.key}) AS null_keys,
       {" + ".join(f"count(*) - count({name})" for name in entity.columns)} AS null_fields
FROM ({landed_rows_sql(entity)}) GROUP BY ALL""")

RELOADED_ORDERS = "SELECT * FROM raw_orders QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY batch_id)"

SILVER_ROW_RECONCILIATION = f"WITH {VALIDATION_CTES} " + render_per_entity(
    lambda entity: f"""
SELECT '{entity.name}' AS entity, count(*) AS bronze_rows, count(reject_reason) AS rule_rejects,
       count(*) - count(reject_reason) - (SELECT count(*) FROM current_{entity.name}) AS superseded_rows,
       (SELECT count(c.reject_reason) FROM current_{entity.name} c) AS orphan_rejects,
       (SELECT count(*) FROM silver_{entity.name}) AS silver_rows
FROM checked_{entity.name}"""
)

GOLD_MONTHLY_CATEGORY = f"WITH {VALIDATION_CTES}, {build_sales_fact_cte('silver')} SELECT {MONTHLY_AGGREGATES} FROM detail GROUP BY ALL"

OPTIONAL_COLUMNS = ("city", "state", "segment", "brand")
GOLD_METRICS = {
    "row_parity": "count(*)",
    "total_gross": "coalesce(sum(gross_sales), 0)::DECIMAL(28,4)",
    "total_net": "coalesce(sum(net_sales), 0)::DECIMAL(28,4)",
    "total_profit": "coalesce(sum(profit), 0)::DECIMAL(28,4)",
}


def _check_sql(subject: str, check_name: str, actual: str, expected: str = "0") -> str:
    return f"""
    SELECT '{subject}' AS subject, '{check_name}' AS check_name,
           (SELECT {actual})::VARCHAR AS actual, (SELECT {expected})::VARCHAR AS expected"""


def _entity_checks_sql(entity: Entity) -> str:
    name, key = entity.name, entity.key
    counts = " || ' / ' || ".join(
        f"(SELECT count(*) FROM {layer}_{name})"
        for layer in ("raw", "silver", "rejects")
    )
    output_key_count = f"count({key}) FROM (SELECT {key} FROM silver_{name} UNION SELECT {key} FROM rejects_{name})"
    required = [column for column in entity.columns if column not in OPTIONAL_COLUMNS]
    checks = [
        _check_sql(name, "row_counts", counts, "'-'"),
        _check_sql(
            name,
            "key_accounting",
            output_key_count,
            f"count(DISTINCT {key}) FROM raw_{name}",
        ),
        _check_sql(
            name,
            "duplicate_keys",
            f"count(*) - count(DISTINCT {key}) FROM silver_{name}",
        ),
        *(
            _check_sql(
                name, f"null_{column}", f"count(*) - count({column}) FROM silver_{name}"
            )
            for column in required
        ),
    ]
    for parent in entity.parents:
        orphan_count = f"count(*) FROM silver_{name} ANTI JOIN silver_{parent.name} USING ({parent.key})"
        checks.append(
            _check_sql(name, f"without_{parent.name.removesuffix('s')}", orphan_count)
        )
    return "\nUNION ALL".join(checks)


def _gold_checks_sql(
    subject: str, actual_rows: str, expected_rows: str, metric_names: Sequence[str]
) -> str:
    return "\nUNION ALL".join(
        _check_sql(
            subject,
            name,
            f"{GOLD_METRICS[name]} FROM {actual_rows}",
            f"{GOLD_METRICS[name]} FROM {expected_rows}",
        )
        for name in metric_names
    )


RECONCILIATION_REPORT = f"""
WITH {VALIDATION_CTES}, {build_sales_fact_cte("silver")},
monthly AS (SELECT {MONTHLY_AGGREGATES} FROM detail GROUP BY ALL),
checks AS (
    {render_per_entity(_entity_checks_sql)}
    UNION ALL {_check_sql("gold_sales_detail", "cancelled_rows", "count(*) FROM detail WHERE order_status = 'Cancelled'")}
    UNION ALL {_gold_checks_sql("gold_sales_detail", "detail", "detail", list(GOLD_METRICS))}
    UNION ALL {_gold_checks_sql("gold_monthly_category", "monthly", "detail", list(GOLD_METRICS)[1:])}
)
SELECT *, CASE WHEN check_name = 'row_counts' THEN 'INFO' WHEN actual = expected THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
"""

STALE_GOLD_FAILURES = f"""
WITH {OLD_AND_NEW_GOLD}
SELECT *, (count(*) OVER ())::INT AS failed_checks
FROM ({_gold_checks_sql("gold_sales_detail", "detail WHERE run = 'old'", "detail WHERE run = 'new'", list(GOLD_METRICS))})
WHERE actual <> expected
"""


def _cumulative_loads_sql(entity: Entity) -> str:
    return f"""
        SELECT {", ".join(entity.columns)}, load.run AS ingested_at, source_file, batch_id, later.run
        FROM ({landed_rows_sql(entity)})
        JOIN batches load ON batch_id = load.batch JOIN batches later ON load.run <= later.run"""


MEDALLION_RUNS = f"""
WITH batches AS (
    SELECT batch, row_number() OVER (ORDER BY batch) AS run
    FROM (SELECT DISTINCT batch_id AS batch FROM landing_lines UNION ALL SELECT max(batch_id) FROM landing_lines)
    WHERE batch IS NOT NULL
),
{validation_ctes(_cumulative_loads_sql)}, {render_per_entity(_upserted_cte, ",")}, {build_sales_fact_cte("stored", "run")}
SELECT b.run::INT AS run_no, batch AS batch_id,
       {render_per_entity(lambda e: f"(SELECT count(*) FROM stored_{e.name} s WHERE s.run = b.run) AS silver_{e.name}", ",")},
       count(order_item_id) AS gold_rows, sum(gross_sales)::DECIMAL(28,4) AS gross_sales,
       sum(discount_amount)::DECIMAL(28,4) AS discount_amount, sum(net_sales)::DECIMAL(28,4) AS net_sales,
       sum(profit)::DECIMAL(28,4) AS profit
FROM batches b LEFT JOIN detail ON detail.run = b.run GROUP BY b.run, batch
"""

GOLD_DETAIL_AFTER_UPSERTS = f"""
WITH {AFTER_EACH_BATCH}, {render_per_entity(_upserted_cte, ",")}, {build_sales_fact_cte("stored", "run")}
SELECT * EXCLUDE (run) FROM detail WHERE run = (SELECT max(run) FROM batches)
"""

UPSERTED_SILVER_ORDERS = f"""
WITH {_batches_cte((CUSTOMERS, ORDERS))}, {validation_ctes(_cumulative_history_sql, (CUSTOMERS, ORDERS))}
SELECT * EXCLUDE (run, batch), min(batch) OVER (PARTITION BY order_id) AS first_stored_batch,
       run < (SELECT max(run) FROM batches) AS is_stale
FROM silver_orders JOIN batches USING (run) QUALIFY run = max(run) OVER (PARTITION BY order_id)
"""

HELD_AND_RELEASED_ITEMS = f"""
WITH {AFTER_EACH_BATCH},
held AS (
    SELECT order_item_id, min(batch) AS held_batch, arg_min(reject_reason, run) AS held_reason
    FROM current_order_items JOIN batches USING (run) WHERE reject_reason IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT min(batch) FROM silver_order_items s JOIN batches USING (run)
           WHERE s.order_item_id = held.order_item_id AND batch > held_batch) AS released_batch
FROM held
"""

GOLD_LINE_CHANGES = f"""
WITH {OLD_AND_NEW_GOLD},
was AS (SELECT * EXCLUDE (run) FROM detail WHERE run = 'old'),
now AS (SELECT * EXCLUDE (run) FROM detail WHERE run = 'new')
SELECT order_item_id,
       CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END change_type,
       o.order_month AS old_month, n.order_month AS new_month, o.net_sales AS old_net_sales,
       n.net_sales AS new_net_sales, o.profit AS old_profit, n.profit AS new_profit
FROM (FROM was EXCEPT FROM now) o FULL JOIN (FROM now EXCEPT FROM was) n USING (order_item_id)
"""

GOLD_RESTATEMENT = f"""
WITH {OLD_AND_NEW_GOLD},
was AS (SELECT {MONTHLY_AGGREGATES} FROM detail WHERE run = 'old' GROUP BY ALL),
now AS (SELECT {MONTHLY_AGGREGATES} FROM detail WHERE run = 'new' GROUP BY ALL)
SELECT order_month, category, coalesce(was.num_orders, 0) AS old_num_orders,
       coalesce(now.num_orders, 0) AS new_num_orders, coalesce(was.net_sales, 0) AS old_net_sales,
       coalesce(now.net_sales, 0) AS new_net_sales, coalesce(was.profit, 0) AS old_profit,
       coalesce(now.profit, 0) AS new_profit
FROM was FULL JOIN now USING (order_month, category)
WHERE order_month IN (SELECT order_month FROM was)
  AND (old_num_orders, old_net_sales, old_profit) <> (new_num_orders, new_net_sales, new_profit)
"""


def _curated_ctes(entity: Entity) -> str:
    return f"""
assessed_{entity.name} AS (
    SELECT *, coalesce({FIRST_FAILED_RULE[entity]}, {missing_parent_sql(entity, "curated")}) AS reject_reason
    FROM (SELECT *, 1 AS run FROM ({cleaned_rows_sql(entity)})) child
),
curated_{entity.name} AS (FROM assessed_{entity.name} WHERE reject_reason IS NULL)"""


def _curation_counts_sql(entity: Entity) -> str:
    name = entity.name
    return f"""
    (SELECT coalesce(sum(delivered_rows - 1), 0) FROM assessed_{name})::BIGINT AS {name}_duplicates,
    (SELECT count(*) FROM ({landed_rows_sql(entity)})) AS {name}_raw,
    (SELECT count(reject_reason) FROM assessed_{name}) AS {name}_rejected,
    (SELECT count(*) FROM curated_{name}) AS {name}_valid"""


QUALITY_SUMMARY = f"""
WITH {render_per_entity(_curated_ctes, ",")}
SELECT {render_per_entity(_curation_counts_sql, ",", sorted(ENTITIES, key=lambda entity: entity.name))}
"""

IMAGE_COLUMNS_SQL = f"{', '.join(CUSTOMERS.columns)}, source_system"
NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, change_id DESC"

CUSTOMER_VERSIONS = f"""
versions AS (
    SELECT 0 AS version, NULL AS batch
    UNION ALL SELECT row_number() OVER (ORDER BY batch_id)::INT, batch_id FROM customer_changes GROUP BY batch_id
),
entries AS (FROM customer_changes WHERE customer_id IS NOT NULL UNION ALL BY NAME FROM shop_customers),
stored AS (
    FROM versions JOIN entries ON batch_id IS NULL OR batch_id <= batch
    QUALIFY row_number() OVER (PARTITION BY version, customer_id {NEWEST_FIRST}) = 1
),
merged AS (FROM stored WHERE version = (SELECT max(version) FROM versions)),
newcomers AS (FROM merged ANTI JOIN shop_customers USING (customer_id))"""

MERGED_CUSTOMERS = f"WITH {CUSTOMER_VERSIONS} SELECT {IMAGE_COLUMNS_SQL} FROM merged"

FIRST_CUSTOMER_VERSIONS = f"WITH {CUSTOMER_VERSIONS} SELECT version, {IMAGE_COLUMNS_SQL} FROM stored WHERE version <= 1"

CUSTOMERS_BEFORE_LAST_BATCH = f"""
WITH {CUSTOMER_VERSIONS}
SELECT {IMAGE_COLUMNS_SQL} FROM stored WHERE version = (SELECT greatest(max(version) - 1, 0) FROM versions)
"""

SCHEMA_EVOLVED_CUSTOMERS = f"""
WITH {CUSTOMER_VERSIONS} SELECT {IMAGE_COLUMNS_SQL} FROM (FROM newcomers UNION ALL BY NAME FROM shop_customers)
"""

CUSTOMER_CHANGE_FEED = f"""
WITH {CUSTOMER_VERSIONS}
SELECT version, CASE WHEN version = min(version) OVER (PARTITION BY customer_id) THEN 'insert' ELSE 'update' END
       AS change_type, {IMAGE_COLUMNS_SQL}, change_id, changed_at
FROM stored QUALIFY batch_id = batch
"""

CHANGED_CUSTOMERS = f"""
WITH {CUSTOMER_VERSIONS}
SELECT customer_id, o.email AS old_email, n.email AS new_email, o.city AS old_city, n.city AS new_city,
       o.segment AS old_segment, n.segment AS new_segment
FROM shop_customers o JOIN merged n USING (customer_id)
WHERE o.email IS DISTINCT FROM n.email OR o.city IS DISTINCT FROM n.city OR o.segment IS DISTINCT FROM n.segment
"""

CUSTOMER_WRITE_LOG = f"""
WITH {CUSTOMER_VERSIONS},
counts AS (
    SELECT (SELECT count(*) FROM shop_customers) AS seeded, count(*) AS final, count(change_id) AS source,
           (SELECT count(*)
            FROM (SELECT {IMAGE_COLUMNS_SQL} FROM stored WHERE version = 0 EXCEPT SELECT {IMAGE_COLUMNS_SQL} FROM merged)) AS changed
    FROM merged
)
SELECT 0 AS version, 'WRITE' AS operation, seeded AS table_rows, 7 AS column_count, 0 AS rows_matched,
       seeded AS rows_inserted, 0 AS rows_changed FROM counts
UNION ALL SELECT 1, 'WRITE', seeded, 8, 0, 0, 0 FROM counts
UNION ALL SELECT 2, 'MERGE', final, 8, source - (final - seeded), final - seeded, changed FROM counts
UNION ALL SELECT 3, 'MERGE', final, 8, source, 0, 0 FROM counts
"""

MERGE_METRICS = f"""
WITH {CUSTOMER_VERSIONS},
sources AS (
    FROM entries JOIN versions ON batch_id = batch
    QUALIFY row_number() OVER (PARTITION BY version, customer_id {NEWEST_FIRST}) = 1
),
outcomes AS (
    SELECT s.version,
           CASE WHEN t.customer_id IS NULL THEN 'inserted'
                WHEN t.changed_at > s.changed_at OR t.changed_at = s.changed_at AND t.change_id > s.change_id
                     THEN 'stale'
                WHEN {" AND ".join(f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in CUSTOMERS.columns)}
                     THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM sources s LEFT JOIN stored t ON t.customer_id = s.customer_id AND t.version = s.version - 1
),
sizes AS (SELECT version, batch, (SELECT count(*) FROM stored s WHERE s.version = v.version) AS size FROM versions v)
SELECT batch AS batch_id, count(outcome) AS source_rows, count(*) FILTER (outcome = 'inserted') AS inserted_rows,
       count(*) FILTER (outcome = 'stale') AS stale_rows, count(*) FILTER (outcome = 'unchanged') AS unchanged_rows,
       count(*) FILTER (outcome = 'updated') AS updated_rows, size - count(outcome) AS untouched_rows,
       size AS table_rows
FROM sizes LEFT JOIN outcomes USING (version) WHERE version > 0 GROUP BY batch, size
"""

RETAINED_VERSIONS = f"""
WITH {CUSTOMER_VERSIONS}
SELECT *, CASE WHEN readable THEN recorded_rows END AS rows_read
FROM (
    SELECT version, batch AS batch_id, (SELECT count(*) FROM stored s WHERE s.version = v.version) AS recorded_rows,
           version >= max(version) OVER () - 1 AS readable
    FROM versions v
)
"""

CUSTOMER_PERIODS = f"""
WITH {CUSTOMER_VERSIONS},
timeline AS (FROM entries QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at {NEWEST_FIRST}) = 1),
openers AS (
    FROM timeline WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
         OR city IS DISTINCT FROM lag(city) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT customer_id, (row_number() OVER v)::INT AS period_no, email, city, segment, changed_at AS valid_from,
       lead(changed_at) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM openers WINDOW v AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
"""

MISREAD_FIELDS = render_per_entity(
    lambda entity: f"""
SELECT line_id, batch_id, source_file, column_name,
       fields[list_position({entity.columns}, column_name)] AS positional_text,
       fields[list_position(header, column_name)] AS named_text
FROM (
    SELECT *, unnest(list_distinct({entity.columns} || header)) AS column_name
    FROM ({SPLIT_LINES}) JOIN (
        SELECT file_id, source_file, [lower(trim(n, ' ')) FOR n IN string_split(line_text, ',')] AS header
        FROM landing_lines WHERE line_no = 1 QUALIFY line_id = min(line_id) OVER (PARTITION BY file_id, source_file)
    ) USING (file_id, source_file)
)
WHERE source_file = '{entity.file_name}' AND header IS NOT NULL AND positional_text IS DISTINCT FROM named_text"""
)


def _correction_snapshots_sql(entity: Entity) -> str:
    raw = f"raw_{entity.name}"
    corrected = f"corrected_{entity.name}"
    return f"""
        SELECT *, 'old' AS run FROM {raw}
        UNION ALL SELECT *, 'new' FROM {raw} ANTI JOIN {corrected} USING (batch_id)
        UNION ALL SELECT * REPLACE (
            coalesce((SELECT max(ingested_at) FROM {raw} WHERE batch_id = c.batch_id), ingested_at) AS ingested_at
        ), 'new' FROM {corrected} c"""


CORRECTION_OUTCOMES = f"WITH {validation_ctes(_correction_snapshots_sql)} " + render_per_entity(
    lambda entity: f"""
SELECT '{entity.name}' AS entity, {entity.key} AS business_key, 'rejected' AS outcome, batch_id, reject_reason
FROM rejects_{entity.name} WHERE run = 'new'
UNION ALL
SELECT '{entity.name}', {entity.key},
       CASE WHEN n.run IS NULL THEN 'removed' WHEN o.run IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in entity.columns)} THEN 'updated'
            ELSE 'unchanged' END,
       coalesce(n.batch_id, o.batch_id), NULL
FROM (FROM silver_{entity.name} WHERE run = 'old') o
FULL JOIN (FROM silver_{entity.name} WHERE run = 'new') n USING ({entity.key})"""
)

IDENTITIES_AFTER_ERASURE = f"""
WITH {VALIDATION_CTES}, {build_sales_fact_cte("silver")},
active AS (
    SELECT customer_id, true AS is_active FROM silver_customers WHERE signup_date >= '2026-01-01'
    UNION SELECT customer_id, true FROM silver_orders WHERE order_date >= '2026-01-01'
),
stored AS (
    SELECT 'bronze_customers' AS table_name, customer_id, customer_name AS name, email AS address FROM raw_customers
    UNION ALL SELECT 'silver_customers', customer_id, customer_name, email FROM silver_customers
    UNION ALL SELECT 'customer_rejects', customer_id, customer_name, email FROM rejects_customers
    UNION ALL SELECT 'gold_sales_detail', customer_id, customer_name, NULL FROM detail
)
SELECT table_name, customer_id, CASE WHEN is_active OR name IS NULL THEN name ELSE 'Erased' END AS customer_name,
       CASE WHEN is_active OR address IS NULL THEN address
            WHEN regexp_full_match(lower(trim(address, ' ')), {EMAIL_PATTERN}) THEN 'erased@erased.example'
            ELSE 'erased' END AS email,
       count(*) AS row_count
FROM stored LEFT JOIN active USING (customer_id) GROUP BY ALL
"""

PRICE_WATERFALL = f"""
WITH {SHOP_SALES_CTE},
lines AS (
    SELECT detail.*, list_price, list_price IS NOT NULL AND profit IS NOT NULL AS priced
    FROM detail JOIN shop_products USING (product_id)
)
SELECT order_month, category, count(*) AS line_count, count(*) FILTER (priced) AS priced_lines,
       (sum(quantity * list_price::DECIMAL(24,2)) FILTER (priced))::DECIMAL(28,4) AS list_value,
       (list_value - sum(gross_sales) FILTER (priced))::DECIMAL(28,4) AS markdown,
       (sum(discount_amount) FILTER (priced))::DECIMAL(28,4) AS discount_amount,
       (sum(net_sales) FILTER (priced))::DECIMAL(28,4) AS net_sales,
       (sum(quantity * cost_price::DECIMAL(24,2)) FILTER (priced))::DECIMAL(28,4) AS cost_of_goods,
       (sum(profit) FILTER (priced))::DECIMAL(28,4) AS profit
FROM lines GROUP BY 1, 2
"""
