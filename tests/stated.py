"""Map each deterministic dataset query to its reference SQL."""

from tallyhouse.analytics import queries as analytics
from tallyhouse.analytics import sql as analytics_sql
from tallyhouse.models import queries as models
from tallyhouse.models import sql as models_sql
from tallyhouse.plans import queries as plans
from tallyhouse.plans import sql as plans_sql
from tallyhouse.quality import queries as quality
from tallyhouse.quality import sql as quality_sql
from tallyhouse.streaming import queries as streaming
from tallyhouse.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.medallion_run: plans_sql.MEDALLION_RUNS,
    plans.bronze_ingest: plans_sql.BRONZE_LOAD_SUMMARY,
    plans.csv_drift_repair: plans_sql.MISREAD_FIELDS,
    plans.silver_batch_correction: plans_sql.CORRECTION_OUTCOMES,
    plans.dormant_customer_erasure: plans_sql.IDENTITIES_AFTER_ERASURE,
    plans.sales_price_waterfall: plans_sql.PRICE_WATERFALL,
    plans.silver_build: plans_sql.SILVER_ROW_RECONCILIATION,
    plans.gold_build: plans_sql.GOLD_MONTHLY_CATEGORY,
    plans.reconciliation_report: plans_sql.RECONCILIATION_REPORT,
    plans.reconciliation_failures: plans_sql.STALE_GOLD_FAILURES,
    plans.medallion_restart: plans_sql.GOLD_DETAIL_AFTER_UPSERTS,
    plans.bronze_batch_reload: plans_sql.RELOADED_ORDERS,
    plans.silver_orders_incremental: plans_sql.UPSERTED_SILVER_ORDERS,
    plans.late_parent_release: plans_sql.HELD_AND_RELEASED_ITEMS,
    plans.gold_incremental_refresh: plans_sql.GOLD_LINE_CHANGES,
    plans.gold_restatement: plans_sql.GOLD_RESTATEMENT,
    plans.curate_raw_extracts: plans_sql.QUALITY_SUMMARY,
    plans.customer_table_lifecycle: plans_sql.CUSTOMER_WRITE_LOG,
    plans.upsert_customers: plans_sql.MERGED_CUSTOMERS,
    plans.upsert_metrics: plans_sql.MERGE_METRICS,
    plans.customer_change_feed: plans_sql.CUSTOMER_CHANGE_FEED,
    plans.time_travel: plans_sql.FIRST_CUSTOMER_VERSIONS,
    plans.version_diff: plans_sql.CHANGED_CUSTOMERS,
    plans.version_retention: plans_sql.RETAINED_VERSIONS,
    plans.customer_table_rollback: plans_sql.CUSTOMERS_BEFORE_LAST_BATCH,
    plans.schema_evolve: plans_sql.SCHEMA_EVOLVED_CUSTOMERS,
    plans.customer_history: plans_sql.CUSTOMER_PERIODS,
    analytics.sales_detail: analytics_sql.SALES_DETAIL,
    analytics.sales_totals: analytics_sql.SALES_TOTALS,
    analytics.monthly_category: analytics_sql.MONTHLY_CATEGORY,
    analytics.monthly_category_sales: analytics_sql.MONTHLY_CATEGORY_SALES,
    analytics.monthly_category_sql: analytics_sql.MONTHLY_CATEGORY_SALES,
    analytics.customer_summary: analytics_sql.CUSTOMER_SUMMARY,
    analytics.top3_products: analytics_sql.TOP3_PRODUCTS,
    analytics.monthly_growth: analytics_sql.MONTHLY_GROWTH,
    analytics.sales_cube: analytics_sql.SALES_CUBE,
    analytics.daily_sales_trend: analytics_sql.DAILY_SALES_TREND,
    analytics.channel_fulfilment_rates: analytics_sql.CHANNEL_FULFILMENT_RATES,
    analytics.customer_cohort_retention: analytics_sql.CUSTOMER_COHORT_RETENTION,
    analytics.customer_rfm_scores: analytics_sql.CUSTOMER_RFM_SCORES,
    analytics.sales_by_segment_as_of: analytics_sql.SALES_BY_SEGMENT_AS_OF,
    analytics.skewed_product_join: analytics_sql.ITEMS_WITH_CATALOGUE,
    analytics.salted_product_join: analytics_sql.ITEMS_WITH_CATALOGUE,
    analytics.basket_pairs: analytics_sql.BASKET_PAIRS,
    analytics.frequent_product_sets: analytics_sql.FREQUENT_PRODUCT_SETS,
    quality.csv_typed_scan: quality_sql.LANDED_ORDER_ITEMS,
    quality.csv_malformed_quarantine: quality_sql.MALFORMED_LINES,
    quality.csv_header_check: quality_sql.HEADER_VALIDATION_RESULTS,
    quality.clean_customers: quality_sql.CLEANED_CUSTOMERS,
    quality.clean_products: quality_sql.CLEANED_PRODUCTS,
    quality.clean_orders: quality_sql.CLEANED_ORDERS,
    quality.clean_items: quality_sql.CLEANED_ORDER_ITEMS,
    quality.validate_customers: quality_sql.VALIDATED_CUSTOMERS,
    quality.validate_products: quality_sql.VALIDATED_PRODUCTS,
    quality.validate_orders: quality_sql.VALIDATED_ORDERS,
    quality.validate_order_items: quality_sql.VALIDATED_ORDER_ITEMS,
    quality.dedupe_latest: quality_sql.LATEST_ORDER_ITEMS,
    quality.silver_customers: quality_sql.SILVER_CUSTOMERS,
    quality.silver_products: quality_sql.SILVER_PRODUCTS,
    quality.silver_orders: quality_sql.SILVER_ORDERS,
    quality.silver_order_items: quality_sql.SILVER_ORDER_ITEMS,
    quality.order_rejects: quality_sql.ORDER_REJECTS,
    quality.order_item_rejects: quality_sql.ORDER_ITEM_REJECTS,
    quality.json_rejects_roundtrip: quality_sql.CUSTOMER_REJECTS,
    quality.reject_histogram: quality_sql.REJECT_HISTOGRAM,
    quality.open_order_rejects: quality_sql.OPEN_ORDER_REJECTS,
    quality.reject_root_cause: quality_sql.REJECT_ROOT_CAUSES,
    quality.row_accounting: quality_sql.KEY_RECONCILIATION,
    quality.duplicate_key_conflicts: quality_sql.LOAD_CONFLICTS,
    quality.batch_quality_trend: quality_sql.BATCH_QUALITY_TREND,
    quality.table_profile: quality_sql.COLUMN_PROFILES,
    quality.table_diff: quality_sql.LAST_BATCH_DIFF,
    quality.join_fanout_check: quality_sql.JOIN_FANOUT,
    quality.order_status_transitions: quality_sql.STATUS_TRANSITIONS,
    quality.late_order_arrivals: quality_sql.LATE_ARRIVALS,
    quality.customer_identity_clusters: quality_sql.IDENTITY_CLUSTERS,
    quality.orphan_counts: quality_sql.ORPHAN_COUNTS,
    quality.financial_parity: quality_sql.ROUNDING_PARITY,
    quality.unit_price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.key_skew: quality_sql.KEY_SKEW,
    quality.hottest_key: quality_sql.HOTTEST_KEY,
    streaming.stream_bronze_ingest: streaming_sql.LANDED_ORDERS,
    streaming.stream_item_quarantine: streaming_sql.ITEM_OUTCOMES,
    streaming.stream_order_dedupe: streaming_sql.ORDER_VERSIONS,
    streaming.stream_customer_upsert: streaming_sql.CURRENT_CUSTOMERS,
    streaming.stream_monthly_category: streaming_sql.MONTHLY_CATEGORY,
    streaming.stream_order_item_match: streaming_sql.MATCHED_ITEMS,
    streaming.stream_daily_order_status: streaming_sql.DAILY_ORDER_STATUS,
    streaming.stream_medallion: streaming_sql.GOLD_MONTHLY_CATEGORY,
    models.discount_response: models_sql.DISCOUNT_RESPONSE,
}
