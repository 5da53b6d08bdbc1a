"""Test report and audit queries against manually calculated results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import QUERIES
from tests.support import to_multiset, run_ahead, write_dataset

# Net / profit per order item: 1 is 18 / 10, 2 is 20 / 8, 3 is 9.4905 / 5.4905 (discount 0.4995), and 4 and 5 are
# 0.0099 / -11.9901 each (discount 0.00005 rounds up). Item 6 has a null price, and the rest are excluded from sales.
SHOP = {
    "shop_customers": [
        (key, "Ann", None, None, None, "2025-01-01", None) for key in (1, 2)
    ],
    "shop_products": [
        (1, "Mug", "Home", None, "4.00", "12.00"),
        (2, "Kite", None, None, "12.00", None),
    ],
    "shop_orders": [
        (10, 1, "2025-12-27", "Completed", "Web"),
        (11, 1, "2026-01-02", "cancelled", "Web"),
        (12, 2, "2026-01-03", "Pending", "Web"),
        (13, 2, "2025-11-01", "Cancelled", "Web"),
        (14, 9, "2026-01-03", "Completed", "Web"),
        (15, 2, "2026-03-31", "Returned", "Web"),
        (16, 1, "2025-10-01", None, "Web"),
    ],
    "shop_order_items": [
        (1, 10, 1, 2, "10.00", "10.00"),
        (2, 10, 2, 1, "20.00", "0.00"),
        (3, 11, 1, 1, "9.99", "5.00"),
        (4, 12, 2, 1, "0.01", "0.50"),
        (5, 12, 2, 1, "0.01", "0.50"),
        (6, 12, 1, 3, None, "15.00"),
        *(
            (key, order_id, 1, 1, "1.00", "0.00")
            for key, order_id in ((7, 13), (8, 14), (9, 16))
        ),
    ],
}

APRIL, MAY, JUNE = (f"2026-0{month}-01 06:00:00" for month in (4, 5, 6))
A, B, C = (
    (timestamp, "file.csv", batch_id)
    for timestamp, batch_id in zip((APRIL, MAY, JUNE), "abc")
)

# Customer 2 is corrected in batch b, customer 3 stays invalid, and customer 4 and product 2 never arrive.
RAW = {
    "raw_customers": [
        (key, "Ann", email, None, None, "2025-01-01", None, *metadata)
        for key, email, metadata in (
            (1, "a@b.co", A),
            (2, "none", A),
            (3, "none", A),
            (3, "none", A),
            (2, "c@d.co", B),
        )
    ],
    "raw_products": [
        (1, "Mug", "Home", None, "4.00", "10.00", *A),
        (1, "Mug", "Gifts", None, "5.00", "10.00", *C),
    ],
    "raw_orders": [
        (10, 1, "2026-03-30", "Pending", "Web", *A),
        (10, 1, "2026-03-30", " pending", "Web", *B),
        (10, 1, "2026-03-30", "complete", "Web", *C),
        (11, 2, "2026-03-02", "Shipped", "Web", *A),
        (11, 2, "never", "Cancelled", "Web", *C),
        (12, 3, "2026-03-31", "Pending", "Web", *B),
        (13, 4, None, "Pending", "Web", *A),
        (13, 4, "2026-04-01", "Pending", "Web", *B),
    ],
    "raw_order_items": [
        (key, order_id, product_id, quantity, "10.00", "0.00", *metadata)
        for key, order_id, product_id, quantity, metadata in (
            (1, 10, 1, 1, A),
            (2, 11, 1, 2, A),
            (3, 12, 1, 3, A),
            (4, 13, 1, 4, B),
            (5, 13, 2, 5, B),
            (6, 10, 2, 6, B),
            (7, 99, 1, 7, C),
            (8, 10, 1, 0, C),
        )
    ],
}

# Batch a updates customer 1 and inserts 3. Batch b has a stale update for 1, a no-op update, and a null-key change.
CHANGES = [
    (
        change_id,
        key,
        "Ann",
        None,
        city,
        None,
        "2025-01-01",
        None,
        "crm",
        timestamp,
        batch_id,
    )
    for change_id, key, city, timestamp, batch_id in (
        (1, 1, "Oslo", MAY, "a"),
        (1, 1, "Oslo", MAY, "a"),
        (2, 3, None, MAY, "a"),
        (3, 1, "Lima", APRIL, "b"),
        (4, 2, None, JUNE, "b"),
        (5, None, "Rome", JUNE, "b"),
    )
]

CUBE_FOR_ALL_CHANNELS = [
    (1, "2025-12", "Home", None, 1, 18, 10),
    (1, "2025-12", None, None, 1, 20, 8),
    (1, "2026-01", "Home", None, 2, 9.4905, 5.4905),
    (1, "2026-01", None, None, 1, 0.0198, -23.9802),
    (3, "2025-12", None, None, 1, 38, 18),
    (3, "2026-01", None, None, 2, 9.5103, -18.4897),
    (5, None, "Home", None, 3, 27.4905, 15.4905),
    (5, None, None, None, 2, 20.0198, -15.9802),
    (7, None, None, None, 3, 47.5103, -0.4897),
]

EXPECTED = {
    "sales_cube": CUBE_FOR_ALL_CHANNELS
    + [(row[0] - 1, *row[1:3], "Web", *row[4:]) for row in CUBE_FOR_ALL_CHANNELS],
    "daily_sales_trend": [
        ("Home", "2025-12-27", 18, 18, 18),
        ("Home", "2026-01-02", 9.4905, 27.4905, 9.4905),
        (None, "2025-12-27", 20, 20, 20),
        (None, "2026-01-03", 0.0198, 0.0198, 0.0198),
    ],
    "customer_cohort_retention": [
        (month, offset, 1, 1, 1)
        for month, offset in (
            ("2025-12", 0),
            ("2025-12", 1),
            ("2026-01", 0),
            ("2026-01", 2),
        )
    ],
    "financial_parity": [
        ("gross", 5, 50.01, 50.01, 0),
        ("net", 5, 47.5103, 47.5104, -0.0001),
        ("profit", 5, -0.4897, -0.4896, -0.0001),
    ],
    "discount_response": [("Home", 3, 0.2, 0, 1), (None, 3, 0, 1, None)],
    "sales_price_waterfall": [
        ("2025-12", "Home", 1, 1, 24, 4, 2, 18, 8, 10),
        ("2026-01", "Home", 2, 1, 12, 2.01, 0.4995, 9.4905, 4, 5.4905),
        ("2025-12", None, 1, 0, *[None] * 6),
        ("2026-01", None, 2, 0, *[None] * 6),
    ],
    "reject_root_cause": [
        ("customers", "never_valid", 1, 1, 30),
        ("customers", "never_sent", 1, 2, 90),
        ("products", "never_sent", 1, 1, 60),
        ("orders", "never_sent", 1, 1, 70),
    ],
    "open_order_rejects": [
        (11, "invalid_order_date", JUNE, "c", True),
        (12, "unknown_customer_id", MAY, "b", False),
        (13, "unknown_customer_id", MAY, "b", False),
    ],
    "join_fanout_check": [
        (1, "order_items", 8, 8),
        (2, "orders", 16, 7),
        (3, "customers", 15, 5),
        (4, "products", 24, 4),
    ],
    "late_order_arrivals": [(APRIL, 2, 0, 30), (MAY, 2, 1, 31), (JUNE, 0, 0, None)],
    "order_status_transitions": [("Pending", "Completed", 1, 1)],
    "batch_quality_trend": [
        ("customers", "a", 4, 3, 3, 75, None),
        ("customers", "b", 1, 0, 0, 0, 75),
        ("products", "a", 1, 1, 0, 0, None),
        ("products", "c", 1, 0, 0, 0, 0),
        ("orders", "a", 3, 3, 1, 33.333333, None),
        ("orders", "b", 3, 1, 0, 0, 33.333333),
        ("orders", "c", 2, 0, 1, 50, 0),
        ("order_items", "a", 3, 3, 0, 0, None),
        ("order_items", "b", 3, 3, 0, 0, 0),
        ("order_items", "c", 2, 2, 1, 50, 0),
    ],
    "gold_restatement": [
        ("2026-03", "Home", 2, 0, 30, 0, 18, 0),
        ("2026-03", "Gifts", 0, 2, 0, 30, 0, 15),
    ],
    "late_parent_release": [
        (2, "a", "unknown_order_id", "b"),
        (3, "a", "unknown_order_id", None),
        (4, "b", "unknown_order_id", None),
        (5, "b", "unknown_order_id", None),
        (6, "b", "unknown_product_id", None),
        (7, "c", "unknown_order_id", None),
    ],
    "upsert_metrics": [("a", 2, 1, 0, 0, 1, 1, 3), ("b", 2, 0, 1, 1, 0, 1, 3)],
}


def plain(value):
    if isinstance(value, (Decimal, float)):
        return round(float(value), 6)
    return str(value) if isinstance(value, (date, datetime)) else value


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("by-hand"), {**SHOP, **RAW, "customer_changes": CHANGES}
    )

    def assert_matches_expected(name):
        actual = QUERIES[name](spark.newSession(), data_dir).collect()
        assert to_multiset(map(plain, row) for row in actual) == to_multiset(
            EXPECTED[name]
        )

    with run_ahead(request, assert_matches_expected) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_manually_calculated_results(comparisons, name):
    comparisons[name,].result()
