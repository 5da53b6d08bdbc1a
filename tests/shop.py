"""Two small CSV batches whose expected results can be computed by hand. All names and data errors are synthetic."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity

# Customer 3 has an invalid email, which orphans order 13 and item 104. Order 14 has an invalid date, which
# orphans item 105. Item 106 fails validation, and item 107 references a late-arriving product.
FIRST_BATCH = {
    CUSTOMERS: [
        "1, Ana Ruiz ,ANA@example.com,Oslo,N,2025-1-5,small business",
        "1, Ana Ruiz ,ANA@example.com,Oslo,N,2025-1-5,small business",
        '2,"Lee, Jo",jo@example.com,Lima,,2025-02-01,Plus',
        "3,Kim Berg,no address,Rome,S,2025-03-01,Plus",
    ],
    PRODUCTS: ["1,Mug,Home,Acme,4.00,10.00", "2,Kite,Toys,,12.00,20.00"],
    ORDERS: [
        "10,1,2026-01-10,complete ,web",
        "11,2,2026-02-03,Shipped,Mobile",
        "12,2,2026-02-04,CANCELLED,Web",
        "13,3,2026-02-05,Pending,Phone",
        "14,1,2026-99-01,Pending,Web",
    ],
    ORDER_ITEMS: [
        "100,10,1,2,10.00,10.00",
        "101,10,2,1,20.00,0.00",
        "102,11,1,3,9.99,12.35",
        "103,12,1,1,10.00,0.00",
        "104,13,2,2,20.00,50.00",
        "105,14,1,1,10.00,0.00",
        "106,11,2,-2,20.00,0.00",
        "107,11,3,1,5.00,0.00",
    ],
}

# Corrects customer 3, adds product 3, cancels order 11, resends order 10 with invalid data, and adds order 15.
SECOND_BATCH = {
    CUSTOMERS: ["3,Kim Berg,kim@example.com,Rome,S,2025-03-01,Plus"],
    PRODUCTS: ["1,Mug,Home,Acme,4.00,10.00", "3,Pen,Office,Acme,1.00,5.00"],
    ORDERS: [
        "10,1,2026-01-10,Completed,",
        "11,2,2026-02-03,Cancelled,Mobile",
        "15,1,2026-03-01,Pending,Web",
    ],
    ORDER_ITEMS: ["108,15,3,4,5.00,25.00"],
}

# Expected sales lines after each batch, as (order_item_id, net_sales, profit).
SALES_AFTER_FIRST = [
    (100, "18.0000", "10.0000"),
    (101, "20.0000", "8.0000"),
    (102, "26.2687", "14.2687"),
]
SALES_AFTER_SECOND = [
    *SALES_AFTER_FIRST[:2],
    (104, "20.0000", "-4.0000"),
    (108, "15.0000", "11.0000"),
]


def deliver(landing_dir: Path, batch: Mapping[Entity, list[str]]) -> str:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for entity, lines in batch.items():
        (landing_dir / entity.file_name).write_text(
            "\n".join([",".join(entity.columns), *lines, ""])
        )
    return str(landing_dir)


def collect_sales(sales_detail_df) -> list[tuple]:
    return sorted(
        (row.order_item_id, str(row.net_sales), str(row.profit))
        for row in sales_detail_df.collect()
    )
