"""Generate a small random dataset with frequent edge cases and data quality issues.

All data is synthetic. Key cardinality is low, producing duplicate and conflicting records. Each entity has a hot key
that holds a third of the rows, ingestion timestamps can be out of batch order, and some amounts overflow.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from random import Random

from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)

KEY_COUNTS = {CUSTOMERS: 30, PRODUCTS: 12, ORDERS: 80, ORDER_ITEMS: 400}
BATCHES = ["2026/04 a+b", "50% done", "it's=[last]"]
TIMES = [
    "2026-01-15 00:00:00",
    "2026-02-01 08:30:00.000001",
    "2026-03-07 23:59:59.999999",
]
DAYS = [
    "2025-12-29",
    "2026-01-02",
    "2026-01-10",
    "2026-01-15",
    "2026-03-07",
    "2026-03-08",
    "2026-06-05",
]
DATE_STRINGS = [
    "2026-3-7",
    "2026-03",
    "2026",
    " 2026-01-15\t",
    "2026-01-10T09:41",
    "07/03/2026",
    "2026-02-30",
    " ",
]

COLUMN_VALUES = {
    "customer_name": ["Ana Ruiz", " Ana Ruiz ", 'Lee, "Jo"', "Åsa 李", "  ", "\tKim"],
    "email": [
        *(f"user{number}@example.com" for number in range(25)),
        " User1@Example.COM ",
        "nobody",
        "a@b.c",
    ],
    "city": ["Oslo", "oslo", " Oslo", "Lima\u00a0"],
    "state": ["N", "S ", ""],
    "segment": ["Plus", "small  BUSINESS ", "Everyday", "é-shop"],
    "product_name": ["Mug", " Mug ", 'Cable, 3" 🔌'],
    "category": ["Home", "home", " Toys", "Toys", ""],
    "brand": ["Acme", " "],
    "cost_price": ["0.01", "2.50", "7.77", "19.99", "0.00", "99999999.99"],
    "list_price": ["5.00", "12.34", "40.00", "41.00", "-1.00"],
    "order_status": [
        "Completed",
        "complete ",
        "Shipped",
        "Cancelled",
        "cancelled",
        "on hold",
    ],
    "sales_channel": ["Web", "web", "Mobile", "IN-store"],
    "quantity": [*range(1, 12), 0, -2, 2_000_000_000],
    "unit_price": [
        "0.01",
        "3.33",
        "3.50",
        "9.99",
        "10.01",
        "10.50",
        "120.00",
        "0.00",
        "-4.00",
        "99999999.99",
    ],
    "discount_pct": [
        "0.00",
        "0.50",
        "10.00",
        "12.35",
        "33.33",
        "100.00",
        "100.01",
        "-5.00",
    ],
}


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        "customer_changes": list(_generate_customer_changes(rng)),
        "landing_lines": list(_generate_landing_lines(rng)),
    }
    for entity, count in KEY_COUNTS.items():
        tables[f"shop_{entity.name}"] = [
            (key, *_random_record(rng, entity)[1:]) for key in range(count)
        ]
        tables[f"raw_{entity.name}"] = list(_history(rng, entity))
    for entity in ENTITIES:
        tables[f"corrected_{entity.name}"] = list(
            _generate_correction_rows(rng, entity, tables[f"raw_{entity.name}"])
        )
    return tables


def _random_value(rng: Random, column: str, as_delivered: bool) -> object:
    key_entity = next((entity for entity in ENTITIES if entity.key == column), None)
    if rng.random() < 0.04:
        return None
    if key_entity:
        return 0 if rng.random() < 1 / 3 else rng.randrange(KEY_COUNTS[key_entity] + 2)
    if column.endswith("_date"):
        return rng.choice(DAYS * 2 + DATE_STRINGS if as_delivered else DAYS)
    return rng.choice(COLUMN_VALUES[column])


def _random_record(rng: Random, entity: Entity, as_delivered: bool = False) -> tuple:
    return tuple(_random_value(rng, column, as_delivered) for column in entity.columns)


def _deliveries(rng: Random, entity: Entity) -> list[tuple]:
    """Generate raw source records, including exact duplicates."""
    records = [
        _random_record(rng, entity, as_delivered=True)
        for _ in range(4 * KEY_COUNTS[entity])
    ]
    return records + rng.sample(records, len(records) // 4)


def _history(rng: Random, entity: Entity) -> Iterator[tuple]:
    for record in _deliveries(rng, entity):
        batch_index = rng.randrange(len(BATCHES))
        ingested_at = rng.choice(TIMES) if rng.random() < 0.2 else TIMES[batch_index]
        yield (*record, ingested_at, entity.file_name, BATCHES[batch_index])


def _generate_correction_rows(
    rng: Random, entity: Entity, raw_rows: list[tuple]
) -> Iterator[tuple]:
    """Yield about half of the last batch's rows plus new ones. Products also get a previously unseen batch ID."""
    retained_records = [
        row[:-3] for row in raw_rows if row[-1] == BATCHES[-1] and rng.random() < 0.5
    ]
    for record in retained_records + [
        _random_record(rng, entity, as_delivered=True)
        for _ in range(KEY_COUNTS[entity] // 3)
    ]:
        batch_id = "late" if entity is PRODUCTS and rng.random() < 0.3 else BATCHES[-1]
        yield (*record, "2026-07-06 00:00:00", entity.file_name, batch_id)


def _generate_customer_changes(rng: Random) -> Iterator[tuple]:
    after_images = [_random_record(rng, CUSTOMERS) for _ in range(60)]
    for change_id in range(90):
        metadata = (
            rng.choice(["crm", "web", None]),
            rng.choice(TIMES),
            rng.choice(BATCHES),
        )
        yield from [(change_id, *rng.choice(after_images), *metadata)] * rng.choice(
            [1, 1, 2]
        )


def _make_csv_line(rng: Random, record: tuple) -> str:
    """Serialise a record as a CSV line, deliberately corrupting about 20% of lines."""
    fields = list(record)
    corruption_draw = rng.random()
    if corruption_draw < 0.1:
        fields[rng.randrange(len(fields))] = rng.choice(
            ["two", "3.0", "#17", " 4", "+5", "1.005", "9" * 20]
        )
    elif corruption_draw < 0.2:
        fields = rng.choice([fields[:-1], [*fields, None], [*fields, "x"], []])
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if rng.random() < 0.1 else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_landing_lines(rng: Random) -> Iterator[tuple]:
    files = {(BATCHES[0], "notes.csv"): ["id", "1"]}
    for entity in ENTITIES:
        columns = entity.columns
        headers = [
            columns,
            columns[::-1],
            columns[1:],
            [*columns, ""],
            [f" {name.upper()}" for name in columns],
        ]
        for batch_id in BATCHES:
            files[batch_id, entity.file_name] = [
                ",".join(rng.choice(headers)),
                ",".join(columns),
                " \t",
            ]
        for record in _deliveries(rng, entity):
            files[rng.choice(BATCHES), entity.file_name].append(
                _make_csv_line(rng, record)
            )
    for file_id, (file_key, lines) in enumerate(files.items()):
        for line_no, line in enumerate(lines, start=1):
            yield (10_000 * file_id + line_no, file_id, *file_key, line_no, line)
