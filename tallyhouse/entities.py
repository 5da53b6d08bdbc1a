"""The retail data model: customers 1-n orders 1-n order items n-1 products.

Each entity declares its schema, normalisation expressions, validation rules and parent entities in one place.
These definitions drive ingestion, cleaning, validation and reconciliation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame

from tallyhouse.errors import UsageError
from tallyhouse.functions.text import (
    normalise_title_case,
    is_email,
    try_parse_date,
    normalise_lowercase,
    quoted,
    trim_spaces,
)

INGESTION_METADATA_TYPES = {
    "ingested_at": "timestamp_ntz",
    "source_file": "string",
    "batch_id": "string",
}
REJECT_REASON = "reject_reason"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """The schema, cleaning expressions and validation rules for one record type.

    ``types`` lists the business columns in file order, primary key first. ``standard_forms`` maps a column to the SQL
    expression that normalises it. ``rules`` maps a reject reason to its SQL failure condition; the first match is used.
    Foreign keys have the same name as the parent's primary key.
    """

    name: str
    types: Mapping[str, str]
    rules: Mapping[str, str]
    standard_forms: Mapping[str, str] = field(default_factory=dict)
    parents: tuple[Entity, ...] = ()

    def __repr__(self) -> str:
        return f"Entity({self.name})"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def file_pattern(self) -> str:
        """Matches this entity's deliveries, such as ``orders.csv``, ``orders_north.csv`` or ``orders.csv.gz``."""
        return f"{self.name}*.csv*"

    @property
    def raw_types(self) -> dict[str, str]:
        """Column types at ingestion. Dates stay strings so invalid ones get a reject reason instead of being lost."""
        return {
            name: "string" if dtype == "date" else dtype
            for name, dtype in self.types.items()
        }

    @property
    def raw_dates(self) -> dict[str, str]:
        """Mapping from each date column to the column that preserves its raw string."""
        return {
            name: f"{name}_raw" for name, dtype in self.types.items() if dtype == "date"
        }

    @property
    def stored_columns(self) -> list[str]:
        """The columns of this entity's bronze and silver tables."""
        return [*self.columns, *INGESTION_METADATA_TYPES]

    @property
    def recency(self) -> list[str]:
        """Sort columns for versions of a key: ingestion time, then the other columns as deterministic tie-breakers."""
        return ["ingested_at", *self.columns[1:], "source_file", "batch_id"]

    @property
    def unknown_reason(self) -> str:
        """The reject reason for a child row whose foreign key matches no valid row of this entity."""
        return f"unknown_{self.key}"

    @property
    def reject_reasons(self) -> list[str]:
        return [*self.rules, *(parent.unknown_reason for parent in self.parents)]


def _not_null_rules(*columns: str) -> dict[str, str]:
    return {f"missing_{column}": f"{column} IS NULL" for column in columns}


def _positive_value_rules(*columns: str) -> dict[str, str]:
    return {f"non_positive_{column}": f"{column} <= 0" for column in columns}


def _valid_date_rules(column: str) -> dict[str, str]:
    return {
        f"missing_{column}": f"{column}_raw IS NULL",
        f"invalid_{column}": f"{column} IS NULL",
    }


CUSTOMERS = Entity(
    name="customers",
    types={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "signup_date": "date",
        "segment": "string",
    },
    standard_forms={
        "customer_name": trim_spaces("customer_name"),
        "email": normalise_lowercase("email"),
        "city": trim_spaces("city"),
        "state": trim_spaces("state"),
        "signup_date": try_parse_date("signup_date"),
        "segment": normalise_title_case("segment"),
    },
    rules={
        **_not_null_rules("customer_id", "customer_name", "email"),
        "invalid_email": f"NOT {is_email('email')}",
        **_valid_date_rules("signup_date"),
    },
)

PRODUCTS = Entity(
    name="products",
    types={
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "cost_price": "decimal(10,2)",
        "list_price": "decimal(10,2)",
    },
    standard_forms={
        column: trim_spaces(column) for column in ("product_name", "category", "brand")
    },
    rules={
        **_not_null_rules(
            "product_id", "product_name", "category", "cost_price", "list_price"
        ),
        **_positive_value_rules("cost_price", "list_price"),
    },
)

ORDERS = Entity(
    name="orders",
    types={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "order_status": "string",
        "sales_channel": "string",
    },
    standard_forms={
        "order_date": try_parse_date("order_date"),
        "order_status": normalise_title_case(
            "order_status", synonyms={"Complete": "Completed"}
        ),
        "sales_channel": normalise_title_case("sales_channel"),
    },
    rules={
        **_not_null_rules("order_id", "customer_id", "order_status", "sales_channel"),
        **_valid_date_rules("order_date"),
    },
    parents=(CUSTOMERS,),
)

ORDER_ITEMS = Entity(
    name="order_items",
    types={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount_pct": "decimal(5,2)",
    },
    rules={
        **_not_null_rules(
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount_pct",
        ),
        **_positive_value_rules("quantity"),
        "discount_out_of_range": "discount_pct NOT BETWEEN 0 AND 100",
        **_positive_value_rules("unit_price"),
    },
    parents=(ORDERS, PRODUCTS),
)

# Topological order: parents before children. Entities in the same level do not depend on each other.
DEPENDENCY_LEVELS = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))
ENTITIES = tuple(entity for level in DEPENDENCY_LEVELS for entity in level)


def get_entity(name: str) -> Entity:
    for entity in ENTITIES:
        if entity.name == name:
            return entity
    raise UsageError(f"there is no entity named {name}")


class EntityTables:
    """One DataFrame per entity, loaded lazily on first access."""

    def __init__(self, load_table: Callable[[Entity], DataFrame]) -> None:
        self._open = cache(load_table)

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._open(entity)

    def where(self, condition: Column) -> EntityTables:
        return EntityTables(lambda entity: self[entity].where(condition))

    def replacing(self, target_entity: Entity, df: DataFrame) -> EntityTables:
        return EntityTables(
            lambda entity: df if entity is target_entity else self[entity]
        )
