"""Declared schemas of the landing feeds and the warehouse tables.

A ``TableSpec`` names a table's columns and types, its key, the columns a
merge may update and the widest text the warehouse accepts per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DateType, DoubleType, StringType, StructField,
                               StructType, TimestampNTZType)

S = StringType()
D = DoubleType()


def _struct(pairs) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in pairs])


# Feed fields as landed, in landing order (also the tie-break order of dedup).
CUSTOMER_FIELDS = [
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
]
PRODUCT_FIELDS = [
    ("product_id", S), ("product_category_name", S), ("product_weight_g", D),
    ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
]
ORDER_FIELDS = [
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S),
]
ORDER_ITEM_FIELDS = [
    ("order_id", S), ("order_item_id", S), ("product_id", S), ("seller_id", S),
    ("price", D), ("freight_value", D),
]

# Columns every feed table carries besides its fields: the run date of the
# landed file and the time the file arrived.
LANDING_COLUMNS = [("ingest_date", DateType()), ("landed_at", TimestampNTZType())]


@dataclass(frozen=True)
class FeedSpec:
    """A landing feed: its table name, file name, key and fields."""

    table: str
    file: str
    key: str
    fields: list

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def schema(self) -> StructType:
        return _struct(self.fields)

    @property
    def table_schema(self) -> StructType:
        return _struct(self.fields + LANDING_COLUMNS)


CUSTOMERS = FeedSpec("customer_feed", "customers", "customer_id", CUSTOMER_FIELDS)
PRODUCTS = FeedSpec("product_feed", "products", "product_id", PRODUCT_FIELDS)
ORDERS = FeedSpec("order_feed", "orders", "order_id", ORDER_FIELDS)
ORDER_ITEMS = FeedSpec("order_item_feed", "order_items", "order_item_id", ORDER_ITEM_FIELDS)
FEEDS = [CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS]
FEEDS_BY_FILE = {spec.file: spec for spec in FEEDS}


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: typed columns, key, merge update columns, widths."""

    name: str
    columns: list
    key: str
    update_columns: list = field(default_factory=list)
    insert_only: bool = False
    widths: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return _struct(self.columns)


# Warehouse text widths in UTF-8 bytes, per column.
DIM_CUSTOMER = TableSpec(
    "dim_customer", CUSTOMER_FIELDS, "customer_id",
    update_columns=["customer_city", "customer_state"],
    widths={"customer_id": 50, "customer_unique_id": 50,
            "customer_zip_code_prefix": 10, "customer_city": 100,
            "customer_state": 2},
)
DIM_PRODUCT = TableSpec(
    "dim_product", PRODUCT_FIELDS, "product_id",
    update_columns=["product_category_name"],
    widths={"product_id": 50, "product_category_name": 100},
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    [("order_item_id", S), ("order_id", S), ("customer_id", S), ("product_id", S),
     ("seller_id", S), ("order_purchase_timestamp", TimestampNTZType()),
     ("order_date_id", DateType()), ("price", D), ("freight_value", D),
     ("order_status", S)],
    "order_item_id",
    insert_only=True,
    widths={"order_item_id": 100, "order_id": 50, "customer_id": 50,
            "product_id": 50, "seller_id": 50, "order_status": 20},
)
WAREHOUSE_TABLES = [DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER_ITEMS]
