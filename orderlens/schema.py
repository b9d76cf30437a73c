"""Table layouts of the sales-order data.

Three tables make up the data: the lines of delivered extract files (13 text fields each, bound
by position), the list of delivered files, and the stored order table. The enriched view adds
cost, profit, margin, delay and calendar fields to the stored table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_TABLE = "order_book"
EXTRACT_TABLE = "order_extract"
BATCH_TABLE = "load_batches"

# Delivered files that wait to be loaded, and their lines.
PENDING_EXTRACT_TABLE = "pending_extract"
PENDING_BATCH_TABLE = "pending_batches"

RATE_TABLE = "exchange_rates"

# The 13 delivered fields of an extract line, in file order, with their CSV header names.
EXTRACT_FIELDS = (
    ("order_number", "OrderNumber"),
    ("order_date", "OrderDate"),
    ("ship_date", "Ship Date"),
    ("customer_name_index", "Customer Name Index"),
    ("channel", "Channel"),
    ("currency_code", "Currency Code"),
    ("warehouse_code", "Warehouse Code"),
    ("delivery_region_index", "Delivery Region Index"),
    ("product_description_index", "Product Description Index"),
    ("order_quantity", "Order Quantity"),
    ("unit_price", "Unit Price"),
    ("total_unit_cost", "Total Unit Cost"),
    ("total_revenue", "Total Revenue"),
)
EXTRACT_FIELD_NAMES = tuple(name for name, _ in EXTRACT_FIELDS)

# All-text schema used to read a delivered file; binding is by position.
EXTRACT_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in EXTRACT_FIELD_NAMES])

# Greatest length, in characters, of the stored text columns.
TEXT_LIMITS = {"order_number": 30, "channel": 50, "currency_code": 10, "warehouse_code": 20}

# Fixed-point money columns: stored name -> (extract field, precision, scale).
AMOUNT_COLUMNS = {
    "unit_price": ("unit_price", 14, 2),
    "unit_cost": ("total_unit_cost", 14, 3),
    "total_revenue": ("total_revenue", 16, 2),
}

# Integer columns, typed from digits-only text.
INTEGER_COLUMNS = ("customer_name_index", "delivery_region_index", "product_description_index", "order_quantity")

DATE_COLUMNS = ("order_date", "ship_date")

ORDER_SCHEMA = StructType(
    [
        StructField("order_number", StringType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        StructField("customer_name_index", IntegerType()),
        StructField("channel", StringType()),
        StructField("currency_code", StringType()),
        StructField("warehouse_code", StringType()),
        StructField("delivery_region_index", IntegerType()),
        StructField("product_description_index", IntegerType()),
        StructField("order_quantity", IntegerType()),
        StructField("unit_price", DecimalType(14, 2)),
        StructField("unit_cost", DecimalType(14, 3)),
        StructField("total_revenue", DecimalType(16, 2)),
        StructField("created_at", TimestampNTZType()),
    ]
)
ORDER_COLUMNS = tuple(f.name for f in ORDER_SCHEMA.fields)
ORDER_VALUE_COLUMNS = ORDER_COLUMNS[:-1]

EXTRACT_LINE_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("line_number", LongType())]
    + list(EXTRACT_TEXT_SCHEMA.fields)
    + [StructField("corrupt_line", StringType())]
)

BATCH_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("file_name", StringType()),
        StructField("extract_date", DateType()),
        StructField("received_at", TimestampNTZType()),
        StructField("declared_rows", LongType()),
    ]
)
