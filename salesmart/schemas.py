"""Schemas, data types and categorical values for the shop's tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Known customer tiers, product categories and sales channels.
TIERS = ("standard", "silver", "gold", "platinum")
CATEGORIES = ("electronics", "apparel", "books", "home", "sports")
CHANNELS = ("web", "mobile", "store")

# ETL run statuses.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
UNIT_AMOUNT_TYPE = DecimalType(18, 4)
LINE_AMOUNT_TYPE = DecimalType(18, 2)
# Wide enough for sums and for any quantity multiplied by any unit amount.
WIDE_AMOUNT_TYPE = DecimalType(28, 2)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from `base`, overriding the types of existing columns in place and appending new ones."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ORDER_LINE_SCHEMA = schema(
    order_item_id=BIGINT,
    order_id=BIGINT,
    order_date=DATE,
    customer_id=BIGINT,
    product_id=BIGINT,
    quantity=INT,
    unit_price=UNIT_AMOUNT_TYPE,
    channel=TEXT,
)
FEED_COLUMNS = tuple(ORDER_LINE_SCHEMA.names)
# Non-key columns of an order line. Deduplication compares them in this order and keeps the greatest delivery.
LINE_VALUE_COLUMNS = FEED_COLUMNS[1:]
RAW_FEED_SCHEMA = schema(**dict.fromkeys(FEED_COLUMNS, TEXT), source_path=TEXT)
DELIVERED_FILE_SCHEMA = schema(file_id=BIGINT, dt=DATE, content=TEXT)
REJECTED_ROW_SCHEMA = schema(RAW_FEED_SCHEMA, failed_field=TEXT, problem=TEXT)
# A feed row after type casting. `dt` is its batch date.
DELIVERY_SCHEMA = schema(ORDER_LINE_SCHEMA, dt=DATE)

CUSTOMER_SCHEMA = schema(
    customer_id=BIGINT,
    email=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    country=TEXT,
    signup_date=DATE,
    customer_tier=TEXT,
    is_active=BooleanType(),
)
PRODUCT_SCHEMA = schema(
    product_id=BIGINT,
    sku=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_cost=UNIT_AMOUNT_TYPE,
    list_price=UNIT_AMOUNT_TYPE,
    is_discontinued=BooleanType(),
)

FACT_LINE_SCHEMA = schema(
    order_item_id=BIGINT,
    order_id=BIGINT,
    order_date=DATE,
    customer_id=BIGINT,
    customer_tier=TEXT,
    customer_country=TEXT,
    product_id=BIGINT,
    product_category=TEXT,
    quantity=INT,
    unit_price=UNIT_AMOUNT_TYPE,
    unit_cost=UNIT_AMOUNT_TYPE,
    gross_revenue=WIDE_AMOUNT_TYPE,
    gross_margin=WIDE_AMOUNT_TYPE,
    margin_pct=WIDE_AMOUNT_TYPE,
    channel=TEXT,
    etl_run_id=TEXT,
)
FACT_COLUMNS = tuple(FACT_LINE_SCHEMA.names)
MEASURE_COLUMNS = ("gross_revenue", "gross_margin", "margin_pct")
AMOUNT_COLUMNS = ("unit_price", "unit_cost", *MEASURE_COLUMNS)
FACT_SCHEMA = schema(FACT_LINE_SCHEMA, loaded_at=TIMESTAMP)
# Measures computed by external tools use a narrower decimal type. Values that overflow it are treated as invalid.
IMPORTED_LINE_SCHEMA = schema(
    FACT_LINE_SCHEMA, **dict.fromkeys(MEASURE_COLUMNS, LINE_AMOUNT_TYPE)
)
IMPORTED_FACT_SCHEMA = schema(IMPORTED_LINE_SCHEMA, loaded_at=TIMESTAMP)
# Output schema of the transform step.
BATCH_LINE_SCHEMA = schema(FACT_LINE_SCHEMA, dt=DATE)
# Variant for tools that stage amounts as floating-point numbers. The load steps accept both schemas.
FLOAT_BATCH_LINE_SCHEMA = schema(
    BATCH_LINE_SCHEMA, **dict.fromkeys(AMOUNT_COLUMNS, DoubleType())
)

SUMMARY_METRICS_SCHEMA = schema(
    summary_date=DATE,
    product_category=TEXT,
    customer_country=TEXT,
    order_count=BIGINT,
    units_sold=BIGINT,
    gross_revenue=WIDE_AMOUNT_TYPE,
    gross_margin=WIDE_AMOUNT_TYPE,
    avg_order_value=WIDE_AMOUNT_TYPE,
)
SUMMARY_GRAIN = ("summary_date", "product_category", "customer_country")
SUMMARY_SCHEMA = schema(SUMMARY_METRICS_SCHEMA, etl_run_id=TEXT)
BATCH_SUMMARY_SCHEMA = schema(SUMMARY_METRICS_SCHEMA, dt=DATE)

RUN_START_SCHEMA = schema(
    run_id=TEXT, dag_id=TEXT, execution_date=DATE, started_at=TIMESTAMP
)
_RUN_RESULT_FIELDS = {
    "status": TEXT,
    "finished_at": TIMESTAMP,
    "rows_extracted": BIGINT,
    "rows_loaded": BIGINT,
    "error_message": TEXT,
}
RUN_END_SCHEMA = schema(run_id=TEXT, **_RUN_RESULT_FIELDS)
RUN_LOG_SCHEMA = schema(RUN_START_SCHEMA, **_RUN_RESULT_FIELDS)
RUN_EVENT_SCHEMA = schema(
    event_id=BIGINT,
    run_id=TEXT,
    event_type=TEXT,
    event_time=TIMESTAMP,
    dag_id=TEXT,
    execution_date=DATE,
    status=TEXT,
    rows_extracted=BIGINT,
    rows_loaded=BIGINT,
    error_message=TEXT,
)
