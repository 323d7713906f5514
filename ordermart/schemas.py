"""Central schema definitions for all persisted tables."""

from pyspark.sql.types import (
    ArrayType,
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
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
EXACT_SUM = DecimalType(38, 6)


def table(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from `base`, with `columns` overriding types or adding fields."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Marketplace categories, and order statuses in lifecycle order.
CATEGORIES = (
    "Electronics",
    "Fashion",
    "Grocery",
    "Home & Kitchen",
    "Books",
    "Health",
    "Sports",
)
STATUSES = ("CREATED", "CONFIRMED", "DELIVERED", "CANCELLED")

MESSAGE = table(
    message_id=LONG, shard=INT, broker_ts=TIMESTAMP, msg_key=TEXT, payload=TEXT
)

EVENT = table(
    order_id=TEXT,
    buyer_id=TEXT,
    seller_id=TEXT,
    seller_name=TEXT,
    seller_city=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    quantity=INT,
    unit_price=DOUBLE,
    total_amount=DOUBLE,
    status=TEXT,
    buyer_city=TEXT,
    event_ts=TEXT,
)

BRONZE = table(EVENT, ingested_at=TEXT)
DATED_BRONZE = table(BRONZE, date=DATE)

BRONZE_ARCHIVE = table(
    order_id=TEXT,
    event_ts=TEXT,
    status=TEXT,
    seller_id=TEXT,
    buyer_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    quantity=LONG,
    total_amount=DOUBLE,
    unit_price=DOUBLE,
    sales_channel=TEXT,
    ingested_at=TEXT,
)

DEAD_LETTER = table(MESSAGE, reason=TEXT, bad_fields=ArrayType(TEXT))
REJECTED = table(MESSAGE, errors=ArrayType(TEXT))

SILVER = table(
    EVENT,
    event_ts=TIMESTAMP,
    ingested_at=TIMESTAMP,
    order_date=DATE,
    order_hour=INT,
    is_cancelled=BOOLEAN,
    dq_flag=TEXT,
)

FACT_ORDERS = table(
    order_id=TEXT,
    buyer_id=TEXT,
    seller_id=TEXT,
    product_id=TEXT,
    category=TEXT,
    quantity=INT,
    unit_price=DOUBLE,
    total_amount=DOUBLE,
    status=TEXT,
    event_ts=TIMESTAMP,
    order_date=DATE,
    order_hour=INT,
    is_cancelled=BOOLEAN,
    buyer_city=TEXT,
    seller_city=TEXT,
)
DIM_SELLER = table(
    seller_id=TEXT, seller_name=TEXT, city=TEXT, category=TEXT, registered_at=TIMESTAMP
)
DIM_PRODUCT = table(
    product_id=TEXT, product_name=TEXT, category=TEXT, seller_id=TEXT, base_price=DOUBLE
)
AGG_SELLER_DAILY = table(
    date=DATE,
    seller_id=TEXT,
    category=TEXT,
    total_orders=LONG,
    total_gmv=DOUBLE,
    cancelled_orders=LONG,
)

GOLD = {
    "fact_orders": FACT_ORDERS,
    "dim_seller": DIM_SELLER,
    "dim_product": DIM_PRODUCT,
    "agg_seller_daily": AGG_SELLER_DAILY,
}

SERVING_FACT = table(FACT_ORDERS[:10], quantity=LONG, date=DATE)
SERVING = GOLD | {"fact_orders": SERVING_FACT}

SELLER_LOADS = table(DIM_SELLER, load_id=LONG, loaded_at=TIMESTAMP)
PRODUCT_LOADS = table(DIM_PRODUCT, load_id=LONG, loaded_at=TIMESTAMP)
SELLER_DAILY_LOADS = table(
    load_id=LONG,
    loaded_at=TIMESTAMP,
    sales_date=DATE,
    seller_id=TEXT,
    category=TEXT,
    total_orders=LONG,
    total_gmv=DOUBLE,
    cancelled_orders=LONG,
)

SQL_REQUESTS = table(request_id=LONG, asked_at=TIMESTAMP, question=TEXT, sql_text=TEXT)
MODEL_REPLIES = table(
    reply_id=LONG, called_at=TIMESTAMP, question=TEXT, reply_text=TEXT, call_error=TEXT
)
CONTRACT_DRAFTS = table(
    rule_id=LONG,
    draft_name=TEXT,
    field_name=TEXT,
    rule_kind=TEXT,
    wanted_type=TEXT,
    lower_limit=DOUBLE,
    allowed_values=ArrayType(TEXT),
)
