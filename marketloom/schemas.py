"""Explicit schemas for the stored tables and the JSON documents on the topics. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
STRING_MAP = MapType(STRING, STRING)


def build_struct(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from the base fields followed by new nullable fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# JSON documents

PRODUCT = build_struct(
    product_id=STRING,
    name=STRING,
    description=STRING,
    price=build_struct(amount=DOUBLE, currency=STRING),
    category=STRING,
    brand=STRING,
    stock=build_struct(available=LONG, reserved=LONG),
    sku=STRING,
    tags=ArrayType(STRING),
    images=ArrayType(build_struct(url=STRING, alt=STRING)),
    specifications=STRING_MAP,
    created_at=STRING,
    updated_at=STRING,
    index=STRING,
    store_id=STRING,
)
PRODUCT_EVENT = build_struct(
    *PRODUCT, broker_sent_at=STRING, filter_status=STRING, filter_passed_at=DOUBLE
)
REJECTION = build_struct(
    product_id=STRING,
    product_name=STRING,
    sku=STRING,
    store_id=STRING,
    filtered_at=DOUBLE,
    reason=STRING,
)
SEARCH = build_struct(
    user_id=STRING,
    query=STRING,
    filters=STRING_MAP,
    timestamp=STRING,
    event_type=STRING,
)
REQUEST = build_struct(
    user_id=STRING, preferences=STRING_MAP, timestamp=STRING, request_id=STRING
)
OFFER = build_struct(
    *PRODUCT,
    ordinal=LONG,
    recommendation_score=INT,
    recommendation_reason=STRING,
    matched=STRING,
    recommended_at=STRING,
    user_id=STRING,
)
RESPONSE = build_struct(
    user_id=STRING,
    recommendations=ArrayType(OFFER),
    generated_at=STRING,
    request_id=STRING,
)
DENYLIST_ENTRY = build_struct(
    product_id=STRING, sku=STRING, name=STRING, reason=STRING, added_at=DOUBLE
)
ENVELOPE = build_struct(
    broker_metadata=build_struct(
        topic=STRING, partition=INT, offset=LONG, timestamp=LONG, key=STRING
    ),
    data=VariantType(),
    written_at=STRING,
)

# Tables

LOG = build_struct(
    msg_offset=LONG,
    partition_no=INT,
    topic=STRING,
    msg_ts=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)
CATALOG = build_struct(
    StructField("ordinal", LONG),
    *(
        StructField("index_name", STRING) if field.name == "index" else field
        for field in PRODUCT
    ),
)
DENYLIST = build_struct(StructField("entry_seq", LONG), *DENYLIST_ENTRY)
DENYLIST_EDITS = build_struct(
    edit_id=LONG,
    edited_at=TIMESTAMP,
    command=STRING,
    product_id=STRING,
    sku=STRING,
    name=STRING,
    reason=STRING,
)
SHOPPER_CALLS = build_struct(
    call_id=LONG,
    called_at=TIMESTAMP,
    user_id=STRING,
    command=STRING,
    query_text=STRING,
    hit_limit=INT,
    filters=STRING_MAP,
    category=STRING,
    brand=STRING,
    max_price=DOUBLE,
)
ARCHIVE_LINES = build_struct(line_no=LONG, file_name=STRING, line_text=STRING)
METRIC_SAMPLES = build_struct(
    metric=STRING,
    job=STRING,
    instance=STRING,
    area=STRING,
    ts=TIMESTAMP,
    sample_value=DOUBLE,
)
CONSUMER_OFFSETS = build_struct(
    commit_id=LONG,
    group_id=STRING,
    topic=STRING,
    partition_no=INT,
    committed_offset=LONG,
    committed_at=TIMESTAMP,
)
ALERT_RULES = build_struct(
    rule_name=STRING,
    kind=STRING,
    metric=STRING,
    other_metric=STRING,
    job_pattern=STRING,
    area=STRING,
    threshold=DOUBLE,
    hold_seconds=INT,
    severity=STRING,
    service=STRING,
    summary=STRING,
    description=STRING,
)

# Column groups

POSITION_COLUMNS = ("partition_no", "msg_offset")
RECORD_ORDER = ("msg_ts", *POSITION_COLUMNS)
PRODUCT_KEYS = ("product_id", "sku")
TARGET_KEYS = ("job", "instance", "area")
SERIES_KEYS = ("metric", *TARGET_KEYS)
