"""Schemas for orders, the order table and topic records."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def make_field(name: str, data_type: DataType, comment: str) -> StructField:
    """Create a nullable field whose comment is stored with every table that uses it."""
    return StructField(name, data_type, nullable=True, metadata={"comment": comment})


ORDER_SCHEMA = StructType(
    [
        make_field(
            "order_id",
            StringType(),
            "Merge key; compared exactly, and null matches nothing",
        ),
        make_field("user_id", StringType(), "Buyer who placed the order"),
        make_field("product_id", StringType(), "Product that was ordered"),
        make_field("product_name", StringType(), "Product name as shown to the buyer"),
        make_field(
            "category", StringType(), "Product category when the order was first seen"
        ),
        make_field("price", DoubleType(), "Price per unit"),
        make_field("quantity", IntegerType(), "Units ordered"),
        make_field("order_date", DateType(), "Day on which the buyer ordered"),
        make_field("order_status", StringType(), "Status in the order's last event"),
        make_field(
            "delivery_date",
            DateType(),
            "Promised or, once completed, actual day of delivery",
        ),
    ]
)
TABLE_SCHEMA = StructType(
    [
        *ORDER_SCHEMA,
        make_field(
            "updated_time", TimestampType(), "When a merge last touched the row"
        ),
    ]
)

ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)
TABLE_COLUMNS = tuple(TABLE_SCHEMA.names)

# Events for an existing order overwrite its state and update time. Other columns are insert-only.
STATE_COLUMNS = ("order_status", "delivery_date")
UPDATED_COLUMNS = (*STATE_COLUMNS, "updated_time")
INSERT_ONLY_COLUMNS = tuple(
    name for name in ORDER_COLUMNS if name not in ("order_id", *STATE_COLUMNS)
)

# The two partition layouts of the order table.
BY_CATEGORY = ("category",)
BY_CATEGORY_AND_DAY = ("category", "order_date")

RECORD_SCHEMA = StructType(
    [
        make_field("partition_id", LongType(), "Topic partition of the record"),
        make_field("msg_offset", LongType(), "Position of the record in its partition"),
        make_field("msg_key", StringType(), "Key given by the sender, if any"),
        make_field(
            "msg_value",
            BinaryType(),
            "The message: UTF-8 text, normally one JSON object",
        ),
        make_field("sent_at", TimestampType(), "Time of sending by the sender's clock"),
        make_field(
            "arrived_at", TimestampType(), "Time of arrival by the broker's clock"
        ),
        make_field(
            "headers",
            MapType(StringType(), StringType()),
            "Where the message came from",
        ),
    ]
)
RECORD_ID_COLUMNS = ("partition_id", "msg_offset")

# Sort key for applying records. The producer timestamp is ignored.
ARRIVAL_ORDER = ("arrived_at", *RECORD_ID_COLUMNS)

# Sort key for applying rows from a backlog of decoded batches.
BACKLOG_ORDER = ("batch_id", "seq_no")

QUARANTINE_SCHEMA = StructType(
    [
        *(RECORD_SCHEMA[name] for name in RECORD_ID_COLUMNS),
        make_field("reason", StringType(), "Why the message has no order id"),
        make_field("raw_text", StringType(), "The rejected message as it was received"),
    ]
)

PROGRESS_SCHEMA = StructType(
    [
        make_field("batch_id", LongType(), "Micro-batch of the service"),
        make_field("partition_id", LongType(), "Topic partition"),
        make_field("end_offset", LongType(), "One past the last offset read"),
        make_field("planned_at", TimestampType(), "When the batch started"),
        make_field(
            "committed_at",
            TimestampType(),
            "When the batch finished; null if it never did",
        ),
    ]
)

GROUP_OFFSETS_SCHEMA = StructType(
    [
        make_field("group_id", StringType(), "Consumer group"),
        make_field("partition_id", LongType(), "Topic partition"),
        make_field(
            "next_offset", LongType(), "The next offset that the group will read"
        ),
        make_field(
            "committed_at", TimestampType(), "When the group saved this position"
        ),
    ]
)
