"""Decode raw topic records into typed orders and report the data lost in decoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    count_if,
    map_keys,
    posexplode,
    reverse,
    size,
    when,
)
from pyspark.sql.types import MapType, StringType

from orderfeed.functions.messages import (
    DATE_FIELDS,
    NUMBER_FIELDS,
    message_text,
    build_raw_schema,
    cast_field,
    with_parsed_json,
)
from orderfeed.schema import ORDER_COLUMNS


def decode(records: DataFrame, fields: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Parse ``msg_value`` and add the order columns ``fields`` to a batch or streaming DataFrame.

    No records are dropped. A missing or mistyped field is null, and all fields are null if the
    value is not a single complete JSON object. Requesting fewer fields makes parsing cheaper.
    """
    return _parse_messages(records, fields).select(
        *records.columns, *_cast_fields(fields)
    )


def decode_and_validate(
    records: DataFrame, fields: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Decode like ``decode``, adding ``reason`` and ``raw_text`` for records with no order id."""
    is_rejected = col("_message.order_id").isNull()
    reason = (
        when(col("_message").isNotNull(), "no_order_id")
        .when(message_text().rlike(r"[^ \t\r\n]"), "not_object")
        .otherwise("empty")
    )
    return _parse_messages(records, fields).select(
        *records.columns,
        *_cast_fields(fields),
        when(is_rejected, reason).alias("reason"),
        when(is_rejected, message_text()).alias("raw_text"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count the occurrences, nulls and lost values of each top-level JSON field.

    A value is lost if its field is not in the order schema or it cannot be cast to the column type.
    """
    typed_fields = (*NUMBER_FIELDS, *DATE_FIELDS)
    map_schema = MapType(StringType(), StringType())
    entries = (
        with_parsed_json(
            decode(records, typed_fields), "sent", message_text(), map_schema
        )
        .select(
            "sent",
            reverse(map_keys("sent")).alias("names_backwards"),
            array(*(when(col(n).isNull(), n) for n in typed_fields)).alias(
                "null_columns"
            ),
        )
        .select("*", posexplode("sent").alias("place", "field_name", "value"))
    )
    name = col("field_name")
    last_position = size("names_backwards") - array_position("names_backwards", name)
    in_schema = name.isin(*ORDER_COLUMNS)
    is_lost = col("value").isNotNull() & (
        ~in_schema | array_contains("null_columns", name)
    )
    return (
        entries.filter(col("place") == last_position)
        .groupBy("field_name", in_schema.alias("in_schema"))
        .agg(
            count("*").alias("messages"),
            count_if(col("value").isNull()).alias("null_values"),
            count_if(is_lost).alias("lost_values"),
        )
    )


def _parse_messages(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    text = col("msg_value").cast("string")
    return with_parsed_json(records, "_message", text, build_raw_schema(fields))


def _cast_fields(fields: Sequence[str]) -> list[Column]:
    return [cast_field(col("_message"), name).alias(name) for name in fields]
