"""Helpers for building small test DataFrames. Columns omitted from a row default to null."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from orderfeed.operators.offsets import POSITIONS_SCHEMA
from orderfeed.schema import RECORD_SCHEMA, TABLE_SCHEMA
from tests.compare import rows_of

CHANGES_SCHEMA = StructType([*TABLE_SCHEMA, StructField("seq_no", LongType())])


def at_minute(minute: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def order(order_id: str | None, status: str | None = "Pending", **others) -> dict:
    return {
        "order_id": order_id,
        "category": "Garden",
        "order_status": status,
        **others,
    }


def table_rows(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, list(orders), TABLE_SCHEMA)


def make_changes_df(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build one batch of order changes, assigning ``seq_no`` in argument order."""
    return make_df(
        spark, [{"seq_no": n, **row} for n, row in enumerate(orders)], CHANGES_SCHEMA
    )


def records(
    spark: SparkSession, *payloads: dict | str | bytes | None, first: int = 0
) -> DataFrame:
    """Build one record per payload in partition 0, one minute apart, from offset ``first``."""

    def serialize(payload):
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return text.encode() if isinstance(text, str) else text

    rows = [
        {
            "partition_id": 0,
            "msg_offset": n,
            "msg_value": serialize(payload),
            "arrived_at": at_minute(n),
        }
        for n, payload in enumerate(payloads, start=first)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


def positions(spark: SparkSession, next_offsets: dict[int, int]) -> DataFrame:
    rows = [
        {"partition_id": p, "next_offset": offset} for p, offset in next_offsets.items()
    ]
    return make_df(spark, rows, POSITIONS_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, sorted with nulls last."""
    rows = [tuple(row.values()) for row in rows_of(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def collect_statuses(df: DataFrame) -> list[tuple]:
    return values(df, "order_id", "order_status")
