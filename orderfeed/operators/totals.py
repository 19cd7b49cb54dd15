"""Incremental totals per category and status that support adding and retracting orders.

Floating-point sums are not reversible: a very large price would absorb smaller ones, and a NaN could
never be retracted. Revenue is therefore stored in ``parts``, one bucket per power of ten, as exact
decimal multiples of that power. NaN and the infinities each get their own bucket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    log10,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, LongType, StructType

from orderfeed.functions.rows import or_zero, revenue
from orderfeed.schema import ORDER_SCHEMA, make_field

_GROUP_COLUMNS = ("category", "order_status")
_MEASURE_COLUMNS = ("order_count", "units", "multiple")
_MULTIPLE_TYPE = DecimalType(38, 18)
_MIN_POWER = -300

_PARTIAL_TOTAL_SCHEMA = (
    StructType()
    .add("power", DoubleType())
    .add("order_count", LongType())
    .add("units", LongType())
    .add("multiple", _MULTIPLE_TYPE)
)
TOTALS_SCHEMA = StructType(
    [
        *(ORDER_SCHEMA[name] for name in _GROUP_COLUMNS),
        make_field("order_count", LongType(), "Orders that have this status now"),
        make_field("units", LongType(), "Sum of their quantities"),
        make_field("revenue", DoubleType(), "Sum of their prices times quantities"),
        make_field(
            "parts",
            ArrayType(_PARTIAL_TOTAL_SCHEMA),
            "The same sums by magnitude of revenue, kept exactly",
        ),
    ]
)


def apply_order_deltas(
    totals: DataFrame, old_orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return ``totals`` with ``old_orders`` subtracted and ``new_orders`` added."""
    partial_totals = (
        totals.select(*_GROUP_COLUMNS, inline("parts"))
        .unionByName(_to_partial_totals(old_orders, sign=-1))
        .unionByName(_to_partial_totals(new_orders, sign=1))
        .groupBy(*_GROUP_COLUMNS, "power")
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
        .filter(col("order_count") > 0)
    )
    return partial_totals.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum(col("power") * col("multiple")).alias("revenue"),
        collect_list(struct("power", *_MEASURE_COLUMNS)).alias("parts"),
    )


def _to_partial_totals(orders: DataFrame, sign: int) -> DataFrame:
    amount = or_zero(revenue())
    is_finite_nonzero = (amount != 0) & (F.abs(amount) < float("inf"))
    exponent = greatest(floor(log10(F.abs(amount))), lit(_MIN_POWER))
    power = when(is_finite_nonzero, F.pow(10.0, exponent)).otherwise(amount)
    multiple = when(is_finite_nonzero, amount / power).otherwise(1.0) * sign
    return orders.select(
        *_GROUP_COLUMNS,
        power.alias("power"),
        lit(sign).cast("bigint").alias("order_count"),
        (or_zero("quantity").cast("bigint") * sign).alias("units"),
        multiple.cast(_MULTIPLE_TYPE).alias("multiple"),
    )
