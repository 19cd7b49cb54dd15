"""Topic volume and ingestion latency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from orderfeed.functions.clock import (
    SECONDS_PER_HOUR,
    micros_between,
    seconds_between,
    utc_day,
    utc_hour,
)
from orderfeed.functions.rows import has_order_id, or_zero
from orderfeed.operators.offsets import with_first_covering_progress

SLOW_SECONDS = 20
HOT_SHARE = 0.0015

# 2**15 registers give a standard error of 0.6%.
_HLL_BITS = 15
# The maximum rank error is the number of values divided by this.
_QUANTILE_ACCURACY = 2_000
# The maximum count error is 3.5 times the number of messages divided by this.
_TRACKED_IDS = 10_000
# Pre-aggregate sketches into this many groups to avoid merging them all in a single task.
_SKETCH_GROUPS = 256


def batch_report(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the record count, bytes and processing time of each batch in the progress log."""
    sized_records = records.withColumn("value_bytes", octet_length("msg_value"))
    batch_sizes = (
        with_first_covering_progress(
            sized_records, progress, "batch_id", keep=["value_bytes"]
        )
        .groupBy("batch_id")
        .agg(count("*").alias("records"), F.sum("value_bytes").alias("value_bytes"))
    )
    is_committed = count("committed_at") == count("*")
    duration_ms = floor(
        micros_between(F.min("planned_at"), F.max("committed_at")) / 1000
    )
    timings = progress.groupBy("batch_id").agg(
        F.min("planned_at").alias("planned_at"),
        when(is_committed, duration_ms).alias("processing_ms"),
    )
    return timings.join(batch_sizes, "batch_id", "left").select(
        "batch_id",
        "planned_at",
        or_zero("records").alias("records"),
        or_zero("value_bytes").alias("value_bytes"),
        "processing_ms",
    )


def hourly_latency(
    records: DataFrame, progress: DataFrame, slow_seconds: float = SLOW_SECONDS
) -> DataFrame:
    """Summarize commit latency and count uncommitted records per arrival hour."""
    commit_times = with_first_covering_progress(
        records, progress, "committed_at", keep=["arrived_at"]
    )
    latency = seconds_between("arrived_at", "committed_at")
    return commit_times.groupBy(utc_hour("arrived_at").alias("hour_start")).agg(
        count("*").alias("records"),
        count_if(latency.isNull()).alias("waiting"),
        count_if(latency > slow_seconds).alias("slow"),
        avg(latency).alias("mean_seconds"),
        F.max(latency).alias("max_seconds"),
    )


def hourly_traffic(
    messages: DataFrame, late_seconds: float = SECONDS_PER_HOUR
) -> DataFrame:
    """Count total, null-id and late-arriving messages by the hour they were sent."""
    hour = utc_hour(coalesce("sent_at", "arrived_at"))
    return messages.groupBy(hour.alias("hour_start")).agg(
        count("*").alias("messages"),
        count_if(~has_order_id()).alias("without_id"),
        count_if(seconds_between("sent_at", "arrived_at") > late_seconds).alias("late"),
    )


def daily_distinct(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct orders and users per arrival day."""
    return messages.groupBy(utc_day("arrived_at").alias("arrival_day")).agg(
        count("*").alias("messages"),
        _distinct_estimate("order_id").alias("approx_orders"),
        _distinct_estimate("user_id").alias("approx_users"),
    )


def daily_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate percentiles of the send-to-arrival delay, in seconds, per arrival day."""
    delay = seconds_between("sent_at", "arrived_at")
    quantiles = percentile_approx(delay, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        records.filter(col("sent_at").isNotNull())
        .groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("messages"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p95", "p99"])
            ),
        )
    )


def find_hot_orders(messages: DataFrame, min_share: float = HOT_SHARE) -> DataFrame:
    """Find ids estimated to have at least ``min_share`` of messages, shuffling only sketches."""
    max_tracked = lit(_TRACKED_IDS)
    sketches = (
        messages.filter(has_order_id())
        .groupBy(pmod(spark_partition_id(), _SKETCH_GROUPS))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("order_id"), max_tracked
            ).alias("sketch"),
            count("*").alias("messages"),
        )
    )
    # Spark can't combine zero sketches. Grouping by a constant skips the aggregate on empty input.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("messages").alias("total_messages"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    estimates = merged.select(
        inline(top_k).alias("order_id", "approx_messages"), "total_messages"
    )
    return estimates.filter(col("approx_messages") >= min_share * col("total_messages"))


def _distinct_estimate(column_name: str) -> Column:
    # Hash the values first, because the sketch skips empty strings, which are valid ids.
    hashed = when(col(column_name).isNotNull(), xxhash64(column_name))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _HLL_BITS))
