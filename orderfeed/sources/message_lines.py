"""Line-delimited message files for bulk exports, which need neither ordering nor offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def write_message_lines(messages: DataFrame, path: str) -> None:
    """Write encoded ``messages`` to a new directory, each exactly once, without a shuffle."""
    messages.select(col("msg_value").cast("string")).write.text(path)


def read_message_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a ``msg_value`` with a null ``msg_key``."""
    lines = spark.read.text(path)
    return lines.selectExpr(
        "CAST(NULL AS string) AS msg_key", "CAST(value AS binary) AS msg_value"
    )
