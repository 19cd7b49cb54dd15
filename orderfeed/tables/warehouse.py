"""The warehouse folder containing the order table and its supporting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from orderfeed.paths import SharedPath
from orderfeed.schema import BY_CATEGORY, ORDER_SCHEMA, QUARANTINE_SCHEMA, TABLE_SCHEMA
from orderfeed.tables.order_table import OrderTable
from orderfeed.tables.table import StagingTable, Table


class Warehouse:
    """A catalog of the tables under ``path``, each stored in a folder named after it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.orders = OrderTable(spark, f"{self.path}/orders")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def create_orders(self, partition_by: Sequence[str] = BY_CATEGORY) -> OrderTable:
        """Return the order table, creating it partitioned by ``partition_by`` if needed."""
        return self.orders.create_if_absent(TABLE_SCHEMA, partition_by)

    def create_staging(
        self,
        partition_by: Sequence[str] = BY_CATEGORY,
        name: str = "orders_temp",
        schema: StructType = ORDER_SCHEMA,
    ) -> StagingTable:
        """Get or create a staging table for one decoded batch. Each writer needs its own."""
        return StagingTable(self.spark, f"{self.path}/{name}").create_if_absent(
            schema, partition_by
        )

    def create_quarantine(self) -> Table:
        """Get or create the quarantine table for messages without an order id."""
        return self.table("quarantine").create_if_absent(QUARANTINE_SCHEMA)

    def sql(self, query: str, version: int | None = None) -> DataFrame:
        """Register every table as a view and run ``query``, with ``orders`` at ``version`` if set.

        Global temp views are also registered, so queries with qualified table names run unchanged
        if ``spark.sql.globalTempDatabase`` is set to that qualifier.
        """
        for log_path in SharedPath(self.spark, self.path).glob("*/commits"):
            name = log_path.partition("/")[0]
            if name == self.orders.name:
                df = self.orders.read(self.orders.snapshot(version))
            else:
                df = self.table(name).read()
            df.createOrReplaceTempView(f"`{name}`")
            df.createOrReplaceGlobalTempView(f"`{name}`")
        return self.spark.sql(query)


class SnapshotReader:
    """A long-lived table reader, pinned to one snapshot until it is refreshed."""

    def __init__(self, table: Table):
        self._table = table
        self._snapshot = table.snapshot()

    @property
    def version(self) -> int:
        return self._snapshot.version

    def refresh(self) -> None:
        self._snapshot = self._table.snapshot()

    def rows(self) -> DataFrame:
        return self._table.read(self._snapshot)


def describe_table(table: Table) -> DataFrame:
    """Return one row per table column, with its schema metadata and null count."""
    snapshot = table.snapshot()
    column_stats = (
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name in snapshot.partition_by).alias("is_partition"),
            lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
            count_if(col(field.name).isNull()).alias("null_rows"),
        )
        for ordinal, field in enumerate(snapshot.schema, start=1)
    )
    return (
        table.read(snapshot)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )
