"""Partition directory naming and partition pruning."""

import zlib
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    left,
    lit,
    regexp_replace,
)
from pyspark.sql.types import StringType, StructField, StructType

_NULL = "null"


def build_partition_labels(
    schema: StructType, partition_by: Collection[str]
) -> dict[str, Column]:
    """Build a label column for each partition column, encoding its value as a directory name.

    The original value stays in the data files, because an empty string in a directory name would
    be read back as null, and not every string is a valid directory name.
    """
    return {
        f"{name}_part": _encode_partition_value(schema[name]) for name in partition_by
    }


def _encode_partition_value(field: StructField) -> Column:
    label = col(field.name).cast("string")
    if field.dataType == StringType():
        # Java matches \W ten times as fast as the equivalent explicit character class.
        sanitized = left(regexp_replace(label, r"\W", "_"), lit(40))
        label = concat(sanitized, lit("-"), F.hex(crc32(label)))
    return coalesce(label, lit(_NULL))


@dataclass(frozen=True)
class PartitionFilter:
    """Filters orders by ``categories``, which may include None, and by order date range.

    Both date bounds are inclusive. An unset field filters out nothing, not even nulls.
    """

    categories: Collection[str | None] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def condition(self) -> Column:
        predicate = lit(True)
        category = col("category")
        order_date = col("order_date")
        if self.categories is not None:
            in_categories = category.isin(
                [name for name in self.categories if name is not None]
            )
            predicate &= in_categories | (category.isNull() & (None in self.categories))
        if self.first_day:
            predicate &= order_date >= self.first_day
        if self.last_day:
            predicate &= order_date <= self.last_day
        return predicate

    def may_match(self, path: str) -> bool:
        """Return whether the partition at ``path``, in any layout, may contain matching rows."""
        get_label = dict(
            part.split("_part=") for part in path.split("/") if "_part=" in part
        ).get
        return self._has_category(get_label("category")) and self._has_day(
            get_label("order_date")
        )

    def _has_category(self, label: str | None) -> bool:
        if label is None or self.categories is None:
            return True
        suffixes = (
            _NULL if c is None else f"-{zlib.crc32(c.encode()):X}"
            for c in self.categories
        )
        return label.endswith(tuple(suffixes))

    def _has_day(self, label: str | None) -> bool:
        if label is None or not (self.first_day or self.last_day) or label[0] in "+-":
            return True
        return str(self.first_day or "") <= label <= str(self.last_day or date.max)
