"""Expressions over multiple columns of a row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct


def has_order_id() -> Column:
    """Return whether ``order_id`` is non-null. An empty string counts as a valid id."""
    return col("order_id").isNotNull()


def first_row(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate each group to a struct of ``columns`` from its first row, preserving nulls.

    Unlike a ranking window, this aggregates partially before the shuffle, so it tolerates skew.
    """
    return min_by(struct(*columns), struct(*order_by))


def last_row(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate each group to a struct of ``columns`` from its last row, preserving nulls."""
    return max_by(struct(*columns), struct(*order_by))


def or_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def revenue() -> Column:
    return col("price") * col("quantity")
