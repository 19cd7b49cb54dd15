"""Column expressions shared by multiple operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_hash(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def word_count(text: Column) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def doc_id_sort_key() -> Column:
    """Return a nulls-last sort key for ``doc_id``. Its ``doc_id`` field holds the original ID."""
    return struct(isnull("doc_id").alias("missing"), "doc_id")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def first_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row per key. Spark prunes hot keys within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def wrap_rows(df: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest the input in a ``row`` struct so ``extra_cols`` are added without name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in extra_cols.items())
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``wrap_rows`` and append ``result_cols``, replacing input columns of the same name."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)
