import random
from bisect import bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, last, lit

from orderfeed.operators import timeline
from orderfeed.operators.timeline import (
    SLICE_COLUMN,
    RunningAggregate,
    SliceBoundaries,
    with_running_aggregates,
)
from tests.build import make_df, values
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, half of them sharing one hot key, with long runs of null values."""
    rng = random.Random(3)
    rows = [
        {
            "key": "hot" if step % 2 else f"k{rng.randrange(200)}",
            "step": step,
            "value": (
                None if step % 1000 < 600 else rng.choice([None, rng.randrange(-9, 99)])
            ),
        }
        for step in rng.sample(range(3000), 3000)
    ]
    return make_df(spark, rows, "key string, step bigint, value bigint")


def test_running_aggregates_match_native_window_functions(skewed, small_slices):
    value_col = col("value")
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        ["step"],
        previous=timeline.previous(value_col),
        following=timeline.following(value_col),
        sum_before=timeline.sum_before(value_col),
        sum_after=timeline.sum_after(value_col),
        min_after=timeline.min_after(value_col),
    )
    window = Window.partitionBy("key").orderBy("step")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.withColumns(
        {
            "previous": last(value_col, ignorenulls=True).over(preceding_window),
            "following": first(value_col, ignorenulls=True).over(following_window),
            "sum_before": coalesce(F.sum(value_col).over(preceding_window), lit(0)),
            "sum_after": coalesce(F.sum(value_col).over(following_window), lit(0)),
            "min_after": F.min(value_col).over(following_window),
        }
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_hot_key_is_split_into_small_window_partitions(skewed, small_slices):
    row_number_in_slice = RunningAggregate(
        lit(1), count, combine=lambda within_slice, _other_slices: within_slice + 1
    )
    assert (
        max(
            values(
                with_running_aggregates(
                    skewed, ["key"], ["step"], rows=row_number_in_slice
                ),
                "rows",
            )
        )
        < 200
    )


@pytest.mark.parametrize("wanted", [1, 2, 7, 8, 9, 300])
def test_slice_number_counts_boundaries_at_or_before_row(spark, wanted):
    df = spark.range(1000)
    slices = SliceBoundaries(df, ["id"], 1000, wanted)
    boundaries = [boundary["id"] for boundary in slices.cuts]
    expected = [(n, bisect_right(boundaries, n)) for n in range(1000)]
    assert values(slices.numbered(df), "id", SLICE_COLUMN) == expected
    assert 0.8 * wanted <= len(slices) <= wanted + 2
