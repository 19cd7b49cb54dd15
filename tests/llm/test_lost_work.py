"""Test that results are unchanged when Spark recomputes stages, e.g. after executor loss."""

from collections import Counter

import pytest

from orderfeed.llm import plans
from orderfeed.llm.chat_windows import Budget, build_chat_windows
from tests.test_lost_work import losing_work


def short_and_long_chats(spark, data_dir):
    return build_chat_windows(
        plans.read_table(spark, data_dir, "conversations"), Budget(40, 1, 20)
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.jaccard_join,
        plans.exact_dedup,
        plans.line_dedup,
        plans.sharding,
        short_and_long_chats,
    ],
)
def test_results_are_unchanged_after_shuffle_data_loss(
    spark, sample_dir, small_slices, plan
):
    expected = Counter(map(repr, plan(spark, sample_dir).collect()))
    with losing_work(spark):
        assert Counter(map(repr, plan(spark, sample_dir).collect())) == expected
