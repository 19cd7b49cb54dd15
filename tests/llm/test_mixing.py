import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from orderfeed.llm import plans
from orderfeed.llm.mixing import Recipe, allocate_copies, mix
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    make_df,
    uses_python_udf,
    read_sample_rows,
    split_words,
)


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, cap sources at the repeat limit, and recurse on the rest."""
    total_weight = sum(weights[source] for source in sizes) or 1
    targets = {source: budget * weights[source] / total_weight for source in sizes}
    capped_targets = {
        s: max_repeats * size
        for s, size in sizes.items()
        if targets[s] > max_repeats * size
    }
    if not capped_targets:
        return targets
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return capped_targets | reference_targets(
        uncapped_sizes, weights, budget - sum(capped_targets.values()), max_repeats
    )


def assert_matches_recipe(
    allocations: list[dict], docs: list[dict], config: Recipe
) -> dict:
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(config.weights)))
    targets = reference_targets(
        sizes, weights, config.budget * sizes.total(), config.max_repeats
    )
    assert to_multiset(allocations, "doc_id", "size") == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    for row in allocations:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        rate = row["target"] / (row["source_size"] or 1)
        assert (
            math.floor(rate)
            <= row["copies"]
            <= min(math.ceil(rate), config.max_repeats)
        )
    return targets


def test_sample_approximates_targets_without_python_udfs(spark, larger_sample_dir):
    mixed_df = plans.source_mixing(spark, larger_sample_dir)
    allocations = rows_of(mixed_df)
    targets = assert_matches_recipe(
        allocations, read_sample_rows(larger_sample_dir), plans.MIX_CONFIG
    )
    for source, target in targets.items():
        sampled_size = sum(
            row["taken"] for row in allocations if row["source"] == source
        )
        assert sampled_size == pytest.approx(target, rel=0.1)
    assert not uses_python_udf(mixed_df)


@pytest.mark.parametrize("budget", [1.0, 2.9, 5.0])
def test_skewed_sources_are_capped_and_budget_is_redistributed(
    spark, small_slices, budget
):
    sources = [f"s{n}" if n % 3 else "hot" for n in range(240)]
    docs = [
        make_document(n, "w " * (n * n % 97), source=source)
        for n, source in enumerate(sources)
    ]
    config = Recipe((5, 2, 1), budget)
    assert_matches_recipe(
        rows_of(allocate_copies(make_df(spark, docs), config)), docs, config
    )


def test_single_draw_samples_at_fractional_rate_regardless_of_partitioning(spark):
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    config = Recipe({"0": 9, "1": 1}, draws=1)
    results = [
        rows_of(mix(docs_df.repartition(n), config, size=lit(1))) for n in (1, 7)
    ]
    assert to_multiset(results[0], "doc_id") == to_multiset(results[1], "doc_id")
    assert to_multiset(results[0], "source") == pytest.approx(
        {("0",): 27_000, ("1",): 3_000}, abs=200
    )


def test_edge_case_rows(odd_docs):
    allocations = rows_of(allocate_copies(odd_docs, plans.MIX_CONFIG))
    assert_matches_recipe(allocations, EDGE_CASE_DOCUMENTS, plans.MIX_CONFIG)
    mixed_df = mix(odd_docs, plans.MIX_CONFIG)
    assert mixed_df.columns == odd_docs.columns
    expected = [row for row in allocations for _ in range(row["copies"])]
    assert to_multiset(rows_of(mixed_df), "doc_id", "text") == to_multiset(
        expected, "doc_id", "text"
    )


def test_empty_input_and_null_text(spark, no_docs):
    assert rows_of(mix(no_docs, plans.MIX_CONFIG)) == []
    (row,) = rows_of(
        allocate_copies(make_df(spark, [make_document(1, None)]), plans.MIX_CONFIG)
    )
    assert (row["size"], row["target"], row["copies"]) == (0, 0.0, 0)
