import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from orderfeed.llm import plans
from orderfeed.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    make_df,
    numbered,
    run_on_documents,
    read_sample_rows,
)


def assert_dedup_matches_sql(docs_df, rows: list[dict], **options) -> None:
    expected = run_on_documents(plans.DUPLICATE_GROUPS_SQL, rows)
    marked_df = mark_exact_duplicates(docs_df, **options).withColumn(
        "text_sha256", lower(F.hex("digest"))
    )
    assert_same_rows(rows_of(marked_df.drop("digest")), expected)
    deduped_df = drop_exact_duplicates(docs_df, **options)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(rows_of(deduped_df), "doc_id") == to_multiset(
        [row for row in expected if row["kept"]], "doc_id"
    )


def test_sample_matches_reference_sql(spark, larger_sample_dir):
    expected = run_on_documents(
        plans.DUPLICATE_GROUPS_SQL, read_sample_rows(larger_sample_dir)
    )
    assert_same_rows(rows_of(plans.exact_dedup(spark, larger_sample_dir)), expected)


def test_keeps_longest_text_then_lowest_id_and_ignores_only_ascii_whitespace(spark):
    docs_df = make_df(spark, numbered(["ab", "a b", "a\tb", "a\u00a0b", "Ab"]))
    actual = to_multiset(
        rows_of(mark_exact_duplicates(docs_df)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == Counter(
        [
            (0, 1, 3, False),
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ]
    )


@pytest.mark.parametrize("counters", [1, 5])
def test_heavy_hitters_and_rare_groups_match_reference_sql(spark, counters):
    rows = numbered(
        "hot" + " " * (n % 4) if n % 3 == 0 else f"text {n % 170}" for n in range(600)
    )
    rows += [make_document(700, "a repeated row")] * 200
    assert_dedup_matches_sql(
        make_df(spark, rows, partitions=5), rows, counters=counters
    )


def test_misra_gries_summary_is_bounded_and_retains_heavy_hitters():
    rng = random.Random(0)
    stream = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = (
        pa.record_batch({"digest": stream[k : k + 70]}) for k in range(0, 5000, 70)
    )
    (summary,) = misra_gries(batches, counters=19)
    estimated_counts = dict(zip(*summary.to_pydict().values()))
    assert len(estimated_counts) <= 19
    for digest, count in Counter(stream).items():
        assert count - 250 <= estimated_counts.get(digest, 0) <= count


def test_edge_case_rows(odd_docs):
    assert_dedup_matches_sql(odd_docs, EDGE_CASE_DOCUMENTS)


def test_empty_input(no_docs):
    assert_dedup_matches_sql(no_docs, [])
