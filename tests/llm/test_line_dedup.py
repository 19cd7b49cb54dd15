import random

import pytest

from orderfeed.llm import plans
from orderfeed.llm.line_dedup import drop_duplicate_lines
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_df,
    numbered,
    generate_text,
    run_on_documents,
    read_sample_rows,
)


def run_line_dedup(spark, texts: list[str], **options) -> list[tuple]:
    """Return each deduplicated text and its removed spans. Commas in texts represent newlines."""
    docs_df = make_df(spark, numbered(text.replace(",", "\n") for text in texts))
    return [
        (
            row["text"].replace("\n", ","),
            [tuple(span.values()) for span in row["removed_spans"]],
        )
        for row in rows_of(drop_duplicate_lines(docs_df, **options).orderBy("doc_id"))
    ]


def test_sample_matches_reference_sql(spark, larger_sample_dir):
    expected = run_on_documents(
        plans.DEDUPLICATED_TEXTS_SQL, read_sample_rows(larger_sample_dir)
    )
    assert any(row["removed_lines"] for row in expected)
    assert_same_rows(rows_of(plans.line_dedup(spark, larger_sample_dir)), expected)


def test_low_cardinality_lines_match_reference_sql(spark):
    rng = random.Random(0)
    lines = [*"abcdefgh", "", " ", " a", "b\r"]
    docs = numbered(
        "\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(80)
    )
    deduped_df = drop_duplicate_lines(make_df(spark, docs)).select(
        "doc_id", "text", "removed_lines"
    )
    assert_same_rows(
        rows_of(deduped_df), run_on_documents(plans.DEDUPLICATED_TEXTS_SQL, docs)
    )


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    texts = [
        "a,b,c,d,e",
        "x,b,c,d,e,y,a,b,c",
        "a,b,x,d,e",
        " a,,b ,c,z",
        "m,n,o,m,n,o",
        "ab,c,d",
    ]
    assert run_line_dedup(spark, texts) == [
        ("a,b,c,d,e", []),
        ("x,y", [(1, 4), (6, 8)]),
        ("a,b,x,d,e", []),
        ("z", [(0, 3)]),
        ("m,n,o", [(3, 5)]),
        ("ab,c,d", []),
    ]


def test_window_size_is_configurable_and_validated(spark, no_docs):
    actual = run_line_dedup(spark, ["a,b", "b,c,a"], window_lines=1)
    assert actual == [("a,b", []), ("c", [(0, 0), (2, 2)])]
    with pytest.raises(ValueError):
        drop_duplicate_lines(no_docs, window_lines=0)


def test_long_text_with_many_duplicate_spans(spark):
    text = ",".join(f"a,b,c,own {n}" for n in range(30_000))
    ((deduped_text, spans),) = run_line_dedup(spark, [text])
    assert deduped_text == "a,b,c," + ",".join(f"own {n}" for n in range(30_000))
    assert len(spans) == 29_999


def test_edge_case_rows(odd_docs):
    actual = rows_of(drop_duplicate_lines(odd_docs))
    null_id_duplicate = (None, generate_text(3, 50))
    expected = [
        doc | {"text": ""} if (doc["doc_id"], doc["text"]) == null_id_duplicate else doc
        for doc in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        expected, "doc_id", "text"
    )
    assert {row["origin"] for row in actual} == {"extra"}


def test_empty_input(no_docs):
    assert rows_of(drop_duplicate_lines(no_docs)) == []
