import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, with_colliding_columns


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents: nulls, empty and long texts, ties, duplicates and colliding columns."""
    return with_colliding_columns(make_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark):
    return make_df(spark, [])
