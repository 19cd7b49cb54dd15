from collections import Counter

import pytest

import corpus_pipeline
from orderfeed.scratch import materialize
from tests.compare import rows_of
from tests.llm.corpus import to_multiset, make_document, make_df, read_sample_rows
from tests.test_lost_work import losing_work


def collect_pipeline_outputs(spark, docs_df) -> dict[str, list[dict]]:
    outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        outputs[name] = rows_of(docs_df)
    return outputs


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_injected_documents_are_removed_by_expected_stages(spark, sample_dir):
    sample = read_sample_rows(sample_dir)
    original = max(sample, key=lambda doc: len(set(doc["text"].split())))
    # Synthetic inputs: an unseen language, a duplicate with different whitespace and a near-duplicate.
    unknown_lang_doc = make_document(
        9001, "Сегодня в городе весь день идёт дождь. " * 20, lang=None
    )
    duplicate = original | {"doc_id": 9002, "text": original["text"].replace(" ", "\t")}
    near_duplicate = original | {"doc_id": 9003, "text": original["text"] + " The end."}
    outputs = collect_pipeline_outputs(
        spark, make_df(spark, [*sample, unknown_lang_doc, duplicate, near_duplicate])
    )

    known_lang_ids, exact_deduped_ids, near_deduped_ids = (
        count_doc_ids(rows) for rows in list(outputs.values())[:3]
    )
    assert known_lang_ids == count_doc_ids([*sample, duplicate, near_duplicate])
    assert (
        9002 not in exact_deduped_ids
        and 9003 in exact_deduped_ids
        and exact_deduped_ids < known_lang_ids
    )
    assert (
        9003 not in near_deduped_ids
        and original["doc_id"] in near_deduped_ids
        and near_deduped_ids < exact_deduped_ids
    )
    mixed_ids = count_doc_ids(outputs["source_mixing"])
    assert (
        mixed_ids.keys() < near_deduped_ids.keys() and 1 < max(mixed_ids.values()) <= 3
    )
    assert (
        count_doc_ids([row for row in outputs["best_fit_packing"] if row["piece"] == 0])
        == mixed_ids
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, "unused")
    if name != corpus_pipeline.PIPELINE_STAGES[-1][0]:
        assert result_df.dtypes == no_docs.dtypes
    assert 7 in count_doc_ids(rows_of(result_df))
    assert rows_of(stage(spark, no_docs, "unused")) == []


def test_results_are_unchanged_after_shuffle_data_loss(spark, sample_dir):
    columns = ("doc_id", "piece", "ids_crc32", "sequence_id", "offset")
    expected = to_multiset(rows_of(corpus_pipeline.run(spark, sample_dir)), *columns)
    with losing_work(spark):
        assert (
            to_multiset(rows_of(corpus_pipeline.run(spark, sample_dir)), *columns)
            == expected
        )
