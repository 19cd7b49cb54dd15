import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from orderfeed.llm import plans
from orderfeed.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    compute_cross_entropies,
    compute_probabilities,
)
from orderfeed.llm.language_id import train_language_identifier
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_document,
    make_df,
    numbered,
    generate_text,
    read_sample_rows,
)


def train_model(texts) -> CharacterModel:
    ngrams, _ = extract_char_ngrams(pa.array(texts))
    return CharacterModel.from_counts(*np.unique(ngrams, return_counts=True))


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    def extract_ngrams(text):
        symbols = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [symbols[k : k + 4] for k in range(len(symbols) - 3)]

    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        singletons, doubletons = (
            sum(n == frequency for n in ngram_counts.values()) for frequency in (1, 2)
        )
        discount = (
            singletons / (singletons + 2 * doubletons)
            if singletons and doubletons
            else 0.75
        )
        successor_counts = [
            n for candidate, n in ngram_counts.items() if candidate[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return float(
        np.mean(
            [-math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)]
        )
    )


@pytest.fixture(scope="module")
def identifier(spark, larger_sample_dir):
    return train_language_identifier(
        plans.read_table(spark, larger_sample_dir, "documents")
    )


def test_cross_entropy_matches_reference_regardless_of_preceding_text():
    training_texts = [generate_text(1, 150), "Élan, élan!", "", "a"]
    texts = [generate_text(2, 12), "a", "...", "ÉLAN zq 12 ab", generate_text(1, 8)]
    cross_entropies, symbol_counts = compute_cross_entropies(
        [train_model(training_texts)], pa.array(texts)
    )
    assert symbol_counts[1:3].tolist() == [2, 0]
    for index in (0, 1, 3, 4):
        assert cross_entropies[index, 0] == pytest.approx(
            reference_cross_entropy(training_texts, texts[index]), 1e-5
        )


@pytest.mark.parametrize("context", ["\0\0\0", "abd", "zzz"])
def test_conditional_probabilities_sum_to_one(context):
    packed_context = int.from_bytes(context.encode("utf-16-le"), "little")
    ngrams = np.arange(2**16, dtype=np.uint64) << 48 | packed_context
    assert compute_probabilities(
        [train_model([generate_text(1, 3000)])], ngrams
    ).sum() == pytest.approx(1, 1e-5)


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, larger_sample_dir
):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows(larger_sample_dir)}
    predictions = rows_of(plans.language_id(spark, larger_sample_dir))
    assert len(predictions) == len(labels)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.005


def test_unknown_languages_and_noise_are_rejected(spark, identifier):
    # Synthetic inputs: two sentences in unseen languages and a string of random letters.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=500))
    texts = ["Сегодня в городе весь день идёт дождь", "今天城里下了一整天的雨", noise]
    for row in rows_of(identifier.identify(make_df(spark, numbered(texts)))):
        assert row["rejected"] and row["score"] < 0.5
        assert row["lang_pred"] in identifier.languages


def test_language_excluded_from_training_is_mostly_rejected(spark, larger_sample_dir):
    docs_df = plans.read_table(spark, larger_sample_dir, "documents")
    predictions = rows_of(
        train_language_identifier(docs_df.filter("lang != 'es'")).identify(docs_df)
    )
    assert (
        np.mean([row["rejected"] for row in predictions if row["lang"] == "es"]) >= 0.9
    )
    assert not any(row["rejected"] for row in predictions if row["lang"] != "es")


def test_prediction_uses_full_text_and_ignores_other_columns(
    spark, identifier, larger_sample_dir
):
    sample = read_sample_rows(larger_sample_dir)
    english, french = (
        " ".join(doc["text"] for doc in sample if doc["lang"] == lang)
        for lang in ("en", "fr")
    )
    text = english[:20_000] + french[:100_000]
    docs = [make_document(1, text, "en", "a"), make_document(None, text, None, None)]
    first, second = rows_of(identifier.identify(make_df(spark, docs)))
    assert (
        first["lang_pred"] == "fr" and first["cross_entropy"] == second["cross_entropy"]
    )


def test_accuracy_stays_high_with_small_ngram_limit(spark, sample_dir):
    docs_df = plans.read_table(spark, sample_dir, "documents")
    predictions = rows_of(
        train_language_identifier(docs_df, max_grams=2000).identify(docs_df)
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.95


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_df(
        spark,
        [
            make_document(1, generate_text(1, 30), "bb"),
            make_document(2, generate_text(1, 30), "aa"),
        ],
    )
    predictions = rows_of(train_language_identifier(docs_df).identify(docs_df))
    assert to_multiset(predictions, "lang_pred", "score", "rejected") == {
        ("aa", 0.5, False): 2
    }


@pytest.mark.parametrize("labelled", [True, False])
def test_edge_case_rows(odd_docs, labelled):
    predictions_df = train_language_identifier(odd_docs.filter(lit(labelled))).identify(
        odd_docs
    )
    assert predictions_df.columns[-4:] == [
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    ]
    assert "Score" not in predictions_df.columns
    predictions = rows_of(predictions_df)
    assert to_multiset(predictions, "doc_id", "text") == to_multiset(
        EDGE_CASE_DOCUMENTS, "doc_id", "text"
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] == ("xx" if has_letter and labelled else "und")
        assert row["rejected"] == (not has_letter)
        assert row["verdict"] == row["a.b"] == "extra"


def test_empty_input(no_docs):
    assert rows_of(train_language_identifier(no_docs).identify(no_docs)) == []
