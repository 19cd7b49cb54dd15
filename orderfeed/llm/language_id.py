"""Language identification by selecting the character n-gram model with the lowest cross-entropy."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    create_map,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    median,
    percentile,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from orderfeed.llm.arrays import find_runs, split_text_blocks
from orderfeed.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from orderfeed.llm.kneser_ney import (
    SYMBOL_BITS,
    CharacterModel,
    extract_char_ngrams,
    compute_cross_entropies,
)
from orderfeed.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# One fold of the labelled texts is held out for calibration; each language needs a minimum sample.
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 5
# Margin on the rejection threshold, so a short text isn't rejected because of one unusual word.
_UNCERTAINTY_BITS = 10
_BLOCK_BYTES = 1 << 21
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their rejection thresholds, in bits per symbol."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    limits: Sequence[float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, using only ``text``.

        ``lang_pred`` is the language with the lowest cross-entropy over the full text, with ties
        broken by name. The text is ``rejected`` if that cross-entropy exceeds the language's
        threshold plus a margin. ``score`` is the confidence relative to the other languages and to
        an unknown language, so it is below 0.5 for a rejected text.

        Text that is null or has no letters is labelled ``und``, scored 0 and rejected. If no
        languages were trained, other texts are also ``und`` but are not rejected. Rows are scored
        independently, so duplicates are preserved and empty input produces empty output. Output
        columns overwrite existing columns of the same name.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            blocks = split_text_blocks(texts, _BLOCK_BYTES)
            return pa.concat_arrays([self._verdicts(texts[block]) for block in blocks])

        predictions = wrap_rows(docs, verdict=predict(_text_with_letters())).select(
            "row", "verdict.*"
        )
        return unwrap_rows(predictions, *predictions.columns[1:])

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        entropies, symbol_counts = compute_cross_entropies(self.models, texts)
        best_idx = np.full(len(texts), len(self.languages))
        rejected = symbol_counts == 0
        min_entropy = np.full(len(texts), np.nan)
        score = np.zeros(len(texts))
        if self.languages:
            valid = symbol_counts > 0
            best_idx[valid], min_entropy[valid] = entropies[valid].argmin(
                axis=1
            ), entropies[valid].min(axis=1)
            # Symbols are not independent, so use sqrt(count) as the effective sample size.
            effective_n = np.sqrt(symbol_counts[valid])
            thresholds = (
                np.array(self.limits)[best_idx[valid]] + _UNCERTAINTY_BITS / effective_n
            )
            rejected[valid] = min_entropy[valid] > thresholds
            margins = (
                np.column_stack([entropies[valid], thresholds])
                - min_entropy[valid, None]
            )
            score[valid] = np.exp2(
                -np.logaddexp2.reduce(-margins * effective_n[:, None], axis=1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, score, pa.array(min_entropy, from_pandas=True), rejected],
            ["lang_pred", "score", "cross_entropy", "rejected"],
        )


def train_language_identifier(
    docs: DataFrame, max_grams: int = 2_000_000, false_rejection_rate: float = 0.001
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    N-grams are counted over all such rows, including duplicates. ``max_grams`` is split evenly
    across languages and each keeps its most frequent n-grams, which bounds the size of the models
    sent to tasks.

    Rejection thresholds are calibrated on a 20% holdout, scored by models trained without it. A
    model's threshold is the midpoint of its median in-language and out-of-language cross-entropy,
    raised if needed so that it rejects at most ``false_rejection_rate`` of in-language texts. With
    fewer than five holdout texts, it only rejects text scoring worse than a uniform distribution.
    """
    labelled = docs.where(isnotnull("lang")).select(
        text_or_empty("lang").alias("lang"),
        _text_with_letters().alias("text"),
        (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("held_back"),
    )
    counts = (
        labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, total long, unheld long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("total").alias("total"), F.sum("unheld").alias("unheld"))
    )
    top_ngrams = _select_top_ngrams(materialize(counts, "grams"), max_grams).toArrow()
    languages = sorted(top_ngrams["lang"].unique().to_pylist())

    def build_models(count_col: str) -> list[CharacterModel]:
        observed = top_ngrams.filter(pc.greater(top_ngrams[count_col], 0))
        language_tables = (
            observed.filter(pc.equal(observed["lang"], language))
            for language in languages
        )
        return [
            CharacterModel.from_counts(
                t["gram"].to_numpy().view(np.uint64), t[count_col].to_numpy()
            )
            for t in language_tables
        ]

    holdout_df = labelled.where("held_back")
    thresholds = _calibrate_thresholds(
        holdout_df, languages, build_models("unheld"), false_rejection_rate
    )
    return LanguageIdentifier(languages, build_models("total"), thresholds)


def _text_with_letters() -> Column:
    text = text_or_empty()
    return when(text.rlike(r"\p{L}"), text).otherwise("")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_holdout = batch["held_back"].to_numpy(zero_copy_only=False)
        group_keys = (
            2 * batch["lang"].dictionary_encode().indices.to_numpy() + is_holdout
        )
        order = np.argsort(group_keys)
        for group in find_runs(group_keys[order]):
            first_idx = order[group.start]
            texts = batch["text"].take(order[group])
            for block in split_text_blocks(texts, _BLOCK_BYTES):
                ngrams, counts = np.unique(
                    extract_char_ngrams(texts[block])[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(batch["lang"][first_idx], len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "total": counts,
                        "unheld": counts * ~is_holdout[first_idx],
                    }
                )


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most ``max_grams`` rows, using per-language cutoffs from a frequency histogram."""
    num_languages = counts.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    frequency_bin = floor(8 * log2("total"))
    histogram = counts.groupBy(frequency_bin, "lang").count().collect()
    cumulative_counts, min_bins = Counter(), {}
    for bin_idx, language, num_ngrams in sorted(histogram, reverse=True):
        cumulative_counts[language] += num_ngrams
        if cumulative_counts[language] <= max_grams // num_languages:
            min_bins[language] = bin_idx
    cutoffs = create_map(*(lit(item) for entry in min_bins.items() for item in entry))
    return counts.where(frequency_bin >= cutoffs.cast("map<string, long>")[col("lang")])


def _calibrate_thresholds(
    holdout_df: DataFrame,
    languages: Sequence[str],
    models: Sequence[CharacterModel],
    false_rejection_rate: float,
) -> list[float]:
    if not languages:
        return []

    @arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = split_text_blocks(texts, _BLOCK_BYTES)
        entropies = np.concatenate(
            [compute_cross_entropies(models, texts[block])[0] for block in blocks]
        )
        # Round up to 0.01 bits to keep cardinality low, so exact percentiles need little memory.
        return pa.array(list(np.ceil(100 * entropies) / 100), pa.list_(pa.float64()))

    scored = holdout_df.where("text != ''").select(
        "lang", posexplode_outer(score_texts("text")).alias("model", "bits")
    )
    is_same_lang = col("lang") == lit(list(languages))[col("model")]
    same_lang_bits = when(is_same_lang, col("bits"))
    other_lang_bits = when(~is_same_lang, col("bits"))
    midpoint = (
        median(same_lang_bits) + coalesce(median(other_lang_bits), lit(SYMBOL_BITS))
    ) / 2
    threshold = greatest(midpoint, percentile(same_lang_bits, 1 - false_rejection_rate))
    has_min_samples = count(same_lang_bits) >= _MIN_CALIBRATION_TEXTS
    thresholds = dict(
        scored.groupBy("model").agg(when(has_min_samples, threshold)).collect()
    )
    return [
        thresholds.get(model_idx) or SYMBOL_BITS for model_idx in range(len(languages))
    ]
