"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Text is normalized to lowercase letters and combining marks, with a boundary symbol after each word.
An n-gram packs four 16-bit symbols into a 64-bit integer, with the last symbol in the high bits.
A right shift therefore drops the first symbol, and a bit mask extracts the context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderfeed.llm.arrays import splitmix64, start_offsets

NGRAM_ORDER = 4
SYMBOL_BITS = 16
_BOUNDARY_SYMBOL = 0
# Code points wider than 16 bits are mapped onto the 2048 surrogates, which no character uses.
_SURROGATES = range(0xD800, 0xE000)
_DEFAULT_DISCOUNT = 0.75


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the n-grams ending at each symbol, and the n-gram count per text."""
    joined = " ".join(texts.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    symbol_lookup = np.zeros(code_points.max() + 1, "<u2")
    for code_point in np.flatnonzero(np.bincount(code_points)):
        symbol_lookup[code_point] = _encode_symbol(chr(code_point))
    symbols = symbol_lookup[code_points]
    keep_mask = symbols != _BOUNDARY_SYMBOL
    keep_mask[1:] |= symbols[:-1] != _BOUNDARY_SYMBOL
    counts = np.add.reduceat(
        keep_mask, start_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )

    padded = np.concatenate(
        [np.full(NGRAM_ORDER, _BOUNDARY_SYMBOL, "<u2"), symbols[keep_mask]]
    )
    ngrams = np.ndarray(counts.sum(), "<u8", padded, offset=2, strides=2).copy()
    # Clear symbols from the previous text so they don't leak into each text's leading n-grams.
    starts = start_offsets(counts)[counts > 0]
    for offset in range(NGRAM_ORDER - 2):
        shift = SYMBOL_BITS * (NGRAM_ORDER - 1 - offset)
        ngrams[starts + offset] = ngrams[starts + offset] >> shift << shift
    return ngrams, counts


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _BOUNDARY_SYMBOL
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << SYMBOL_BITS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)


class HashArray:
    """A read-only map with 64-bit keys, using binary search over their sorted hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self._hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self._hashes, hashes).clip(max=len(self._hashes) - 1)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """P(symbol | context) = shares[ngram] + backoffs[context] * P(symbol | lower-order context).

    ``shares`` holds discounted probabilities and ``backoffs`` holds backoff weights, with one map
    per n-gram order. Order 0 is the uniform distribution.
    """

    shares: dict[int, HashArray]
    backoffs: dict[int, HashArray]

    @staticmethod
    def from_counts(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Build a model from distinct n-grams and their counts."""
        discounted_probs, backoffs = {}, {}
        for order in range(NGRAM_ORDER, 0, -1):
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, context_idx, successor_counts = np.unique(
                _extract_contexts(ngrams, order),
                return_inverse=True,
                return_counts=True,
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs[order] = HashArray(
                ngrams, (counts - discount) / totals[context_idx]
            )
            backoffs[order] = HashArray(contexts, discount * successor_counts / totals)
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
        return CharacterModel(discounted_probs, backoffs)


def compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray, order: int = NGRAM_ORDER
) -> np.ndarray:
    """Return P(last symbol | context) for each n-gram, with one row per model."""
    if order == 0:
        return np.full((len(models), len(ngrams)), 2.0**-SYMBOL_BITS)
    suffixes, suffix_idx = _factorize(ngrams >> SYMBOL_BITS)
    contexts, context_idx = _factorize(_extract_contexts(ngrams, order))
    ngram_hashes = splitmix64(ngrams)
    context_hashes = splitmix64(contexts)
    probs = compute_probabilities(models, suffixes, order - 1).take(suffix_idx, axis=1)
    for model_probs, model in zip(probs, models, strict=True):
        model_probs *= model.backoffs[order].get(context_hashes, 1.0)[context_idx]
        model_probs += model.shares[order].get(ngram_hashes, 0.0)
    return probs


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies in bits per symbol, shaped (texts, models), and symbol counts per text."""
    ngrams, counts = extract_char_ngrams(texts)
    distinct_ngrams, ngram_idx = _factorize(ngrams)
    non_empty = counts > 0
    bits = np.zeros((len(texts), len(models)))
    for model_idx, surprisal in enumerate(
        -np.log2(compute_probabilities(models, distinct_ngrams))
    ):
        bits[non_empty, model_idx] = np.add.reduceat(
            surprisal[ngram_idx], start_offsets(counts)[non_empty]
        )
    return bits / np.maximum(counts, 1)[:, None], counts


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)
