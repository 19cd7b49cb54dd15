"""Word shingling, MinHash signatures and set intersections, computed locally within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderfeed.llm.arrays import (
    odd_multipliers,
    segment_positions,
    splitmix64,
    start_offsets,
    split_text_blocks,
)

NUM_MIN_HASHES = 128
# Data is processed in blocks that fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_MATRIX_CELLS = 1 << 20


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of all ``width``-word shingles and the count per text.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words,
    including an empty one, produces a single shingle.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    lengths = pc.list_value_length(words).to_numpy()
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts still produce a full shingle.
    starts = start_offsets(lengths + width)
    padded = np.zeros(lengths.sum() + width * len(texts), np.uint64)
    padded[np.repeat(starts, lengths) + segment_positions(lengths)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    sums = sum(
        padded[k : k - width] * factor
        for k, factor in enumerate(odd_multipliers(width))
    )
    counts = np.maximum(lengths - width + 1, 1)
    return (
        splitmix64(sums[np.repeat(starts, counts) + segment_positions(counts)]),
        counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    sets = []
    for block in split_text_blocks(texts, BLOCK_BYTES):
        hashes, counts = shingle_hashes(texts[block], width)
        for doc_hashes in np.split(hashes, start_offsets(counts)[1:]):
            doc_hashes.sort()
            sets.append(doc_hashes[np.append(True, doc_hashes[1:] != doc_hashes[:-1])])
    return sets


def compute_minhash_signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one MinHash signature per text. The match rate of two estimates Jaccard similarity."""
    starts = start_offsets(counts)
    min_hashes = [
        np.minimum.reduceat(hashes * factor, starts)
        for factor in odd_multipliers(NUM_MIN_HASHES)
    ]
    return np.stack(min_hashes, axis=1)


def count_signature_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions between each row of ``left`` and each row of ``right``."""
    step = max(1, _MATRIX_CELLS // right.size)
    left, right = left.T.copy()[:, :, None], right.T.copy()[:, None, :]
    matches = (
        left[:, start : start + step] == right
        for start in range(0, left.shape[1], step)
    )
    return np.concatenate(
        [block.view(np.uint8).sum(axis=0, dtype=np.uint8) for block in matches]
    )


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``.

    Items that occur in only one set are dropped, so counts are valid only between different sets.
    The remaining items form the columns of a binary incidence matrix, and multiplying it by its
    transpose counts all pairs at once.
    """
    items = np.concatenate(sets)
    order = np.argsort(items)
    items = items[order]
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_repeat = np.zeros(len(items) + 1, bool)
    is_repeat[1:-1] = items[1:] == items[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    is_new_item = ~is_repeat[:-1][is_shared]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_new_item) - 1
    num_columns = is_new_item.sum()

    counts = np.zeros((len(left), len(right)))
    step = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, num_columns, step):
        block = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, num_columns - start)), np.float32)
        incidence[set_indices[block], columns[block] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts
