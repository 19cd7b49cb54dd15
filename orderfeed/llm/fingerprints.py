"""Locality-sensitive text fingerprints: similar texts produce similar digests.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), with custom hashes and
layout. Each byte forms six triplets with two of the four preceding bytes. Triplets are hashed into
buckets, and each bucket's count is quantized to its quartile. A digest is hex-encoded and contains:

======== ====================================================================
1 byte   the text length, on a logarithmic scale
2 bytes  the lower quartile and the median, in sixteenths of the upper quartile
32 bytes the high bit of each bucket's quartile
32 bytes the low bit of each bucket's quartile
======== ====================================================================
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    conv,
    least,
    lit,
    substring,
    when,
)

from orderfeed.llm.arrays import odd_multipliers, split_text_blocks
from orderfeed.llm.columns import bind

BUCKETS = 256
# Unrelated buckets differ by 13 / 8 on average, so only very dissimilar texts reach this cap.
MAX_DISTANCE = 5 * BUCKETS // 2

_WINDOW_BYTES = 5
_HEADER_DIGITS = 6
_LENGTH_STEP = 1.5
# Per-step penalties for the length and the two quartile ratios, and the cap on steps per field.
_STEP_COSTS, _MAX_STEPS = (12, 4, 4), 8
# Penalty for buckets three quartiles apart; otherwise the penalty is the quartile distance.
_OPPOSITE_COST = 6
_CHUNK_BYTES = 1 << 13
_BLOCK_BYTES = 1 << 20

_TRIPLET_MASKS = np.array(
    [
        [sum(0xFF << 8 * offset for offset in (*prior_offsets, _WINDOW_BYTES - 1))]
        for prior_offsets in combinations(range(_WINDOW_BYTES - 1), 2)
    ],
    np.uint64,
)
_TRIPLET_FACTORS = odd_multipliers(len(_TRIPLET_MASKS))[:, None]


def fingerprint(text: Column) -> Column:
    """Compute the digest of the full text, regardless of length. Null is treated as empty.

    The digest depends only on the text, so identical texts and duplicate rows get the same digest.
    """

    @arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        blocks = (
            texts[block].to_pylist() for block in split_text_blocks(texts, _BLOCK_BYTES)
        )
        return pa.array(
            [digest for block in blocks for digest in _compute_digests(block)],
            pa.string(),
        )

    return digests(coalesce(text.cast("string"), lit("")).cast("binary"))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between digests, from 0 to ``MAX_DISTANCE``, or null if either is null."""
    distance = bind(array(left, right), lambda pair: _digest_distance(pair[0], pair[1]))
    return when(
        left.isNotNull() & right.isNotNull(), least(distance, lit(MAX_DISTANCE))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert ``fingerprint_distance`` to a similarity from 0 to 1, where 1 means equal digests."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def bucket_counts(data: bytes) -> np.ndarray:
    """Count the triplets that hash to each bucket. The start of the input is zero-padded."""
    windows = np.ndarray(
        len(data), "<u8", bytes(_WINDOW_BYTES - 1) + data + bytes(8), strides=1
    )
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK_BYTES):
        triplets = windows[start : start + _CHUNK_BYTES].copy() & _TRIPLET_MASKS
        triplets *= _TRIPLET_FACTORS
        triplets >>= 56
        counts += np.bincount(triplets.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _compute_digests(texts: list[bytes]) -> list[str]:
    counts = np.array([bucket_counts(text) for text in texts])
    quartiles = np.sort(counts)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    levels = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    log_lengths = [math.ceil(math.log(len(text) + 1, _LENGTH_STEP)) for text in texts]
    ratios = 16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    planes = np.packbits(levels >> 1, axis=1), np.packbits(levels & 1, axis=1)
    digests = np.column_stack([log_lengths, ratios, *planes]).astype(np.uint8)
    return [digest.tobytes().hex() for digest in digests]


def _digest_distance(left: Column, right: Column) -> Column:
    header_distance = lit(0)
    for field, cost in enumerate(_STEP_COSTS):
        steps = F.abs(_parse_hex(left, 2 * field, 2) - _parse_hex(right, 2 * field, 2))
        header_distance += cost * least(steps, lit(_MAX_STEPS))

    def add_32_buckets(acc: Column, start: Column) -> Column:
        planes = (
            _parse_hex(d, start + offset, 8)
            for d in (left, right)
            for offset in (0, BUCKETS // 4)
        )
        return acc + bind(array(*planes), _quartile_distance)

    starts = lit(list(range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 4, 8)))
    return aggregate(starts, header_distance, add_32_buckets)


def _parse_hex(digest: Column, start: Column | int, num_digits: int) -> Column:
    return conv(substring(digest, start + 1, num_digits), 16, 10).cast("long")


def _quartile_distance(planes: Column) -> Column:
    """Sum the penalties for a block of buckets from both digests' high and low bit planes."""
    high_diff = planes[0].bitwiseXOR(planes[2])
    low_diff = planes[1].bitwiseXOR(planes[3])
    outer_quartile_mask = bitwise_not(planes[0].bitwiseXOR(planes[1]))
    two_apart = high_diff.bitwiseAND(bitwise_not(low_diff))
    three_apart = high_diff.bitwiseAND(low_diff).bitwiseAND(outer_quartile_mask)
    odd_distance_cost = bit_count(low_diff) + (_OPPOSITE_COST - 1) * bit_count(
        three_apart
    )
    return odd_distance_cost + 2 * bit_count(two_apart)
