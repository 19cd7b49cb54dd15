import math
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from orderfeed.llm.arrays import odd_multipliers
from orderfeed.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.compare import rows_of
from tests.llm.corpus import read_sample_rows


def reference_digest(text: str | None) -> tuple[list[int], list[int]]:
    """Compute the digest header and bucket levels by hashing one byte triplet at a time."""
    data = (text or "").encode()
    padded, counts = bytes(4) + data, [0] * 256
    for offsets, multiplier in zip(
        combinations(range(4), 2), odd_multipliers(6).tolist(), strict=True
    ):
        for start in range(len(data)):
            triplet = sum(
                padded[start + offset] << 8 * offset for offset in (*offsets, 4)
            )
            counts[triplet * multiplier % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    levels = [sum(count > quartile for quartile in quartiles) for count in counts]
    return [math.ceil(math.log(len(data) + 1, 1.5)), *ratios], levels


def decode_digest(digest: str) -> tuple[list[int], list[int]]:
    data = np.frombuffer(bytes.fromhex(digest), np.uint8)
    high_bits, low_bits = np.unpackbits(data[3:]).reshape(2, -1)
    return data[:3].tolist(), (2 * high_bits + low_bits).tolist()


def reference_distance(left: str, right: str) -> int:
    (left_header, left_levels), (right_header, right_levels) = decode_digest(
        left
    ), decode_digest(right)
    total = sum(
        weight * min(abs(a - b), 8)
        for weight, a, b in zip((12, 4, 4), left_header, right_header)
    )
    total += sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(left_levels, right_levels))
    return min(total, MAX_DISTANCE)


def test_edge_case_digests_match_reference(odd_docs):
    for row in rows_of(odd_docs.withColumn("digest", fingerprint(col("text")))):
        assert decode_digest(row["digest"]) == reference_digest(row["text"])


def test_distance_matches_reference_and_is_capped(spark):
    digests = [np.random.default_rng(seed).bytes(67).hex() for seed in range(5)]
    digests += ["00" * 67, "010203" + "00" * 64, "00" * 3 + "ff" * 64]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in digests for b in [*digests, None]], ["a", "b"]
    )
    a, b = col("a"), col("b")
    for left, right, distance, similarity in pairs_df.select(
        a, b, fingerprint_distance(a, b), fingerprint_similarity(a, b)
    ).collect():
        assert distance == (right and reference_distance(left, right))
        assert (
            right is None
            or 0 <= similarity <= 1
            and (similarity == 1) == (left == right)
        )


def test_similarity_decreases_as_more_text_is_replaced(spark, sample_dir):
    texts = [
        doc["text"] for doc in read_sample_rows(sample_dir) if len(doc["text"]) > 500
    ]
    variants = [
        [
            text[: len(text) - n_chars] + replacement[:n_chars]
            for n_chars in (0, 20, len(text) // 2, len(text))
        ]
        for text, replacement in zip(texts, texts[7:])
    ]
    digests = [fingerprint(col(name)) for name in "abcd"]
    scores_df = spark.createDataFrame(variants, [*"abcd"]).select(
        *(fingerprint_similarity(digests[0], digest) for digest in digests)
    )
    is_decreasing = [
        1 == unchanged > small_edit > half_replaced > fully_replaced
        for unchanged, small_edit, half_replaced, fully_replaced in scores_df.collect()
    ]
    assert np.mean(is_decreasing) > 0.95


def test_empty_input(no_docs):
    assert rows_of(no_docs.select(fingerprint(col("text")))) == []
