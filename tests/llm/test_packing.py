import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderfeed.llm import plans
from orderfeed.llm.packing import Capacity, assemble_sequences, pack_best_fit, pack
from orderfeed.llm.tokens import DEFAULT_TOKENIZER, TokenizerBackend, tokenize_documents
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_df,
    numbered,
    generate_text,
    read_sample_rows,
)

CHUNK_COLUMNS = ("doc_id", "piece", "start", "length")


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(
    docs, max_tokens=2048, tokenizer_name=DEFAULT_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc in docs:
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            chunks.append((doc["doc_id"], chunk_index, start, end - start, token_bytes))
    return chunks


def validate_and_get_sequence_lengths(
    packed_rows: list[dict], capacity: Capacity
) -> list[list[int]]:
    """Assert each sequence is contiguous and within capacity, and return its chunk lengths."""
    chunks_by_sequence = defaultdict(list)
    for row in packed_rows:
        chunks_by_sequence[row["sequence_id"]].append(
            (row["offset"], row["length"] or 0)
        )
    for offsets, lengths in (
        zip(*sorted(chunks)) for chunks in chunks_by_sequence.values()
    ):
        assert offsets == (0, *accumulate(lengths))[:-1]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
    return [[length for _, length in chunks] for chunks in chunks_by_sequence.values()]


def test_sample_preserves_token_ids_and_packs_near_optimally(spark, larger_sample_dir):
    packed_rows = rows_of(plans.best_fit_packing(spark, larger_sample_dir))
    expected = expected_chunks(read_sample_rows(larger_sample_dir))
    expected_checksums = Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert to_multiset(packed_rows, *CHUNK_COLUMNS, "ids_crc32") == expected_checksums
    min_sequences = math.ceil(sum(row["length"] for row in packed_rows) / 2048)
    assert (
        len(validate_and_get_sequence_lengths(packed_rows, plans.SEQUENCE_CAPACITY))
        <= 1.01 * min_sequences
    )


def test_fast_backend_matches_reference_tokenizer_on_arbitrary_text():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encode = TokenizerBackend(tokenizer.to_str()).encoder()
    edge_cases = st.sampled_from(
        [" ", "\n", "\n\n", "\u00a0", "\x1c", "'s", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text() | edge_cases).map("".join))
    def assert_token_ids_match(text):
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()
    blank_text = "\n" * 1_100_000
    assert (
        encode(blank_text).tolist()
        == tokenizer.encode(blank_text, add_special_tokens=False).ids
    )


def test_custom_tokenizer(spark):
    docs = numbered([generate_text(1, 80), "", "Two  Words"])
    tokenizer_name = "word_bpe_49k.json"
    actual = rows_of(
        tokenize_documents(make_df(spark, docs), 50, tokenizer_file(tokenizer_name))
    )
    assert to_multiset(actual, *CHUNK_COLUMNS, "ids") == Counter(
        expected_chunks(docs, 50, tokenizer_name)
    )


def test_best_fit_selects_sequence_with_smallest_residual_norm():
    capacity = Capacity(
        tokens=128, documents=4, attention=0.5, weights=(1.0, 0.5, 0.25)
    )
    lengths = sorted(
        (random.Random(n).randint(1, 100) for n in range(300)), reverse=True
    )
    sequences, expected = [], []
    for length in lengths:
        norms = {}
        for sequence_id, chunk_lengths in enumerate(sequences):
            candidate = [*chunk_lengths, length]
            residual = (
                1 - sum(candidate) / 128,
                1 - len(candidate) / 4,
                1 - sum(n * n for n in candidate) / 8192,
            )
            if min(residual) >= 0:
                norms[sequence_id] = np.dot(capacity.weights, np.square(residual))
        expected.append(min(norms, key=norms.get, default=len(sequences)))
        sequences += [[]] * (not norms)
        sequences[expected[-1]].append(length)
    assert pack_best_fit(np.array(lengths), capacity)[0].tolist() == expected


def test_edge_case_rows_round_trip_through_multi_batch_packing(odd_docs):
    capacity = Capacity(tokens=256, documents=2)
    packed_df = pack(
        tokenize_documents(odd_docs, capacity.tokens), capacity, lot_pieces=100
    )
    expected = expected_chunks(EDGE_CASE_DOCUMENTS, capacity.tokens)
    assert to_multiset(rows_of(packed_df), *CHUNK_COLUMNS, "ids") == Counter(expected)
    validate_and_get_sequence_lengths(rows_of(packed_df), capacity)
    unpacked = Counter(
        (doc_id, row["ids"][4 * start : 4 * end])
        for row in rows_of(assemble_sequences(packed_df))
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 256]
        )
    )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_layout_is_independent_of_row_order_and_partitioning(spark, small_slices):
    rows = [(n, random.Random(n).randint(1, 40), {"kind": n % 3}) for n in range(200)]
    rows += [(7, 9, None)] * 100
    capacity = Capacity(tokens=64)

    def compute_layout(rows: list[tuple], partitions: int) -> Counter:
        chunks_df = spark.createDataFrame(
            rows, "doc_id long, length int, tags map<string, int>"
        )
        packed_rows = rows_of(
            pack(chunks_df.repartition(partitions), capacity, lot_pieces=60)
        )
        assert sum(
            map(len, validate_and_get_sequence_lengths(packed_rows, capacity))
        ) == len(rows)
        assert set(Counter(row["sequence_id"] % 5 for row in packed_rows).values()) == {
            60
        }
        return to_multiset(packed_rows, "doc_id", "length", "sequence_id", "offset")

    assert compute_layout(rows, 1) == compute_layout(rows[::-1], 7)


def test_null_lengths_colliding_columns_and_oversized_chunks(spark):
    rows = [(None, "a", "b", "c"), *[(5, "a", "b", "c")] * 4]
    chunks_df = spark.createDataFrame(
        rows, "length int, row string, lot string, OFFSET string"
    )
    packed_df = pack(chunks_df, Capacity(tokens=10))
    assert packed_df.columns == ["length", "row", "lot", "sequence_id", "offset"]
    assert sorted(
        map(
            sum,
            validate_and_get_sequence_lengths(rows_of(packed_df), Capacity(tokens=10)),
        )
    ) == [10, 10]
    with pytest.raises(ValueError, match="4 pieces"):
        pack(chunks_df, Capacity(tokens=4))


def test_empty_input(no_docs):
    assert rows_of(assemble_sequences(pack(tokenize_documents(no_docs)))) == []
