import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderfeed.llm import plans
from orderfeed.llm.sharding import assign_shards, fill_shards, write_shards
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

SHARD_ASSIGNMENT_COLUMNS = ("doc_id", "shard", "slot")


def assert_complete(manifest: list[dict], docs: list[dict]) -> None:
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert to_multiset(manifest, "doc_id", "size", "text_crc32") == expected
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def compute_shard_skew(manifest: list[dict], column: str, num_shards: int) -> float:
    """Return (max - min) / mean of the shard loads, using row counts if ``column`` is absent."""
    weights = [row.get(column, 1) for row in manifest]
    loads = np.bincount([row["shard"] for row in manifest], weights, num_shards)
    return np.ptp(loads) / loads.mean()


def test_sample_balances_bytes_tokens_and_rows_and_colocates_duplicates(
    spark, larger_sample_dir
):
    manifest = rows_of(plans.sharding(spark, larger_sample_dir))
    assert_complete(manifest, read_sample_rows(larger_sample_dir))
    assert len(to_multiset(manifest, "text_crc32", "shard")) == len(
        to_multiset(manifest, "text_crc32")
    )
    assert compute_shard_skew(manifest, "size", 16) < 0.02
    assert compute_shard_skew(manifest, "tokens", 16) < 0.04
    assert compute_shard_skew(manifest, "rows", 16) < 0.25


def test_multi_batch_sharding_is_balanced_and_independent_of_partitioning(
    spark, small_slices
):
    docs = numbered(generate_text(n, 1 + n * n % 61) for n in range(3000))
    manifests = [
        rows_of(assign_shards(make_df(spark, docs, n), 5, lot_groups=300))
        for n in (1, 6)
    ]
    assert to_multiset(manifests[0], *SHARD_ASSIGNMENT_COLUMNS) == to_multiset(
        manifests[1], *SHARD_ASSIGNMENT_COLUMNS
    )
    assert_complete(manifests[0], docs)
    assert all(
        compute_shard_skew(manifests[0], column, 5) < 0.03
        for column in ("size", "tokens", "rows")
    )


def test_group_is_split_only_when_it_exceeds_shard_capacity(spark, small_slices):
    docs = numbered(generate_text(n, 10 + n % 50) for n in range(600))
    docs += [make_document(-1, generate_text(-1, 40) + ".")] * 500 + [
        make_document(1000 + n, "") for n in range(500)
    ]
    manifest = rows_of(assign_shards(make_df(spark, docs), 8))
    assert_complete(manifest, docs)
    assert compute_shard_skew(manifest, "size", 8) < 0.02
    assert len({row["shard"] for row in manifest if row["size"] == 1}) == 1


@pytest.mark.parametrize(
    "demand, shard", [([1, 1, 1], 0), ([1, 1, 30], 1), ([9, 0, 30], 0)]
)
def test_fill_shards_matches_demand_to_residual_capacity_when_bytes_fit(demand, shard):
    residual = np.array([[5.0, 5.0, 1.0], [4.0, 4.0, 9.0], [0.5, 0.0, 99.0]])
    assert fill_shards(np.array([demand], float), residual).tolist() == [shard]


def test_edge_case_rows_round_trip_through_written_shards(spark, odd_docs, tmp_path):
    manifest_df = assign_shards(odd_docs, 4)
    assert_complete(rows_of(manifest_df), EDGE_CASE_DOCUMENTS)
    write_shards(odd_docs, manifest_df, str(tmp_path / "shards"))
    written_rows = rows_of(spark.read.parquet(str(tmp_path / "shards")))
    assert to_multiset(written_rows, *SHARD_ASSIGNMENT_COLUMNS) == to_multiset(
        rows_of(manifest_df), *SHARD_ASSIGNMENT_COLUMNS
    )
    assert to_multiset(written_rows, "doc_id", "text") == Counter(
        (doc["doc_id"], doc["text"] or "") for doc in EDGE_CASE_DOCUMENTS
    )


def test_empty_input(no_docs):
    assert rows_of(assign_shards(no_docs, 16)) == []
