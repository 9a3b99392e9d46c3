import random
import zlib
from collections import defaultdict

import numpy as np

from cifrario.llm.queries import balanced_shards
from cifrario.llm.sharding import assign_shards, partition_by_differencing
from tests.builders import collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_edge_case_documents


def reference_shard_sizes(sizes, num_shards):
    partitions = [[0] * (num_shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(a + b for a, b in zip(left, reversed(right))))
    return partitions[0]


def get_shard_sizes(assignments_df):
    """Return the shard sizes in bytes, ascending, asserting that each shard's slots are contiguous."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted(assignments_df, "shard", "slot", "size"):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    return sorted(map(sum, sizes_by_shard.values()))


def test_differencing_matches_reference_karmarkar_karp():
    rng = random.Random(0)
    for num_shards in (1, 2, 3, 8):
        sizes = [rng.randrange(10**12) for _ in range(rng.randint(5, 40))]
        loads = np.bincount(
            partition_by_differencing(sizes, [0] * num_shards),
            sizes,
            minlength=num_shards,
        )
        assert sorted(loads) == reference_shard_sizes(sizes, num_shards)


def test_differencing_accounts_for_initial_loads():
    assert list(partition_by_differencing([7, 3], loads=[7, 10, 3])) == [2, 0]


def test_balances_shards_across_tasks_with_large_duplicate_groups(spark):
    rng = random.Random(0)
    texts = [f"{n}{'x' * int(rng.lognormvariate(4, 1.3))}" for n in range(6000)]
    texts += ["fills a shard " * 20] * 3000 + ["half of one " * 10] * 1000
    assignments_df = assign_shards(
        documents(spark, texts), shards=4, groups_per_task=300
    )
    *other_sizes, max_size = get_shard_sizes(assignments_df)
    assert (
        max_size == 3000 * 281
        and other_sizes[-1] - other_sizes[0] < 0.001 * other_sizes[0]
    )
    assert (
        len(
            {
                (texts[n], shard)
                for n, shard in collect_sorted(assignments_df, "doc_id", "shard")
            }
        )
        == 6002
    )


def test_handles_edge_cases_and_empty_input(spark):
    assignments_df = assign_shards(make_edge_case_documents(spark), shards=20)
    encoded_texts = {
        doc_id: (text or "").encode()
        for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    ]
    assert collect_sorted(assignments_df, "doc_id", "size", "checksum") == expected
    assert len(get_shard_sizes(assignments_df)) == len(set(encoded_texts.values()))
    assert collect_sorted(assign_shards(documents(spark, []), shards=2)) == []


def test_query_balances_shards_within_eight_bytes(spark, tables):
    shard_sizes = get_shard_sizes(balanced_shards(spark, tables))
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 8
