"""Assign documents to shards of nearly equal byte size using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with
the largest spread are merged, pairing the largest subset of one with the smallest of the other,
until one remains. To parallelize this, groups are processed in a few size tiers, largest first.
Each task in a tier runs differencing on its own groups plus its share of the current shard loads.
Small groups therefore correct the imbalance left by large ones, even if one group fills a shard.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cifrario.llm.corpus import select_unique_texts
from cifrario.operators.keyed import join_summary
from cifrario.operators.ranges import get_num_parts
from cifrario.runtime import stage

# In a tier that spans several tasks, group sizes differ by less than this many powers of two.
_TIER_DOUBLINGS = 6

Subset = tuple[float, list[int]]


class _Tier(NamedTuple):
    smallest: int
    largest: int
    groups: int
    size: int


def assign_shards(
    docs: DataFrame, shards: int, groups_per_task: int = 50_000
) -> DataFrame:
    """Return doc_id, size, checksum, shard (0-based) and slot (0-based position in the shard).

    A document's size is its UTF-8 byte length plus one for a separator, and its checksum is the
    CRC-32 of its text. Identical texts form one group and go to the same shard. Null text is treated
    as empty, rows with a null id are dropped, and rows are deduplicated by id. With fewer groups
    than shards, some shards stay empty. Ties between groups are broken by a hash of the text. Long
    texts are never split, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    doc_sizes = stage(
        select_unique_texts(docs).select(
            "doc_id",
            (octet_length("text").cast("long") + 1).alias("size"),
            crc32(col("text").cast("binary")).alias("checksum"),
            # A hash collision is harmless: the two texts just end up in the same shard.
            xxhash64("text").alias("group"),
        )
    )
    group_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("size"))
    groups = stage(group_sizes.withColumn("magnitude", length(F.bin("size"))))
    histogram = groups.groupBy("magnitude").agg(count("*"), F.sum("size")).collect()

    task_capacity = max(groups_per_task, shards << _TIER_DOUBLINGS)
    loads = [0] * shards
    assignments = [groups.limit(0).select("group", "size", lit(0).alias("shard"))]
    for tier in _build_tiers(histogram, task_capacity):
        tier_groups = groups.filter(
            col("magnitude").between(tier.smallest, tier.largest)
        )
        assignments.append(
            stage(
                _place(
                    tier_groups, tier, tuple(loads), -(-tier.groups // task_capacity)
                )
            )
        )
        for shard, size in assignments[-1].groupBy("shard").sum("size").collect():
            loads[shard] += size
    group_shards = reduce(DataFrame.union, assignments).drop("size")
    assigned_docs = stage(
        join_summary(doc_sizes, group_shards, ["group"]).drop("group")
    )
    return _with_slots(assigned_docs).select(
        "doc_id", "size", "checksum", "shard", "slot"
    )


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> np.ndarray:
    """Return the shard index for each of `sizes`, given the existing shard `loads`."""
    shards = len(loads)
    tie_breaker = itertools.count()

    def make_heap_entry(subsets: list[Subset]) -> tuple[float, int, list[Subset]]:
        """Build the heap entry for a partial partition, sorting its non-empty subsets largest first."""
        subsets.sort(key=itemgetter(0), reverse=True)
        min_load = subsets[-1][0] if len(subsets) == shards else 0
        return min_load - subsets[0][0], next(tie_breaker), subsets

    # The sentinel member -1 - s identifies the subset for shard s.
    heap = [make_heap_entry([(load, [-1 - shard]) for shard, load in enumerate(loads)])]
    heap += [make_heap_entry([(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        source, target = sorted(
            (heapq.heappop(heap)[2], heapq.heappop(heap)[2]), key=len
        )
        num_empty = shards - len(target)
        for offset, (size, members) in enumerate(source[num_empty:], start=1):
            target_size, target_members = target[-offset]
            shorter, longer = sorted((members, target_members), key=len)
            longer.extend(shorter)
            target[-offset] = size + target_size, longer
        heapq.heappush(heap, make_heap_entry(target + source[:num_empty]))

    shard_ids = np.empty(len(sizes), dtype=np.int32)
    for _, members in heap[0][2]:
        shard_ids[[member for member in members if member >= 0]] = -1 - min(members)
    return shard_ids


def _build_tiers(
    histogram: Iterable[tuple[int, int, int]], groups_per_task: int
) -> Iterator[_Tier]:
    """Merge magnitudes into tiers, largest first, while groups fit one task or are similar in size."""
    tier = None
    for magnitude, num_groups, size in sorted(histogram, reverse=True):
        if tier is None:
            tier = _Tier(magnitude, magnitude, num_groups, size)
        elif (
            tier.groups + num_groups <= groups_per_task
            or tier.largest - magnitude < _TIER_DOUBLINGS
        ):
            tier = _Tier(
                magnitude, tier.largest, tier.groups + num_groups, tier.size + size
            )
        else:
            yield tier
            tier = _Tier(magnitude, magnitude, num_groups, size)
    if tier:
        yield tier


def _place(
    groups: DataFrame, tier: _Tier, loads: Sequence[int], num_tasks: int
) -> DataFrame:
    def assign_task_groups(table: pa.Table) -> pa.Table:
        table = table.select(["group", "size"]).sort_by("group")
        sizes = table["size"].to_pylist()
        fraction = sum(sizes) / tier.size
        return table.append_column(
            "shard",
            [partition_by_differencing(sizes, [fraction * load for load in loads])],
        )

    grouped_by_task = groups.withColumn("task", pmod("group", num_tasks)).groupBy(
        "task"
    )
    return grouped_by_task.applyInArrow(
        assign_task_groups, "group long, size long, shard int"
    )


def _with_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows in parallel hash buckets, offset by the counts of earlier buckets."""
    df = df.withColumn("part", pmod(xxhash64("doc_id"), get_num_parts(df)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    counts = df.groupBy("shard", "part").count()
    offsets = counts.select(
        "shard", "part", (running_count - col("count")).alias("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("doc_id")
    )
    return df.join(offsets, ["shard", "part"]).withColumn(
        "slot", col("start") + row_number - 1
    )
