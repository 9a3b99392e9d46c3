"""Test operators that distribute one group across tasks against pure-Python references."""

import datetime
import random

import pytest
from pyspark.sql.functions import col

from cifrario.operators import ordering
from cifrario.operators.deadband import apply_deadband
from cifrario.operators.ordering import CHUNK_SIZE
from tests.builders import make_df, collect_sorted


def test_global_index_matches_global_sort_order(spark):
    values = [None, None, *random.Random(0).choices(range(300), k=2000)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(session, "v int", [(value,) for value in values]).repartition(5)
    indexed_rows = collect_sorted(
        ordering.with_global_index(df, ["v"], "at"), "at", "v"
    )
    assert indexed_rows == list(enumerate([None, None, *sorted(values[2:])]))
    assert ordering.with_global_index(df.limit(0), ["v"], "at").isEmpty()


def test_prefix_aggregates_span_chunk_boundaries(spark):
    rng = random.Random(1)
    positions = rng.sample(range(-5 * CHUNK_SIZE, 40 * CHUNK_SIZE), 600) + [
        2**62,
        -(2**62),
    ]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            position,
            rng.choice([None] * 5 + [rng.randrange(999)]),
        )
        for position in positions
    ]
    result_df = ordering.with_prefix_aggregates(
        make_df(spark, "k int, place bigint, v int", rows),
        ["k"],
        ["place"],
        count=ordering.rows_before(),
        highest=ordering.max_before("v"),
        last=ordering.last_before("v"),
    )

    expected = []
    for key, position, value in sorted(rows):
        preceding = [v for k, p, v in sorted(rows) if k == key and p < position]
        non_null = [v for v in preceding if v is not None]
        last = non_null[-1] if non_null else None
        expected.append(
            (key, position, value, len(preceding), max(non_null, default=None), last)
        )
    assert collect_sorted(result_df) == expected


def test_truncate_at_first_gap_stops_each_group_at_first_missing_position(spark):
    large_group = [(4, n) for n in range(1, CHUNK_SIZE + 9) if n != CHUNK_SIZE + 3]
    rows = [(1, 0), (1, 1), (1, 2), (1, 4), (2, 2), (3, 1), *large_group]
    truncated_df = ordering.truncate_at_first_gap(
        make_df(spark, "k int, position int", rows), ["k"], "position"
    )
    assert collect_sorted(truncated_df.groupBy("k").count()) == [
        (1, 2),
        (3, 1),
        (4, CHUNK_SIZE + 2),
    ]


def test_explode_range_emits_each_value_once(spark):
    ranges_df = make_df(
        spark, "k int, a int, b int", [(1, 3, 4), (2, 5, 4), (3, -2, 2 * CHUNK_SIZE)]
    )
    exploded_df = ordering.explode_range(ranges_df, "n", col("a"), col("b"))
    expected = [(1, 3), (1, 4), *[(3, n) for n in range(-2, 2 * CHUNK_SIZE + 1)]]
    assert collect_sorted(exploded_df, "k", "n") == expected


@pytest.mark.parametrize("spread", [50, 10**7, 2**63 - 1])
def test_nth_smallest(spark, spread):
    rng = random.Random(spread)
    values = sorted(
        [-spread, spread, *[rng.randint(-spread, spread) for _ in range(98)]]
    )
    df = make_df(spark, "v bigint", [(value,) for value in [None, *values]])
    actual = [ordering.nth_smallest(df, "v", n) for n in (0, 1, 37, 100, 101)]
    assert actual == [None, values[0], values[36], values[99], None]
    for guess in (values[36], values[36] + 1, values[0]):
        assert ordering.nth_smallest(df, "v", 37, guess) == values[36]


@pytest.mark.parametrize("partitions", [1, 9])
def test_deadband_is_independent_of_partitioning(spark, partitions):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rng = random.Random(3)
    tolerance = 10
    rows = []
    expected = []
    for key, length in [(1, 900), (2, 1), (3, 40), (4, 200)]:
        value = baseline = start = rng.randrange(1000)
        change_count = 0
        for position in range(length):
            # Keep steps below the tolerance so each decision depends on all the earlier ones.
            value += rng.randint(-6, 6) if key != 4 else 0
            rows.append((key, position, value, start))
            if abs(value - baseline) >= tolerance:
                baseline, change_count = value, change_count + 1
                expected.append((key, position, change_count))
    rng.shuffle(rows)
    readings_df = make_df(spark, "k int, place int, v int, start int", rows)
    filtered_df = apply_deadband(
        readings_df, "k", ["place"], "v", "start", tolerance, "move", partitions
    )
    assert collect_sorted(filtered_df, "k", "place", "move") == expected
