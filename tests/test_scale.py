"""Tests for query plan properties that affect cluster scalability but not query results."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from cifrario import filesystem, runtime
from cifrario.operators import ranges
from cifrario.operators.keyed import join_lookup_table, join_summary
from cifrario.operators.ordering import rank_rows, top_n_per_group
from cifrario.operators.ranges import balanced_range_id, large_group_range_id
from cifrario.plans import registry
from cifrario.plans.departments.panel import get_latest_records
from cifrario.plans.departments.revisions import diff_snapshots
from cifrario.sinks.policies import filter_new_keys
from cifrario.sinks.store import Table
from tests.builders import collect_sorted

QUERIES = registry.discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tiny_limits(spark):
    """Return a session where a few thousand rows are too large to broadcast or fit in one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def make_skewed_df(session, num_rows: int):
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    return session.range(num_rows).withColumn(
        "k", expr("if(id % 3 = 0, 0, 1 + id % 1000)")
    )


def test_join_summary_uses_skew_join_for_hot_key(tiny_limits, plan_of):
    df = make_skewed_df(tiny_limits, 30_000)
    joined_df = join_summary(df, df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_lookup_join_is_broadcast_when_small_and_salted_when_large(
    tiny_limits, plan_of, tmp_path, monkeypatch
):
    path = str(tmp_path / "name with spaces")
    tiny_limits.range(500).selectExpr("id AS k", "-id AS label").write.parquet(path)
    df = make_skewed_df(tiny_limits, 6_000)
    lookup_df = tiny_limits.read.parquet(path)
    broadcast_df = join_lookup_table(df, lookup_df, "k", "id")
    assert "BroadcastHashJoin" in plan_of(broadcast_df)

    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100)
    tiny_limits.conf.set("spark.sql.adaptive.enabled", "false")
    salted_df = join_lookup_table(df, lookup_df, "k", "id")
    assert collect_sorted(salted_df) == collect_sorted(broadcast_df)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in salted_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_large_key_set_is_not_broadcast_despite_small_file_size(spark, store, plan_of):
    table = Table("keys", "id bigint")
    store.replace(table, spark.range(200_000))
    assert runtime.fits_broadcast(store.read(table))
    new_keys_df = filter_new_keys(store, table, spark.range(199_990, 200_002), ["id"])
    assert sorted(new_keys_df.collect()) == [(200_000,), (200_001,)]
    assert "Broadcast" not in plan_of(new_keys_df)


def make_panel(session, num_rows: int, department_expr: str = "id"):
    key_exprs = (
        "'total' AS ambito",
        "DATE'2024-01-01' AS fecha",
        f"{department_expr} AS id_departamento",
    )
    value_exprs = "'47' AS clae2", "int(id) AS puestos", "0 AS w_mean"
    panel_df = session.range(num_rows, numPartitions=1).selectExpr(
        "id AS fila", *key_exprs, *value_exprs
    )
    # Stage to a file so that constant folding does not remove the literal columns from the key.
    return runtime.stage(panel_df)


def get_max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_partition_size_stays_bounded_as_panel_grows(spark, plan_of, monkeypatch, size):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 500)
    latest_df = get_latest_records(make_panel(spark, size))
    _, pre_shuffle_plan = plan_of(latest_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert get_max_partition_size(latest_df) < 600
    assert collect_sorted(latest_df, "id_departamento", "puestos") == [
        (n, n) for n in range(size)
    ]


def test_hot_key_in_large_panel_uses_map_side_aggregation(spark, plan_of, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 500)
    latest_df = get_latest_records(make_panel(spark, 6_000, "if(id % 3 = 0, 0, id)"))
    assert re.search(r"Exchange.*\n.*partial_max_by", plan_of(latest_df))
    other_rows = [(n, n) for n in range(6_000) if n % 3]
    assert collect_sorted(latest_df, "id_departamento", "puestos") == [
        (0, 5_997),
        *other_rows,
    ]


def test_large_snapshot_diff_keeps_partition_size_bounded(spark, plan_of, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 500)
    old_df = make_panel(spark, 4_000)
    new_df = make_panel(spark, 4_001).withColumn("w_mean", lit(1))
    diff_df = diff_snapshots(old_df, new_df)
    assert "Aggregate" not in plan_of(diff_df).split("Exchange")[-1]
    assert get_max_partition_size(diff_df) < 650
    expected = [("anterior", n, 0) for n in range(4_000)] + [
        ("nueva", n, 1) for n in range(4_001)
    ]
    assert collect_sorted(diff_df, "lado", "id_departamento", "w_mean") == expected


def test_skewed_group_with_ties_is_ranked_across_partitions(tiny_limits):
    df = make_skewed_df(tiny_limits, 3_000).withColumn("size", lit(7))
    order_by = [-col("size"), col("id")]
    ranked_df = rank_rows(df, ["k"], order_by, "rank", {"total": "size"})
    assert collect_sorted(ranked_df.filter("k = 2"), "id", "rank", "total") == [
        (1, 1, 14),
        (1001, 2, 14),
    ]
    ranked_df = ranked_df.filter("k = 0")
    assert collect_sorted(ranked_df, "id", "rank", "total") == [
        (3 * n, n + 1, 7_000) for n in range(1_000)
    ]
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1


def test_only_large_groups_are_split_into_ranges(tiny_limits):
    df = make_skewed_df(tiny_limits, 30_000)
    ranges_df = (
        df.select("k", large_group_range_id(df, xxhash64("k"), ["id"]))
        .dropna()
        .distinct()
    )
    [(key, count)] = Counter(key for key, _ in ranges_df.collect()).items()
    assert key == 0 and count > 64 / 4


def test_ranks_and_totals_share_single_panel_scan(spark, small_tables, plan_of):
    ranked_df = QUERIES["sector_share_ranking"](spark, small_tables)
    ranked_df.collect()
    final_plan, _ = plan_of(ranked_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_sparse_ids_are_split_into_balanced_ranges(tiny_limits):
    df = tiny_limits.range(20_000).selectExpr("id * id * 100000 AS id")
    sizes = [
        size for _, size in df.groupBy(balanced_range_id(df, "id")).count().collect()
    ]
    assert len(sizes) == 64 and max(sizes) < 3 * 20_000 / 64


def test_upsert_prunes_unaffected_month_partitions(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["revision_upsert"](spark, small_tables), "formatted")
    assert re.search(r"PartitionFilters: \[fecha#\d+ IN", plan)


def test_top_n_applies_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_n_per_group(make_skewed_df(spark, 100), ["k"], ["id"], 2, "place")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("html_table_cells", 0),
        ("population_zscore", 0),
        ("price_labelled_view", 0),
        ("locale_number_cleaning", 1),
        ("approx_wage_percentiles", 1),
        ("monthly_resample", 2),
        ("panel_variations", 2),
        ("price_bulletin_headline", 2),
        ("price_category_leaderboards", 2),
        ("activity_snapshot_ranking", 2),
        ("employment_bulletin", 2),
        ("employment_record_highs", 1),
        ("supermarket_growth_rates", 2),
    ],
)
def test_number_of_shuffles(tiny_limits, small_tables, plan_of, name, shuffles):
    plan = plan_of(QUERIES[name](tiny_limits, small_tables))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["province_wage_lookup"](spark, small_tables), "formatted")
    assert (
        "EqualTo(ambito,privado)" in plan
        and "GreaterThanOrEqual(fecha,2023-01-01)" in plan
    )
    assert "puestos" not in plan and "poblacion" not in plan


def test_stage_writes_to_shared_dir(spark):
    [file] = runtime.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert runtime.get_shared_dir(spark).removeprefix("file:") in file


def test_cleanup_deletes_only_staged_tables_no_longer_in_use(spark, tmp_path):
    staged_files = []

    def stage_and_track(df):
        df = runtime.stage(df.coalesce(1))
        staged_files.extend(df.inputFiles())
        return df

    def compute():
        left_df, right_df = runtime.run_concurrently(
            lambda: stage_and_track(input_df), lambda: stage_and_track(input_df)
        )
        return left_df.union(right_df)

    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    with runtime.staging_scope():
        result_df = runtime.stage_result(compute)
        assert len(staged_files) == 2 and not any(
            filesystem.exists(spark, file) for file in staged_files
        )
        runtime.release(input_df, result_df.filter("id > 0"))
        assert (input_df.count(), result_df.count()) == (3, 6)
    assert not any(filesystem.exists(spark, file) for file in result_df.inputFiles())


def test_shared_dir_does_not_fall_back_to_local_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
