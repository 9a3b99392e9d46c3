import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from cifrario.llm import near_duplicates
from cifrario.llm.arrays import rebatch_by_key
from cifrario.llm.chosen_path import find_candidate_edges, plan_forest
from cifrario.llm.components import connected_components
from cifrario.llm.near_duplicates import cluster_near_duplicates
from cifrario.llm.prefix_filter import apply_prefix_filter
from cifrario.llm.queries import near_duplicate_components
from cifrario.llm.shingles import compute_shingle_sets, compute_sketches
from cifrario.runtime import stage
from cifrario.specification import build_expected_sql
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def test_clusters_match_all_pairs_comparison(spark):
    # A dense cluster with many outliers, a sparser cluster, a chain of edits, exact duplicates and unrelated texts.
    texts = [edited(generate_text(0, 150), n % 7 / 100, n) for n in range(250)]
    texts += [
        edited(generate_text(1, 120), 0.06, n // 2) + " end" * (n % 2)
        for n in range(80)
    ]
    texts += itertools.accumulate(
        range(40), lambda t, n: edited(t, 0.01, n), initial=generate_text(2, 300)
    )
    texts += [generate_text(3, 40), generate_text(3, 40).upper()] * 30 + [
        generate_text(n, 30) for n in range(10, 60)
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 3) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= 85 * len(a | b)]
    component_ids = reference_connected_components(range(len(texts)), edges)

    clusters_df = cluster_near_duplicates(
        documents(spark, texts), 3, 0.85, leaf_size=16, block_size=40
    )
    assert collect_sorted(clusters_df) == [
        (n, len(shingle_sets[n]), min_id, min_id == n)
        for n, min_id in component_ids.items()
    ]


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    original_compare = near_duplicates._compare_tiles
    rows_compared = []

    def counting_compare(*args):
        df = original_compare(*args)
        rows_compared[-1] += df.count()
        return df

    monkeypatch.setattr(near_duplicates, "_compare_tiles", counting_compare)
    for num_pages in 3000, 6000:
        # Any two pages have a Jaccard similarity of about 0.74; every 100th page has a true near-duplicate.
        texts = [
            f"{generate_text(0, 170)} {generate_text(n, 30)}"
            for n in range(1, num_pages + 1)
        ]
        texts += [f"{text} more" for text in texts[::100]]
        rows_compared.append(0)
        duplicates_df = cluster_near_duplicates(
            documents(spark, texts), 3, 0.85
        ).filter("NOT kept")
        expected = [(num_pages + n, 100 * n) for n in range(num_pages // 100)]
        assert collect_sorted(duplicates_df, "doc_id", "component_id") == expected
    assert rows_compared[0] < 3300 and rows_compared[1] < 2.1 * rows_compared[0]


def test_prefix_filter_preserves_all_outlier_edges(spark):
    rng, anchor = random.Random(0), set(range(30))
    shingle_sets = [
        set(rng.sample(range(30), rng.randint(26, 30)))
        | {
            100 + n // 6 * 20 + k
            for k in rng.sample(range(20), rng.choice([0, 3, 9, 18]))
        }
        for n in range(300)
    ]
    rows = [
        (n, 1, n % 3 == 0, len(shingle_set), list(shingle_set - anchor))
        for n, shingle_set in enumerate(shingle_sets)
    ]
    schema = "doc_id long, group long, stray boolean, n_shingles long, own array<long>"
    members_df = make_df(spark, schema, rows)
    candidates = {
        n: rest
        for n, *rest in collect_sorted(apply_prefix_filter(members_df, Fraction(4, 5)))
    }
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]
    edges = [(m, n) for m, n in edges if m % 3 == 0 or n % 3 == 0]
    assert all(
        candidates[m][0] == candidates[n][0] and (candidates[m][1] or candidates[n][1])
        for m, n in edges
    )
    assert edges and len(candidates) < len(shingle_sets)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    docs = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    clusters_df = cluster_near_duplicates(docs, shingle_words=1, threshold=0.85)
    assert collect_sorted(clusters_df, "component_id") == [(0,), (0,), (2,), (3,)]


@pytest.mark.parametrize("recall", [0.7, 0.999])
def test_forest_meets_target_recall_at_threshold(spark, recall):
    texts = [
        " ".join(f"{n // 2}-{w}" for w in range(80 + n % 2 * 20)) for n in range(4000)
    ]
    sketches_df = stage(compute_sketches(documents(spark, texts), 1))
    edges_df = find_candidate_edges(
        sketches_df, plan_forest(0.8, recall), leaf_size=128
    )
    pairs = collect_sorted(edges_df.filter("doc_id > lower_id"), "lower_id", "doc_id")
    assert all(
        lower_id % 2 == 0 and doc_id == lower_id + 1 for lower_id, doc_id in pairs
    )
    assert len(pairs) >= recall * 2000


def test_plan_forest_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        plan_forest(0.8, recall=1)


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_sorted(cluster_near_duplicates(make_edge_case_documents(spark))) == [
        (doc_id, len(shingles(text, 5)), 4 if doc_id == 5 else doc_id, doc_id != 5)
        for doc_id, text in sorted(EDGE_CASE_TEXTS.items())
    ]
    assert collect_sorted(cluster_near_duplicates(documents(spark, []))) == []


def test_shingle_hashes_depend_on_every_byte_and_word_order():
    texts = ["a b", "b a", "a\0 b", "ab", "É", "é", "a\xa0b"]
    texts += ["abcdefgh12345678", "12345678abcdefgh"]
    texts += ["x" * size for size in range(1, 40)] + [
        "x" * size + "y" for size in range(40)
    ]
    shingle_sets = compute_shingle_sets(
        pa.array([*texts, "A\v\f\r\n\tB "], pa.large_string()), 3
    )
    assert (
        len({int(hashes[0]) for hashes in shingle_sets}) == len(texts)
        and shingle_sets[0] == shingle_sets[-1]
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((1000, leaf) for leaf in range(500, 700)),
    ]
    edges_df = make_df(
        spark, "doc_id long, lower_id long", [(max(edge), min(edge)) for edge in edges]
    )
    component_ids = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert dict(collect_sorted(connected_components(edges_df))) == {
        n: m for n, m in component_ids.items() if n != m
    }


def test_rebatch_by_key_does_not_split_groups():
    keys = [[1, 1], [1], [], [2, 2], [2, 3], [4]]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    ]
    groups = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert groups == [[1, 1, 1], [2, 2, 2], [3], [4]]


def test_query_matches_reference_sql(spark, tables):
    sql = build_expected_sql("near_duplicate_components")
    assert assert_matches_sql(near_duplicate_components(spark, tables), sql, tables)
