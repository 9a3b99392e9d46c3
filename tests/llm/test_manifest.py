import hashlib
import itertools

import pytest
from pyspark.sql.functions import col, lit, when

from cifrario.llm.manifest import audit_corpus, build_manifest, get_merkle_root
from tests.builders import make_df, collect_sorted
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(level: list[str], fan_out: int) -> tuple[str, list[list[tuple[int, str]]]]:
    """Build a Merkle tree in memory and return its root and each leaf's (position, siblings) proof."""
    proofs, span = [[] for _ in level], 1
    while len(level) > 1:
        groups = list(itertools.batched(level, fan_out))
        for leaf_index, proof in enumerate(proofs):
            group, position = divmod(leaf_index // span, fan_out)
            proof.append(
                (
                    position,
                    "".join(groups[group][:position] + groups[group][position + 1 :]),
                )
            )
        level, span = [digest(*group) for group in groups], span * fan_out
    return level[0], proofs


def compute_merkle_root(node_hash: str, proof) -> str:
    for position, siblings in proof:
        node_hash = digest(
            siblings[: 64 * position], node_hash, siblings[64 * position :]
        )
    return node_hash


def brute_force(rows, tamper=lambda row: row, fan_out=8) -> list[tuple]:
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in itertools.groupby(sorted(rows, key=sort_key), lambda r: r[2])
    ]
    subtrees = [tree(list(map(leaf_of, group)), fan_out) for group in groups]
    (root, subroot_proofs), audit_rows = (
        tree([subroot for subroot, _ in subtrees], fan_out),
        [],
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            proof = leaf_proof + subroot_proof
            computed_root = compute_merkle_root(leaf_of(tamper(row)), proof)
            audit_rows.append(
                (
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    proof,
                    computed_root,
                    computed_root == root,
                )
            )
    return sorted(audit_rows, key=repr)


def collect_audit_rows(manifest, docs) -> list[tuple]:
    rows = audit_corpus(manifest, docs).collect()
    return sorted(
        ((*row[:4], list(map(tuple, row.proof)), *row[5:]) for row in rows), key=repr
    )


def make_corpus(docs_per_lang: dict[str | None, int]) -> list[tuple]:
    languages = [lang for lang, count in docs_per_lang.items() for _ in range(count)]
    return [
        (n * 37 % 1009 - 500, "web", lang, 6, f"Text {n}")
        for n, lang in enumerate(languages)
    ]


CORPUS_CASES = {
    "one_row": ({"en": 1}, 8),
    "one_language": ({"en": 65}, 8),
    "lone_leaves": ({"en": 1, "es": 1}, 8),
    "uneven": (
        {None: 9, "": 1, "Z": 8, "en": 513, "é": 64, "😀": 2, "￿": 7, "a": 1, "b": 3},
        8,
    ),
    "binary": ({"en": 21, "es": 2, "fr": 1}, 2),
}


@pytest.mark.parametrize("shape", CORPUS_CASES)
def test_proofs_match_in_memory_merkle_tree(spark, overlapped, shape):
    def tamper(row):
        return (*row[:4], "changed") if row[0] % 4 == 0 else row

    def check(shape):
        docs_per_lang, fan_out = CORPUS_CASES[shape]
        rows = make_corpus(docs_per_lang)
        manifest = build_manifest(
            make_df(spark, DOC_SCHEMA, rows).repartition(5), fan_out=fan_out
        )
        tampered_df = make_df(spark, DOC_SCHEMA, map(tamper, rows))
        assert collect_audit_rows(manifest, tampered_df) == brute_force(
            rows, tamper, fan_out
        )

    overlapped(check)


def test_stored_manifest_detects_changed_and_missing_documents(spark, tmp_path):
    docs = make_df(spark, DOC_SCHEMA, [(n, "web", "en", 1, "a") for n in range(20)])
    build_manifest(docs).write.parquet(str(tmp_path / "manifest"))
    new_lang = when(col("doc_id") == 3, "es").otherwise("en")
    tampered_df = docs.filter("doc_id <> 7").withColumn("lang", new_lang)
    failed_df = audit_corpus(
        spark.read.parquet(str(tmp_path / "manifest")), tampered_df
    ).filter("NOT verified")
    assert collect_sorted(failed_df.selectExpr("doc_id", "folded_root IS NULL")) == [
        (3, False),
        (7, True),
    ]


def test_audit_uses_recursive_cte_unaffected_by_row_limit(spark):
    limited_session = spark.newSession()
    limited_session.conf.set("spark.sql.cteRecursionRowLimit", 10)
    docs = make_df(limited_session, DOC_SCHEMA, make_corpus({"en": 300}))
    result = audit_corpus(build_manifest(docs), docs)
    assert "UnionLoop" in result._jdf.queryExecution().optimizedPlan().toString()
    assert [row.verified for row in result.collect()] == [True] * 300


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (doc_id, None, None if text else "en", None, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = make_df(spark, DOC_SCHEMA, rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    assert collect_audit_rows(build_manifest(docs), docs) == brute_force(rows)
    empty_manifest = build_manifest(docs.limit(0))
    assert (
        get_merkle_root(empty_manifest) is None
        and audit_corpus(empty_manifest, docs).isEmpty()
    )
