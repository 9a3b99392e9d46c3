import hashlib

import pytest
from pyspark.sql.functions import expr, lit, transform

from cifrario.llm.manifest import build_manifest, get_merkle_root
from cifrario.llm.proofs import verify_proof, diff_manifests, with_proofs
from tests.builders import make_df, collect_sorted

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# Synthetic rows covering three-level, two-level and single-leaf subtrees, plus nulls and a duplicate row.
ROWS = [(n, "web", "es" if n % 8 else "en", n, f"texto {n}") for n in range(90)]
ROWS += [(90, None, "fr", None, None), (None, "web", None, 0, ""), ROWS[3]]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(make_df(spark, DOC_SCHEMA, ROWS))


def test_verifies_proofs_using_only_merkle_root(spark, manifest, tmp_path):
    docs = make_df(spark, DOC_SCHEMA, [*ROWS, (99, "web", "es", 1, "never recorded")])
    docs = docs.withColumns(
        {name: lit(name) for name in ("row", "leaf", "own", "proof")}
    )
    with_proofs(docs, manifest).write.parquet(f"{tmp_path}/shard")
    shard_df = spark.read.parquet(f"{tmp_path}/shard")
    root = get_merkle_root(manifest)
    assert collect_sorted(shard_df.drop("proof")) == collect_sorted(docs.drop("proof"))
    assert collect_sorted(shard_df.filter(~verify_proof(root)), "doc_id") == [(99,)]

    tampered_df = shard_df.withColumn(
        "text", expr("if(doc_id IN (7, 90), 'otro', text)")
    )
    assert collect_sorted(tampered_df.filter(~verify_proof(root)), "doc_id") == [
        (7,),
        (90,),
        (99,),
    ]
    out_of_range_proof = transform(
        "proof", lambda level: level.withField("place", lit(2**31 - 1))
    )
    assert shard_df.filter(
        verify_proof(root, out_of_range_proof) | verify_proof("0" * 64)
    ).isEmpty()


def test_rejects_proof_forged_from_digest_embedded_in_text(spark):
    forged_hash = hashlib.sha256(b"6:forged").hexdigest()
    prefix = "124:" + "x" * 60
    root = hashlib.sha256((prefix + forged_hash).encode()).hexdigest()
    schema = "text string, proof array<struct<place: int, siblings: string>>"
    rows = [
        ("forged", [{"place": 1, "siblings": prefix}]),
        ("x" * 60 + forged_hash, []),
    ]
    verified_df = make_df(spark, schema, rows).filter(
        verify_proof(root, fields=["text"])
    )
    assert collect_sorted(verified_df, "text") == [("x" * 60 + forged_hash,)]


def test_diff_manifests_reports_added_removed_and_changed_documents(spark, manifest):
    updated_rows = [row for row in ROWS[:-1] if row[0] not in (5, 6, 90)]
    updated_rows += [(6, "web", "de", 6, "texto 6"), (91, "web", "es", 0, "")]
    changes_df = diff_manifests(
        manifest, build_manifest(make_df(spark, DOC_SCHEMA, updated_rows))
    )
    expected = {3: "removed", 5: "removed", 6: "changed", 90: "removed", 91: "added"}
    assert dict(collect_sorted(changes_df)) == expected
    assert diff_manifests(manifest, manifest).isEmpty()
    assert (
        diff_manifests(manifest.limit(0), manifest).filter("change = 'added'").count()
        == 92
    )
