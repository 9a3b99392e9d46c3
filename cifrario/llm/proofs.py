"""Inclusion proofs and diffs for published Merkle manifests.

A subset of a corpus that carries its proofs can be verified row by row against the root hash,
without the manifest. Two manifests can be diffed without access to either corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    overlay,
    sha2,
    struct,
    when,
)

from cifrario.llm.manifest import FIELDS, audit_corpus, leaf_digest
from cifrario.operators.keyed import differences, join_summary
from cifrario.runtime import broadcast_if_small, stage

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
_DIGEST_HEX_LENGTH = 64


def with_proofs(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add or replace the `proof` column (see `audit_corpus`); null for rows not in the manifest.

    All rows and other columns are preserved, so empty input returns no rows. Duplicate rows share
    one proof.
    """
    proofs = (
        audit_corpus(manifest, docs.limit(0), fields)
        .groupBy("leaf")
        .agg(F.min("proof").alias("own"))
    )
    keyed_rows = docs.select(
        struct("*").alias("row"), leaf_digest(fields).alias("leaf")
    )
    row_with_proof = col("row").withField("proof", col("own")).alias("row")
    return (
        join_summary(keyed_rows, proofs, ["leaf"], "left")
        .select(row_with_proof)
        .select("row.*")
    )


def verify_proof(
    root: str, proof: Column | str = "proof", fields: Sequence[str] = FIELDS
) -> Column:
    """Return whether a row's `fields` and `proof` hash to `root`; false if the proof is null."""

    def hash_parent(digest: Column, level: Column) -> Column:
        children = overlay(
            level["siblings"], digest, _DIGEST_HEX_LENGTH * level["place"] + 1, 0
        )
        # Siblings must be hex digests, or a text containing a digest could forge a proof for it.
        is_hex = level["siblings"].rlike(r"\A[0-9a-f]*\z")
        in_bounds = level["place"].between(
            0, length(level["siblings"]) / _DIGEST_HEX_LENGTH
        )
        return when(is_hex & in_bounds, sha2(children, 256))

    return coalesce(
        aggregate(proof, leaf_digest(fields), hash_parent) == root, lit(False)
    )


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each doc_id whose rows differ between two manifests, with its `change` type.

    An id is "added" if it only gained rows, "removed" if it only lost rows, and "changed" if both.
    Duplicate rows are counted individually, and null ids count as one id. Languages with the same
    subroot in both manifests are skipped. An empty manifest is treated as having no rows.
    """
    subroots = [
        df.filter("is_subroot").selectExpr("first AS tree", "digest")
        for df in (old, new)
    ]
    subroot_diff = differences(*(df.select("digest") for df in subroots))

    def select_candidate_leaves(manifest: DataFrame, trees: DataFrame) -> DataFrame:
        changed_trees = broadcast_if_small(
            stage(trees.join(subroot_diff, "digest", "semi").select("tree"))
        )
        leaves = manifest.filter("children IS NULL").join(changed_trees, "tree", "semi")
        return leaves.select("doc_id", "digest")

    has_added = F.max("surplus") > 0
    has_removed = F.min("surplus") < 0
    change = (
        when(has_added & has_removed, CHANGED).when(has_added, ADDED).otherwise(REMOVED)
    )
    leaf_diff = differences(*map(select_candidate_leaves, (old, new), subroots))
    return leaf_diff.groupBy("doc_id").agg(change.alias("change"))
