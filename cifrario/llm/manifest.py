"""Merkle manifest of a corpus: a root digest covering every row, and an inclusion proof per row.

Each language has a tree over its documents, ordered by id, and a top-level tree combines the
per-language subroots. The manifest is a regular table of nodes with parent pointers, so it can be
stored alongside the corpus. A recursive query traverses it from every leaf to the root.

Digests are lowercase hexadecimal SHA-256. An internal node's digest is the hash of its children's
digests, concatenated as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from cifrario.operators.keyed import join_summary
from cifrario.operators.ordering import with_global_index
from cifrario.operators.reshape import stack
from cifrario.runtime import release, get_shuffle_partitions, stage, stage_bucketed

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A node id encodes the node's position and level. The number of levels stays below this limit.
_MAX_LEVELS = 64
# Every path goes through the root, which would skew the join onto one task. To avoid this, the join
# key is salted with a lane of this many adjacent leaves, and ancestor nodes are replicated per lane.
_LANE_SIZE = 128

# Each step appends one row with that level's siblings, since accumulating the whole proof would
# reshuffle it at every level. Digests are passed as 32 raw bytes, and `LIMIT ALL` disables Spark's
# row limit for recursive CTEs.
_MERKLE_PATH_SQL = """
WITH RECURSIVE climb(position, step, parent, place, folded, siblings) AS (
  SELECT position, 0, parent, place, unhex(claimed), CAST(NULL AS BINARY) FROM {claims}
  UNION ALL
  SELECT position, step + 1, above.parent, above.place,
    unhex(sha2(lower(hex(overlay(children PLACING folded FROM 32 * climb.place + 1))), 256)),
    overlay(children PLACING X'' FROM 32 * climb.place + 1 FOR 32)
  FROM climb JOIN {nodes} AS above ON above.node = climb.parent AND lane = position DIV {lane}
)
SELECT position, step, place, if(parent IS NULL, folded, NULL) AS folded, siblings
FROM climb LIMIT ALL
"""


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's digest, encoding each field as `<UTF-8 length>:<text>`, or `-` if null."""
    texts = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 8
) -> DataFrame:
    """Return the Merkle tree nodes for `docs`, with up to `fan_out` adjacent nodes per parent.

    Each node has an id (`node`), `digest`, `parent` (null for the root), index among its siblings
    (`place`), child digests (`children`), the positions of its `first` and `last` leaf, and an
    `is_subroot` flag. Leaves have null children, and carry their doc_id and `tree` id. The last
    sibling group of a level may be partial, even a single node; a single-leaf tree is just that
    leaf.

    Every row becomes a leaf: null ids and languages sort first, rows with the same id sort by
    digest, and duplicate rows are separate leaves. Null and empty texts hash differently, and very
    long texts are hashed in full. Empty input returns no nodes.
    """
    if fan_out < 2:
        raise ValueError("A parent must have room for at least two children.")
    # A unique tiebreaker lets the sort split even a run of identical rows across tasks.
    tiebreaker = monotonically_increasing_id().alias("serial")
    hashed = stage(
        docs.select("lang", "doc_id", leaf_digest(fields).alias("digest"), tiebreaker)
    )
    indexed = with_global_index(hashed, hashed.columns, "first").withColumn(
        "lang", struct("lang")
    )
    release(hashed)

    extents = indexed.groupBy("lang").agg(
        F.min("first").alias("tree"), count("*").alias("width")
    )
    leaves = join_summary(indexed, extents, ["lang"]).selectExpr(
        f"first * {_MAX_LEVELS} AS node",
        "doc_id",
        "digest",
        "CAST(NULL AS STRING) AS children",
        "first",
        "first AS last",
        "tree",
        "first - tree AS index",
        "width",
    )
    subtree_nodes, subroots = _build_merkle_trees(leaves, fan_out)

    num_subroots, last_leaf = subroots.agg(count("*"), F.max("last")).first()
    top_tree_cols = {
        "tree": lit((last_leaf or 0) + 1),
        "width": lit(num_subroots),
        "is_subroot": lit(True),
    }
    indexed_subroots = with_global_index(subroots.drop("index"), ["first"], "index")
    top_tree_nodes, root = _build_merkle_trees(
        indexed_subroots.withColumns(top_tree_cols), fan_out
    )
    is_subroot = coalesce("is_subroot", lit(False))
    tree = when(
        isnull("children"), when(is_subroot, col("first")).otherwise(col("tree"))
    )
    nodes = stack([subtree_nodes, top_tree_nodes, root]).withColumns(
        {"is_subroot": is_subroot, "tree": tree}
    )
    return stage(nodes.drop("index", "width"))


def get_merkle_root(manifest: DataFrame) -> str | None:
    """Return the root digest of the corpus, or None if the corpus is empty."""
    root = manifest.filter("parent IS NULL").select("digest").first()
    return root.digest if root else None


def audit_corpus(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a copy of the corpus against its manifest, returning one row per recorded document.

    Returns doc_id, the recorded leaf, subroot and root, and the `proof`: for each level from the
    leaf up, the path node's index (`place`) and its concatenated sibling digests (`siblings`).
    `folded_root` is the root recomputed from the document's row in `docs` and those siblings, and
    `verified` is whether it equals the recorded root.

    Rows are matched on doc_id with null-safe equality. When several rows share an id, an unchanged
    row matches its own leaf, and the remaining leaves use the minimum digest for that id. A missing
    document has a null `folded_root` and fails verification. Added rows can be detected only from
    the root of a new manifest.
    """
    leaves = manifest.filter("children IS NULL").withColumnRenamed("first", "position")
    subroots = manifest.filter("is_subroot").selectExpr(
        "first AS tree", "digest AS subroot"
    )
    leaf_digests = _with_actual_digests(leaves.join(subroots, "tree"), docs, fields)
    steps = docs.sparkSession.sql(
        _MERKLE_PATH_SQL,
        claims=leaf_digests,
        nodes=_bucket_nodes_by_lane(manifest),
        lane=_LANE_SIZE,
    )

    # Adjacent leaves share most siblings, so sorting their steps improves shuffle compression.
    recorded = leaf_digests.select(
        "position", struct("doc_id", "digest", "subroot").alias("record")
    )
    combined = stack([steps.sortWithinPartitions("step", "position"), recorded])
    partitioned = combined.withColumn(
        "lane", expr(f"position DIV {_LANE_SIZE}")
    ).repartition("lane")
    path_step = when(isnotnull("step"), struct("step", "place", "siblings"))
    paths = partitioned.groupBy("lane", "position").agg(
        F.max("record").alias("record"),
        sort_array(collect_list(path_step)).alias("path"),
        lower(F.hex(F.max("folded"))).alias("folded_root"),
    )
    proof = transform(
        F.slice("path", 2, _MAX_LEVELS * 2),
        lambda step, prev_idx: struct(
            col("path")[prev_idx]["place"].alias("place"),
            lower(F.hex(step["siblings"])).alias("siblings"),
        ),
    )
    root = lit(get_merkle_root(manifest)).cast("string")
    return paths.select(
        "record.doc_id",
        col("record.digest").alias("leaf"),
        "record.subroot",
        root.alias("root"),
        proof.alias("proof"),
        "folded_root",
        col("folded_root").eqNullSafe(root).alias("verified"),
    )


def _build_merkle_trees(level: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Build all trees bottom-up at once, from nodes with a `tree`, `index` and level `width`.

    Returns the non-root nodes and the root of each tree. A tree's id is the position of its first
    leaf, so tree + index is unique within a level.
    """
    parent_index = expr(f"index DIV {fan_out}")
    child_digests = sort_array(collect_list(struct("place", "digest")))["digest"]
    level, non_roots, roots = stage(level), [], []
    [max_width] = level.agg(zeroifnull(F.max("width"))).first()
    for height in range(1, _MAX_LEVELS):
        parent = (col("tree") + parent_index) * _MAX_LEVELS + height
        parent_cols = {"parent": parent, "place": (col("index") % fan_out).cast("int")}
        non_roots.append(level.filter("width > 1").withColumns(parent_cols))
        roots.append(level.filter("width = 1"))
        if max_width <= 1:
            break
        max_width = -(-max_width // fan_out)
        width = expr(f"(width + {fan_out - 1}) DIV {fan_out} AS width")
        by_parent = non_roots[-1].groupBy(
            col("parent").alias("node"), "tree", parent_index.alias("index"), width
        )
        parents = by_parent.agg(
            array_join(child_digests, "").alias("children"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        level = stage(parents.withColumn("digest", sha2("children", 256)))
    return stack(non_roots), stack(roots)


def _bucket_nodes_by_lane(manifest: DataFrame) -> DataFrame:
    """Replicate each internal node per lane it covers, bucketed to avoid a shuffle at each step."""
    lanes = sequence(
        *(expr(f"{bound} DIV {_LANE_SIZE}") for bound in ("first", "last"))
    )
    nodes = manifest.filter("children IS NOT NULL").select(
        "node",
        "parent",
        "place",
        unhex("children").alias("children"),
        explode(lanes).alias("lane"),
    )
    bucket_cols = ["node", "lane"]
    num_buckets = get_shuffle_partitions(manifest.sparkSession)
    return stage_bucketed(
        nodes.repartition(num_buckets, *bucket_cols), bucket_cols, num_buckets
    )


def _with_actual_digests(
    leaves: DataFrame, docs: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add to each leaf the digest of its document in `docs`, as `claimed`."""
    join_key = struct(col("doc_id").cast("long").alias("doc_id"))
    actual = stage(
        docs.select(
            join_key.alias("key"), leaf_digest(fields).alias("digest")
        ).distinct()
    )
    min_digests = actual.groupBy("key").agg(F.min("digest").alias("least"))
    exact_matches = actual.select("digest", col("digest").alias("same"))
    joined = join_summary(
        leaves.withColumn("key", join_key), min_digests, ["key"], "left"
    )
    leaf_cols = ["position", "parent", "place", "doc_id", "digest", "subroot"]
    actual_digest = coalesce("same", "least").alias("claimed")
    result = stage(
        joined.join(exact_matches, "digest", "left").select(*leaf_cols, actual_digest)
    )
    release(actual)
    return result
