"""Exact prefix filtering to prune large groups of near-duplicate candidates.

Pages built from one template can have similar sketches without being near duplicates. Each shingle
set is ordered with the shingles absent from the group's anchor first, rarest to most frequent,
followed by those shared with the anchor. The overlap of two sets is bounded by the number of
shingles either has remaining at their first common shingle (Xiao et al., 2008). A page whose
non-template text appears nowhere else can therefore be pruned without a comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
    xxhash64,
)

from cifrario.llm.components import connected_components
from cifrario.operators.keyed import join_summary
from cifrario.runtime import release, stage


def apply_prefix_filter(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Prune `members` (doc_id, group, stray, n_shingles, own) to those that may still match.

    Only pairs that include a `stray` document, one not connected to its anchor, are considered.
    Returns doc_id, a smaller `group` and a `leads` flag. Both documents of any such matching pair
    are in the same group, and `leads` is true for at least one of them.
    """
    prefix_tokens = stage(_extract_prefix_tokens(members, threshold))
    slack = col("slack")
    max_slacks = prefix_tokens.groupBy("token").agg(
        F.max(slack).alias("of_all"),
        F.max(when(col("stray"), slack)).alias("of_strays"),
    )
    partner_slack = when(col("stray"), col("of_all")).otherwise(col("of_strays"))
    # Stage so that later steps do not reuse this join's partitioning, which hot tokens skew.
    candidates = stage(
        join_summary(prefix_tokens, max_slacks, ["token"]).filter(
            slack + partner_slack >= 0
        )
    )
    min_doc_id = F.min("doc_id").alias("lower_id")
    token_stats = candidates.groupBy("token").agg(min_doc_id, count("*").alias("n"))
    edges = stage(join_summary(candidates, token_stats.filter("n > 1"), ["token"]))
    release(prefix_tokens, candidates)

    regrouped = (
        edges.groupBy("doc_id", "stray")
        .agg((F.max(slack) >= 0).alias("roomy"))
        .join(connected_components(edges), "doc_id", "left")
        .withColumn("group", coalesce("lower_id", "doc_id"))
    )
    # Every edge has a `stray` endpoint and an endpoint with non-negative slack (`roomy`), so either
    # set covers all edges. Flag the smaller set in each group as `leads`.
    group_flags = regrouped.groupBy("group").agg(
        (count_if("stray") <= count_if("roomy")).alias("few")
    )
    return join_summary(regrouped, group_flags, ["group"]).selectExpr(
        "doc_id", "group", "if(few, stray, roomy) AS leads"
    )


def _extract_prefix_tokens(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles (`token`) and its `slack` at each of them.

    A prefix shingle is one that could be the first in common with a similar set. The slacks of two
    similar sets at that shingle sum to at least 0. All shingles of a group's anchor count as a
    single token.
    """
    doc_cols = ["doc_id", "stray", "n_shingles", F.size("own").alias("n_own")]
    tokens = members.select("doc_id", "group", explode("own").alias("shingle"))
    tokens = tokens.select("doc_id", xxhash64("group", "shingle").alias("token"))
    doc_freqs = tokens.groupBy("token").count().filter("count > 1")
    reverse_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "token")
    )
    shared_tokens = (
        join_summary(tokens, doc_freqs, ["token"])
        .withColumn("back", reverse_rank)
        .drop("count")
    )
    anchor_tokens = members.select(
        *doc_cols, xxhash64("group").alias("token"), lit(0).alias("back")
    )

    size, (numerator, denominator) = col("n_shingles"), threshold.as_integer_ratio()
    remaining = size - col("n_own") + col("back")
    slack = (numerator + denominator) * remaining - 2 * numerator * size
    return (
        anchor_tokens.unionByName(
            shared_tokens.join(members.select(doc_cols), "doc_id")
        )
        .filter(denominator * remaining >= numerator * size)
        .select("doc_id", "stray", "token", slack.alias("slack"))
    )
