"""Detect dense clusters of near-duplicates, which would otherwise be compared in every LSH band.

Pairs within a cluster are compared in one dedicated bucket. Every other bucket can then skip the
pairs within its dominant cluster, which are usually all of its pairs. The choice of clusters only
affects performance; any clustering produces the same links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize

OWN_BAND = -1


def with_dense_clusters(
    members: DataFrame, min_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the annotated bucket memberships and those of the clusters' dedicated buckets.

    `members` holds materialized memberships of buckets of `n` nodes. The first result adds each
    node's cluster (`crowd`) and whether that cluster dominates the bucket (`inside`). Each node
    votes for its largest bucket, and each bucket follows a strict majority of its nodes.
    """
    large_buckets = members.filter(f"n >= {int(min_bucket_size)}")
    node_votes = large_buckets.groupBy("node", "size").agg(
        *alias_expressions(to="max_by(bucket, struct(n, bucket))")
    )
    node_votes = materialize(node_votes)
    majority_votes = (
        large_buckets.join(node_votes, "node")
        .groupBy("bucket", "n", "to")
        .count()
        .filter("2 * count > n")
    )
    majorities = materialize(majority_votes.selectExpr("bucket", "to AS majority"))
    clusters = join_dimension(
        node_votes, majorities.withColumnRenamed("bucket", "to"), "to"
    )
    clusters = materialize(
        clusters.selectExpr("node", "size", "coalesce(majority, to) AS crowd")
    )

    joined = join_dimension(members, majorities, "bucket").join(
        clusters.drop("size"), "node", "left"
    )
    band_members = joined.selectExpr(
        "node",
        "size",
        "crowd",
        "band",
        "bucket",
        "crowd <=> coalesce(majority, bucket) AS inside",
    )
    return band_members, clusters.selectExpr(
        "*", f"{OWN_BAND} AS band", "crowd AS bucket"
    )
