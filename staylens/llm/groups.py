"""Group rows by the connected components of a graph whose nodes are distinct contents, keyed by `digest`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.graphs import connected_components
from staylens.operators.skew import HotKeys
from staylens.runtime import stored


def find_content_components(edges: DataFrame) -> DataFrame:
    """Return (digest, component) for every digest that appears in an (origin, target) edge."""
    return connected_components(edges, graph=()).withColumnRenamed("node", "digest")


def with_components(contents: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component`, defaulting to the row's own digest if it has no edges."""
    return contents.join(components, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest")
    )


def with_groups(members: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add `group_id`, `group_size` and `leading_digest` to a materialized table of IDs and digests.

    Each group's representative is the row with the smallest ID (nulls last), with ties broken by smallest digest.
    """
    sort_key = F.struct(
        F.col(id_column).isNull(), F.col(id_column).alias("id"), "digest"
    )
    contents = members.groupBy("digest").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("group_size")
    )
    contents = stored(with_components(contents, components), "contents")
    groups = contents.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("group_size").alias("group_size")
    )
    lookup = HotKeys.of(contents, ["component"]).join(
        contents.select("digest", "component"), groups
    )
    lookup = lookup.selectExpr(
        "digest",
        "leader.id AS group_id",
        "group_size",
        "leader.digest AS leading_digest",
    )
    return HotKeys.of(members, ["digest"]).join(members, lookup)
