"""Identity resolution across browsers using member accounts, and member overlap between properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS, has_user, is_purchase
from staylens.operators.graphs import connected_components
from staylens.operators.skew import HotKeys
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import checkpointed


def stitch_identities(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Resolve users who are transitively linked by shared accounts to one person within each dataset.

    Each user gets a person id (the group's minimum `user_pseudo_id`), group size and purchase flag.
    Only browsers with multiple accounts create edges, so the graph contains only those accounts,
    and users are joined to its components on their minimum `user_id`.
    """
    logins = checkpointed(
        events.filter(has_user())
        .groupBy(*USER_KEYS, "user_id")
        .agg(F.max(is_purchase(rules)).alias("purchased"))
    )
    users = checkpointed(
        logins.groupBy(*USER_KEYS).agg(
            F.min("user_id").alias("node"), F.max("purchased").alias("purchased")
        )
    )
    members = users.filter("node IS NOT NULL")
    account_edges = (
        HotKeys.of(logins, USER_KEYS)
        .join(logins.drop("purchased"), members)
        .filter("user_id != node")
        .selectExpr("dataset", "user_id AS origin", "node AS target")
        .distinct()
    )
    user_components = checkpointed(
        HotKeys.of(members, ["dataset", "node"])
        .join(members, connected_components(account_edges), "left")
        .selectExpr(*USER_KEYS, "purchased", "coalesce(component, node) AS component")
    )
    person_keys = ["dataset", "component"]
    persons = user_components.groupBy(*person_keys).agg(
        F.min("user_pseudo_id").alias("person_id"),
        F.count("*").alias("person_size"),
        F.max("purchased").alias("person_purchased"),
    )
    anonymous = users.filter("node IS NULL").selectExpr(
        "dataset",
        "user_pseudo_id",
        "user_pseudo_id AS person_id",
        "1L AS person_size",
        "purchased AS person_purchased",
    )
    return (
        HotKeys.of(user_components, person_keys)
        .join(user_components, persons)
        .select(*anonymous.columns)
        .union(anonymous)
    )


def compute_member_overlap(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute shared members, shared purchasers and the Jaccard index for each pair of overlapping datasets.

    To avoid a self-join, members are counted by the list of datasets they appear in, whose length is
    bounded by the registry. Dataset pairs are then generated by exploding the distinct lists.
    """
    membership_counts = checkpointed(
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id", "dataset")
        .agg(F.max(is_purchase(rules)).alias("purchased"))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("dataset", "purchased"))).alias(
                "sites"
            )
        )
        .groupBy("sites")
        .count()
    )
    dataset_totals = (
        membership_counts.selectExpr("explode(sites.dataset) AS dataset", "count")
        .groupBy("dataset")
        .sum("count")
    )
    overlap_counts = (
        membership_counts.selectExpr("*", "posexplode(sites) AS (index, a)")
        .selectExpr("count", "a", "explode(slice(sites, index + 2, size(sites))) AS b")
        .groupBy(
            F.col("a.dataset").alias("dataset_a"), F.col("b.dataset").alias("dataset_b")
        )
        .agg(
            F.sum("count").alias("shared_members"),
            F.expr(
                "sum(if(a.purchased AND b.purchased, count, 0)) AS shared_purchasers"
            ),
        )
    )
    return (
        overlap_counts.join(dataset_totals.toDF("dataset_a", "members_a"), "dataset_a")
        .join(dataset_totals.toDF("dataset_b", "members_b"), "dataset_b")
        .selectExpr(
            "dataset_a",
            "dataset_b",
            "members_a",
            "members_b",
            "shared_members",
            "shared_purchasers",
            "shared_members / (members_a + members_b - shared_members) AS jaccard",
        )
    )
