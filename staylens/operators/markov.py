"""Data-driven attribution using removal effects in a Markov chain of traffic media (Anderl et al., 2016).

A journey is the sequence of media in a user's touchpoints, up to their first purchase, and ends in
the "bought" state or in a drop-off. Transition frequencies define one chain per dataset.

The chain is not re-solved for each medium. With N[i, j] the expected visits to j starting from i, the
purchases that depend on medium m are `departures(m) * N[m, bought] / N[m, m]`. Media are long-tailed
free text, so those two entries come from a sparse solver that never materializes N.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS, has_user, is_purchase
from staylens.functions.params import param
from staylens.operators.attribution import first_purchases
from staylens.operators.elimination import CELL, compute_expected_visits
from staylens.operators.ordering import with_preceding
from staylens.operators.skew import HotKeys, with_share
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import checkpointed, stored

# A removal effect within this tolerance of 1 means that every converting journey includes the medium.
ROUNDING_ERROR = 1e-12

# Medium states are prefixed so that they cannot collide with the absorbing purchase state.
PURCHASE_STATE = "bought"
MEDIUM_PREFIX = "medium:"


def _count_transitions(events: DataFrame, rules: Rules) -> DataFrame:
    """Count transitions from `origin` (null at the start of a journey) to `target`, excluding drop-offs."""
    medium = param("medium")
    journey_events = checkpointed(
        events.filter(has_user() & (medium.isNotNull() | is_purchase(rules)))
        .groupBy(
            *USER_KEYS,
            "event_timestamp",
            F.concat(F.lit(MEDIUM_PREFIX), medium).alias("target")
        )
        .agg(F.max(is_purchase(rules)).alias("purchased"))
    )
    purchases = first_purchases(journey_events)
    touchpoints = (
        HotKeys.of(journey_events, USER_KEYS)
        .join(journey_events.filter("target IS NOT NULL"), purchases, "left")
        .filter("bought_at IS NULL OR event_timestamp <= bought_at")
        .select(*USER_KEYS, "event_timestamp", "target")
    )
    conversions = purchases.select(*USER_KEYS, "bought_at", F.lit(PURCHASE_STATE))
    journeys = touchpoints.union(conversions).withColumn(
        "is_end", F.col("target") == PURCHASE_STATE
    )
    transitions = with_preceding(
        journeys,
        USER_KEYS,
        ["event_timestamp", "is_end", "target"],
        F.col("target"),
        "origin",
    )
    return transitions.filter("origin IS NOT NULL OR NOT is_end").groupBy(*CELL).count()


def compute_markov_attribution(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each medium's removal effect: the relative drop in its dataset's purchase probability without it.

    `credit_share` normalizes a dataset's removal effects to sum to 1. Datasets with no converting
    journeys are excluded.
    """
    transitions = stored(_count_transitions(events, rules), "journey-steps")
    is_conversion = F.col("target") == PURCHASE_STATE
    totals = transitions.groupBy("dataset").agg(
        F.sum(F.when(F.col("origin").isNull(), F.col("count"))).alias("journeys"),
        F.sum(F.when(is_conversion, F.col("count"))).alias("purchases"),
    )
    # Self-loops do not affect the outcome, and a medium's outbound count equals its inbound count.
    state_changes = transitions.filter("origin IS DISTINCT FROM target")
    inbound = state_changes.filter(~is_conversion).groupBy(
        "dataset", F.col("target").alias("origin")
    )
    states = stored(inbound.agg(F.sum("count").alias("departures")), "media")
    outbound = HotKeys.of(state_changes, ["dataset", "origin"]).join(
        state_changes, states
    )
    transition_matrix = outbound.selectExpr(*CELL, "count / departures AS value")
    visit_ratio = F.sum(F.when(is_conversion, F.col("value"))) / F.sum(
        F.when(~is_conversion, F.col("value"))
    )
    medium_stats = (
        compute_expected_visits(transition_matrix, states, PURCHASE_STATE)
        .groupBy("dataset", "origin")
        .agg(F.zeroifnull(visit_ratio).alias("chance"))
        .join(states, ["dataset", "origin"])
        .join(totals.filter("purchases > 0"), "dataset")
    )
    effect = F.expr("departures * chance / purchases")
    effects = medium_stats.withColumn(
        "removal_effect", F.when(effect > 1 - ROUNDING_ERROR, 1.0).otherwise(effect)
    ).select(
        "dataset",
        F.substr("origin", F.lit(len(MEDIUM_PREFIX) + 1)).alias("medium"),
        F.expr("purchases / journeys AS base_probability"),
        F.expr("purchases / journeys * (1 - removal_effect) AS probability_without"),
        "removal_effect",
    )
    return with_share(effects, ["dataset"], "removal_effect", "credit_share")
