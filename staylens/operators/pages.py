"""Page analytics: view counts, page-to-page transitions and frequently co-viewed pages."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.events import (
    USER_KEYS,
    has_user,
    is_page_view,
    is_purchase,
    page_paths,
    viewed_path,
)
from staylens.functions.periods import follows_within, period_of
from staylens.operators.graphs import page_rank
from staylens.operators.ordering import with_preceding
from staylens.operators.skew import with_share
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import checkpointed, stored

TOP_PAGES = 20


def get_web_page_views(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the page views whose location is an absolute web URL, adding its `page_path`."""
    return events.filter(is_page_view(rules)).withColumn(
        "page_path", F.explode(page_paths())
    )


def page_views(
    events: DataFrame, grain: Grain = Grain.MONTH, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count views and distinct users per dataset, period and page."""
    return (
        get_web_page_views(events, rules)
        .groupBy("dataset", period_of(grain).alias("period"), "page_path")
        .agg(
            F.count("*").alias("page_views"),
            F.count_distinct("user_pseudo_id").alias("unique_users"),
        )
    )


def rank_top_pages(
    views: DataFrame, *group_cols: str, limit: int = TOP_PAGES
) -> DataFrame:
    """Return each group's top `limit` rows by `page_views` with their `page_rank`, breaking ties by path.

    Spark applies the limit in each task before the shuffle, so the long tail of paths is never shuffled.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("page_views"), "page_path")
    )
    return views.withColumn("page_rank", rank).filter(F.col("page_rank") <= limit)


def extract_page_transitions(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per transition: two consecutive deduplicated views by a user, at most the session gap apart."""
    view_cols = ["event_timestamp", "page_path"]
    views = (
        get_web_page_views(events.filter(has_user()), rules)
        .select(*USER_KEYS, *view_cols)
        .distinct()
    )
    return (
        with_preceding(views, USER_KEYS, view_cols, F.struct(*view_cols), "previous")
        .filter(
            follows_within(
                F.col("event_timestamp"),
                F.col("previous.event_timestamp"),
                rules.session_gap,
            )
        )
        .selectExpr(
            "dataset",
            "user_pseudo_id",
            "previous.page_path AS from_path",
            "page_path AS to_path",
        )
    )


def aggregate_page_transitions(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count transitions and users per page pair, with the pair's share of all transitions from its source page."""
    transitions = (
        extract_page_transitions(events, rules)
        .groupBy("dataset", "from_path", "to_path")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_pseudo_id").alias("user_count"),
        )
    )
    return with_share(transitions, ["dataset", "from_path"], "move_count", "move_share")


def _frequent_page_baskets(
    events: DataFrame, min_users: int, min_support: float, rules: Rules
) -> DataFrame:
    """Return each distinct basket (a user's sorted list of frequent pages) with its user and purchaser counts."""
    # Rows with a null page are kept because they carry the user's purchase flag.
    user_pages = stored(
        events.filter(has_user() & (is_page_view(rules) | is_purchase(rules)))
        .groupBy(*USER_KEYS, viewed_path(rules).alias("page"))
        .agg(F.max(is_purchase(rules)).alias("purchased")),
        "user-pages",
    )
    views = user_pages.filter("page IS NOT NULL")
    min_support_count = F.ceil(
        F.count_distinct("user_pseudo_id") * Decimal(str(min_support))
    ).cast("long")
    thresholds = views.groupBy("dataset").agg(
        F.greatest(min_support_count, F.lit(min_users)).alias("threshold")
    )
    frequent_pages = stored(
        views.groupBy("dataset", "page")
        .count()
        .join(thresholds, "dataset")
        .filter("count >= threshold")
        .drop("count"),
        "frequent-pages",
    )
    return (
        views.join(frequent_pages, ["dataset", "page"])
        .unionByName(user_pages.filter("page IS NULL"), allowMissingColumns=True)
        .groupBy(*USER_KEYS)
        .agg(
            F.sort_array(F.collect_list("page")).alias("rest"),
            F.max("threshold").alias("threshold"),
            F.max("purchased").alias("purchased"),
        )
        .filter("size(rest) >= 2")
        .groupBy("dataset", "threshold", "rest")
        .agg(
            F.count("*").alias("total_users"),
            F.count_if("purchased").alias("purchase_users"),
        )
    )


def _extend_by_one_page(candidates: DataFrame) -> DataFrame:
    extended = candidates.select(
        "*", F.posexplode("rest").alias("index", "page")
    ).withColumns(
        {
            "page_set": F.concat_ws("#", "page_set", "page"),
            "rest": F.expr("slice(rest, index + 2, size(rest))"),
        }
    )
    return extended.drop("index", "page")


def find_frequent_page_sets(
    events: DataFrame,
    min_users: int = 10,
    min_support: float = 0.02,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find frequent itemsets of two or more pages, with the CVR of the users who viewed every page in the set.

    A set is frequent if it has at least `min_users` users and a `min_support` fraction of its dataset's users
    with page views. `page_set` delimits the paths with "#", which never occurs in a path.

    Uses Apriori (Agrawal and Srikant, 1994): only frequent sets are extended, one page at a time.
    Infrequent pages are pruned before baskets are built, so even a crawler's basket is bounded by the
    number of frequent pages, and identical baskets are aggregated into one row.
    """
    baskets = checkpointed(
        _frequent_page_baskets(events, min_users, min_support, rules)
    )
    candidates = _extend_by_one_page(
        baskets.withColumn("page_set", F.lit(None).cast("string"))
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("total_users", "purchase_users")]
    levels = []
    while True:
        candidates = _extend_by_one_page(candidates)
        support_counts = candidates.groupBy("dataset", "page_set", "threshold").agg(
            *agg_exprs
        )
        frequent_sets = stored(
            support_counts.filter("total_users >= threshold"), "page-sets"
        )
        levels.append(frequent_sets.withColumn("set_size", F.lit(len(levels) + 2)))
        if frequent_sets.isEmpty():
            break
        extendable = candidates.filter("size(rest) > 0").join(
            frequent_sets, ["dataset", "page_set"], "left_semi"
        )
        candidates = stored(extendable, "growing-sets")
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "dataset",
        "page_set",
        "set_size",
        "total_users",
        "purchase_users",
        "purchase_users / total_users AS cvr",
    )


def compute_page_importance(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each page's PageRank (long-run visit probability) in its dataset's transition graph."""
    transitions = extract_page_transitions(events, rules).selectExpr(
        "dataset", "from_path AS origin", "to_path AS target"
    )
    edges = transitions.groupBy(*transitions.columns).agg(F.count("*").alias("weight"))
    return page_rank(edges).toDF("dataset", "page_path", "importance")
