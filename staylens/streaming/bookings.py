"""Streaming tables for booking funnel progress and checkout outcomes."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import Grain
from staylens.functions.events import (
    USER_KEYS,
    has_user,
    in_stage,
    stage_number,
    user_bucket,
)
from staylens.functions.periods import follows_within, period_of, time_bucket
from staylens.operators.funnel import stage_events
from staylens.operators.ordering import with_preceding
from staylens.rules import Stage
from staylens.runtime import stored
from staylens.sources.releases import Draft, newest_rows
from staylens.streaming.deliveries import AppendOnlyTable, StreamingTable

CHECKOUT_TIMEOUT = timedelta(hours=1)


def _max_stage_per_user(steps: DataFrame) -> DataFrame:
    return steps.groupBy(*USER_KEYS, "period", "bucket").agg(
        F.max("stage").alias("stage")
    )


USER_STAGES = AppendOnlyTable(
    "user_stages", ("dataset", "period", "bucket"), _max_stage_per_user
)
STEPS = AppendOnlyTable(
    "steps", ("dataset", "slot"), lambda history: history.drop("release").distinct()
)
CHECKOUT_KEYS = ("dataset", "user_pseudo_id", "checkout_timestamp")
OUTCOMES = AppendOnlyTable(
    "outcomes", ("dataset",), partial(newest_rows, keys=CHECKOUT_KEYS)
)


class FurthestStages(StreamingTable):
    """Count users by their highest funnel stage, per dataset and month.

    Each user's stage is persisted. Advancing decrements the old stage's count and increments the new one's.
    """

    name = "furthest-stages"
    ledgers = (USER_STAGES,)

    def prepare(self, events: DataFrame) -> DataFrame:
        steps = stage_events(events.filter(has_user()), self.rules)
        stage = stage_number(self.rules).alias("stage")
        return steps.select(
            *USER_KEYS, period_of(Grain.MONTH).alias("period"), user_bucket(), stage
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        stages = _max_stage_per_user(batch_df)
        is_first_batch = not self.releases.ids()
        if is_first_batch:
            transitions = stages.withColumn("previous", F.lit(None).cast("int"))
        else:
            stages = stored(stages, "reached-stages")
            join_keys = [*USER_KEYS, "period", "bucket"]
            previous = _max_stage_per_user(
                USER_STAGES.near(self.releases, stages).join(
                    stages, join_keys, "left_semi"
                )
            )
            transitions = stages.join(
                previous.withColumnRenamed("stage", "previous"), join_keys, "left"
            )
        deltas = USER_STAGES.add(
            draft, transitions.filter("stage > zeroifnull(previous)")
        ).selectExpr(
            "dataset",
            "period",
            "stack(2, stage, 1L, previous, -1L) AS (furthest_stage, user_count)",
        )
        deltas = (
            deltas.dropna() if is_first_batch else deltas.dropna().union(self.read())
        )
        counts = deltas.groupBy("dataset", "period", "furthest_stage").agg(
            F.sum("user_count").alias("user_count")
        )
        draft.write("counts", counts.filter("user_count > 0"))

    def read(self) -> DataFrame:
        return self.releases.latest("counts")


class CheckoutOutcomes(StreamingTable):
    """Match each checkout to the user's next completion within `CHECKOUT_TIMEOUT`, or mark it abandoned.

    A checkout is marked abandoned until its completion arrives, however late. A completion that arrives
    first is retained for matching. Both are keyed by user and time bucket, and completions are also copied
    to the previous bucket, so each bucket is computed independently and only when it receives a new row.
    """

    name = "checkouts"
    ledgers = (STEPS, OUTCOMES)

    def prepare(self, events: DataFrame) -> DataFrame:
        steps = events.filter(
            has_user() & in_stage(self.rules, Stage.BOOKING_INPUT, Stage.COMPLETION)
        )
        is_completion = in_stage(self.rules, Stage.COMPLETION)
        slot = time_bucket(F.col("event_timestamp"), CHECKOUT_TIMEOUT)
        slots = F.sequence(slot - is_completion.cast("long"), slot)
        return steps.select(
            *USER_KEYS,
            F.explode(slots).alias("slot"),
            "event_timestamp",
            is_completion.alias("completes"),
        )

    def apply(self, batch_df: DataFrame, draft: Draft) -> None:
        candidates = self.extend(draft, STEPS, batch_df.distinct())
        event_ts = F.col("event_timestamp")
        keys = [*USER_KEYS, "slot"]
        affected = candidates.distinct().join(
            draft.written(STEPS.table).select(*keys).distinct(), keys, "left_semi"
        )
        # In reverse chronological order, the completion preceding a checkout is the next one in event time.
        with_sort_keys = affected.withColumns(
            {"age": F.bitwise_not(event_ts), "is_checkout": ~F.col("completes")}
        )
        completion_ts = F.when(F.col("completes"), event_ts)
        steps = with_preceding(
            with_sort_keys,
            keys,
            ["age", "is_checkout"],
            completion_ts,
            "next_completion",
        )
        is_within_timeout = follows_within(
            F.col("next_completion"), event_ts, CHECKOUT_TIMEOUT
        )
        outcomes = steps.filter("is_checkout").select(
            *USER_KEYS,
            event_ts.alias("checkout_timestamp"),
            F.when(is_within_timeout, F.col("next_completion")).alias(
                "completion_timestamp"
            ),
            F.when(is_within_timeout, "completed")
            .otherwise("abandoned")
            .alias("outcome"),
        )
        OUTCOMES.add(draft, outcomes)

    def read(self) -> DataFrame:
        return OUTCOMES.read(self.releases)
