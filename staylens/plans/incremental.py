"""Incremental report refresh that reads each event only once.

Deliveries are aggregated once into `ShardActivity`, and the user summary behind the reports is stored
with metadata describing the rows it covers. A late-arriving first visit can change a user's channel or ad status
in every period, as can a shard that drops out of the range. Each run therefore retracts the old contributions of
users whose covered rows have changed and adds their recomputed ones. Other users are unaffected.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.events import USER_KEYS
from staylens.functions.periods import has_real_date
from staylens.operators.activity import rolled_up
from staylens.operators.audience import select_dimensions
from staylens.operators.census import (
    summarize_user_activity,
    compact_user_summary,
    apply_user_summary_updates,
)
from staylens.operators.scope import collect_enabled_dataset_names
from staylens.plans.refresh import core_reports
from staylens.plans.runs import Analyses, RunResult, ReportRun, ReportSet
from staylens.runtime import stored
from staylens.streaming.conversion import ShardActivity

REPORT_SET = "incremental"
CENSUS_FOLDER = "live/census"


@dataclass(frozen=True)
class Coverage:
    """The subset of the activity table included in a user summary."""

    datasets: list[str]
    first_suffix: str
    last_suffix: str
    last_delivery: int

    def includes_row(self) -> Column:
        in_range = F.col("table_suffix").between(self.first_suffix, self.last_suffix)
        return (
            F.col("dataset").isin(self.datasets)
            & in_range
            & (F.col("delivery") <= self.last_delivery)
        )


def _fingerprint(registry: DataFrame) -> int | None:
    """Hash the registry to detect any edit, such as a new name that the reports must show."""
    return registry.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))).first()[0]


def _build_covered_user_summary(
    run: ReportRun, activity: DataFrame, coverage: Coverage
) -> DataFrame:
    covered_rows = activity.filter(coverage.includes_row()).drop("delivery", "bucket")
    return select_dimensions(
        summarize_user_activity(rolled_up(covered_rows, run.grain), run.rules)
    )


def _recount_changed_users(
    run: ReportRun,
    activity: ShardActivity,
    user_summary: DataFrame,
    previous: Coverage,
    current: Coverage,
) -> DataFrame:
    """Update the user summary for users whose covered rows have changed.

    New rows are read in place. Only the changed users' historical rows are looked up and materialized.
    """
    rows = activity.read()
    is_new = F.col("delivery") > previous.last_delivery
    was_covered = previous.includes_row()
    is_covered = current.includes_row()
    new_rows = rows.filter(is_covered & is_new)
    # If the range and datasets are unchanged, only new rows differ, and that filter prunes earlier deliveries.
    has_same_scope = replace(previous, last_delivery=current.last_delivery) == current
    changed_rows = (
        new_rows
        if has_same_scope
        else rows.filter((was_covered & ~is_covered) | (is_covered & ~was_covered))
    )
    changed_users = stored(
        changed_rows.select(*USER_KEYS, "bucket").distinct(), "changed-users"
    )
    history = stored(
        activity.of_users(changed_users).filter(~is_new), "earlier-activity"
    )
    return apply_user_summary_updates(
        user_summary,
        _build_covered_user_summary(run, history, previous),
        _build_covered_user_summary(run, history.unionByName(new_rows), current),
    )


def _update_user_summary(
    run: ReportRun, activity: ShardActivity, coverage: Coverage
) -> None:
    releases = run.releases(CENSUS_FOLDER)
    previous_metadata = releases.latest_notes()
    if previous_metadata == asdict(coverage):
        return
    if previous_metadata:
        user_summary = _recount_changed_users(
            run,
            activity,
            releases.latest("census"),
            Coverage(**previous_metadata),
            coverage,
        )
    else:
        user_summary = compact_user_summary(
            _build_covered_user_summary(run, activity.read(), coverage)
        )
    with releases.draft(asdict(coverage)) as draft:
        draft.write("census", user_summary)


def refresh_incrementally(
    run: ReportRun,
    build_reports: Callable[[Analyses, ReportRun], ReportSet] = core_reports,
) -> RunResult:
    """Process new events from the `run.events` stream and republish the reports.

    The result matches a full refresh, even if the date range has shifted or the registry was edited.
    If nothing has changed, nothing is published. In both cases, read each current report with
    `releases.latest(name)` on the returned result.
    """
    activity = ShardActivity(
        run.registry.sparkSession, f"{run.output}/live/{ShardActivity.name}", run.rules
    )
    activity.catch_up(run.events.filter(has_real_date(run.dates)))
    releases = run.report_folder(REPORT_SET)
    if not activity.releases.ids():
        return RunResult(releases, None, {}, ["nothing has been delivered yet"])
    coverage = Coverage(
        collect_enabled_dataset_names(run.registry),
        *run.dates.suffixes,
        activity.releases.next_number() - 1,
    )
    metadata = {
        "coverage": asdict(coverage),
        "form": [_fingerprint(run.registry), run.file_format, dict(run.headings)],
    }
    _update_user_summary(run, activity, coverage)
    if metadata == releases.latest_notes():
        releases.promote()
        return RunResult(releases, None, {})
    analyses = load_current_analyses(run)
    return run.publish(
        REPORT_SET,
        build_reports(analyses, run),
        analyses.outline.datasets,
        notes=metadata,
    )


def load_current_analyses(run: ReportRun) -> Analyses:
    """Load the analyses as of the last incremental run."""
    return Analyses(run.releases(CENSUS_FOLDER).latest("census"))
