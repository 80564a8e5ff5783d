"""Settings, core analyses and publishing logic shared by the report jobs."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.dates import DateRange, Grain
from staylens.operators.audience import (
    STANDARD_DIMENSIONS,
    audience_breakdown,
    select_dimensions,
)
from staylens.operators.census import (
    USER_COUNT_COLUMNS,
    compact_user_summary,
    build_user_summary,
)
from staylens.operators.channels import traffic_sources
from staylens.operators.conversion import conversion_rate, build_conversion_series
from staylens.operators.funnel import STAGE_FLAGS, booking_funnel, reached_any_stage
from staylens.operators.scope import get_enabled_entries, filter_reporting_events
from staylens.operators.skew import get_max_group_rows
from staylens.reports.series import build_funnel_legend
from staylens.rules import DEFAULT_RULES, Rules
from staylens.runtime import run_concurrently, stored
from staylens.sources.releases import Releases, check_format
from staylens.sources.report_folder import ReportFolder

log = logging.getLogger(__name__)

# Maps each run command to its reporting grain.
COMMAND_GRAINS = {
    "monthly": Grain.MONTH,
    "quarterly": Grain.QUARTER,
    "all": Grain.MONTH,
}
DEFAULT_COMMAND = "monthly"
DEFAULT_MONTHS_BACK = 12
# A user summary counts as small if its row count is at most this multiple of `get_max_group_rows`.
SMALL_SUMMARY_GROUPS = 10
FUNNEL_LEGEND = "funnel_legend.csv"

# Maps each report name to its builder function.
ReportSet = Mapping[str, Callable[[], DataFrame]]


def get_command_grain(command: str | None) -> Grain:
    """Return the grain for a run command, defaulting to monthly. Raise ValueError for an unknown command."""
    try:
        return COMMAND_GRAINS[command or DEFAULT_COMMAND]
    except KeyError:
        raise ValueError(
            f"unknown command {command!r}; use one of {', '.join(COMMAND_GRAINS)}"
        ) from None


class UserSummaryMetadata(NamedTuple):
    """A user summary's datasets and periods, and whether it is small enough to sort each report in a single task."""

    datasets: list[str]
    periods: list[str]
    funnel_periods: list[str]
    is_short: bool


@dataclass(frozen=True)
class Analyses:
    """The core analyses of one run. They aggregate a materialized user summary, so reports can reuse them cheaply."""

    census: DataFrame
    dimensions: Sequence[str] = STANDARD_DIMENSIONS

    @classmethod
    def of(
        cls, user_summary: DataFrame, dimensions: Sequence[str] = STANDARD_DIMENSIONS
    ) -> Self:
        """Compact and materialize a user summary, so the run aggregates events and users only once."""
        return cls(
            stored(
                compact_user_summary(select_dimensions(user_summary, dimensions)),
                "census",
            ),
            dimensions,
        )

    @cached_property
    def outline(self) -> UserSummaryMetadata:
        """The metadata needed to plan the reports, collected in one small Spark job."""
        columns = "dataset", "period", F.when(reached_any_stage(), F.col("period"))
        is_small = F.count("*") <= SMALL_SUMMARY_GROUPS * get_max_group_rows(
            self.census.sparkSession
        )
        return UserSummaryMetadata(
            *self.census.agg(
                *(F.sort_array(F.collect_set(column)) for column in columns), is_small
            ).first()
        )

    @cached_property
    def conversion(self) -> DataFrame:
        """Conversion rates including and excluding ad users."""
        return build_conversion_series(self.census)

    @cached_property
    def funnel(self) -> DataFrame:
        return booking_funnel(self.census)

    @cached_property
    def traffic(self) -> DataFrame:
        return traffic_sources(self.census, self.outline.is_short)

    @cached_property
    def audience(self) -> DataFrame:
        return audience_breakdown(self.census, self.dimensions, self.outline.is_short)


def compute_conversion_and_funnel(
    user_summary: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute the conversion rate and booking funnel in a single pass, without reading event parameters."""
    counts = stored(
        compact_user_summary(
            user_summary.select(
                "dataset", "period", "purchased", *STAGE_FLAGS, *USER_COUNT_COLUMNS
            )
        ),
        "census",
    )
    return conversion_rate(counts), booking_funnel(counts)


@dataclass(frozen=True)
class RunResult:
    """The result of a report run. `release` is None if nothing was published. Problems are also logged as warnings."""

    releases: Releases
    release: str | None
    reports: ReportSet
    problems: Sequence[str] = ()

    def __post_init__(self) -> None:
        for problem in self.problems:
            log.warning(problem)

    def locations(self) -> dict[str, str]:
        """Return the output folder of each report that this run published."""
        return {
            name: self.releases.location(name, self.release)
            for name in self.reports
            if self.release
        }

    def read(self, report_name: str) -> DataFrame:
        """Read one of this run's reports from storage, or return an empty DataFrame if nothing was published."""
        if self.release is None:
            return self.reports[report_name]().limit(0)
        return self.releases.at(report_name, self.release)


@dataclass(frozen=True)
class ReportRun:
    """The inputs and settings of a report job.

    Attributes:
        events: The raw events of all properties: a batch DataFrame, or a streaming one for the incremental job.
        registry: The property entries. Disabled entries and those without events produce no report rows.
        output: The root output folder, with a subfolder for each report set and grain.
        dates: The date range of the daily shards to read.
        file_format: "csv" (written with a header row) or "parquet".
        headings: Display names for report columns, such as localized headers.
    """

    events: DataFrame
    registry: DataFrame
    output: str
    dates: DateRange
    grain: Grain = Grain.MONTH
    rules: Rules = DEFAULT_RULES
    file_format: str = "csv"
    headings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "grain", Grain(self.grain))
        check_format(self.file_format)

    @cached_property
    def scoped_events(self) -> DataFrame:
        return filter_reporting_events(self.events, self.registry, self.dates)

    def census(self) -> DataFrame:
        return build_user_summary(
            self.scoped_events, self.grain, self.rules, even_out=True
        )

    def analyses(self) -> Analyses:
        return Analyses.of(self.census())

    def releases(self, name: str) -> Releases:
        return Releases(
            self.registry.sparkSession, f"{self.output}/{name}/{self.grain}"
        )

    def report_folder(self, name: str) -> ReportFolder:
        return ReportFolder(
            self.registry.sparkSession, f"{self.output}/{name}/{self.grain}"
        )

    def with_headings(self, report: DataFrame) -> DataFrame:
        """Rename a finished report's columns to their display names, except `ordinal`, the key of stored results."""
        return report.toDF(
            *(
                name if name == "ordinal" else self.headings.get(name, name)
                for name in report.columns
            )
        )

    def publish(
        self,
        name: str,
        reports: ReportSet,
        datasets: Collection[str],
        intermediates: Mapping[str, DataFrame] | None = None,
        notes: Mapping | None = None,
    ) -> RunResult:
        """Replace an entire report set and warn about enabled properties that are missing from it.

        Args:
            datasets: The datasets that had events. If empty, the last published reports stay in place.
            intermediates: Underlying tables to store with the reports, as Parquet, for reuse by later runs.
        """
        releases, intermediates = self.report_folder(name), intermediates or {}
        if not datasets:
            problem = f"no events from {self.dates.start} to {self.dates.end}; nothing was published"
            return RunResult(releases, None, reports, [problem])
        with releases.draft(notes) as draft:

            def write_table(table_name: str) -> None:
                if table_name in intermediates:
                    return draft.write(table_name, intermediates[table_name])
                report = reports[table_name]()
                draft.write(
                    table_name,
                    self.with_headings(_sort_report(report)),
                    self.file_format,
                )
                if "row_kind" in report.columns:
                    draft.write_text(FUNNEL_LEGEND, build_funnel_legend())

            run_concurrently(releases.spark, write_table, [*reports, *intermediates])
        log.info(
            "published %s as release %s in %s",
            ", ".join(reports),
            draft.id,
            releases.folder.path,
        )
        return RunResult(releases, draft.id, reports, self.skipped_properties(datasets))

    def skipped_properties(self, datasets: Collection[str]) -> list[str]:
        entries = sorted(
            get_enabled_entries(self.registry)
            .select("ordinal", "dataset_name", "dataset")
            .collect()
        )
        missing = (
            (ordinal, name)
            for ordinal, name, dataset in entries
            if dataset not in datasets
        )
        return [
            f"property {ordinal} ({name}) has no events in the range and was skipped"
            for ordinal, name in missing
        ]


def _sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by row number, falling back to its key columns."""
    keys = ("row_no", "ordinal", "period", "page_rank", "priority")
    return report.orderBy(*(key for key in keys if key in report.columns))
