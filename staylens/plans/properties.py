"""Jobs that publish reports for individual properties without affecting the other properties' results.

Results are keyed by the registry entry's `ordinal`, because names are not unique and can contain any character.
"""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.metrics import percent_or_zero
from staylens.operators.funnel import STAGE_COUNTS, STEP_RATES
from staylens.operators.scope import (
    get_enabled_entries,
    get_entries_by_name,
    join_enabled_entries,
)
from staylens.plans.refresh import (
    CENSUS,
    ENTRIES,
    STANDARD,
    publish_standard_reports,
    standard_reports,
)
from staylens.plans.runs import (
    Analyses,
    RunResult,
    ReportRun,
    compute_conversion_and_funnel,
)
from staylens.runtime import stored
from staylens.sources.releases import Releases, read_files
from staylens.sources.report_folder import CURRENT

log = logging.getLogger(__name__)

ENTRY_KEY = ("ordinal",)
PER_PROPERTY = "properties"


def _describe_invalid_names(registry: DataFrame, names: list[str]) -> list[str]:
    matches = (
        get_entries_by_name(registry, names)
        .select("dataset_name", "enabled")
        .distinct()
        .collect()
    )
    known_names = {row.dataset_name for row in matches}
    enabled_names = {row.dataset_name for row in matches if row.enabled}
    invalid_names = (name for name in names if name not in enabled_names)
    return [
        f"property {name!r} is {'disabled' if name in known_names else 'unknown'}"
        for name in invalid_names
    ]


def refresh_named_properties(run: ReportRun, names: Iterable[str]) -> RunResult:
    """Refresh the standard reports for the named properties, reading only their events.

    All other entries keep their last published metrics, including those that share a dataset with
    a named entry. Unknown and disabled names are reported in the result's `problems`.
    """
    names = list(dict.fromkeys(names))
    scoped_run = replace(
        run, registry=get_enabled_entries(get_entries_by_name(run.registry, names))
    )
    analyses = scoped_run.analyses()
    releases = run.report_folder(STANDARD)
    problems = _describe_invalid_names(
        run.registry, names
    ) + scoped_run.skipped_properties(analyses.outline.datasets)
    if not analyses.outline.datasets:
        problems.append(
            "the named properties have no events in the range; nothing was published"
        )
        return RunResult(releases, None, standard_reports(analyses, run), problems)
    # Add a unique suffix so that the new metrics do not collide with older ones for the same dataset.
    versioned_dataset = F.concat("dataset", F.lit(f"@{uuid.uuid4().hex[:8]}"))
    user_summary = analyses.census.withColumn("dataset", versioned_dataset)
    entries = scoped_run.registry.select(*ENTRY_KEY, versioned_dataset.alias("dataset"))
    if releases.ids(CENSUS):
        unchanged_entries = releases.latest(ENTRIES).join(
            entries, list(ENTRY_KEY), "left_anti"
        )
        user_summary = user_summary.unionByName(
            releases.latest(CENSUS).join(unchanged_entries, "dataset", "left_semi")
        )
        entries = entries.union(unchanged_entries)
    entries = stored(
        run.registry.drop("dataset").join(entries, list(ENTRY_KEY), "left"), "entries"
    )
    result = publish_standard_reports(
        run,
        Analyses(stored(user_summary, "census")),
        entries.filter("dataset IS NOT NULL"),
    )
    return replace(result, problems=problems)


@dataclass(frozen=True)
class PropertyReports:
    """A run's per-property reports, with the entries that were written and the error for each one that failed."""

    run: ReportRun
    reports: Mapping[str, DataFrame]
    written: Sequence[int]
    failures: Mapping[int, str]

    @property
    def folder(self) -> str:
        return f"{self.run.releases(PER_PROPERTY).folder.path}/{CURRENT}"

    @property
    def problems(self) -> list[str]:
        return [
            f"property {ordinal} was not published: {error}"
            for ordinal, error in self.failures.items()
        ]

    def location(self, report_name: str, ordinal: int) -> str:
        """Return the stable path of the partition that holds only this entry's latest report."""
        return f"{self.folder}/{report_name}/ordinal={ordinal}"

    def read(self, report_name: str) -> DataFrame:
        """Read a report for the entries this run published, including each entry's `ordinal`."""
        template_df = self.run.with_headings(self.reports[report_name])
        if not self.written:
            return template_df.limit(0)
        paths = [self.location(report_name, ordinal) for ordinal in self.written]
        base_path = f"{self.folder}/{report_name}"
        return read_files(
            template_df.sparkSession,
            paths,
            self.run.file_format,
            template_df.schema,
            basePath=base_path,
        )


def _promote_report(
    releases: Releases, release_id: str, report_name: str, ordinal: int
) -> None:
    """Archive an entry's previous report, if any, and move the new one to its stable path."""
    partition_path = f"{report_name}/ordinal={ordinal}"
    if releases.folder.list(f"{CURRENT}/{partition_path}"):
        releases.folder.rename(
            f"{CURRENT}/{partition_path}",
            f"archive/before-{release_id}/{partition_path}",
        )
    releases.folder.rename(
        f"{releases.subfolder(report_name, release_id)}/ordinal={ordinal}",
        f"{CURRENT}/{partition_path}",
    )


def _publish_entries(
    run: ReportRun, reports: Mapping[str, DataFrame], ordinals: list[int]
) -> None:
    """Replace the reports of the given entries only after all writes have succeeded."""
    partitioned_reports = {
        name: df.filter(F.col("ordinal").isin(ordinals))
        .repartition(*ENTRY_KEY)
        .sortWithinPartitions(*ENTRY_KEY, "period")
        for name, df in reports.items()
    }
    releases = run.releases(PER_PROPERTY)
    with releases.draft() as draft:
        draft.write_all(
            {name: run.with_headings(df) for name, df in partitioned_reports.items()},
            run.file_format,
            ENTRY_KEY,
        )
        for name in partitioned_reports:
            draft.fill_partitions(name, "ordinal", ordinals)
    for ordinal, name in product(ordinals, partitioned_reports):
        _promote_report(releases, draft.id, name, ordinal)


def publish_each_property(
    run: ReportRun, reports: Mapping[str, DataFrame]
) -> PropertyReports:
    """Write every report partitioned by entry. The first report determines which entries are published.

    All entries are written by one job per report. On failure, they are recursively bisected and
    retried until the failing entries are isolated.
    """

    def publish_or_bisect(ordinals: list[int]) -> dict[int, str]:
        try:
            _publish_entries(run, reports, ordinals)
        except (PySparkException, Py4JJavaError, OSError) as error:
            if len(ordinals) == 1:
                log.error("property %d was not published: %s", ordinals[0], error)
                return {ordinals[0]: str(error)}
            middle = len(ordinals) // 2
            return publish_or_bisect(ordinals[:middle]) | publish_or_bisect(
                ordinals[middle:]
            )
        return {}

    first_report = next(iter(reports.values()))
    all_ordinals = sorted(
        row.ordinal for row in first_report.select(*ENTRY_KEY).distinct().collect()
    )
    failures = publish_or_bisect(all_ordinals) if all_ordinals else {}
    return PropertyReports(
        run,
        reports,
        [ordinal for ordinal in all_ordinals if ordinal not in failures],
        failures,
    )


def write_per_property(run: ReportRun) -> PropertyReports:
    """Publish separate CVR and funnel reports for each enabled entry with events."""
    cvr, funnel = (
        join_enabled_entries(metrics, run.registry)
        for metrics in compute_conversion_and_funnel(run.census())
    )
    reports = {
        "cvr": cvr.select(
            *ENTRY_KEY,
            "period",
            "active_users",
            "purchase_users",
            percent_or_zero("cvr"),
        ),
        "funnel": funnel.select(
            *ENTRY_KEY, "period", *STAGE_COUNTS, *map(percent_or_zero, STEP_RATES)
        ),
    }
    return publish_each_property(run, reports)
