"""Full-refresh jobs that each replace an entire report set."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from staylens.operators import audits
from staylens.operators.audience import DIMENSIONS
from staylens.operators.channels import channel_counts
from staylens.operators.conversion import conversion_rate
from staylens.operators.pages import page_views
from staylens.operators.recommendations import build_recommendations
from staylens.operators.scope import get_enabled_entries
from staylens.operators.users import count_users_per_period
from staylens.plans.runs import Analyses, RunResult, ReportRun, ReportSet
from staylens.reports import pivots, series, summaries
from staylens.runtime import stored

STANDARD = "standard"
# Stored with the standard reports: the underlying user summary, and the mapping from registry entry to its `dataset`.
CENSUS = "figures/census"
ENTRIES = "figures/entries"

# SQL predicates that select the actionable rows of each audit.
AUDIT_FINDINGS = {
    "sources": "enabled AND (missing_fields > 0 OR duplicate_name OR event_count = 0)",
    "results": "NOT is_complete",
    "shard_gaps": "missing_days > 0",
    "export_lag": "overdue_shards > 0",
    "event_names": "near_stage IS NOT NULL",
    "tags": "verdict = 'outage'",
}


def core_reports(analyses: Analyses, run: ReportRun) -> ReportSet:
    """Return a report builder for each core analysis."""
    return {
        "cvr": lambda: series.build_cvr_report(analyses.conversion, run.registry),
        "funnel": lambda: series.build_funnel_report(analyses.funnel, run.registry),
        "traffic": lambda: series.build_traffic_report(
            analyses.traffic, run.registry, analyses.outline.is_short
        ),
        "audience": lambda: series.build_audience_report(
            analyses.audience, run.registry, analyses.outline.is_short
        ),
    }


def standard_reports(analyses: Analyses, run: ReportRun) -> ReportSet:
    """Return builders for the core reports, two pivots, the property list and the scorecard."""
    return {
        **core_reports(analyses, run),
        "cvr_pivot": lambda: pivots.cvr_pivot(
            analyses.conversion, run.registry, analyses.outline.periods
        ),
        "funnel_pivot": lambda: pivots.funnel_pivot(
            analyses.funnel, run.registry, analyses.outline.funnel_periods
        ),
        "properties": lambda: summaries.build_property_list(run.registry),
        "scorecard": lambda: summaries.build_scorecard(
            analyses.conversion, run.registry, run.rules
        ),
    }


def publish_standard_reports(
    run: ReportRun, analyses: Analyses, entries: DataFrame
) -> RunResult:
    """Publish the eight reports with their intermediate tables, so a later run can refresh individual entries.

    Args:
        entries: The registry, with each entry's `dataset` set to the value used in the user summary.
    """
    mapped_run = replace(run, registry=entries)
    reports = {
        **standard_reports(analyses, mapped_run),
        "properties": lambda: summaries.build_property_list(run.registry),
    }
    intermediates = {
        CENSUS: analyses.census,
        ENTRIES: get_enabled_entries(entries).select("ordinal", "dataset"),
    }
    return mapped_run.publish(
        STANDARD, reports, analyses.outline.datasets, intermediates
    )


def refresh_reports(run: ReportRun) -> RunResult:
    """Publish the eight standard reports for all enabled properties. This is the scheduled job."""
    return publish_standard_reports(run, run.analyses(), run.registry)


def refresh_comparison(run: ReportRun) -> RunResult:
    """Publish the property comparison reports and a summary that ranks the properties."""
    analyses = run.analyses()
    reports = {
        **core_reports(analyses, run),
        "cvr": lambda: series.build_cvr_comparison_report(
            analyses.conversion, run.registry
        ),
        "funnel": lambda: series.build_funnel_comparison_report(
            analyses.funnel, run.registry
        ),
        "summary": lambda: summaries.build_comparison_report(
            analyses.conversion, analyses.funnel, run.registry
        ),
    }
    return run.publish("comparison", reports, analyses.outline.datasets)


def refresh_site_reports(run: ReportRun) -> RunResult:
    """Publish the detailed report set for a single site, which adds top pages, cities and total users."""
    analyses = Analyses.of(run.census(), tuple(DIMENSIONS))
    views = page_views(run.scoped_events, run.grain, run.rules)
    reports = {
        **core_reports(analyses, run),
        "top_pages": lambda: series.build_top_pages_report(views, run.registry),
        "users": lambda: series.build_users_report(
            count_users_per_period(analyses.census), run.registry
        ),
    }
    return run.publish("site", reports, analyses.outline.datasets)


def refresh_trends(run: ReportRun) -> RunResult:
    """Publish a one-line summary per property. This is the cheapest job because it reads no event parameters."""
    conversion = stored(conversion_rate(run.census()), "conversion")
    reports = {
        "trends": lambda: summaries.build_trends_report(
            conversion, run.registry, run.rules
        )
    }
    return run.publish(
        "summary",
        reports,
        {row.dataset for row in conversion.select("dataset").collect()},
    )


def refresh_dashboard(run: ReportRun) -> RunResult:
    """Publish the combined dashboard: the scorecard, trends and recommendations for each property."""
    analyses = Analyses.of(run.census(), dimensions=())
    metrics = (analyses.conversion, analyses.funnel, channel_counts(analyses.census))
    reports = {
        "scorecard": lambda: summaries.build_scorecard(
            analyses.conversion, run.registry, run.rules
        ),
        "trends": lambda: summaries.build_trends_report(
            analyses.conversion, run.registry, run.rules
        ),
        "recommendations": lambda: build_recommendations(
            *metrics, run.registry, run.dates, run.grain, rules=run.rules
        ),
    }
    return run.publish("dashboard", reports, analyses.outline.datasets)


def refresh_audits(run: ReportRun) -> RunResult:
    """Publish the registry, export and tag audits, even if there are no events, and count their findings."""
    tables = {
        "sources": audits.source_audit(run.events, run.registry, run.dates),
        "results": audits.audit_results(
            run.scoped_events, run.registry, run.dates, run.grain, run.rules
        ),
        "shard_gaps": audits.find_missing_shard_ranges(
            run.events, run.registry, run.dates
        ),
        "export_lag": audits.compute_export_lag(
            run.events, run.registry, run.dates, rules=run.rules
        ),
        "event_names": audits.audit_event_names(run.scoped_events, run.rules),
        "tags": audits.detect_tag_outages(run.scoped_events, run.rules),
    }
    releases = run.report_folder("audit")
    release = releases.publish(tables, run.file_format)
    findings = {
        name: releases.at(name, release).filter(predicate).count()
        for name, predicate in AUDIT_FINDINGS.items()
    }
    problems = [
        f"findings in {name}: {count}" for name, count in findings.items() if count
    ]
    return RunResult(
        releases,
        release,
        {name: partial(tables.get, name) for name in tables},
        problems,
    )
