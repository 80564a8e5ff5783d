"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylens.dates import DateRange, Grain
from staylens.queries import (
    attribution,
    audience,
    audits,
    browsing,
    channels,
    conversion,
    estimates,
    exports,
    funnel,
    live,
    reports,
    runs,
    users,
)

_MODULES = (
    conversion,
    funnel,
    channels,
    attribution,
    audience,
    users,
    browsing,
    reports,
    runs,
    exports,
    audits,
    live,
    estimates,
)


@dataclass(frozen=True)
class Query:
    """A query function and its DuckDB equivalent, if it can be expressed in SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    def takes(self, parameter: str) -> bool:
        return parameter in inspect.signature(self.run).parameters

    def run_for(
        self,
        spark: SparkSession,
        folder: str,
        dates: DateRange,
        grain: Grain = Grain.MONTH,
    ) -> DataFrame:
        """Run the query over a date range, passing the grain if accepted. Single-day queries use the end date."""
        candidate_kwargs = {
            "dates": dates,
            "as_of": dates.end,
            "day": dates.end,
            "grain": grain,
        }
        return self.run(
            spark,
            folder,
            **{
                name: value
                for name, value in candidate_kwargs.items()
                if self.takes(name)
            },
        )


def discover_queries() -> dict[str, Query]:
    """Find all public functions in the query modules whose first two parameters are `spark` and `folder`."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
